"""Tests that incremental lake updates match a full rebuild."""

from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from cargolake.functions.dates import is_loaded_since
from cargolake.gold import refresh, tables
from cargolake.gold.build import write_table
from cargolake.gold.incremental import merge_suppliers, refresh_tracking
from cargolake.gold.keys import SURROGATE_KEY_SOURCES
from cargolake.gold.model import DerivedStar
from cargolake.gold.refresh import REFRESHED_FACTS, refresh_facts
from cargolake.session import run_concurrently
from cargolake.silver.conformed import ConformedTables
from cargolake.sources.lake import Lake
from cargolake.sources.literals import literal_table
from cargolake.sources.schemas import LOADED_TABLES
from cargolake.sources.tables import FilteredTables, StagingFolder
from tests.support.compare import assert_rows, to_sorted_rows
from tests.support.files import SimulatedCrash, list_parquet_files, stop

NEW_YEAR = datetime(2026, 1, 1)
LATE_ARRIVAL_METADATA = {"_carregado_em": "2026-02-01"}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def before(raw, cutoff):
    return FilteredTables(raw, dict.fromkeys(LOADED_TABLES, ~is_loaded_since(cutoff)))


def write_fact_tables(raw, gold):
    write = partial(write_table, DerivedStar(ConformedTables(raw)), gold)
    run_concurrently(raw.spark, write, [*REFRESHED_FACTS, *SURROGATE_KEY_SOURCES])


def test_order_moved_to_another_year_partition_is_not_duplicated(spark, staging, lake):
    item_tables = {"item": [{}], "pedido_item": [{"ss": ss} for ss in (1, 2, 3)]}
    orders = [
        {"dt_solicitacao": day} for day in ("2025-12-31", "2024-12-31", "2024-06-01")
    ]
    tables.ft_tracking(spark, staging(pedido=orders, **item_tables), lake.path)
    orders[:2] = [{"dt_solicitacao": "2026-01-01", **LATE_ARRIVAL_METADATA}] * 2
    refresh_tracking(
        StagingFolder(spark, staging(pedido=orders, **item_tables)), lake.gold, NEW_YEAR
    )
    assert_rows(
        lake.gold.read("ft_tracking", "ss", "ano"), (1, 2026), (2, 2026), (3, 2024)
    )


def test_supplier_merge_backfills_load_timestamps_after_full_build(
    spark, staging, lake
):
    initial_path = staging(agendamento=[{"fornecedor": "M"}, {"fornecedor": "Z"}])
    batch_path = staging(
        agendamento=[{"fornecedor": name, **LATE_ARRIVAL_METADATA} for name in "MA"]
    )
    history_df, batch_df = (
        StagingFolder(spark, path).read("agendamento")
        for path in (initial_path, batch_path)
    )
    tables.dim_fornecedor(spark, initial_path, lake.path)
    with pytest.raises(ValueError, match="no load spans"):
        merge_suppliers(lake.gold, "night", batch_df)
    first_ts = "2024-01-01 00:00:00"
    last_ts = "2026-02-01 00:00:00"
    merged_df = merge_suppliers(lake.gold, "night", batch_df, history_df)
    assert_rows(
        merged_df,
        (1, "M", first_ts, last_ts),
        (2, "Z", first_ts, first_ts),
        (3, "A", last_ts, last_ts),
    )


def test_refresh_matches_full_rebuild_and_reports_row_counts(spark, messy, lake):
    raw = StagingFolder(spark, messy)
    gold = lake.gold
    cutoff = datetime(2025, 1, 20)
    write_fact_tables(before(raw, cutoff), gold)
    old = {name: to_sorted_rows(gold.read(name)) for name in gold.names()}
    files = list_parquet_files(gold.path)

    report = refresh_facts(raw, gold, cutoff).collect()

    new = {name: to_sorted_rows(gold.read(name)) for name in old}
    assert all(set(old[name]) <= set(new[name]) for name in SURROGATE_KEY_SOURCES)
    rebuilt = DerivedStar(
        ConformedTables(raw),
        dimensions={name: gold.read(name) for name in SURROGATE_KEY_SOURCES},
    )
    assert all(
        new[name] == to_sorted_rows(rebuilt.read(name)) for name in REFRESHED_FACTS
    )
    partitions = {
        (name, row[-1]) for name in REFRESHED_FACTS for row in old[name] + new[name]
    }
    assert {row[:2] for row in report} == partitions
    for name, year, *metrics in report:
        old_rows, new_rows = (
            Counter(row for row in snapshot[name] if row[-1] == year)
            for snapshot in (old, new)
        )
        assert metrics == [
            old_rows != new_rows,
            *(
                rows.total()
                for rows in (
                    old_rows,
                    new_rows,
                    new_rows - old_rows,
                    old_rows - new_rows,
                )
            ),
        ]
        partition_dir = f"{name}/ano={year or '__HIVE_DEFAULT_PARTITION__'}/"
        partition_files = {file for file in files if file.startswith(partition_dir)}
        assert partition_files & list_parquet_files(gold.path) == (
            partition_files if old_rows == new_rows else set()
        )
    assert {row.rewritten for row in report} == {True, False}
    assert refresh_facts(raw, gold, cutoff).filter("rewritten").isEmpty()


def test_invoice_correction_clears_previous_year_partition(spark, staging, lake):
    invoice = {"tipo": "ARMAZENAGEM", "competencia": "2025-12-01"}
    write_fact_tables(StagingFolder(spark, staging(lancamento=[invoice])), lake.gold)
    corrected_path = staging(
        lancamento=[{**invoice, "competencia": "2026-01-01", **LATE_ARRIVAL_METADATA}]
    )
    report_df = refresh_facts(StagingFolder(spark, corrected_path), lake.gold, NEW_YEAR)
    expected = [(2025, True, 1, 0, 0, 1), (2026, True, 0, 1, 1, 0)]
    assert_rows(report_df.drop("table_name"), *expected, *expected)
    assert_rows(lake.gold.read("ft_mc_operacao", "id", "ano"), (1, 2026))


def test_change_set_extracts_new_rows_once_and_handles_nulls_and_duplicates(
    spark, staging, lake, without_broadcasts, monkeypatch
):
    invoice = {
        "id": 1,
        "tipo": "ARMAZENAGEM",
        "competencia": "2026-01-01",
        **LATE_ARRIVAL_METADATA,
    }
    source = staging(
        pedido=[
            {"ss": 7, **LATE_ARRIVAL_METADATA},
            {"ss": None, **LATE_ARRIVAL_METADATA},
        ],
        lancamento=[
            invoice,
            invoice,
            {"id": None, "competencia": None, **LATE_ARRIVAL_METADATA},
            {"ss": 7, "competencia": "2022-01-01", "_carregado_em": None},
            {"ss": None, "competencia": "2021-01-01"},
        ],
        movimento_estoque=[
            {"dt_movimento": None, **LATE_ARRIVAL_METADATA},
            {"dt_movimento": "2024-01-01", "ss": 7},
            {"dt_movimento": "2020-01-01"},
        ],
    )
    calls_by_table = Counter()
    original_with_known_size = refresh.with_known_size

    def record_input_tables(df):
        calls_by_table.update(Path(file).stem for file in df.inputFiles())
        return original_with_known_size(df)

    monkeypatch.setattr(refresh, "with_known_size", record_input_tables)
    changes = refresh._ChangeSet(
        ConformedTables(StagingFolder(spark, source)), NEW_YEAR
    )
    stored_df = literal_table(
        spark, "id bigint, ano int", [(1, None), (None, 2023), (5, 2021)]
    )
    get_affected_years = partial(
        changes.years_borne_on, stored=stored_df, stored_years=[None, 2021, 2023]
    )
    assert get_affected_years("ft_armazenagem_cobranca") == {2026, -1, None}
    assert (
        get_affected_years("ft_frete")
        == get_affected_years("ft_mc_operacao")
        == {2026, -1, None, 2022}
    )
    # The stored fact is not scanned when the source already marks all its years as affected.
    assert changes.years_borne_on("ft_saida", None, [2024]) == {None, 2024}
    assert (calls_by_table["lancamento"], calls_by_table["movimento_estoque"]) == (1, 0)


def test_recovers_partition_lost_during_interrupted_refresh(
    spark, staging, lake, monkeypatch
):
    items = [{"lotes": [{"dt_validade": "2027-01-01"}]}]
    raw = StagingFolder(
        spark,
        staging(
            item=items, estoque_snapshot=[{"qtde_saldo": 5, **LATE_ARRIVAL_METADATA}]
        ),
    )
    write_fact_tables(before(raw, NEW_YEAR), lake.gold)

    def clear_partition_and_crash(name, *_):
        lake.gold.empty_partition(name, "ano", 2027)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lake.gold, "replace_partitions", clear_partition_and_crash)
        refresh_facts(raw, lake.gold, NEW_YEAR)
    refresh_facts(raw, lake.gold, NEW_YEAR)
    assert_rows(lake.gold.read("ft_validade", "saldo_ultima_foto", "ano"), (5, 2027))
