"""Tests for fact tables against hand-computed values, and for full and incremental gold builds."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cargolake.definitions import load_definition
from cargolake.gold import tables
from cargolake.gold.build import write_table
from cargolake.gold.incremental import ORDER_TABLES, merge_suppliers, refresh_tracking
from cargolake.gold.model import DerivedStar
from cargolake.silver.conformed import ConformedTables
from cargolake.sources.lake import Lake
from cargolake.sources.tables import FilteredTables, StagingFolder
from tests.support.compare import assert_same_table, to_sorted_rows, run_sql
from tests.support.files import list_parquet_files


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def test_service_flags_distinguish_null_from_false(spark, staging):
    deadline = {"prazo_inicial_cliente": "2024-05-05"}
    source = staging(
        item=[{}],
        pedido=[{}] * 6,
        pedido_item=[{"ss": ss} for ss in range(1, 7)],
        entrega=[
            {**deadline, "dt_entrega": "2024-05-05 23:59"},
            {**deadline, "dt_entrega": "2024-05-08 00:01"},
            deadline,
            {**deadline, "dt_entrega": "2055-08-11"},
            {"dt_entrega": "2024-05-05"},
        ],
    )
    flags = ("fl_entregue", "fl_no_prazo", "fl_data_entrega_invalida", "dias_atraso")
    assert to_sorted_rows(tables.ft_tracking(spark, source).select("ss", *flags)) == [
        (1, True, True, False, 0),
        (2, True, False, False, 3),
        (3, False, None, False, 0),
        (4, False, None, True, 0),
        (5, True, None, False, 0),
        (6, False, None, False, 0),
    ]


def test_contribution_margin_by_operation_type(spark, staging):
    parameters = {"taxa_imposto_faturamento": "0.0673", "custo_m3_galpao": "25"}
    cost = {"tipo": "CUSTO", "ss": 1}
    source = staging(
        cadastro=[
            {"tabela": "parametro", "codigo": c, "valor": v}
            for c, v in parameters.items()
        ],
        pedido=[{}],
        lancamento=[
            {"tipo": "FRETE", "ss": 1, "valor": 100, "valor_frete": 88},
            {
                **cost,
                "categoria": "DEV_REENTREGA",
                "valor": 39,
                "competencia": "1900-01-01",
            },
            {"tipo": "ARMAZENAGEM", "valor": 200, "m3_medio": "2.5"},
            {**cost, "categoria": "CUSTO_FRETE", "valor": 10},
            {**cost, "categoria": "CUSTO_FRETE", "valor": 20},
        ],
    )
    margins = tables.ft_mc_operacao(spark, source)
    assert to_sorted_rows(
        margins.select("id", "custos_impostos", "mc", "sk_competencia", "ano")
    ) == [
        (1, Decimal("48.73"), Decimal("51.27"), 20240101, 2024),
        (2, Decimal("39"), Decimal("-39"), -1, -1),
        (3, Decimal("75.96"), Decimal("124.04"), 20240101, 2024),
    ]


def test_storage_invoice_applies_effective_tariff_and_minimum_charge(spark, staging):
    terms = {"aliquota_ad_valorem": "0.002", "valor_minimo_mensal": 150}
    tariffs = [
        {**terms, "vigencia_inicio": "2022-01-01", "valor_m3": 200},
        {**terms, "vigencia_inicio": "2020-01-01", "valor_m3": 20},
    ]
    invoices = [
        {
            "tipo": "ARMAZENAGEM",
            "competencia": month,
            "m3_medio": 1,
            "valor_material_medio": 100,
        }
        for month in ("2019-12-01", "2021-05-01", "2022-01-01")
    ]
    source = staging(
        organizacao=[{"tarifas_armazenagem": tariffs}], lancamento=invoices
    )
    charges = tables.ft_armazenagem_cobranca(spark, source).select(
        "id", "valor_calculado_tarifa"
    )
    assert to_sorted_rows(charges) == [
        (1, None),
        (2, Decimal(150)),
        (3, Decimal("200.2")),
    ]


def test_expiry_uses_reference_date_and_rebuild_drops_stale_partitions(
    spark, staging, lake
):
    for expiry in ("2021-01-01", "2030-01-11"):
        source = staging(item=[{"lotes": [{"dt_validade": expiry}]}])
        lots = tables.ft_validade(spark, source, lake.path, today=date(2030, 1, 1))
    assert to_sorted_rows(lots.select("fl_vencido", "dias_para_vencer", "ano")) == [
        (False, 10, 2030)
    ]


def test_supplier_upsert_preserves_existing_surrogate_keys(spark, staging, lake):
    def merge_batch(load_name, loaded_at, *names):
        batch = staging(
            agendamento=[
                {"fornecedor": name, "_carregado_em": loaded_at} for name in names
            ]
        )
        appointments = StagingFolder(spark, batch).read("agendamento")
        return to_sorted_rows(merge_suppliers(lake.gold, load_name, appointments))

    first_ts = datetime(2025, 1, 1)
    second_ts = datetime(2026, 1, 1)
    merge_batch("first", first_ts, "m", "z", None)
    merged = merge_batch("second", second_ts, "z", "a", "")
    assert merged == [
        (1, "m", first_ts, first_ts),
        (2, "z", first_ts, second_ts),
        (3, "", second_ts, second_ts),
        (4, "a", second_ts, second_ts),
    ]
    assert merge_batch("second-resent", second_ts, "z", "a", "") == merged


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_partitions(
    spark, messy, lake
):
    raw = StagingFolder(spark, messy)
    cutoff = datetime(2025, 1, 20)
    vehicles = tables.dim_veiculo(spark, messy, lake.path)
    before_cutoff = col("_carregado_em") < lit(str(cutoff)).cast("timestamp_ntz")
    stale_silver = ConformedTables(
        FilteredTables(raw, dict.fromkeys(ORDER_TABLES, before_cutoff))
    )
    stale_star = DerivedStar(stale_silver, dimensions={"dim_veiculo": vehicles})
    write_table(stale_star, lake.gold, "ft_tracking")
    files_before = list_parquet_files(lake.gold.location("ft_tracking"))

    report = {
        row.ano: row for row in refresh_tracking(raw, lake.gold, cutoff).collect()
    }

    assert_same_table(
        lake.gold.read("ft_tracking"), run_sql(load_definition("ft_tracking"), messy)
    )
    assert report[2024].affected and not report[2023].affected
    assert report[2026].rows_before == 0 < report[2026].rows_after
    unaffected_partitions = tuple(
        f"ano={year}/" for year, row in report.items() if not row.affected
    )
    unchanged_files = files_before & list_parquet_files(
        lake.gold.location("ft_tracking")
    )
    assert unchanged_files == {
        file for file in files_before if file.startswith(unaffected_partitions)
    }
    rerun_report = refresh_tracking(raw, lake.gold, cutoff).collect()
    assert all(row.rows_before == row.rows_after for row in rerun_report)


def test_new_vehicle_preserves_surrogate_keys_in_unaffected_partitions(
    spark, staging, lake
):
    old_order = {"dt_solicitacao": "2020-01-01", "minutas": [{"tipo_veiculo": "VUC"}]}
    new_order = {
        "_carregado_em": "2026-02-01",
        "minutas": [{"tipo_veiculo": "CARRETA"}],
    }
    line_tables = {"item": [{}], "pedido_item": [{"ss": 1}, {"ss": 2}]}
    initial_source = staging(pedido=[old_order], **line_tables)
    tables.dim_veiculo(spark, initial_source, lake.path)
    tables.ft_tracking(spark, initial_source, lake.path)

    raw = StagingFolder(spark, staging(pedido=[old_order, new_order], **line_tables))
    refresh_tracking(raw, lake.gold, datetime(2026, 1, 1))

    joined = lake.gold.read("ft_tracking").join(
        lake.gold.read("dim_veiculo"), "sk_veiculo"
    )
    assert to_sorted_rows(joined.select("ss", "sk_veiculo", "tipo_veiculo")) == [
        (1, 1, "VUC"),
        (2, 2, "CARRETA"),
    ]
