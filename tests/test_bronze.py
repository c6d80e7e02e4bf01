"""Test that bronze ingestion preserves source data regardless of how it is delivered."""

import json
import random
from decimal import Decimal

import pytest
from cargolake.bronze.feeds import (
    CLIENT_FEED_COLUMNS,
    NETWORK_FEED_COLUMNS,
    RowCountMismatchError,
    ingest_postings,
    load_organizations,
)
from cargolake.bronze.mirror import upsert_order_phases, get_order_phase_mirror
from cargolake.definitions import load_definition
from cargolake.sources.lake import Layer
from cargolake.sources.tables import StagingFolder
from tests.support.compare import assert_same_table, to_sorted_rows, run_sql

LEDGER_ENTRY = {
    "id": "1",
    "tipo": "FRETE",
    "valor": "0.10",
    "competencia": "2024-01-01",
}


@pytest.fixture
def bronze(spark, tmp_path):
    return Layer(spark, tmp_path / "bronze")


def test_loads_only_bases_from_network_feed(tmp_path, bronze):
    # Both feeds contain synthetic test data.
    (tmp_path / "clients.csv").write_text(
        ",".join(CLIENT_FEED_COLUMNS)
        + "\n1,A,A SA,A,001,CLIENTE,MEGA,,True,0.95,2020-01-01,,True\n"
    )
    (tmp_path / "network.csv").write_text(
        ",".join(NETWORK_FEED_COLUMNS)
        + "\n2,B,B SA,B,002,BASE,,2020-01-01,,False\n3,C,C SA,C,003,MATRIZ,,2020-01-01,,True\n"
    )
    orgs_df = load_organizations(
        tmp_path / "clients.csv", tmp_path / "network.csv", bronze
    )
    assert to_sorted_rows(
        orgs_df.select("id", "cnpj", "otif_contratual", "segmento", "ativo")
    ) == [
        (1, "001", Decimal("0.95"), None, True),
        (2, "002", None, None, False),
    ]


def test_control_totals_are_exact(tmp_path, bronze):
    (tmp_path / "feed").write_text((json.dumps(LEDGER_ENTRY) + "\n\n") * 3)
    totals_df = ingest_postings(tmp_path / "feed", bronze)
    assert to_sorted_rows(totals_df) == [
        ("FRETE", 2024, 3, Decimal("0.30"), None, None)
    ]


def test_multi_record_line_raises_row_count_mismatch(tmp_path, bronze):
    (tmp_path / "feed").write_text(json.dumps([LEDGER_ENTRY, LEDGER_ENTRY]) + "\n")
    with pytest.raises(RowCountMismatchError):
        ingest_postings(tmp_path / "feed", bronze)


def test_mirror_upsert_is_independent_of_batching_and_order(spark, messy, bronze):
    order_phases_df = StagingFolder(spark, messy).read("pedido_fase")
    splits = order_phases_df.randomSplit([1.0, 1.0, 1.0], seed=3)
    batches = [*enumerate(splits), ("resent", splits[0])]
    random.Random(3).shuffle(batches)
    mirror = get_order_phase_mirror(bronze)
    assert all(
        upsert_order_phases(mirror, f"load-{batch_id}", df) for batch_id, df in batches
    )
    assert not upsert_order_phases(mirror, "load-1", splits[1])
    assert_same_table(
        mirror.read(), run_sql(load_definition("current_passages"), messy)
    )
