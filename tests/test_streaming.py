"""Tests that streaming matches batch results regardless of arrival order, batching or crashes."""

from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cargolake.sources.changelog import LoggedTable
from cargolake.sources.lake import Layer
from cargolake.sources.tables import StagingFolder
from cargolake.streaming.daily_otif import daily_otif, follow_daily_otif
from cargolake.streaming.ledger import (
    STREAMED_LEDGER,
    ingest_ledger,
    ledger_control_totals,
)
from cargolake.streaming.order_state import follow_orders, order_states
from tests.support.compare import to_sorted_rows
from tests.support.files import stop
from tests.support.staging import build_arrow_table


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, tmp_path / "layer")


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes rows to a new file and returns the table's landing folder."""
    file_ids = count()

    def write(table, *rows):
        folder = tmp_path / "landing" / table
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            build_arrow_table(table, list(rows)), folder / f"{next(file_ids)}.parquet"
        )
        return str(folder)

    return write


def test_movements_are_appended_once_across_restarts(land, layer):
    land(
        "movimento_estoque",
        {"id": 1, "quantidade": 5, "_carregado_em": "2024-01-02 23:00"},
    )
    landing_path = land("movimento_estoque", {"id": 2, "quantidade": -2})
    ingest_ledger(landing_path, layer, files_per_batch=1).awaitTermination()
    land("movimento_estoque", {"id": 3, "quantidade": 1, "_carregado_em": "2024-01-03"})
    for _ in range(2):
        ingest_ledger(landing_path, layer).awaitTermination()

    ledger_df = layer.read(STREAMED_LEDGER)
    assert to_sorted_rows(ledger_control_totals(ledger_df)) == [
        (date(2024, 1, 1), "x", 3, 3, 4, 1)
    ]
    assert ledger_df.columns[-2:] == ["_extraido_em", "_origem"]


def test_order_state_handles_late_and_corrected_phase_events(
    spark, staging, land, layer
):
    phases = [
        {"tabela": "fase", "codigo": code, "ordem": n}
        for n, code in [(2, "EC"), (1, "EA")]
    ]
    reference_data = StagingFolder(spark, staging(cadastro=phases))

    def ingest_event(phase_id, entered, exited, loaded):
        days = {"dt_entrada": entered, "dt_saida": exited, "_carregado_em": loaded}
        event_dates = {name: day and f"2024-05-{day:02d}" for name, day in days.items()}
        landing_path = land(
            "pedido_fase",
            {"fase_id": phase_id, **event_dates},
            {"ss": 2, "fase_id": 99},
        )
        follow_orders(landing_path, reference_data, layer).awaitTermination()
        return to_sorted_rows(order_states(layer))

    entered_at = datetime(2024, 5, 10)
    exited_at = datetime(2024, 5, 11)
    assert ingest_event(1, entered=10, exited=11, loaded=12) == [
        (1, 1, "EC", entered_at, exited_at, False)
    ]
    assert ingest_event(2, entered=8, exited=9, loaded=20) == [
        (1, 2, "EC", entered_at, exited_at, False)
    ]
    # An older version does not become current, but its earlier entry makes the timeline inconsistent.
    assert ingest_event(1, entered=7, exited=None, loaded=8) == [
        (1, 2, "EC", entered_at, exited_at, True)
    ]


def test_daily_otif_counts_orders_once_regardless_of_arrival_order(
    land, layer, monkeypatch
):
    deadline = {"prazo_inicial_cliente": "2024-05-05"}

    def run_stream():
        follow_daily_otif(
            orders_path, deliveries_path, layer, files_per_batch=1
        ).awaitTermination()

    orders_path = land("pedido", {"ss": 1}, {"ss": 2}, {"ss": 9})
    deliveries_path = land(
        "entrega",
        {"ss": 1, **deadline, "dt_entrega": "2024-05-05 23:00"},
        {"ss": 3, **deadline, "dt_entrega": "1899-12-30"},
        {"ss": 8, **deadline},
    )
    run_stream()
    assert to_sorted_rows(daily_otif(layer)) == [(1, date(2024, 5, 5), 1, 1, 1, 1.0)]

    land("entrega", {"ss": 2, **deadline, "dt_entrega": "2024-05-06"})
    for failing_table in ("otif_diario", "otif_pedido"):

        def append_or_crash(
            table, *args, failing_table=failing_table, original=LoggedTable.append
        ):
            return (stop if table.name == failing_table else original)(table, *args)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(LoggedTable, "append", append_or_crash)
            run_stream()
    land("pedido", {"ss": 3})
    run_stream()
    assert to_sorted_rows(daily_otif(layer)) == [(1, date(2024, 5, 5), 3, 2, 1, 0.5)]


def test_daily_otif_deduplicates_resent_records_and_applies_delivery_updates(
    land, layer
):
    deadline = {"prazo_inicial_cliente": "2024-05-05"}
    for delivered_at in (None, "2024-05-04", "2024-05-04"):
        orders_path = land("pedido", {})
        deliveries_path = land("entrega", {**deadline, "dt_entrega": delivered_at})
    follow_daily_otif(
        orders_path, deliveries_path, layer, files_per_batch=1
    ).awaitTermination()
    assert to_sorted_rows(daily_otif(layer)) == [(1, date(2024, 5, 5), 1, 1, 1, 1.0)]


def test_order_state_supports_many_phases(spark, staging, land, layer):
    phase_ids = range(1, 1201)
    phases = [{"tabela": "fase", "codigo": f"P{n}", "ordem": n} for n in phase_ids]
    landing_path = land("pedido_fase", *({"fase_id": n} for n in phase_ids))
    follow_orders(
        landing_path, StagingFolder(spark, staging(cadastro=phases)), layer
    ).awaitTermination()
    assert to_sorted_rows(order_states(layer)) == [
        (1, 1200, "P1200", datetime(2024, 1, 1), None, False)
    ]
