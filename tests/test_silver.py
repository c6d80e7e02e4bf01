"""Tests for the silver cleaning rules and their approved measures."""

from datetime import date

import pytest

from cargolake.domain import timeline
from cargolake.silver import tables
from cargolake.silver.rules import APPROVED_MEASURES, RULES
from cargolake.sources.tables import StagingFolder
from tests.support.compare import to_sorted_rows

# Phase IDs are in reverse sequence order; phase 4 has a null sequence number.
PHASES = [{"tabela": "fase", "ordem": ordem} for ordem in (3, 2, 1, None)]


def test_every_rule_has_an_approved_measure():
    assert sorted(rule.code for rule in RULES) == sorted(APPROVED_MEASURES)


def test_timeline_is_flagged_only_for_strictly_out_of_order_entries(spark, staging):
    phase_hours_by_order = {
        1: [(3, 10), (2, 11), (1, 9)],
        2: [(3, 10), (2, 10)],
        3: [(3, 10), (1, 9)],
        4: [(3, 12), (3, 8), (2, 9)],
        5: [(3, 10), (4, 1), (99, 1)],
        6: [],
    }
    phase_events = [
        {"ss": ss, "fase_id": phase, "dt_entrada": f"2024-05-05 {hour:02d}:00"}
        for ss, phase_hours in phase_hours_by_order.items()
        for phase, hour in phase_hours
    ]
    source = staging(cadastro=PHASES, pedido=[{}] * 6, pedido_fase=phase_events)
    flags = tables.silver_pedido(spark, source).select(
        "ss", "fl_timeline_inconsistente"
    )
    assert to_sorted_rows(flags) == [(ss, ss in (1, 3)) for ss in phase_hours_by_order]


def test_timeline_validation_supports_many_phases(spark, staging):
    source = staging(
        cadastro=[
            {"tabela": "fase", "codigo": f"P{n}", "ordem": n} for n in range(1, 201)
        ],
        pedido_fase=[
            {"fase_id": 3, "dt_entrada": "2024-02-01"},
            {"ss": 1, "fase_id": 200},
        ],
    )
    assert to_sorted_rows(
        timeline.find_invalid_timelines(StagingFolder(spark, source))
    ) == [(1, ["P200"])]


def test_items_are_flagged_only_when_ledger_and_latest_snapshot_balances_differ(
    spark, staging
):
    source = staging(
        movimento_estoque=[{"item_id": item, "quantidade": 10} for item in (1, 2, 3)],
        estoque_snapshot=[
            {"item_id": 1, "qtde_saldo": 4, "dt_foto": "2026-09-01"},
            {"item_id": 1, "qtde_saldo": 6, "dt_foto": "2026-09-01", "galpao_id": 2},
            {"item_id": 2, "qtde_saldo": 7, "dt_foto": "2026-09-01"},
            {"item_id": 3, "qtde_saldo": 7, "dt_foto": "2026-08-31"},
        ],
    )
    flags = tables.silver_movimento_estoque(spark, source).select(
        "id", "fl_razao_nao_concilia"
    )
    assert to_sorted_rows(flags) == [(1, False), (2, True), (3, False)]


def test_lot_without_expiry_date_has_null_validity_flag(spark, staging):
    lots = [{"dt_validade": day} for day in ("2040-01-01", "2040-01-02", None)]
    cleaned = tables.silver_lote(spark, staging(item=[{"lotes": [*lots, None]}]))
    assert to_sorted_rows(cleaned.drop("item_id", "codigo")) == [
        (date(2040, 1, 1), date(2040, 1, 1), False),
        (None, date(2040, 1, 2), True),
        (None, None, None),
    ]


def test_invalid_accounting_month_nulls_both_dates_for_cost_postings_only(
    spark, staging
):
    invalid_month = date(1900, 1, 1)
    posting_date = date(2024, 1, 31)
    dates = {"competencia": invalid_month, "dt_lancamento": posting_date}
    postings = [{"tipo": "CUSTO", **dates}, {"tipo": "FRETE", **dates}]
    cleaned = tables.silver_lancamento(spark, staging(lancamento=postings))
    assert to_sorted_rows(cleaned.drop("id", "valor", "fl_frete_simbolico")) == [
        ("CUSTO", None, None, invalid_month, posting_date, True),
        ("FRETE", invalid_month, posting_date, invalid_month, posting_date, False),
    ]
