"""Tests for inbound, stock and goods issue facts and reports, using hand-calculated values."""

import pytest

from cargolake.gold import tables
from cargolake.gold.selection import Selection
from cargolake.quality.stock import ledger_reconciliation, snapshot_month_coverage
from cargolake.reports import inbound, lead_times, materials, stock
from tests.support.compare import assert_rows

STOCKTAKES = [
    {
        "dt_inicio": "2024-03-01 23:59",
        "dt_termino": "2024-03-02 00:01",
        "status": "CONCLUIDO",
    },
    {"dt_inicio": "2024-03-05", "dt_termino": "2024-03-07", "status": "CONCLUIDO"},
    {"numero": 3},
    None,
]
EXPIRY_DATES = [
    "2026-08-31",
    "2026-09-01",
    "2026-10-01",
    "2026-10-02",
    "2026-12-01",
    "2041-01-01",
]
SNAPSHOT_COLUMNS = (
    "dt_foto",
    "item_id",
    "galpao_id",
    "qtde_saldo",
    "m3_ocupado",
    "valor_material",
)
PHASE_HISTORY_COLUMNS = ("ss", "fase_id", "dt_entrada", "dt_saida")


@pytest.fixture
def depot(staging):
    """Stage item 1 (unit price 2, volume 0.001 m3) and item 2 (neither). Storage costs 10 per m3."""
    dimensions_cm = dict.fromkeys(("altura_cm", "largura_cm", "comprimento_cm"), 10)
    lots = [{"dt_validade": day} for day in EXPIRY_DATES]
    dates = {"dt_transporte": "2024-01-01", "dt_recebimento": "2024-01-04"}
    snapshots = [
        (("2024-01-31", 1, 1, 5, 1, 10), {}),
        (("2024-03-15", 1, 1, 9, 4, 18), {}),
        (("2024-03-31", 1, 1, 4, 1, 8), {"dias_sem_movimento": 89}),
        (
            ("2024-03-31", 1, 2, 2, 1, 4),
            {"dias_sem_movimento": 90, "valor_danificado": 1},
        ),
        (("2024-03-31", 2, 1, 3, 1, 0), {}),
        (("2024-03-31", 99, 1, 50, 50, 50), {}),
    ]
    phase_history = [
        (1, 3, "2024-01-01", "2024-01-03"),
        (1, 4, "2024-01-04", None),
        (2, 3, "2024-01-05", "2024-01-09"),
        (2, 4, "2024-01-02", None),
        (3, 3, "2024-01-01", "2024-01-02"),
        (4, 3, "2024-01-02", "2024-01-01"),
        (5, 3, "2024-01-01", "2024-01-04"),
    ]
    return staging(
        cadastro=[
            {"tabela": "galpao", "inventarios": STOCKTAKES},
            {"tabela": "parametro", "codigo": "custo_m3_galpao", "valor": 10},
            {"tabela": "fase", "codigo": "ME", "ordem": 1}
            | {"horas_uteis_meta": 24, "horas_uteis_limite": 48},
            {"tabela": "fase", "codigo": "EC", "ordem": 2},
        ],
        organizacao=[{}],
        item=[
            {
                "cod_item": "A",
                "grupo": "FRASCO",
                "valor_unitario": 2,
                "lotes": lots,
                **dimensions_cm,
            },
            {"cod_item": "B"},
        ],
        agendamento=[
            {
                "fornecedor": "Acme",
                "status": "CONCLUIDO",
                "dt_prevista_chegada": "2024-01-02 10:00:50",
                "dt_chegada": "2024-01-02 10:01:10",
                "recebimentos": [
                    {"cod_item": "A", "ordem": 7, "quantidade": 10, **dates},
                    {"cod_item": "B", "quantidade": 1},
                    {"cod_item": "unknown", "quantidade": 5, **dates},
                ],
            },
            {
                "fornecedor": "Acme",
                "status": "NO_SHOW",
                "ocorrencias": [{"descricao": "late"}],
            },
            {
                "status": "no_show",
                "organizacao_id": 2,
                "recebimentos": [{"cod_item": "A"}],
            },
        ],
        estoque_snapshot=[
            {**dict(zip(SNAPSHOT_COLUMNS, row)), "valor_danificado": 0, **extra}
            for row, extra in snapshots
        ],
        pedido=[{}, {}],
        pedido_fase=[dict(zip(PHASE_HISTORY_COLUMNS, row)) for row in phase_history],
        movimento_estoque=[
            *({"tipo": "SAIDA", "ss": ss, "quantidade": -1} for ss in (1, 1, 2, 99)),
            {"tipo": "ENTRADA", "ss": 1, "quantidade": 10},
            {"item_id": 7, "quantidade": -1},
        ],
    )


def test_goods_issue_fact_and_handling_lead_time(spark, depot):
    columns = (
        "id",
        "quantidade",
        "dias_manuseio",
        "dias_retirada",
        "fl_timeline_inconsistente",
    )
    issues_df = tables.ft_saida(spark, depot).select(*columns)
    assert_rows(
        issues_df, (1, 1, 2, 1, False), (2, 1, 2, 1, False), (3, 1, 8, -7, True)
    )
    assert_rows(
        lead_times.handling_lead_time(spark, depot), (1, "2024-01", 3, 2, 3, 1, 2, 1)
    )


def test_phase_duration_equal_to_threshold_does_not_breach_sla(spark, depot):
    assert_rows(
        lead_times.phase_duration_sla(spark, depot),
        (3, 2024, "ME", 4, 0, 1, 1, 1, 1, 48),
        (4, 2024, "EC", 1, 1, 0, 0, 0, 0, None),
    )


def test_receipt_line_requires_item_from_same_client(spark, depot):
    assert_rows(
        tables.ft_recebimento(spark, depot),
        (20240104, 1, 1, None, 1, 7, 10, 20, 0.01, 3, None, False, 2024),
        (None, 1, 2, None, 1, None, 1, None, None, None, None, True, None),
    )
    assert_rows(
        inbound.receiving_lead_time(spark, depot),
        (None, "2024-01", 1, 1, 10, 0.01, 3, None),
        (None, None, 1, 0, 1, None, None, None),
    )


def test_appointment_fact_no_shows_and_supplier_performance(spark, depot):
    columns = (
        "agendamento",
        "minutos_atraso",
        "fl_no_show",
        "fl_com_ocorrencia",
        "valor_recebido",
    )
    appointments_df = tables.ft_agendamento(spark, depot).select(*columns)
    assert_rows(
        appointments_df,
        (1, 1, False, False, 20),
        (2, 0, True, True, 0),
        (3, 0, False, False, 0),
    )
    assert_rows(inbound.no_show_by_year(spark, depot), (2024, 3, 1, 100 / 3, 2, 1))
    assert_rows(
        inbound.supplier_performance(spark, depot),
        ("Acme", 2, 1, 1, 0.5, 1, 20, 3, None),
        (None, 1, 0, 0, 0, None, 0, None, None),
    )


def test_snapshots_exclude_unknown_items(spark, depot):
    columns = ("id", "custo_armazenagem", "fl_sem_valor_unitario", "fl_danificado")
    latest_df = tables.ft_estoque_foto(spark, depot).filter("id > 2").select(*columns)
    assert_rows(
        latest_df, (3, 10, False, False), (4, 10, False, True), (5, 10, True, False)
    )
    assert_rows(
        stock.occupied_m3_by_month(spark, depot), ("2024-01", 1, 1), ("2024-03", 7, 2)
    )


def test_stock_kpis_count_distinct_items_across_warehouses(spark, depot):
    assert_rows(
        stock.stock_position_kpis(spark, depot),
        (1, "2024-01-31", 5, 10, 0, 1, 10, 10, None, 1, 0, 1),
        (1, "2024-03-15", 9, 18, 0, 4, 40, 50, None, 1, 0, 1),
        (1, "2024-03-31", 9, 12, 1, 3, 30, 80, 89.5, 2, 1, 0.5),
    )


def test_expiry_and_aging_bucket_boundaries(spark, depot):
    lot_counts = {"EXPIRED": 1, "D0_30": 2, "D31_90": 1, "LATER": 1, "UNKNOWN": 1}
    buckets_df = stock.lot_expiry_buckets(spark, depot)
    assert_rows(
        buckets_df,
        *((1, bucket, count, 1, 6, 12) for bucket, count in lot_counts.items()),
    )
    assert_rows(
        stock.idle_stock_aging(spark, depot),
        (1, "M0_3", 1, 4, 1, 8),
        (1, "M3_6", 1, 2, 1, 4),
        (1, "UNKNOWN", 1, 3, 1, 0),
    )


def test_stocktake_duration_uses_calendar_day_difference(spark, depot):
    assert_rows(
        tables.ft_inventario(spark, depot),
        (20240301, 1, None, 1, "CONCLUIDO", True, 2024),
        (20240305, 1, None, 2, "CONCLUIDO", True, 2024),
        (None, 1, 3, None, None, None, None),
    )
    assert_rows(
        stock.stock_take_status(spark, depot),
        (1, "CONCLUIDO", 2, 1.5),
        (1, None, 1, None),
    )


def test_ledger_reconciliation_and_snapshot_coverage(spark, depot):
    assert_rows(
        ledger_reconciliation(spark, depot),
        (1, 6, 6, 0, "MATCH", False),
        (2, None, 3, None, "SNAPSHOT_ONLY", False),
        (7, -1, None, None, "LEDGER_ONLY", True),
        (99, None, 50, None, "SNAPSHOT_ONLY", False),
    )
    assert_rows(
        snapshot_month_coverage(spark, depot),
        ("2024-01", 1, 1, "2024-01-31", "2024-01-31", True),
        ("2024-02", 0, 0, None, None, False),
        ("2024-03", 2, 5, "2024-03-15", "2024-03-31", True),
    )


def test_rollup_distinguishes_null_members_from_subtotals(spark, depot):
    levels = ("grupo", "subgrupo", "marca")
    assert_rows(
        materials.item_hierarchy_flow(spark, depot),
        (2024, "total", None, None, None, 2, 1, 10, 3, 9, 12, 3),
        *(
            (2024, level, "FRASCO", None, None, 1, 0, 10, 3, 6, 12, 2)
            for level in levels
        ),
        *((2024, level, None, None, None, 1, 1, 0, 0, 3, 0, 1) for level in levels),
    )


def test_filter_applies_only_to_facts_with_matching_dimension(spark, depot):
    selections = {
        "flasks": Selection(years=[2024], groups=["FRASCO"], suppliers=["Nobody"])
    }
    assert_rows(
        materials.materials_panel(spark, depot, selections),
        ("flasks", "2024-01", 10, 0, 3, 0, 0, 0, 0, 0, 0, 0, None),
        ("flasks", "2024-03", 12, 0, 0, 0, 0, 0, 2, 0, 0, 0, None),
    )
