"""Tests for delivery and volume reports against hand-computed values for a few orders."""

import pytest

from cargolake.gold.order_summary import order_delivery_summary
from cargolake.reports import service
from cargolake.reports.volume import monthly_order_volume
from tests.support.compare import assert_rows


@pytest.fixture
def orders(staging):
    """Stage seven orders: on time at 23:59, 3 days late, 1 day late, open, with an invalid date,
    delivered without a promised date, and one that is excluded because its item is unknown.
    """
    deadline = {"prazo_inicial_cliente": "2020-05-05"}
    client = {"tipo_parceria": "CLIENTE"}
    shipped = {
        "dt_solicitacao": "2020-05-01",
        "endereco_entrega_id": 1,
        "minutas": [{"transportador": "T2"}, None, {"transportador": "T1"}],
    }
    return staging(
        cadastro=[
            {"tabela": "regiao", "nome": "North"},
            {"tabela": "uf", "codigo": "XA"},
            {"tabela": "municipio", "uf": "XA", "regiao_id": 1},
            {"tabela": "municipio", "uf": "XA"},
        ],
        endereco=[{"municipio_id": 3}, {"municipio_id": 4}],
        organizacao=[
            {**client, "porte": "MICRO", "otif_contratual": "0.50"},
            {**client, "porte": "MEGA", "otif_contratual": 95},
        ],
        item=[{}],
        pedido=[
            {**shipped, "notas": [{"valor": 4}, {"valor": 4}, {"numero": 1}, None]},
            {
                **shipped,
                "ocorrencias": [{"tipo": "REENTREGA"}] * 2 + [{"tipo": "OCORRENCIA"}],
            },
            {**shipped, "organizacao_id": 2, "notas": [{"numero": 2}]},
            {"dt_solicitacao": "2021-05-31 23:59", "endereco_entrega_id": 1},
            {"dt_solicitacao": "2026-09-01"},
            {"dt_solicitacao": "2021-05-01", "endereco_entrega_id": 2},
            shipped,
        ],
        pedido_item=[
            *({"ss": ss, "valor_total": 10} for ss in (1, 1, 2)),
            *({"ss": ss} for ss in (3, 4, 5, 6)),
            *({"ss": ss, "item_id": 99, "valor_total": 500} for ss in (1, 7)),
        ],
        entrega=[
            {**deadline, "dt_entrega": "2020-05-05 23:59", "motivo_atraso_id": 1},
            {**deadline, "dt_entrega": "2020-05-08", "motivo_atraso_id": 9},
            {**deadline, "dt_entrega": "2020-05-06", "motivo_atraso_id": 8},
            {"prazo_inicial_cliente": "2026-01-01"},
            {**deadline, "dt_entrega": "1899-12-30"},
            {"dt_entrega": "2021-05-02"},
            {**deadline, "dt_entrega": "2020-05-02"},
        ],
    )


def test_otif_by_promise_year(spark, orders):
    report = service.otif_by_promise_year(spark, orders)
    assert_rows(report, (2020, 4, 3, 1, 1 / 3), (2026, 1, 0, 0, None))


def test_otif_by_client_size_includes_every_size(spark, orders):
    assert_rows(
        service.otif_by_client_size(spark, orders),
        ("MICRO", 1, 50, None),
        ("PEQUENA", 2, None, None),
        ("MEDIA", 3, None, None),
        ("GRANDE", 4, None, None),
        ("MEGA", 5, 0, None),
    )


def test_otif_by_region_counts_missing_promised_date_as_not_on_time(spark, orders):
    assert_rows(service.otif_by_region(spark, orders), ("North", 4, 33.3), (None, 1, 0))


def test_contract_breach_is_false_at_target_and_null_for_out_of_range_target(
    spark, orders
):
    assert_rows(
        service.otif_vs_contract(spark, orders),
        (1, 2020, 2, 1, 0.5, 0.5, 0, False),
        (2, 2020, 1, 0, 0, 95, None, None),
    )


def test_carrier_scorecard_breaks_delay_reason_ties_by_lowest_id(spark, orders):
    assert_rows(
        service.carrier_scorecard(spark, orders),
        ("T1", 2020, 3, 3, 1, 2, 2, 1, 1, 0, 30, 8),
        (None, 2021, 2, 1, 0, 0, None, 0, 0, 0, None, None),
        (None, 2026, 1, 0, 0, 0, None, 0, 0, 0, None, None),
    )


def test_monthly_volume_excludes_incomplete_month(spark, orders):
    assert_rows(
        monthly_order_volume(spark, orders),
        ("2020-05", 3, True, None, None),
        ("2021-05", 2, False, 3, -1 / 3),
    )


def test_order_summary_avoids_fan_out_between_lines_and_invoices(spark, orders):
    summary = order_delivery_summary(spark, orders).filter("ss IN (1, 2, 3, 7)")
    assert_rows(
        summary.select(
            "ss", "line_count", "units", "goods_value", "note_count", "note_value"
        ),
        (1, 2, 2, 20, 3, 8),
        (2, 1, 1, 10, 0, None),
        (3, 1, 1, None, 1, None),
    )


def test_fill_rate_does_not_offset_shortage_with_surplus_of_another_item(
    spark, staging
):
    lines = [(1, 1, 2), (1, 1, 2), (2, 1, 5), (2, 2, 1), (3, 1, 10), (4, 1, 1)]
    movements = [(1, 1, -3), (1, 1, -1), (2, 1, -9), (2, 3, -1), (3, 1, -10)]
    columns = ("ss", "item_id", "quantidade")
    source = staging(
        organizacao=[
            {"tarifas_armazenagem": [{"valor_m3": 1}]},
            {"tarifas_armazenagem": [None]},
        ],
        pedido=[{}, {}, {}, {"organizacao_id": 2}],
        pedido_item=[dict(zip(columns, line)) for line in lines],
        movimento_estoque=[
            {"tipo": "SAIDA", **dict(zip(columns, movement))} for movement in movements
        ],
        entrega=[
            {"prazo_inicial_cliente": "2024-01-05", "dt_entrega": f"2024-01-0{day}"}
            for day in (5, 5, 6, 5)
        ],
    )
    assert_rows(service.order_fill_rate(spark, source), (1, 2024, 3, 2, 1, 20, 1, 0.95))
