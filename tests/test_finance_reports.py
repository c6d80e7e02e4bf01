"""Test freight, margin and billing reports on a small ledger against hand-calculated values."""

import pytest

from cargolake.gold.tables import ft_frete
from cargolake.quality import finance
from cargolake.reports import freight, margins
from tests.support.compare import assert_rows


@pytest.fixture
def books(staging):
    """Stage a ledger with 10% tax (5% in January 2025) and a storage cost of 2 per cubic metre.

    Operations and their expected margins:

    1. freight of 100 for order 1: 100 - 10 tax - 12 ICMS - 30 freight cost = 48
    2. freight of 200 for order 1: 200 - 20 - 24 - 30 = 126
    3. nominal freight charge for order 2: 0.05 - 0.005 = 0.045
    4. a return of order 1 in an invalid accounting month: -7
    5. and 6. storage billed at 40 where 50 is due: 40 - 4 - 10 = 26 each
    7. storage billed at 300 before the first tariff takes effect: 300 - 30 - 10 = 260
    """
    tax = {"tabela": "parametro", "codigo": "taxa_imposto_faturamento"}
    invoice = {"tipo": "FRETE", "ss": 1, "competencia": "2025-01-01"}
    cost = {"tipo": "CUSTO", "ss": 1, "competencia": "2025-01-01"}
    storage = {
        "tipo": "ARMAZENAGEM",
        "organizacao_id": 2,
        "m3_medio": 5,
        "valor_material_medio": 0,
    }
    tariff = {"valor_m3": 10, "aliquota_ad_valorem": 0, "valor_minimo_mensal": 0}
    return staging(
        cadastro=[
            {"tabela": "regiao", "nome": "North"},
            {"tabela": "uf", "codigo": "XA"},
            {"tabela": "municipio", "uf": "XA", "regiao_id": 1},
            {"tabela": "modalidade", "codigo": "RODO_FRAC"},
            {"tabela": "meta_frete", "codigo": "LOJA", "regiao_id": 1, "valor": 2},
            {"tabela": "parametro", "codigo": "custo_m3_galpao", "valor": 2},
            {**tax, "valor": "0.10", "vigencia_inicio": "2025-02-01"},
            {**tax, "valor": "0.05", "vigencia_inicio": "2025-01-01"},
        ],
        organizacao=[
            {},
            {"tarifas_armazenagem": [{**tariff, "vigencia_inicio": "2025-01-01"}]},
        ],
        endereco=[{"municipio_id": 3}],
        item=[{}],
        pedido=[
            {
                "endereco_entrega_id": 1,
                "modalidade_id": 4,
                "tipo_destino": "LOJA",
                "valor_orcamento": 1000,
                "minutas": [{"transportador": "T1", "tipo_veiculo": "TRUCK"}],
            },
            {"organizacao_id": 3},
        ],
        pedido_item=[{"quantidade": 3}, {"quantidade": 4}, {"ss": 2}],
        lancamento=[
            {**invoice, "valor": 100, "valor_frete": 88, "peso_faturado": 30},
            {**invoice, "valor": 200, "valor_frete": 176, "peso_faturado": 70},
            {**invoice, "valor": "0.05", "valor_frete": "0.05", "ss": 2},
            {
                **cost,
                "valor": 7,
                "categoria": "DEV_REENTREGA",
                "competencia": "1900-01-01",
            },
            {**storage, "valor": 40, "competencia": "2025-02-01"},
            {**storage, "valor": 40, "competencia": "2025-01-01"},
            {**storage, "valor": 300, "competencia": "2024-12-01"},
            {**cost, "valor": 30, "categoria": "CUSTO_FRETE"},
        ],
    )


def test_margin_breakdown_sums_to_total_for_each_dimension(spark, books):
    report_df = margins.margin_breakdown(spark, books).drop("mc_pct")
    assert_rows(
        report_df.filter("sk_tipo_operacao = 1 AND axis != 'mode'").drop(
            "sk_modalidade"
        ),
        ("total", 1, None, None, None, None, 4, 300.05, 66.005, 67, 167.045),
        ("client", 1, 1, None, None, None, 4, 300.05, 66.005, 67, 167.045),
        ("vehicle", 1, None, 1, None, None, 2, 300, 66, 60, 174),
        ("vehicle", 1, None, None, None, None, 2, 0.05, 0.005, 7, -6.955),
        ("state", 1, None, None, "XA", None, 3, 300, 66, 67, 167),
        ("state", 1, None, None, None, None, 1, 0.05, 0.005, 0, 0.045),
        ("month", 1, None, None, None, "2025-01", 3, 300.05, 66.005, 60, 174.045),
        ("month", 1, None, None, None, "inválida", 1, 0, 0, 7, -7),
    )


def test_average_ticket_excludes_nominal_freight_and_returns(spark, books):
    totals_df = margins.margins_panel(spark, books).filter("axis = 'total'")
    metric_columns = (
        "operations",
        "mc",
        "peso_kg",
        "valor_nf",
        "ticket_operations",
        "ticket",
    )
    assert_rows(
        totals_df.select("selection", "sk_tipo_operacao", *metric_columns),
        ("all", 1, 4, 167.045, 100, 2000, 2, 150),
        ("all", 2, 3, 312, None, 0, 3, 380 / 3),
        ("home", 1, 2, 174, 100, 2000, 2, 150),
        ("trucks", 1, 2, 174, 100, 2000, 2, 150),
    )


def test_clients_without_revenue_share_a_rank(spark, books):
    assert_rows(
        margins.client_year_scorecard(spark, books),
        (2, 2024, 0, 300, 260, 1, 1, None),
        (1, 2024, 1, 0, 0, 2, 0, None),
        (3, 2024, 1, 0, 0, 2, 0, None),
        (1, 2025, 0, 300.05, 174.045, 1, 300.05 / 380.05, 0),
        (2, 2025, 0, 80, 52, 2, 80 / 380.05, 300),
    )


def test_worst_underbilling_breaks_ties_by_earliest_month(spark, books):
    assert_rows(
        margins.billing_leak(spark, books),
        (2, 2024, 1, 1, 0, 300, 0, 0, None),
        (2, 2025, 2, 0, 2, 80, -20, 20, 20250101),
    )


def test_tax_rate_applies_from_its_effective_date(spark, books):
    assert_rows(
        margins.tax_as_of_restatement(spark, books),
        ("FRETE", "2025-01-01", 3, 300.05, 0.05, 15.0025, 30.005, 15.0025),
        ("ARMAZENAGEM", "2024-12-01", 1, 300, None, None, 30, None),
        ("ARMAZENAGEM", "2025-01-01", 1, 40, 0.05, 2, 4, 2),
        ("ARMAZENAGEM", "2025-02-01", 1, 40, 0.1, 4, 4, 0),
    )


def test_each_invoice_has_weight_band_target_and_total_order_quantity(spark, books):
    columns = ("id", "sk_faixa_peso", "sk_meta_frete", "icms", "quantidade_material")
    invoices_df = ft_frete(spark, books).select(*columns)
    assert_rows(invoices_df, (1, 2, 5, 12, 7), (2, 2, 5, 24, 7), (3, None, None, 0, 1))


def test_price_per_kg_is_a_ratio_of_sums(spark, books):
    assert_rows(
        freight.freight_revenue_by_region(spark, books), ("North", 2, 300, 0.0003)
    )
    rates_df = freight.freight_rate_vs_target(spark, books)
    assert_rows(rates_df, (5, 2, "North", "LOJA", 2, 2, 300, 100, 3, 1.5))


def test_material_is_counted_once_per_order(spark, books):
    assert_rows(
        freight.freight_material_moved(spark, books),
        (2025, "XA", 4, "T1", 2, 1, 300, 100, 1000, 7),
        (2025, None, None, None, 1, 1, 0.05, 0, 0, 1),
    )


def test_finance_quality_checks_on_raw_data(spark, books):
    assert_rows(finance.freight_ticket(spark, books), (3, 1, 33.3, 100.02, 150))
    categories_df = finance.cost_category_map(spark, books)
    assert_rows(categories_df, ("CUSTO_FRETE", 1, 30), ("DEV_REENTREGA", 1, 7))
    # Expected margin: 1 - 0.0673 - (36 + 30) / 300.05 = 0.71274
    assert_rows(
        finance.transport_margin_by_year(spark, books), (2025, 300.05, 36, 30, 0.713)
    )
