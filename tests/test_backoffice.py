"""Test pricing, promise dates and stock postings against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from cargolake.backoffice.orders import promise_date
from cargolake.backoffice.pricing import freight_rating, storage_billing
from cargolake.backoffice.stock import current_stock_balance, stock_issue_movements
from tests.support.compare import to_sorted_rows


def test_freight_rating_applies_chargeable_weight_and_minimum_charge(spark, staging):
    lane = {"modal": "RODO_FRAC", "uf": "XA", "vigencia_inicio": "2020-01-01"}
    tariffs = [
        {**lane, "faixa_peso_max": 300, "preco_teorico": 9},
        {**lane, "faixa_peso_min": 300, "preco_teorico": 2},
    ]
    one_m3_item = {
        "altura_cm": 100,
        "largura_cm": 100,
        "comprimento_cm": 100,
        "peso_kg": 5,
    }
    source = staging(
        cadastro=[{"tabela": "modalidade", "codigo": "RETIRA"}],
        organizacao=[{"tarifas_frete": tariffs}],
        item=[one_m3_item, {"peso_kg": "33.33"}],
        pedido=[{"uf": "XA"}, {"uf": "XB"}, {}, {"modalidade_id": 1}],
        pedido_item=[{"ss": 1, "item_id": 1}, {"ss": 2, "item_id": 2}],
    )
    assert to_sorted_rows(freight_rating(spark, source).drop("modal")) == [
        (1, Decimal(300), Decimal(2), Decimal(600), Decimal(72)),
        (2, Decimal("33.33"), Decimal("1.5"), Decimal("50.00"), Decimal("3.50")),
        (3, Decimal(0), Decimal("1.5"), Decimal(18), Decimal("1.26")),
        (4, Decimal(0), Decimal("1.5"), Decimal("0.01"), Decimal(0)),
    ]


def test_storage_billing_uses_monthly_averages_with_surcharge_from_august_2024(
    spark, staging
):
    tariff = {"vigencia_inicio": "2020-01-01", "valor_m3": 10, "aliquota_ad_valorem": 0}
    volumes = {"2024-07-31": 10, "2024-08-15": 10, "2024-08-31": 30}
    source = staging(
        cadastro=[{"tabela": "parametro", "codigo": "aging_12m", "valor": 2}],
        organizacao=[{"tarifas_armazenagem": [tariff]}],
        item=[{}],
        estoque_snapshot=[
            {"dt_foto": day, "m3_ocupado": m3} for day, m3 in volumes.items()
        ],
    )
    assert to_sorted_rows(
        storage_billing(spark, source).select("competencia", "charge")
    ) == [
        (date(2024, 7, 1), pytest.approx(100)),
        (date(2024, 8, 1), pytest.approx(218)),
    ]


def test_promise_date_adds_one_day_at_or_after_cutoff(spark, staging):
    source = staging(
        cadastro=[
            {
                "tabela": "sla_transporte",
                "codigo": "RODO_FRAC",
                "uf": "XA",
                "valor": "2.9",
            }
        ],
        organizacao=[{"dias_pre_corte": 1}],
        pedido=[
            {"uf": "XA", "dt_solicitacao": "2024-05-01 12:59:59"},
            {"uf": "XA", "dt_solicitacao": "2024-05-01 13:00:00"},
            {"uf": "XB", "dt_solicitacao": "2024-05-01 08:00:00"},
        ],
    )
    actual = to_sorted_rows(
        promise_date(spark, source).select("ss", "standard_promise")
    )
    assert actual == [
        (1, date(2024, 5, 6)),
        (2, date(2024, 5, 7)),
        (3, date(2024, 5, 8)),
    ]


def test_rerun_posts_only_new_stock_issues(spark, staging, tmp_path):
    def post_stock_issues(*quantities):
        source = staging(
            cadastro=[{"tabela": "fase", "codigo": "ME"}],
            organizacao=[{"tarifas_armazenagem": [{}]}],
            pedido=[{}],
            pedido_fase=[{}, {}],
            pedido_item=[{"quantidade": quantity} for quantity in quantities],
        )
        ledger_df = stock_issue_movements(spark, source, tmp_path / "ledger")
        return to_sorted_rows(ledger_df.select("line_id", "quantidade"))

    assert post_stock_issues(5) == [(1, -5)]
    assert post_stock_issues(5, 7) == post_stock_issues(5, 7) == [(1, -5), (2, -7)]


def test_reserved_and_quota_quantities_round_half_away_from_zero(spark, staging):
    source = staging(
        estoque_snapshot=[{"qtde_saldo": 25}, {"item_id": 2, "qtde_saldo": -75}]
    )
    balance_df = current_stock_balance(spark, source).select(
        "item_id", "reservado", "em_cota"
    )
    assert to_sorted_rows(balance_df) == [(1, 2, 3), (2, -5, -9)]
