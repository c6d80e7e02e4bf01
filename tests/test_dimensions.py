"""Test dimensions and lookups built on shared reference data against hand-calculated values."""

import pytest

from cargolake.backoffice.orders import order_commercial_region, order_totals
from cargolake.backoffice.pricing import freight_target_grid
from cargolake.gold import tables
from cargolake.sources.lake import Lake
from tests.support.compare import assert_rows


@pytest.fixture
def registry(staging):
    warehouse = {
        "tabela": "galpao",
        "codigo": "AZ01",
        "nome": "Main",
        "organizacao_id": 1,
    }
    base_item = {
        "altura_cm": 10,
        "largura_cm": 20,
        "comprimento_cm": 50,
        "peso_kg": "1.5",
    }
    return staging(
        cadastro=[
            {"tabela": "regiao", "nome": "North"},
            {"tabela": "uf", "codigo": "XA", "nome": "First"},
            {"tabela": "uf", "codigo": "XA", "nome": "Second"},
            {"tabela": "municipio", "nome": "Lume", "uf": "XA", "regiao_id": 1},
            {"tabela": "municipio", "nome": "Lume", "uf": "XA", "regiao_id": 2},
            {"tabela": "municipio", "nome": "Vale", "uf": "ZZ"},
            {**warehouse, "endereco_id": 1},
            {**warehouse, "endereco_id": 99},
            {"tabela": "meta_frete", "codigo": "LOJA", "regiao_id": 1, "valor": 2},
            {"tabela": "meta_frete", "codigo": "LOJA", "regiao_id": 99, "valor": 3},
        ],
        organizacao=[{"sigla": "C1", "tipo_parceria": "CLIENTE"}, {"sigla": "B1"}],
        endereco=[{"municipio_id": 6}],
        item=[
            {**base_item, "valor_unitario": 0},
            {"organizacao_id": 2},
            {"organizacao_id": 99},
        ],
        agendamento=[{"fornecedor": name} for name in ("b", "B", "", "b", None)],
        pedido=[
            {"cidade": "Lume", "uf": "XA"},
            {"cidade": "LUME", "uf": "XA"},
            {"uf": "ZZ"},
        ],
        pedido_item=[{"quantidade": 2, "valor_total": 5}] * 2 + [{"item_id": 99}],
    )


def test_geography_requires_known_state_and_uses_first_match(spark, registry):
    assert_rows(
        tables.dim_geografia(spark, registry),
        (4, "Lume", "XA", "First", None, "North"),
        (5, "Lume", "XA", "First", None, None),
    )


def test_warehouse_requires_address_and_allows_client_owner(spark, registry):
    warehouses_df = tables.dim_galpao(spark, registry)
    assert_rows(warehouses_df, (7, "AZ01", "Main", "C1", "CLIENTE", "Vale", "ZZ"))


def test_items_allow_any_known_owner_and_client_dimension_excludes_non_clients(
    spark, registry
):
    columns = ("sk_item", "sigla_cliente", "m3_unitario", "fl_sem_valor_unitario")
    items_df = tables.dim_item(spark, registry).select(*columns)
    assert_rows(items_df, (1, "C1", 0.01, False), (2, "B1", None, True))
    assert_rows(
        tables.dim_cliente(spark, registry).select("sigla", "ativo"), ("C1", False)
    )


def test_suppliers_are_deduplicated_without_normalization(spark, registry):
    assert_rows(tables.dim_fornecedor(spark, registry), (1, ""), (2, "B"), (3, "b"))


def test_stored_operation_type_dimension_has_descriptions(spark, registry, tmp_path):
    lookups_df = tables.dim_small_lookups(spark, registry, tmp_path)
    non_null_df = lookups_df.select("dimension", "sk", "codigo", "descricao").dropna()
    assert_rows(non_null_df, ("dim_meta_frete", 9, "LOJA", "North"))
    assert (
        Lake(spark, tmp_path)
        .gold.read("dim_tipo_operacao", "descricao")
        .dropna()
        .count()
        == 5
    )


def test_region_lookup_falls_back_to_state_for_unmatched_town(spark, registry):
    assert_rows(
        order_commercial_region(spark, registry),
        (1, 1, "North", "TOWN"),
        (2, 1, "North", "STATE"),
        (3, None, None, "NONE"),
    )


def test_order_totals_include_duplicate_lines(spark, registry):
    totals_df = order_totals(spark, registry).filter("ss < 3")
    assert_rows(totals_df, (1, 3, 5, 1, 10, 6, 0.04), (2, 0, 0, 0, 0, 0, 0))


def test_freight_target_grid_includes_standard_and_stored_targets(spark, registry):
    assert_rows(
        freight_target_grid(spark, registry),
        (1, "LOJA", 1.035, 2),
        (1, "BASE", 0.765, None),
        (1, "DISTRIBUIDOR", 0.855, None),
        (1, "REPS", 0.945, None),
    )
