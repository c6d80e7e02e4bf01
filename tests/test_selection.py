"""Tests that dashboard filters match equivalent dimension joins and prune partitions."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cargolake.gold.model import open_star
from cargolake.gold.order_summary import order_delivery_summary
from cargolake.gold.selection import Selection
from cargolake.reports.freight import freight_material_moved
from cargolake.reports.service import carrier_scorecard
from tests.support.compare import assert_same_table
from tests.support.plans import get_formatted_plan


@pytest.mark.parametrize(
    ("field", "fact", "dimension", "attribute"),
    [
        ("clients", "ft_saida", "cliente", "sk_cliente"),
        ("warehouses", "ft_estoque_foto", "galpao", "codigo"),
        ("groups", "ft_tracking", "item", "grupo"),
        ("subgroups", "ft_validade", "item", "subgrupo"),
        ("brands", "ft_recebimento", "item", "marca"),
        ("states", "ft_tracking", "geografia", "uf"),
        ("towns", "ft_mc_operacao", "geografia", "cidade"),
        ("regions", "ft_frete", "geografia", "regiao_comercial"),
        ("modes", "ft_saida", "modalidade", "codigo"),
        ("vehicles", "ft_mc_operacao", "veiculo", "tipo_veiculo"),
        ("carriers", "ft_frete", "transportador", "codigo"),
        ("suppliers", "ft_agendamento", "fornecedor", "fornecedor"),
        ("weight_bands", "ft_frete", "faixa_peso", "faixa"),
        ("operations", "ft_mc_operacao", "tipo_operacao", "codigo"),
    ],
)
def test_filter_matches_dimension_join(
    spark, sample_lake, without_broadcasts, field, fact, dimension, attribute
):
    fact_df = sample_lake.gold.read(fact)
    dim_df = sample_lake.gold.read(f"dim_{dimension}")
    fact_key, dim_key = (
        ("transportador", "codigo") if field == "carriers" else [f"sk_{dimension}"] * 2
    )
    joined = fact_df.join(
        dim_df.select(dim_key, attribute).toDF(fact_key, "value"), fact_key
    )
    value = joined.agg(F.max("value")).first()[0]
    expected = joined.filter(col("value") == value).select(fact_df.columns)
    selected = open_star(spark, sample_lake.path, Selection(**{field: [value]})).read(
        fact
    )
    assert not expected.isEmpty()
    assert_same_table(selected, expected)


def test_date_filter_prunes_fact_year_partitions(spark, sample_lake):
    period = Selection(since=date(2025, 3, 1), until=date(2025, 3, 31))
    plan = get_formatted_plan(freight_material_moved(spark, sample_lake.path, period))
    assert re.search(r"PartitionFilters: .*ano#\d+ >= 2025.*ano#\d+ <= 2025", plan)
    assert "GreaterThanOrEqual(sk_competencia,20250301)" in plan
