"""Audit the source's remaining declared constraints, including lookups and nested arrays.

A check's scope is a table, a lookup type in ``cadastro``, or an array column of a table.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from cargolake.domain.registry import read_code_lookup
from cargolake.functions.lists import explode_entries
from cargolake.functions.numbers import coalesce_zero, sum_where, total
from cargolake.operators.reshape import union_all
from cargolake.policy import CLIENT_SIZES
from cargolake.quality.integrity import DESTINATIONS
from cargolake.sources.lake import open_raw
from cargolake.sources.literals import literal_table
from cargolake.sources.schemas import STAGING_TABLES
from cargolake.sources.tables import Tables

# Array column -> (parent table, column exposed as ``parent`` on the exploded rows).
_NESTED_LISTS = {
    "tarifas_armazenagem": ("organizacao", "id"),
    "tarifas_frete": ("organizacao", "id"),
    "lotes": ("item", "id"),
    "minutas": ("pedido", "ss"),
    "ocorrencias": ("pedido", "ss"),
    "recebimentos": ("agendamento", "organizacao_id"),
}


class Key(NamedTuple):
    """A key within a scope: a numeric column, a code column, or a composite of both."""

    scope: str
    number: str | None = None
    code: str | None = None

    @property
    def name(self) -> str:
        """The name of the last key column, qualified by its scope."""
        return f"{self.scope}.{self.code or self.number}"

    def value(self) -> Column:
        """Return the key as a struct with a common schema, or null if its last column is null."""
        number = expr(self.number or "NULL").cast("bigint").alias("number")
        code = expr(self.code or "NULL").cast("string").alias("code")
        return when(col(self.code or self.number).isNotNull(), struct(number, code))


def _references_by_id(target: str, *scopes: str) -> dict[Key, Key]:
    return {Key(scope, f"{target}_id"): Key(target, "id") for scope in scopes}


def _references_by_code(target: str, **columns: str) -> dict[Key, Key]:
    return {
        Key(scope, code=name): Key(target, code="codigo")
        for scope, name in columns.items()
    }


REFERENCES = {
    **_references_by_id(
        "organizacao", "endereco", "agendamento", "lancamento", "galpao"
    ),
    **_references_by_id(
        "galpao", "agendamento", "movimento_estoque", "estoque_snapshot"
    ),
    **_references_by_id("fase", "pedido", "pedido_fase"),
    **_references_by_id("modalidade", "pedido"),
    **_references_by_id("motivo_atraso", "entrega"),
    **_references_by_id("regiao", "municipio", "meta_frete"),
    **_references_by_id("endereco", "galpao"),
    **_references_by_id("agendamento", "movimento_estoque"),
    **_references_by_code(
        "uf", municipio="uf", sla_transporte="uf", tarifas_frete="uf"
    ),
    **_references_by_code("modalidade", sla_transporte="codigo", tarifas_frete="modal"),
    **_references_by_code("transportador", minutas="transportador"),
    Key("recebimentos", "parent", "cod_item"): Key(
        "item", "organizacao_id", "cod_item"
    ),
    Key("movimento_estoque", "item_id", "lote"): Key("lotes", "parent", "codigo"),
}

# Additional accepted-value checks: check name -> (scope, column, allowed values).
DOMAINS = {
    "porte_domain": ("organizacao", "porte", CLIENT_SIZES),
    "endereco_domain": ("endereco", "tipo", ("SEDE", "ENTREGA", "GALPAO", "COLETA")),
    "meta_domain": ("meta_frete", "codigo", DESTINATIONS),
    "ocorrencia_domain": (
        "ocorrencias",
        "tipo",
        ("OCORRENCIA", "DEVOLUCAO", "REENTREGA", "AVARIA", "EVENTO"),
    ),
}

# Additional uniqueness checks: check name -> (scopes, key columns).
UNIQUE_KEYS = {
    "lot_code": (["lotes"], ["parent", "codigo"]),
    "storage_tariff": (["tarifas_armazenagem"], ["parent", "vigencia_inicio"]),
    "order_manifest": (["minutas"], ["parent", "numero"]),
    "freight_target": (["meta_frete"], ["regiao_id", "codigo"]),
    "phase_order": (["fase"], ["ordem"]),
    "town_name": (["municipio"], ["nome", "uf"]),
    "parameter_version": (["parametro"], ["codigo", "vigencia_inicio"]),
    "warehouse_address": (["galpao"], ["endereco_id"]),
    "lookup_code": (["fase", "modalidade", "galpao", "uf"], ["tabela", "codigo"]),
    "lookup_name": (["regiao", "motivo_atraso"], ["tabela", "nome"]),
}


def declared_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count checked rows, orphaned rows and distinct missing keys for each foreign key.

    Each scope is scanned once and pre-aggregated by key value before a single join.
    """
    raw = open_raw(spark, source)
    foreign_keys = list(REFERENCES)
    target_keys = list(dict.fromkeys(REFERENCES.values()))

    def read_references(scope: str) -> DataFrame:
        structs = (
            struct(
                lit(foreign_keys.index(key)),
                lit(target_keys.index(target)),
                key.value(),
            )
            for key, target in REFERENCES.items()
            if key.scope == scope
        )
        return (
            _read_scope(raw, scope)
            .select(inline(array(*structs)))
            .toDF("check", "target", "value")
        )

    references = union_all(
        map(read_references, dict.fromkeys(key.scope for key in foreign_keys))
    ).dropna()
    target_values = union_all(
        _read_scope(raw, key.scope).select(
            lit(index).alias("target"), key.value().alias("value")
        )
        for index, key in enumerate(target_keys)
    )
    is_orphan = col("found").isNull()
    counts = (
        references.groupBy("check", "target", "value")
        .count()
        .join(
            target_values.distinct().withColumn("found", lit(True)),
            ["target", "value"],
            "left",
        )
        .groupBy("check")
        .agg(
            F.sum("count").alias("checked"),
            sum_where(is_orphan, "count").alias("violations"),
            count_if(is_orphan).alias("missing_keys"),
        )
    )
    check_names = literal_table(
        spark, "check int, check_name string", enumerate(k.name for k in foreign_keys)
    )
    return check_names.join(counts, "check", "left").select(
        "check_name", *(coalesce_zero(name).alias(name) for name in counts.columns[1:])
    )


def declared_domain_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count out-of-domain values and extra rows per unique key, ignoring nulls."""
    raw = open_raw(spark, source)

    def build_check(
        name: str, scopes: Iterable[str], columns: list[str], violation_count: Column
    ) -> DataFrame:
        df = union_all(
            _read_scope(raw, scope).select(columns) for scope in scopes
        ).dropna()
        value_counts = df.groupBy(columns).count()
        return value_counts.agg(
            lit(name).alias("check_name"),
            total("count").alias("checked"),
            total(violation_count).alias("violations"),
        )

    domain_checks = (
        build_check(
            name, [scope], [column], when(~col(column).isin(*codes), col("count"))
        )
        for name, (scope, column, codes) in DOMAINS.items()
    )
    key_checks = (
        build_check(name, *key, col("count") - 1) for name, key in UNIQUE_KEYS.items()
    )
    return union_all([*domain_checks, *key_checks])


def _read_scope(raw: Tables, scope: str) -> DataFrame:
    if scope in _NESTED_LISTS:
        table, parent_key = _NESTED_LISTS[scope]
        return raw.read(table).select(
            col(parent_key).alias("parent"), explode_entries(scope)
        )
    return (
        raw.read(scope)
        if scope in STAGING_TABLES
        else read_code_lookup(raw, scope, "*")
    )
