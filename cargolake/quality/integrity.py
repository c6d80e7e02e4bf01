"""Source constraint checks. Violations are only counted, because the lake retains every row.

Each job accepts ``tables`` to restrict the checks to a subset of tables.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, least, lit

from cargolake.domain.registry import read_code_lookup
from cargolake.functions.business import ITEM_SIZES, is_cost, is_freight, is_storage
from cargolake.operators.constraints import (
    ForeignKey,
    count_duplicate_keys,
    check_foreign_keys,
)
from cargolake.operators.joins import broadcast_if_small
from cargolake.operators.reshape import count_violations, union_all
from cargolake.policy import SERVICE_COSTS, TRANSPORT_COSTS
from cargolake.sources.lake import open_raw
from cargolake.sources.schemas import STAGING_TABLES, staging_schema

# Allowed values for the source's code columns.
PARTNERSHIPS = ("CLIENTE", "BASE", "MATRIZ")
ORDER_ORIGINS = ("API", "GRADE", "WEB", "OUTROS")
DESTINATIONS = ("LOJA", "BASE", "DISTRIBUIDOR", "REPS")
MOVEMENT_TYPES = ("ENTRADA", "SAIDA", "AJUSTE", "TRANSFERENCIA", "INVENTARIO")


class BusinessKey(NamedTuple):
    """Columns that should uniquely identify a row of ``table``, optionally within one ``tipo``."""

    table: str
    columns: tuple[str, ...]
    tipo: str | None = None


BUSINESS_KEYS = {
    "organizacao_sigla": BusinessKey("organizacao", ("sigla",)),
    "organizacao_cnpj": BusinessKey("organizacao", ("cnpj",)),
    "item_code": BusinessKey("item", ("organizacao_id", "cod_item")),
    "delivery_address": BusinessKey(
        "endereco", ("cnpj_local", "logradouro", "numero"), "ENTREGA"
    ),
    "order_line": BusinessKey("pedido_item", ("ss", "item_id", "quantidade")),
    "order_phase": BusinessKey("pedido_fase", ("ss", "fase_id")),
    "snapshot_key": BusinessKey(
        "estoque_snapshot", ("dt_foto", "item_id", "galpao_id")
    ),
    "storage_invoice": BusinessKey(
        "lancamento", ("organizacao_id", "competencia"), "ARMAZENAGEM"
    ),
    "freight_invoice": BusinessKey(
        "lancamento", ("ss", "valor", "dt_lancamento"), "FRETE"
    ),
}

FOREIGN_KEYS = (
    ForeignKey("endereco", "municipio_id", "municipio"),
    ForeignKey("item", "organizacao_id", "organizacao"),
    ForeignKey("pedido", "organizacao_id", "organizacao"),
    ForeignKey("pedido", "endereco_entrega_id", "endereco"),
    ForeignKey("pedido_item", "ss", "pedido"),
    ForeignKey("pedido_item", "item_id", "item"),
    ForeignKey("pedido_fase", "ss", "pedido"),
    ForeignKey("entrega", "ss", "pedido"),
    ForeignKey("movimento_estoque", "ss", "pedido"),
    ForeignKey("movimento_estoque", "item_id", "item"),
    ForeignKey("estoque_snapshot", "item_id", "item"),
    ForeignKey("lancamento", "ss", "pedido"),
)


def validity_checks(
    spark: SparkSession, source: str, tables: Collection[str] = STAGING_TABLES
) -> DataFrame:
    """Count format, range and domain violations, and rows missing a value their type requires."""
    raw = open_raw(spark, source)
    is_missing_measures = (
        col("m3_medio").isNull() | col("valor_material_medio").isNull()
    )
    violation_conditions = {
        "organizacao": {
            "cnpj_format": ~_is_digits("cnpj", 14),
            "otif_range": ~col("otif_contratual").between(0, 1),
            "parceria_domain": _not_in_domain("tipo_parceria", PARTNERSHIPS),
        },
        "endereco": {"cep_format": ~_is_digits("cep", 8)},
        "item": {"item_measures": least("peso_kg", *ITEM_SIZES) <= 0},
        "pedido": {
            "origem_domain": _not_in_domain("origem", ORDER_ORIGINS),
            "destino_domain": _not_in_domain("tipo_destino", DESTINATIONS),
        },
        "movimento_estoque": {
            "movimento_domain": _not_in_domain("tipo", MOVEMENT_TYPES)
        },
        "lancamento": {
            "categoria_domain": is_cost()
            & _not_in_domain("categoria", TRANSPORT_COSTS + SERVICE_COSTS),
            "frete_required": is_freight() & col("valor_frete").isNull(),
            "armazenagem_required": is_storage() & is_missing_measures,
        },
    }
    return union_all(
        count_violations(raw.read(table), conditions)
        for table, conditions in violation_conditions.items()
        if table in tables
    )


def required_value_checks(
    spark: SparkSession, source: str, tables: Collection[str] = STAGING_TABLES
) -> DataFrame:
    """Count nulls in each column that the staging schemas declare non-nullable."""
    raw = open_raw(spark, source)

    def count_nulls(table: str) -> DataFrame:
        required_columns = [
            field.name for field in staging_schema(table) if not field.nullable
        ]
        conditions = {f"{table}.{name}": isnull(name) for name in required_columns}
        return count_violations(raw.read(table), conditions)

    return union_all(map(count_nulls, tables))


def uniqueness_checks(
    spark: SparkSession, source: str, tables: Collection[str] = STAGING_TABLES
) -> DataFrame:
    """Count duplicate rows for each business key, without deciding which record to keep."""
    raw = open_raw(spark, source)

    def count_duplicates(name: str, key: BusinessKey) -> DataFrame:
        df = raw.read(key.table)
        filtered_df = df.filter(col("tipo") == key.tipo) if key.tipo else df
        return count_duplicate_keys(filtered_df, key.columns).select(
            lit(name).alias("check_name"), "*"
        )

    return union_all(
        count_duplicates(name, key)
        for name, key in BUSINESS_KEYS.items()
        if key.table in tables
    )


def orphan_checks(
    spark: SparkSession, source: str, tables: Collection[str] = STAGING_TABLES
) -> DataFrame:
    """Count rows with orphaned foreign keys, and warehouses recorded as client-owned."""
    raw = open_raw(spark, source)
    foreign_keys = [key for key in FOREIGN_KEYS if key.table in tables]

    def read_target_keys(target: str) -> DataFrame:
        if target not in STAGING_TABLES:
            return read_code_lookup(raw, target, "id")
        return raw.read(target, staging_schema(target).names[0])

    targets = {
        name: read_target_keys(name)
        for name in dict.fromkeys(key.target for key in foreign_keys)
    }
    orphan_counts = check_foreign_keys(raw, foreign_keys, targets).selectExpr(
        "check_name", "dangling AS violations"
    )
    warehouse_owners = broadcast_if_small(
        read_code_lookup(raw, "galpao", "organizacao_id AS id")
    )
    ownership_violations = count_violations(
        raw.read("organizacao").join(warehouse_owners, "id"),
        {"client_owned_warehouse": col("tipo_parceria") == "CLIENTE"},
    )
    return orphan_counts.unionByName(ownership_violations)


def _is_digits(column: str, length: int) -> Column:
    # Anchor with \z because "$" would also accept a trailing newline.
    return col(column).rlike(rf"\A[0-9]{{{length}}}\z")


def _not_in_domain(column: str, allowed_values: tuple[str, ...]) -> Column:
    return ~col(column).isin(*allowed_values)
