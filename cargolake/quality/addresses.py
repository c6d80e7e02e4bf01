"""Detect duplicate delivery addresses. Duplicates are flagged, never merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

from cargolake.operators.components import connected_components
from cargolake.operators.joins import lookup_join, with_known_size
from cargolake.sources.lake import open_raw
from cargolake.sources.scratch import materialize


def duplicate_address_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group delivery addresses that share a tax number, or a town, street and house number.

    Matching is transitive: a shop that moved and was re-entered at its new address links three
    rows. To avoid pairwise comparisons, each address is mapped to the minimum ID for each of its
    two match keys. Only an address with matches on both keys can connect two such groups.
    """
    addresses_df = materialize(
        _normalize_match_keys(open_raw(spark, source).read("endereco"))
    )
    linked_df = addresses_df
    match_keys = {"a": ["tax_number"], "b": ["municipio_id", "numero", "street"]}
    for min_id_col, key_cols in match_keys.items():
        duplicates_df = _find_duplicate_keys(addresses_df, key_cols, min_id_col)
        linked_df = lookup_join(
            linked_df,
            duplicates_df,
            key_cols,
            "left",
            spread_by="id",
            keys_from=addresses_df,
        )
    matched_df = materialize(
        linked_df.select("id", "a", "b").dropna(how="all", subset=["a", "b"])
    )

    nodes_df = matched_df.select("id", coalesce("a", "b").alias("node"))
    components_df = connected_components(matched_df.select("a", "b"))
    members_df = with_known_size(
        lookup_join(nodes_df, components_df, "node", "left", spread_by="id").select(
            "id", coalesce("component", "node").alias("component")
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    assignments_df = lookup_join(
        members_df, groups_df, "component", "inner", spread_by="id"
    )
    group_id = coalesce("group_id", "id")
    return addresses_df.join(assignments_df, "id", "left").select(
        "id",
        group_id.alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("id") != group_id).alias("fl_duplicate"),
    )


def _normalize_match_keys(addresses_df: DataFrame) -> DataFrame:
    """Select delivery addresses, normalize street case and spacing, and set blank keys to null."""
    street = regexp_replace(trim(lower("logradouro")), " {2,}", " ")
    return addresses_df.filter(col("tipo") == "ENTREGA").select(
        "id",
        "municipio_id",
        "numero",
        when(trim("logradouro") != "", street).alias("street"),
        nullif(col("cnpj_local"), lit("")).alias("tax_number"),
    )


def _find_duplicate_keys(
    addresses_df: DataFrame, key_cols: list[str], min_id_col: str
) -> DataFrame:
    """Return each duplicated key with its minimum address ID, ignoring keys that contain a null."""
    return (
        addresses_df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.min("id").alias(min_id_col), count("*").alias("addresses"))
        .filter(col("addresses") > 1)
        .drop("addresses")
    )
