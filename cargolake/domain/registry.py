"""Code lookups and versioned parameters stored in the shared ``cadastro`` table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, max_by, sort_array, struct

from cargolake.functions.lists import effective_version
from cargolake.operators.joins import broadcast_if_small
from cargolake.sources.tables import Tables


def read_code_lookup(tables: Tables, lookup_name: str, *expressions: str) -> DataFrame:
    """Read one lookup, such as ``fase`` or ``municipio``, and select the given SQL expressions.

    Ids are unique across lookups, so an id from a different lookup never matches.
    """
    return (
        tables.read("cadastro")
        .filter(col("tabela") == lookup_name)
        .selectExpr(*expressions)
    )


def with_code(df: DataFrame, tables: Tables, lookup_name: str) -> DataFrame:
    """Add a ``<lookup_name>`` column with the code for ``<lookup_name>_id``; null if unmatched."""
    codes = read_code_lookup(
        tables, lookup_name, f"id AS {lookup_name}_id", f"codigo AS {lookup_name}"
    )
    return df.join(broadcast_if_small(codes), f"{lookup_name}_id", "left")


def read_commercial_regions(tables: Tables) -> DataFrame:
    """Read the lookup of commercial region names, keyed by ``regiao_id``."""
    regions = read_code_lookup(
        tables, "regiao", "id AS regiao_id", "nome AS regiao_comercial"
    )
    return broadcast_if_small(regions)


def read_parameter_versions(tables: Tables) -> DataFrame:
    """Read the full version history of the financial parameters."""
    return read_code_lookup(
        tables, "parametro", "id", "codigo", "vigencia_inicio", "valor"
    )


def latest_value() -> Column:
    """Return an aggregate expression for the value with the latest effective date.

    Null dates are treated as oldest, and ties are broken by the highest id.
    """
    return max_by("valor", struct("vigencia_inicio", "id"))


def latest_parameter(tables: Tables, code: str) -> Column:
    """Return a parameter's latest value as a scalar subquery; null if it has no versions."""
    return (
        read_parameter_versions(tables)
        .filter(col("codigo") == code)
        .agg(latest_value())
        .scalar()
    )


def with_effective_parameter(
    df: DataFrame, tables: Tables, code: str, date_column: str, output_column: str
) -> DataFrame:
    """Add a parameter's value as of ``date_column``; null before its first version."""
    versions = read_parameter_versions(tables).filter(col("codigo") == code)
    sorted_versions = sort_array(collect_list(struct("id", "vigencia_inicio", "valor")))
    history_df = df.withColumn(output_column, versions.agg(sorted_versions).scalar())
    return history_df.withColumn(
        output_column, effective_version(output_column, date_column)["valor"]
    )
