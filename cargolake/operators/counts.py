"""Count the rows of multiple tables in a single Spark job, for auditing pipeline output."""

from collections.abc import Container, Mapping

from pyspark.sql import DataFrame

from cargolake.operators.reshape import union_all

TableYear = tuple[str, int | None]
YearCounts = dict[TableYear, int]

# Sentinel year for grouping by two plain integers: Spark's fast hash map does not support null keys.
_NO_YEAR = -(2**31)


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each DataFrame. For Parquet tables, only file footers are read."""
    counts = count_rows_by_year(dfs, by_year=())
    return {name: counts[name, None] for name in dfs}


def count_rows_by_year(
    dfs: Mapping[str, DataFrame], by_year: Container[str]
) -> YearCounts:
    """Count rows by table name and year (``ano``) for the DataFrames listed in ``by_year``.

    Every other DataFrame gets a single count with year None, even if it is empty.
    """
    names = list(dfs)
    counts: YearCounts = {(name, None): 0 for name in names if name not in by_year}
    tagged = union_all(
        df.selectExpr(
            f"{index} AS number", "ano" if name in by_year else f"{_NO_YEAR} AS ano"
        )
        for index, (name, df) in enumerate(dfs.items())
    )
    for index, year, row_count in tagged.groupBy("number", "ano").count().collect():
        counts[names[index], None if year == _NO_YEAR else year] = row_count
    return counts
