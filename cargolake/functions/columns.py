"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

ColumnOrName = Column | str

MERGE_GROUPS = 128


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def merge_group() -> Column:
    """Return a grouping key that distributes partitions across a fixed number of reducers.

    A global sketch aggregation would send every task's partial result to a single reducer, which
    is gigabytes on a large table. Pre-aggregating by this key leaves only a few partials to merge.
    """
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
