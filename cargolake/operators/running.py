"""Per-group running totals that handle heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cargolake.operators.joins import lookup_join
from cargolake.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount_col`` within each group, including the current row.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned,
    summed within each partition, and offset by the group's subtotals from earlier partitions.
    ``group_col`` must not be null, and ``amount_col`` should be an exact type: integer or decimal.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotals_df = partitioned_df.groupBy(group_col, "_range").agg(
        F.sum(amount_col).alias("_subtotal")
    )
    prefix_sum = F.sum("_subtotal").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    offsets_df = subtotals_df.select(
        group_col, "_range", (prefix_sum - col("_subtotal")).alias("_carry")
    )
    window = Window.partitionBy(group_col, "_range").orderBy(*order_by)
    summed_df = partitioned_df.withColumn(
        output_col,
        F.sum(amount_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    joined_df = lookup_join(
        summed_df,
        materialize(offsets_df),
        [group_col, "_range"],
        "inner",
        spread_by=output_col,
        keys_from=partitioned_df,
    )
    return joined_df.withColumn(output_col, col(output_col) + col("_carry")).drop(
        "_range", "_carry"
    )
