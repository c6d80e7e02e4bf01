"""Document keys for joining results computed on narrow tables back to their source rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

KEY_COLUMNS = ["key_id", "key_hash"]
KEY_DDL = "key_id bigint, key_hash bigint"


def with_document_key(docs_df: DataFrame, *content_cols: str) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add a non-null join key.

    The struct prevents name collisions between the caller's columns and an operator's. Rows with
    the same ``doc_id`` and ``content_cols`` values share a key and are considered duplicates.
    """
    identity_cols = [col(name) for name in ("doc_id", *content_cols)]
    return docs_df.select(
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("key_id"),
        xxhash64(*identity_cols, *(column.isNull() for column in identity_cols)).alias(
            "key_hash"
        ),
        struct("*").alias("doc"),
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per key. Spark drops duplicates both before and after the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(KEY_COLUMNS).orderBy(KEY_COLUMNS)
    )
    return df.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def held_out(id_col: str = "doc_id") -> Column:
    """Flag the third of documents held out from model training. Null ids are never held out."""
    return coalesce(crc32(col(id_col).cast("string")) % 3 == 1, lit(False))
