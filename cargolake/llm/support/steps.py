"""Materialize intermediate results for operators with corpus-sized shuffles."""

from pyspark.sql import DataFrame

from cargolake.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and have Spark clean up its shuffle files.

    The files would otherwise remain until the next garbage collection, so a multi-step operator
    would need disk space for all of its shuffles at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to ``repartition`` stops adaptive query execution from coalescing partitions that
    are small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
