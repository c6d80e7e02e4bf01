"""Working space in the folder that the whole cluster shares, ``spark.checkpoint.dir``."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cargolake.sources.files import join_path, remove

_temporary: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("temporary steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder.

    The setting is optional only in local mode, which falls back to the ``CARGOLAKE_SCRATCH``
    environment variable and then to the SQL warehouse folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get("CARGOLAKE_SCRATCH") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "cargolake", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the copy is
    columnar and gives downstream joins accurate size statistics.
    """
    spark = frame.sparkSession
    folder = new_scratch_folder(spark, "step")
    _temporary.get([]).append((spark, folder))
    frame.write.parquet(folder, compression=compression)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the data materialized within a block or decorated function when it exits.

    Results must therefore be written or collected before exit.
    """
    scratch_folders: list[tuple[SparkSession, str]] = []
    token = _temporary.set(scratch_folders)
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, folder in scratch_folders:
            remove(spark, folder)
