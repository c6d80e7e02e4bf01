"""Distribute code and model files to Python workers and limit their Arrow batch size."""

import hashlib
import io
import zipfile
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from cargolake.session import ResultCache
from cargolake.sources.files import join_path, qualify_path, write_bytes
from cargolake.sources.scratch import new_scratch_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[2]

# Vectorized code needs tens of bytes of memory per byte of text, and Spark's default is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

_distributed_files = ResultCache()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on workers and cap the Arrow batch size if not already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    if _PACKAGE_DIR.is_dir():
        distribute_file(spark, _build_source_archive(), ".zip")


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to every executor and return its name for ``SparkFiles.get``.

    The file is served from shared storage, so executors added later also receive it. A ``.zip``
    is also added to the workers' import path.
    """
    sc = spark.sparkContext
    file_name = hashlib.sha256(content).hexdigest()[:24] + suffix

    def upload_file() -> str:
        path = join_path(new_scratch_folder(spark, "shipped"), file_name)
        write_bytes(spark, path, content)
        add_file = sc.addPyFile if suffix == ".zip" else sc.addFile
        add_file(qualify_path(spark, path))
        return file_name

    return _distributed_files.get((sc.applicationId, file_name), upload_file)


@cache
def _build_source_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
