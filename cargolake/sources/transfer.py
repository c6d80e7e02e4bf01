"""Copy files byte for byte on the executors, avoiding the cost of decoding them again."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import SparkSession

from cargolake.sources.files import qualify_path

# Hadoop URI schemes that executors can also open with pyarrow, mapped to the pyarrow scheme.
_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3a": "s3", "s3": "s3", "gs": "gs"}


def worker_uri(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a URI for ``pyarrow.fs.FileSystem.from_uri``, or None if unsupported."""
    scheme, rest = qualify_path(spark, path).split(":", 1)
    return f"{_SCHEMES[scheme]}:{rest}" if scheme in _SCHEMES else None


def copy_on_executors(
    spark: SparkSession, source: str, target: str, files: Sequence[str]
) -> None:
    """Copy ``files`` between two directories, given as URIs from :func:`worker_uri`.

    File paths are relative to ``source``, and subdirectories are preserved. A retry copies the
    files again.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_dir), (target_fs, target_dir) = map(
            FileSystem.from_uri, (source, target)
        )
        for batch in batches:
            for path in (files[index] for index in batch["id"].to_pylist()):
                if parent_dir := path.rpartition("/")[0]:
                    target_fs.create_dir(f"{target_dir}/{parent_dir}")
                copy_files(
                    f"{source_dir}/{path}", f"{target_dir}/{path}", source_fs, target_fs
                )
            yield batch

    num_tasks = min(len(files), spark.sparkContext.defaultParallelism)
    if num_tasks:
        spark.range(len(files), numPartitions=num_tasks).mapInArrow(
            copy_partition, "id bigint"
        ).count()
