"""File operations and small JSON reads and writes on any file system that Spark supports.

Paths are Hadoop URIs, so ``file:``, ``hdfs:`` and ``s3a:`` locations are handled the same way.
"""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, allowing only plain names to prevent path traversal."""
    for name in names:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"not a plain file or table name: {name!r}")
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or folder within the same file system."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"could not move {path} to {destination}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Intended only for folders created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_stored_columns(df: DataFrame) -> set[str] | None:
    """Read the column names from the first file's Parquet footer without running a Spark job.

    Returns None if the table has no files.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    _, first_file = _resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), first_file)
    schema = footer.getFileMetaData().getSchema()
    return {schema.getFieldName(index) for index in range(schema.getFieldCount())}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Return the bytes before the first line feed, up to 64 kB, decompressing if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    try:
        return bytes(stream.readNBytes(1 << 16)).partition(b"\n")[0]
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file, serializing dates and decimals as strings."""
    text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
    write_bytes(spark, path, text.encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file; return None if it is missing or invalid, e.g. partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
