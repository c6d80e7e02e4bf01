"""Data lake storage: zstd-compressed Parquet tables in bronze, silver and gold layers."""

import secrets
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cargolake.sources.files import (
    join_path,
    exists,
    list_names,
    move,
    read_json,
    remove,
    write_json,
)
from cargolake.sources.manifest import Manifest, finished_manifest
from cargolake.sources.schemas import staging_schema
from cargolake.sources.scratch import new_scratch_folder
from cargolake.sources.tables import StagingFolder, Tables
from cargolake.sources.transfer import copy_on_executors, worker_uri

COMPRESSION = "zstd"

_BUILT_FILE = "_built.json"
_MANIFEST_FILE = "_manifest.json"
_SCHEMA_FILE = "_schema.json"

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteLayerError(RuntimeError):
    """Raised when a layer was never built, or its latest build is unfinished or failed."""


class Layer(Tables):
    """A lake layer, stored as a folder with one subfolder per table.

    A table's schema file is written after its data files. It preserves the columns of an empty
    table and the partition column's type, and acts as a commit marker: a table without it is
    treated as missing, so partial writes are never read. Unmanaged folders are never overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = str(path)

    def location(self, *names: str) -> str:
        """Return the path of a table or metadata file in this layer."""
        return join_path(self.path, *names)

    def begin_build(self) -> Manifest:
        """Mark the layer as being rebuilt until the returned manifest is closed."""
        return Manifest(self.spark, self.location(_MANIFEST_FILE))

    def manifest(self) -> dict | None:
        """Return the latest build's manifest, or None if there is no build or it is unfinished."""
        return finished_manifest(self.spark, self.location(_MANIFEST_FILE))

    def completed(self, accept_failed: bool = False) -> "Layer":
        """Return this layer for reading, raising an error if its latest build did not finish.

        The build must also have passed its checks, unless ``accept_failed`` is set.
        """
        manifest = self.manifest()
        if manifest is None:
            raise IncompleteLayerError(f"{self.path} has not been built to its end")
        if manifest["verdict"] != "OK" and not accept_failed:
            raise IncompleteLayerError(
                f"the last build of {self.path} failed its checks"
            )
        return _CompletedLayer(self.spark, self.path)

    def follow_source(
        self, source_tables: Collection[str], build_tables: Collection[str]
    ) -> None:
        """Record the tables a build writes and soft-delete earlier ones no longer in the source.

        A soft-deleted table is treated as missing, but its data files are retained.
        """
        registry_path = self.location(_BUILT_FILE)
        previous_tables = set(read_json(self.spark, registry_path) or [])
        for name in previous_tables.difference(source_tables):
            write_json(self.spark, self.location(name, _SCHEMA_FILE), None)
        write_json(
            self.spark,
            registry_path,
            sorted(previous_tables.intersection(source_tables).union(build_tables)),
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        return read_json(self.spark, self.location(name, _SCHEMA_FILE)) is not None

    def names(self) -> list[str]:
        return [name for name in list_names(self.spark, self.path) if self.has(name)]

    def version(self, name: str) -> str:
        """Return a version token that changes on every full or partial write to the table."""
        return read_json(self.spark, self._version_file(name))

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read a table. Requested staging columns that were dropped as all-null read as null."""
        df = self._table(name)
        if not columns:
            return df
        return df.select(
            *(_stored_or_null(name, df.schema, column) for column in columns)
        )

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the entire table, partitioned by ``partition_by`` if given.

        Rows are not shuffled by the partition column, as that would put a whole year in one task.
        """
        self._claim(name)
        _build_writer(df, "static", partition_by).mode("overwrite").save(
            self.location(name)
        )
        write_json(self.spark, self.location(name, _SCHEMA_FILE), df.schema.jsonValue())

    def copy_from(self, source: "Layer", name: str) -> None:
        """Overwrite the table from another layer, copying its files on executors when possible."""
        folders = [layer.location(name) for layer in (source, self)]
        uris = [worker_uri(self.spark, folder) for folder in folders]
        df = source.read(name)
        files = list_names(self.spark, folders[0])
        # A flat copy would ignore a streaming sink's commit log and miss partition subfolders.
        is_stream_sink = exists(self.spark, source.location(name, "_spark_metadata"))
        if (
            is_stream_sink
            or not all(uris)
            or not all(file.endswith(".parquet") for file in files)
        ):
            self.write(name, df)
            return
        self._claim(name)
        _build_writer(df.limit(0), "static", None).mode("overwrite").save(folders[1])
        copy_on_executors(self.spark, *uris, files)
        write_json(self.spark, self.location(name, _SCHEMA_FILE), df.schema.jsonValue())

    def create_if_missing(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.has(name):
            self._claim(name)
            write_json(
                self.spark, self.location(name, _SCHEMA_FILE), schema.jsonValue()
            )

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions of an existing table that have rows in ``df``."""
        self._claim(name)
        _build_writer(df, "dynamic", partition_by).mode("overwrite").save(
            self.location(name)
        )

    def copy_partitions(
        self,
        source: "Layer",
        name: str,
        partition_by: str,
        values: Collection[int | None],
    ) -> bool:
        """Overwrite the given partitions of an existing table with files from another layer.

        Files are staged first, so an interrupted copy leaves the table unchanged. Returns False
        without making changes if executors cannot access the files or the source is not laid out
        as one folder per partition value.
        """
        temp_folder = self.location(f"_copy-{uuid.uuid4().hex}")
        uris = [
            worker_uri(self.spark, folder)
            for folder in (source.location(name), temp_folder)
        ]
        folders = [_partition_folder(partition_by, value) for value in values]
        files = {
            folder: list_names(self.spark, source.location(name, folder))
            for folder in folders
        }
        paths = [f"{folder}/{file}" for folder in files for file in files[folder]]
        if not (
            all(uris)
            and all(files.values())
            and all(p.endswith(".parquet") for p in paths)
        ):
            return False
        self._claim(name)
        try:
            copy_on_executors(self.spark, *uris, paths)
            for folder, value in dict(zip(folders, values, strict=True)).items():
                temp_path, target_path = join_path(temp_folder, folder), self.location(
                    name, folder
                )
                if exists(self.spark, target_path):
                    self.empty_partition(name, partition_by, value)
                    for file in files[folder]:
                        move(
                            self.spark,
                            join_path(temp_path, file),
                            join_path(target_path, file),
                        )
                else:
                    move(self.spark, temp_path, target_path)
        finally:
            remove(self.spark, temp_folder)
        return True

    def empty_partition(self, name: str, partition_by: str, value: int | None) -> None:
        """Truncate one partition of an existing table."""
        self._claim(name)
        empty_df = self.read(name).drop(partition_by).limit(0)
        folder = _partition_folder(partition_by, value)
        _build_writer(empty_df, "static", None).mode("overwrite").save(
            self.location(name, folder)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing unpartitioned table."""
        self._claim(name)
        # Use a separate working folder so this job cannot commit files left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        writer = _build_writer(df, "static", None).options(**attempt_options)
        writer.mode("append").save(self.location(name))

    def append_once(self, name: str, batch: str, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but idempotent: retrying a ``batch`` adds only its missing files.

        The batch is fully staged before its files are moved into the table one at a time.
        Returns the rows added by this call, read back from storage.
        """
        temp_layer = Layer(self.spark, self.location("_appends", batch))
        schema = self.read(name).schema
        if not temp_layer.has(name):
            temp_layer.write(name, df.select(schema.names))
        self._claim(name)
        added_paths = []
        for file in list_names(self.spark, temp_layer.location(name)):
            added_paths.append(self.location(name, file))
            move(self.spark, temp_layer.location(name, file), added_paths[-1])
        return self.spark.read.schema(schema).parquet(*added_paths)

    def _table(self, name: str) -> DataFrame:
        schema = read_json(self.spark, self.location(name, _SCHEMA_FILE))
        if schema is None:
            raise FileNotFoundError(f"no complete table at {self.location(name)}")
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            self.location(name)
        )

    def _claim(self, name: str) -> None:
        """Record a new version before modifying files, which also marks the folder as managed."""
        version_file = self._version_file(name)
        folder = self.location(name)
        if exists(self.spark, folder) and not exists(self.spark, version_file):
            raise FileExistsError(
                f"{folder} was not written by this library and is left alone"
            )
        write_json(self.spark, version_file, uuid.uuid4().hex)

    def _version_file(self, name: str) -> str:
        return self.location("_versions", f"{name}.json")


class _CompletedLayer(Layer):
    """A layer that caches each table's file listing for reuse across the steps of a job."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._listed: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._listed:
            self._listed[name] = super()._table(name)
        return self._listed[name]


class Lake:
    """The bronze, silver and gold layers under one root path, plus ``marts`` derived from gold.

    If no path is given, a new location in the shared scratch folder is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_folder(spark, "lake"))
        self.bronze = Layer(spark, join_path(self.path, "bronze"))
        self.silver = Layer(spark, join_path(self.path, "silver"))
        self.gold = Layer(spark, join_path(self.path, "gold"))
        self.marts = Layer(spark, join_path(self.path, "marts"))

    def register_views(self) -> list[str]:
        """Register each table as a temp view named ``<layer>_<table>`` and return the names."""
        views = []
        for prefix in ("bronze", "silver", "gold", "marts"):
            layer = getattr(self, prefix)
            for name in layer.names():
                views.append(f"{prefix}_{name}")
                layer.read(name).createOrReplaceTempView(f"`{views[-1]}`")
        return views


def open_raw(spark: SparkSession, source: str | Tables) -> Tables:
    """Open the raw tables at ``source``: its bronze layer if present, otherwise a staging folder.

    An existing :class:`Tables` instance, such as a database source, is returned unchanged.
    """
    if isinstance(source, Tables):
        return source
    bronze = Lake(spark, source).bronze
    return (
        bronze.completed()
        if exists(spark, bronze.path)
        else StagingFolder(spark, source)
    )


def _partition_folder(partition_by: str, value: int | None) -> str:
    return f"{partition_by}={_NULL_PARTITION if value is None else value}"


def _build_writer(
    df: DataFrame, overwrite_mode: str, partition_by: str | None
) -> DataFrameWriter:
    writer = df.write.format("parquet").options(
        compression=COMPRESSION, partitionOverwriteMode=overwrite_mode
    )
    return writer.partitionBy(partition_by) if partition_by else writer


def _stored_or_null(table: str, stored: StructType, column: str) -> Column | str:
    if column in stored.names or column not in staging_schema(table).names:
        return column
    return lit(None).cast(staging_schema(table)[column].dataType).alias(column)
