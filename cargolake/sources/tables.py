"""The interface for reading tables by name, and its staging folder implementation."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from cargolake.operators.counts import count_rows
from cargolake.sources.files import join_path, list_names, read_stored_columns
from cargolake.sources.schemas import STAGING_DDL

_SUFFIX = ".parquet"


class Tables(ABC):
    """A collection of named tables that jobs read the same way, whether stored or derived."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def names(self) -> list[str]:
        """Return the names of the available tables."""

    @abstractmethod
    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, or all columns if none are specified."""

    def read_as_found(self, name: str) -> DataFrame:
        """Read a table with its actual schema, including any undeclared columns."""
        return self.read(name)

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each given table."""
        return count_rows({name: self.read(name) for name in names})


class StagingFolder(Tables):
    """A folder that stores each table as ``<name>.parquet``, either a file or a folder of files."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = str(path)
        self._declared: dict[str, DataFrame] = {}

    def names(self) -> list[str]:
        entries = list_names(self.spark, self.path)
        return [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]

    def read(self, name: str, *columns: str) -> DataFrame:
        df = (
            self._as_declared(name) if name in STAGING_DDL else self.read_as_found(name)
        )
        return df.select(*columns) if columns else df

    def read_as_found(self, name: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.path, name + _SUFFIX))

    def _as_declared(self, name: str) -> DataFrame:
        # Reuse the DataFrame so files are listed once and every step of a job sees the same ones.
        if name not in self._declared:
            reader = self.spark.read.schema(STAGING_DDL[name])
            df = reader.parquet(join_path(self.path, name + _SUFFIX))
            # Check for missing columns, which Spark would otherwise silently read as null.
            stored_columns = {
                column.lower() for column in read_stored_columns(df) or df.columns
            }
            if missing := [
                column for column in df.columns if column not in stored_columns
            ]:
                raise ValueError(f"{name} in {self.path} lacks {', '.join(missing)}")
            self._declared[name] = df
        return self._declared[name]


class FilteredTables(Tables):
    """A wrapper that applies per-table row filters. Tables without a filter are unchanged."""

    def __init__(self, tables: Tables, conditions: Mapping[str, Column]):
        super().__init__(tables.spark)
        self._tables = tables
        self._conditions = conditions

    def names(self) -> list[str]:
        return self._tables.names()

    def read(self, name: str, *columns: str) -> DataFrame:
        if name not in self._conditions:
            return self._tables.read(name, *columns)
        df = self._tables.read(name).filter(self._conditions[name])
        return df.select(*columns) if columns else df
