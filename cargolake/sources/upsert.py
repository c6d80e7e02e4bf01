"""Idempotent batch upserts into a plain Parquet table, with crash recovery."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from cargolake.sources.files import exists, list_names, read_json, write_json
from cargolake.sources.lake import Layer

# Takes a table's first batch and returns the SQL expression for each row's integer partition.
Layout = Callable[[DataFrame], str]

# Reduces the union of existing and changed rows to one row per key.
Combine = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMN = "folder"
_MAX_PARTITIONS = 65_536
_MAX_ROWS_PER_KEY = 100

# Up to this many partitions, skip repartitioning and let every task write a file to each.
_FILES_PER_TASK = 8


def partition_by_key_range(key: str, rows_per_folder: int = 50_000_000) -> Layout:
    """Partition by key range, estimating the range width from the first batch's key density.

    Loads mostly contain recent order numbers, so they touch few range partitions, whereas hash
    partitioning would touch all of them. Density is measured over the interquartile range so that
    outlier keys cannot distort it.
    """

    def build_partition_sql(first_batch: DataFrame) -> str:
        quartiles = percentile_approx(key, [0.25, 0.75], 100)
        row_count, q1, q3 = first_batch.agg(
            count("*"), quartiles[0], quartiles[1]
        ).first()
        width = 2 * (q3 - q1) * rows_per_folder // row_count if row_count else 0
        width = min(max(width, rows_per_folder // _MAX_ROWS_PER_KEY, 1), 2**62)
        return f"CAST(pmod({key} DIV {width}, {_MAX_PARTITIONS}) AS int)"

    return build_partition_sql


class UpsertTable:
    """A table in a layer with one row per ``key``, updated by batch upserts.

    With a ``layout`` the table is partitioned, and a batch rewrites only the affected partitions.
    The partition expression is derived from the first batch and never changes.

    Parquet cannot be overwritten while it is being read, so merged partitions are first staged and
    recorded in a journal, then copied over the old ones. If the copy is interrupted, the next merge
    retries it. Concurrent writers are not supported.
    """

    def __init__(
        self, layer: Layer, name: str, key: Sequence[str], layout: Layout | None = None
    ):
        self._spark = layer.spark
        self._layer = layer
        self._name = name
        self._key = key
        self._layout = layout
        self._work = Layer(layer.spark, layer.location("_upserts", name))

    def read(self) -> DataFrame:
        """Read the table without its internal partition column."""
        return self._layer.read(self._name).drop(_PARTITION_COLUMN)

    def applied_batches(self) -> list[str]:
        """Return the IDs of all committed batches."""
        filenames = list_names(self._spark, self._work.location("applied"))
        return [name.removesuffix(".json") for name in filenames]

    def has_applied(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return exists(self._spark, self._receipt(batch_id))

    def commit(self, batch_id: str) -> None:
        """Write the commit marker recording that ``batch_id`` has been applied."""
        write_json(
            self._spark, self._receipt(batch_id), {"applied_at": datetime.now(UTC)}
        )

    def merge(self, batch_id: str, changes: DataFrame, combine: Combine) -> bool:
        """Upsert ``changes`` and return True, or return False if the batch was already applied."""
        self._recover()
        if self.has_applied(batch_id):
            return False
        layout_file = self._work.location("layout.json")
        if self._layer.has(self._name):
            self._merge_into_stored(
                batch_id, changes, combine, read_json(self._spark, layout_file)
            )
        else:
            partition_sql = self._layout(changes) if self._layout else None
            write_json(self._spark, layout_file, partition_sql)
            self._begin(batch_id, written_aside=False)
            partitions = _get_affected_partitions(changes, partition_sql)
            self._write(
                self._layer,
                self._name,
                combine(changes),
                partition_sql,
                len(partitions),
            )
        self.commit(batch_id)
        return True

    def _merge_into_stored(
        self,
        batch_id: str,
        changes: DataFrame,
        combine: Combine,
        partition_sql: str | None,
    ) -> None:
        existing = self._layer.read(self._name)
        partitions = _get_affected_partitions(changes, partition_sql)
        if partition_sql:
            existing = existing.filter(col(_PARTITION_COLUMN).isin(partitions)).drop(
                _PARTITION_COLUMN
            )
        merged = combine(existing.unionByName(changes, allowMissingColumns=True))
        self._write(self._work, "pending", merged, partition_sql, len(partitions))
        self._begin(batch_id, written_aside=True)
        self._publish()

    def _write(
        self,
        layer: Layer,
        name: str,
        df: DataFrame,
        partition_sql: str | None,
        num_partitions: int,
    ) -> None:
        if not partition_sql:
            layer.write(name, df)
            return
        df = df.withColumn(_PARTITION_COLUMN, expr(partition_sql))
        if num_partitions > _FILES_PER_TASK:
            # Range repartitioning limits the files per partition but still splits skewed ones.
            df = df.repartitionByRange(_PARTITION_COLUMN, *self._key)
        layer.write(name, df, _PARTITION_COLUMN)

    def _publish(self) -> None:
        pending = self._work.read("pending")
        if _PARTITION_COLUMN in pending.columns:
            self._layer.replace_partitions(self._name, pending, _PARTITION_COLUMN)
        else:
            self._layer.write(self._name, pending)

    def _recover(self) -> None:
        journal = read_json(self._spark, self._work.location("journal.json"))
        if not journal or self.has_applied(journal["batch"]):
            return
        if journal["written_aside"]:
            self._publish()
        if self._layer.has(self._name):
            self.commit(journal["batch"])

    def _begin(self, batch_id: str, written_aside: bool) -> None:
        entry = {"batch": batch_id, "written_aside": written_aside}
        write_json(self._spark, self._work.location("journal.json"), entry)

    def _receipt(self, batch_id: str) -> str:
        return self._work.location("applied", f"{batch_id}.json")


def _get_affected_partitions(
    changes: DataFrame, partition_sql: str | None
) -> list[int]:
    if not partition_sql:
        return []
    return [row[0] for row in changes.selectExpr(partition_sql).distinct().collect()]
