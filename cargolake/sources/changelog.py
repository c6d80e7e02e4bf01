"""Merge-on-read tables that ingest frequent small batches at a cost independent of table size."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cargolake.sources.files import read_json, write_json
from cargolake.sources.lake import Layer
from cargolake.sources.upsert import Combine, Layout, UpsertTable

MOST_PENDING_BATCHES = 500

_COMPACTION_PREFIX = "compaction-"


class LoggedTable:
    """An :class:`UpsertTable` with a changelog of batches that have not been merged yet.

    Writes only reduce a batch and append it to the log; reads combine the log with the base table.
    :meth:`compact` merges the log, rewriting each affected partition once for many batches. It also
    runs automatically when the log grows too long. ``combine`` must not depend on batch boundaries.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        key: Sequence[str],
        combine: Combine,
        layout: Layout,
    ):
        self.name = name
        self._layer = layer
        self._combine = combine
        self._table = UpsertTable(layer, name, key, layout)
        self._log = Layer(layer.spark, layer.location("_changes", name))

    def exists(self) -> bool:
        """Return whether the table has been created by its first batch."""
        return self._layer.has(self.name)

    def append(self, batch: str, changes_df: DataFrame) -> bool:
        """Append ``changes_df`` unless ``batch`` was already applied; return whether it was new."""
        self.recover()
        if not self.exists():
            return self._table.merge(batch, changes_df, self._combine)
        state = self._state()
        if batch in state["pending"] or self._table.has_applied(batch):
            return False
        self._log.write(batch, self._combine(changes_df))
        self._save(pending=[*state["pending"], batch], compaction=None)
        if len(state["pending"]) >= MOST_PENDING_BATCHES:
            self.compact()
        return True

    def versions(self) -> DataFrame:
        """Return the unmerged base and changelog rows, so callers can filter before combining."""
        state = self._state()
        if state["compaction"]:
            raise RuntimeError(
                f"{self.name} is being compacted; if that was stopped, run it again"
            )
        base_df = self._table.read()
        return (
            base_df.unionByName(self._logged(state["pending"]))
            if state["pending"]
            else base_df
        )

    def read(self) -> DataFrame:
        """Return one row per key as of the latest batch."""
        return (
            self._combine(self.versions())
            if self._state()["pending"]
            else self.versions()
        )

    def applied_batches(self) -> list[str]:
        """Return the sorted names of all applied batches, including those pending compaction."""
        names = {*self._table.applied_batches(), *self._state()["pending"]}
        return sorted(name for name in names if not name.startswith(_COMPACTION_PREFIX))

    def compact(self) -> int:
        """Merge the changelog into the base table and return the number of batches compacted."""
        state = self._state()
        if state["pending"] and not state["compaction"]:
            self._save(
                state["pending"], compaction=f"{_COMPACTION_PREFIX}{uuid.uuid4().hex}"
            )
        self.recover()
        return len(state["pending"])

    def recover(self) -> None:
        """Complete any compaction that has started but not finished."""
        state = self._state()
        if state["compaction"]:
            self._table.merge(
                state["compaction"], self._logged(state["pending"]), self._combine
            )
            for batch in state["pending"]:
                self._table.commit(batch)
            self._save(pending=[], compaction=None)

    def _logged(self, batches: list[str]) -> DataFrame:
        reader = self._log.spark.read.schema(self._log.read(batches[0]).schema)
        return reader.parquet(*map(self._log.location, batches))

    def _state(self) -> dict:
        states = (read_json(self._log.spark, self._state_file(slot)) for slot in (0, 1))
        initial_state = {"number": 0, "pending": [], "compaction": None}
        return max(
            filter(None, states),
            key=lambda state: state["number"],
            default=initial_state,
        )

    def _save(self, pending: list[str], compaction: str | None) -> None:
        # Alternate between two files so an interrupted write leaves the previous state intact.
        version = self._state()["number"] + 1
        state = {"number": version, "pending": pending, "compaction": compaction}
        write_json(self._log.spark, self._state_file(version % 2), state)

    def _state_file(self, slot: int) -> str:
        return self._log.location(f"_state-{slot}.json")
