"""Silver as a view over raw tables, used to build the layer or query it without persisting it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cargolake.domain.stock import lots
from cargolake.silver.rules import RULES, RuleContext
from cargolake.sources.lake import Lake, open_raw
from cargolake.sources.tables import Tables


class ConformedTables(Tables):
    """Raw tables with cleaning rules applied on read, plus the derived lots table ``lote``.

    When specific columns are requested, rules that write none of them are skipped, which also
    avoids reading the tables those rules depend on.
    """

    def __init__(self, raw: Tables):
        super().__init__(raw.spark)
        self._raw = raw
        self.evidence = RuleContext(raw)

    def names(self) -> list[str]:
        return sorted({*self._raw.names(), "lote"})

    def read(self, name: str, *columns: str) -> DataFrame:
        df = self._ruled(name, self._raw.read, set(columns))
        return df.select(*columns) if columns else df

    def read_as_found(self, name: str) -> DataFrame:
        return self._ruled(name, self._raw.read_as_found, set())

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Clean a subset of a table's raw rows, using the full tables as the rule context."""
        return self._ruled(name, lambda _: df, set())

    def _ruled(
        self, name: str, read: Callable[[str], DataFrame], columns: set[str]
    ) -> DataFrame:
        df = lots(self._raw) if name == "lote" else read(name)
        for rule in RULES:
            if rule.table == name and (
                not columns or columns.intersection(rule.writes)
            ):
                df = rule.apply(df, self.evidence)
        return df


def open_silver(spark: SparkSession, source: str) -> Tables:
    """Open the persisted silver layer at ``source``, or fall back to cleaning raw data on read."""
    persisted_silver = Lake(spark, source).silver
    if persisted_silver.manifest():
        return persisted_silver.completed(accept_failed=True)
    return ConformedTables(open_raw(spark, source))
