"""Stock balances from the movement ledger and the official snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cargolake.functions.lists import explode_entries
from cargolake.sources.tables import Tables


def lots(tables: Tables) -> DataFrame:
    """Explode items into one row per lot: ``item_id``, ``codigo`` and ``dt_validade``."""
    items = tables.read("item", "id", "lotes")
    return items.select(col("id").alias("item_id"), explode_entries("lotes"))


def get_latest_snapshot(tables: Tables) -> DataFrame:
    """Return the rows for the latest snapshot date across the whole table."""
    snapshots = tables.read("estoque_snapshot")
    return snapshots.filter(col("dt_foto") == snapshots.agg(F.max("dt_foto")).scalar())


def get_snapshot_balances(tables: Tables) -> DataFrame:
    """Sum each item's units across warehouses in the latest snapshot as ``snapshot_balance``."""
    by_item = get_latest_snapshot(tables).groupBy("item_id")
    return by_item.agg(F.sum("qtde_saldo").alias("snapshot_balance"))


def get_ledger_and_snapshot_balances(tables: Tables) -> DataFrame:
    """Return each item's ``ledger_balance`` and ``snapshot_balance``; a missing balance is null."""
    movements = tables.read("movimento_estoque", "item_id", "quantidade")
    ledger = movements.groupBy("item_id").agg(
        F.sum("quantidade").alias("ledger_balance")
    )
    return ledger.join(get_snapshot_balances(tables), "item_id", "full")
