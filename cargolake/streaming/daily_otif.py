"""Maintain daily OTIF metrics per client from separate order and delivery streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from cargolake.functions.business import is_on_time
from cargolake.functions.dates import is_in_calendar
from cargolake.functions.numbers import safe_divide
from cargolake.operators.reshape import union_all
from cargolake.sources.changelog import LoggedTable
from cargolake.sources.lake import Layer
from cargolake.sources.scratch import materialize, temporary_steps
from cargolake.sources.upsert import partition_by_key_range
from cargolake.streaming.landing import FILES_PER_BATCH, read_landing, start

_KEY = ("organizacao_id", "promise_day")
_QUARTER_PARTITION_SQL = "year(promise_day) * 10 + quarter(promise_day)"


def follow_daily_otif(
    order_landing_dir: str,
    delivery_landing_dir: str,
    layer: Layer,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Match orders to deliveries, regardless of arrival order, and update the daily metrics.

    Each batch adds its orders' new counts and retracts their previous ones, so duplicate rows have
    no effect. If a resent row differs, the later dates are kept.
    """
    spark = layer.spark
    orders = read_landing(spark, order_landing_dir, "pedido", files_per_batch)
    deliveries = read_landing(spark, delivery_landing_dir, "entrega", files_per_batch)
    partial_records = union_all(
        [
            orders.select("ss", "organizacao_id"),
            deliveries.select("ss", "prazo_inicial_cliente", "dt_entrega"),
        ]
    )
    metrics, state = daily_otif_tables(layer)

    @temporary_steps()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(_merge_order_records(batch_df))
        before = _lookup_order_state(state, updates)
        after = _merge_order_records(before.unionByName(updates))
        # Write the metrics first, so a replayed batch is never already in the state table
        # while still missing from the metrics.
        metrics.append(
            f"batch-{batch_id}",
            _to_signed_counts(after, 1).unionByName(_to_signed_counts(before, -1)),
        )
        state.append(f"batch-{batch_id}", updates)

    return start(
        partial_records.writeStream.foreachBatch(process_batch),
        layer,
        metrics.name,
        every,
    )


def daily_otif(layer: Layer) -> DataFrame:
    """Return order counts and the OTIF rate per client and promised day, as of the last batch."""
    metrics, _ = daily_otif_tables(layer)
    return (
        metrics.read()
        .filter("promised > 0")
        .withColumn("otif", safe_divide("on_time", "delivered"))
    )


def daily_otif_tables(layer: Layer) -> tuple[LoggedTable, LoggedTable]:
    """Return the metrics table ``otif_diario`` and the per-order state table ``otif_pedido``."""
    return (
        LoggedTable(
            layer,
            "otif_diario",
            _KEY,
            _sum_daily_counts,
            lambda _: _QUARTER_PARTITION_SQL,
        ),
        LoggedTable(
            layer,
            "otif_pedido",
            ["ss"],
            _merge_order_records,
            partition_by_key_range("ss"),
        ),
    )


def _lookup_order_state(state: LoggedTable, updates: DataFrame) -> DataFrame:
    """Return the stored state of the updated orders, using a key range filter for file skipping."""
    state.recover()
    if not state.exists():
        return updates.limit(0)
    in_key_range = col("ss").between(*updates.agg(F.min("ss"), F.max("ss")).first())
    return _merge_order_records(
        state.versions().filter(in_key_range).join(updates, "ss", "left_semi")
    )


def _merge_order_records(halves: DataFrame) -> DataFrame:
    return halves.groupBy("ss").agg(
        *(F.max(name).alias(name) for name in halves.columns[1:])
    )


def _to_signed_counts(orders: DataFrame, sign: int) -> DataFrame:
    promised_date = col("prazo_inicial_cliente")
    is_delivered = is_in_calendar("dt_entrega")
    conditions = {
        "promised": lit(True),
        "delivered": is_delivered,
        "on_time": is_delivered & is_on_time(),
    }
    return orders.filter(
        col("organizacao_id").isNotNull() & promised_date.isNotNull()
    ).select(
        "organizacao_id",
        promised_date.alias("promise_day"),
        *(
            when(condition, sign).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("promised", "delivered", "on_time"))
    return counts.groupBy(*_KEY).agg(*sums)
