"""Track each order's state from phase events that may be duplicated, late or corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from cargolake.domain.timeline import (
    ORDER_PHASE_KEY,
    get_phase_sequence,
    is_out_of_order,
)
from cargolake.operators.joins import broadcast_if_small
from cargolake.sources.changelog import LoggedTable
from cargolake.sources.lake import Layer
from cargolake.sources.tables import Tables
from cargolake.sources.upsert import partition_by_key_range
from cargolake.streaming.landing import FILES_PER_BATCH, read_landing, start


def follow_orders(
    landing_dir: str,
    lookup_tables: Tables,
    layer: Layer,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of phase events into a state table with one row per order and phase.

    The state holds the earliest entry time and the latest version. Min and max are idempotent and
    order-independent, so duplicates and arrival order affect neither the result nor its size.
    """
    version = struct("_carregado_em", "dt_saida", "dt_entrada", "ordem", "codigo")
    updates = (
        read_landing(layer.spark, landing_dir, "pedido_fase", files_per_batch)
        .join(broadcast_if_small(get_phase_sequence(lookup_tables)), "fase_id")
        .select(
            *ORDER_PHASE_KEY,
            col("dt_entrada").alias("first_entry"),
            version.alias("current"),
        )
    )
    state = order_state_table(layer)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.append(f"batch-{batch_id}", batch_df)

    return start(
        updates.writeStream.foreachBatch(upsert_batch), layer, state.name, every
    )


def order_states(layer: Layer) -> DataFrame:
    """Return each order's furthest phase and its timestamps, flagging inconsistent timelines."""
    phase_struct = struct("current.ordem", "fase_id", "first_entry", "current")
    order_phases = order_state_table(layer).read()
    orders = order_phases.groupBy("ss").agg(
        sort_array(collect_list(phase_struct)).alias("visits")
    )
    furthest_phase = element_at("visits", -1)["current"]
    return orders.select(
        "ss",
        size("visits").alias("phases_seen"),
        *(
            furthest_phase[name].alias(name)
            for name in ("codigo", "dt_entrada", "dt_saida")
        ),
        is_out_of_order(col("visits.first_entry")).alias("fl_timeline_inconsistente"),
    )


def order_state_table(layer: Layer) -> LoggedTable:
    """Return the order state table ``pedido_estado``."""
    return LoggedTable(
        layer,
        "pedido_estado",
        ORDER_PHASE_KEY,
        _aggregate_phase_state,
        partition_by_key_range("ss"),
    )


def _aggregate_phase_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ORDER_PHASE_KEY).agg(
        F.min("first_entry").alias("first_entry"), F.max("current").alias("current")
    )
