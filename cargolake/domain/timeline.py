"""Deduplication and sequence validation of order phase records (``passages``).

Nightly loads append a new version of a record whenever it is closed, corrected or resent. The most
recently loaded version is current; the earliest entry time sets its position in the order timeline.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    expr,
    get,
    lit,
    sort_array,
)

from cargolake.domain.registry import read_code_lookup
from cargolake.operators.versions import get_latest_per_key
from cargolake.sources.tables import Tables

ORDER_PHASE_KEY = ("ss", "fase_id")
VERSION_ORDER = ("_carregado_em", "dt_saida", "dt_entrada", "id", "usuario_id")


def current_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per order and phase, regardless of arrival order."""
    version_columns = [column for column in VERSION_ORDER if column in passages.columns]
    return get_latest_per_key(passages, ORDER_PHASE_KEY, version_columns)


def get_phase_sequence(tables: Tables) -> DataFrame:
    """Return the phases with a sequence number. Callers sort by ``ordem``, then ``fase_id``."""
    phases = read_code_lookup(tables, "fase", "ordem", "id AS fase_id", "codigo")
    return phases.filter(col("ordem").isNotNull())


def is_out_of_order(timestamps: Column) -> Column:
    """Return whether any timestamp in the array is strictly earlier than the previous one."""
    return timestamps != sort_array(timestamps)


def find_invalid_timelines(tables: Tables) -> DataFrame:
    """Find orders (``ss``) that entered a phase before its predecessor, including unknown orders.

    ``early_phases`` lists the codes of those phases. Skipped phases and equal timestamps are valid.
    """
    passages = tables.read("pedido_fase", "ss", "fase_id", "dt_entrada")
    invalid_orders = _find_out_of_order_phases(
        passages, get_phase_sequence(tables).orderBy("ordem", "fase_id").collect()
    )
    early_visits = F.filter(
        "visits",
        lambda visit, index: visit["dt_entrada"]
        < get("visits", index - 1)["dt_entrada"],
    )
    return invalid_orders.select("ss", early_visits["codigo"].alias("early_phases"))


def _find_out_of_order_phases(passages: DataFrame, phases: list[Row]) -> DataFrame:
    """Return the phase ``visits`` of each order whose entry times are out of sequence.

    Conditional aggregation needs one shuffle of one row per order and no sort, whereas a window
    function would shuffle every phase record twice.
    """
    first_entries = (
        expr(f"min(IF(fase_id = {phase.fase_id}, dt_entrada, NULL))")
        for phase in phases
    )
    entry_times = array(*first_entries).cast("array<timestamp_ntz>").alias("dt_entrada")
    codes = (
        lit([phase.codigo for phase in phases]).cast("array<string>").alias("codigo")
    )
    visits = F.filter(
        arrays_zip(codes, "dt_entrada"), lambda visit: visit.dt_entrada.isNotNull()
    )
    invalid_orders = (
        passages.groupBy("ss")
        .agg(entry_times)
        .filter(is_out_of_order(array_compact("dt_entrada")))
    )
    return invalid_orders.select("ss", visits.alias("visits"))
