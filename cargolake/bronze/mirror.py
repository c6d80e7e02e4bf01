"""Maintain a mirror of order phase records by upserting the nightly loads."""

from pyspark.sql import DataFrame

from cargolake.domain.timeline import ORDER_PHASE_KEY, current_passages
from cargolake.sources.changelog import LoggedTable
from cargolake.sources.lake import Layer
from cargolake.sources.upsert import partition_by_key_range

_COLUMNS = (
    "ss",
    "fase_id",
    "id",
    "dt_entrada",
    "dt_saida",
    "usuario_id",
    "_carregado_em",
)


def get_order_phase_mirror(layer: Layer) -> LoggedTable:
    """Return the ``pedido_fase_atual`` table, which holds the latest record per order and phase."""
    return LoggedTable(
        layer,
        "pedido_fase_atual",
        ORDER_PHASE_KEY,
        current_passages,
        partition_by_key_range("ss"),
    )


def upsert_order_phases(
    mirror: LoggedTable, load_name: str, load_df: DataFrame
) -> bool:
    """Upsert one load into the mirror; return False if ``load_name`` was already applied.

    Existing and incoming rows are deduplicated by the same rule, so a stale or duplicate row never
    overwrites a newer one, regardless of how loads are split or ordered.
    """
    return mirror.append(load_name, load_df.select(*_COLUMNS))
