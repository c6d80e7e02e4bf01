"""Append incoming stock movements to bronze exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cargolake.bronze.extract import with_lineage
from cargolake.functions.dates import to_calendar_date, days_between
from cargolake.sources.lake import COMPRESSION, Layer
from cargolake.streaming.landing import FILES_PER_BATCH, read_landing, start

STREAMED_LEDGER = "movimento_estoque_continuo"


def ingest_ledger(
    landing_dir: str,
    bronze: Layer,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append raw stock movements, with lineage columns, to the streaming ledger table.

    Spark's file sink commits each batch's files to its metadata log, so readers never see files
    from an interrupted attempt. Because of that log, this table is kept separate from the nightly
    full load.
    """
    raw_movements = read_landing(
        bronze.spark, landing_dir, "movimento_estoque", files_per_batch
    )
    movements = with_lineage(raw_movements, "movimento_estoque", current_timestamp())
    bronze.create_if_missing(STREAMED_LEDGER, movements.schema)
    writer = movements.writeStream.format("parquet").options(
        path=bronze.location(STREAMED_LEDGER), compression=COMPRESSION
    )
    return start(writer, bronze, STREAMED_LEDGER, every)


def ledger_control_totals(ledger: DataFrame) -> DataFrame:
    """Compute control totals per day and type to detect missing, duplicate and late movements."""
    is_late = days_between("dt_movimento", "_carregado_em") > 1
    return ledger.groupBy(
        to_calendar_date("dt_movimento").alias("movement_day"), "tipo"
    ).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.sum("quantidade").alias("net_quantity"),
        count_if(is_late).alias("late_rows"),
    )
