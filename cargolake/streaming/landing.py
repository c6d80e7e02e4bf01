"""Read landing directories as streams and start checkpointed streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cargolake.sources.lake import Layer
from cargolake.sources.schemas import STAGING_DDL

FILES_PER_BATCH = 1000


def read_landing(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream new Parquet files from ``landing_dir`` using the staging schema of ``table``."""
    reader = spark.readStream.schema(STAGING_DDL[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        str(landing_dir)
    )


def start(
    writer: DataStreamWriter, layer: Layer, name: str, interval: str | None
) -> StreamingQuery:
    """Start the query for table ``name``, to run once or at an interval such as ``"5 minutes"``.

    The checkpoint is stored in the layer because it and the table are only valid together.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = layer.location("_streams", name, "progress")
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
