"""Stream incoming files and apply each micro-batch to an incremental store."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimtally.sources.schemas import TableSpec
from claimtally.sources.stored_table import LoadId

FILES_PER_BATCH = 10_000


class IncrementalStore(Protocol):
    """A persisted result that applies each load idempotently."""

    def apply(self, load_id: LoadId, batch_df: DataFrame, /) -> None:
        """Merge the batch unless ``load_id`` has already been applied."""

    def read(self) -> DataFrame:
        """Return the cumulative result of all applied loads."""


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using its declared schema."""
    # A glob pattern lets the path match either a single file or a directory.
    path_glob = f"{data_dir}/{{{spec.name}.parquet}}"
    # By default, Spark ignores files modified more than a week before the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(spec.ddl).options(**options).parquet(path_glob)


def start(
    stream_df: DataFrame,
    store: IncrementalStore,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes to the store every ``interval``, or until all available files are processed if unset.

    After a restart, Spark replays an unfinished batch with the same ID and the store skips loads it has already
    applied, giving exactly-once semantics. Keep the checkpoint under ``location`` together with the store's tables.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: store.apply(batch_id, batch_df)
        )
        .option("checkpointLocation", f"{location}/progress")
        .trigger(**trigger)
        .start()
    )


def process_available_files(
    stream_df: DataFrame, store: IncrementalStore, location: str
) -> DataFrame:
    """Process the files that have arrived since the last call and return the store's result."""
    start(stream_df, store, location).awaitTermination()
    return store.read()
