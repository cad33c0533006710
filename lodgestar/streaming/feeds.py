"""Streaming file sources for landing directories, and a checkpointed ``foreachBatch`` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgestar.session import temporary_spools
from lodgestar.sources.schemas import SCHEMAS
from lodgestar.sources.store import TableStore


@dataclass(frozen=True)
class Feed:
    """A landing directory that receives new files for one source table."""

    path: str
    file_format: str = "parquet"
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the feed as a streaming DataFrame with the declared schema of ``table``."""
        return (
            spark.readStream.schema(SCHEMAS[table])
            .format(self.file_format)
            .options(maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True)
            .load(self.path)
        )


def start_sink(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    write_batch: Callable[[DataFrame], object],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

    The checkpoint is kept in the same store as the target table. With an ``interval`` such as
    ``"1 minute"`` the query runs until stopped; otherwise it processes all available data and exits.
    Each batch's temporary files are deleted after it is written.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_spools(store.spark):
            write_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_progress/{table}")
        .trigger(**trigger)
        .start()
    )
