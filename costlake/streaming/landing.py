"""Streaming source for a landing folder of Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from costlake.session import write_settings

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """Source folder, checkpoint location and trigger settings for a stream.

    Without an ``interval`` such as ``"10 minutes"``, the stream processes all available files and
    stops, which suits a daily schedule. Each stream needs its own ``checkpoint`` on shared storage.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    max_files_per_batch: int | None = None
    interval: str | None = None

    def read(self, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` on each micro-batch of ``stream_df``."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with write_settings(batch_df.sparkSession):
                write_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
