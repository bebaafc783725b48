"""Shared file source and checkpointed base class for the streaming jobs.

Records can arrive arbitrarily late and must not be dropped, so a watermark could never evict state.
The jobs therefore keep their state in date-partitioned tables rather than in Spark's state store,
and each micro-batch rewrites only the partitions it changes.
"""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytally.runtime.scratch import scratch_scope
from skytally.schemas import FLIGHTS_SCHEMA


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = FLIGHTS_SCHEMA,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream from ``path``, which can be a directory or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    # By default Spark skips files over a week older than the newest one, such as restored files.
    reader = reader.option("maxFileAge", "36500d")
    # The file source treats a plain path as a directory, but a glob can also match a single file.
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Only these are read from the source files."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables.

        Must be idempotent: after a restart, Spark can replay a partly or fully applied batch.
        """

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or run once if unset."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.absorb(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.select(stream_df)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()
