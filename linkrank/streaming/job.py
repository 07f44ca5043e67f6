"""Source readers and the base class shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from linkrank.sources.stored import PartitionedTable
from linkrank.sources.text import read_lines
from linkrank.streaming.batch_table import format_partition_name

FEED_SCHEMA = "change_id BIGINT, src BIGINT, dst BIGINT, copies INT, seen_at TIMESTAMP, logged_at TIMESTAMP"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the change feed from the Parquet files that land in a directory."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(FEED_SCHEMA).parquet(path)
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, line)`` from the text files that land in a directory."""
    return read_lines(_create_stream_reader(spark, files_per_batch), path)


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``output``.

    Spark checkpoints each batch's input offsets there, and table writes are idempotent per batch,
    so a job restarted on the same directory neither loses nor double-counts input.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self.quarantine = PartitionedTable(spark, f"{output}/quarantine")

    def transform(self, source: DataFrame) -> DataFrame:
        """Return the stream whose batches are passed to ``store``; put stateful operators here."""
        return source

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch to the tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result; at least one batch must have been stored."""

    def quarantine_path(self, batch_id: int) -> str:
        """Return the path of the quarantine table for a batch's invalid rows."""
        return self.quarantine.part(format_partition_name(batch_id)).path

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(source).awaitTermination()
        return self.read()
