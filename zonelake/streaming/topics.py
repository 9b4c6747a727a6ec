"""File-based and Kafka implementations of the post topic.

Both expose `message_id`, `arrived_at` and `payload`. Each reader tracks its offset in its own
checkpoint, so `start` applies only to its first run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zonelake.functions.times import to_utc_ntz
from zonelake.sources.tables import TableSource
from zonelake.storage.folders import Folder

EARLIEST, LATEST = "earliest", "latest"

_FEED_NAME = "topic_messages"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a source's `topic_messages` feed. Messages are published exactly once."""

    source: TableSource

    def read(self, start: str, reader_folder: Folder) -> DataFrame:
        _validate_start_position(start)
        messages = self.source.stream(_FEED_NAME)
        if start == EARLIEST:
            return messages
        # "Latest" means files newer than any that existed when the reader first started.
        modified_at = F.unix_micros("_metadata.file_modification_time")
        marker_folder = reader_folder / "_start"
        if not marker_folder.names():
            marker_folder.mark(
                str(
                    self.source.read(_FEED_NAME).select(F.max(modified_at)).first()[0]
                    or 0
                )
            )
        return messages.filter(modified_at > int(marker_folder.names()[0]))

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        messages = payloads.select(
            F.xxhash64(F.expr("uuid()")).alias("message_id"),
            to_utc_ntz(F.current_timestamp()).alias("arrived_at"),
            "payload",
        )
        return messages.writeStream.format("parquet").option(
            "path", self.source.path(_FEED_NAME)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which may resend a batch after a restart."""

    spark: SparkSession
    servers: str
    name: str

    def read(self, start: str, reader_folder: Folder) -> DataFrame:
        _validate_start_position(start)
        reader = self.spark.readStream.option("kafka.bootstrap.servers", self.servers)
        reader = reader.format("kafka").options(
            subscribe=self.name, startingOffsets=start
        )
        return from_kafka_records(reader.load())

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        writer = payloads.selectExpr("payload AS value").writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        )


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs pack the partition (high bits) and offset (low)."""
    return records.select(
        F.expr("shiftleft(CAST(`partition` AS BIGINT), 48) + `offset` AS message_id"),
        to_utc_ntz("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def _validate_start_position(start: str) -> None:
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"A reader starts at {EARLIEST!r} or {LATEST!r}, not at {start!r}."
        )
