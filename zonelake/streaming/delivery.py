"""Publish posts to the topic, archive them and monitor topic health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake import catalog
from zonelake.functions.times import time_to_epoch
from zonelake.lake import Lake
from zonelake.streaming import messages, sinks
from zonelake.streaming.topics import EARLIEST, Topic

# A post is late if it arrives more than this many seconds after it was created.
LATE_THRESHOLD_SECONDS = 3_600

_POST, _QUARANTINED = "post", "quarantined"


def publish_posts(lake: Lake, topic: Topic, every: str | None = None) -> StreamingQuery:
    """Publish one message for each incoming forum post."""
    payloads_df = messages.encode(lake.source.stream("forum_posts"))
    return sinks.start(
        topic.writer(payloads_df), lake.zone(catalog.LANDING) / "post_publisher", every
    )


def archive_posts(lake: Lake, topic: Topic, every: str | None = None) -> StreamingQuery:
    """Archive posts by arrival date and quarantine invalid messages with their raw payloads.

    Both are partitions of one table, so each micro-batch is decoded once and commits them together.
    """
    archive = lake.table(catalog.POST_ARCHIVE)
    is_post = F.isnotnull("post_id")
    archive_df = messages.decode(topic.read(EARLIEST, archive.folder)).withColumns(
        {
            "kind": F.when(is_post, _POST).otherwise(_QUARANTINED),
            "arrival_date": F.when(is_post, F.col("arrived_at").cast("date")),
            "payload": F.when(~is_post, F.col("payload")),
        }
    )
    return sinks.start_append_sink(archive, archive_df, every)


def read_archived_posts(lake: Lake) -> DataFrame:
    """Read the valid posts from the archive."""
    df = lake.table(catalog.POST_ARCHIVE).read()
    return df.filter(F.col("kind") == _POST).drop("kind", "payload")


def read_quarantined_messages(lake: Lake) -> DataFrame:
    """Read the archived messages that could not be decoded as posts."""
    df = lake.table(catalog.POST_ARCHIVE).read()
    return df.filter(F.col("kind") == _QUARANTINED).select(
        "message_id", "arrived_at", "payload"
    )


def report_health(lake: Lake, topic: Topic, every: str | None = None) -> StreamingQuery:
    """Maintain daily metrics on topic volume, undecodable messages and delivery latency."""
    report = lake.versioned(catalog.TOPIC_HEALTH)
    daily_metrics_df = (
        messages.decode(topic.read(EARLIEST, report.folder))
        .withColumn("delay", time_to_epoch(F.col("arrived_at")) - F.col("created_utc"))
        .groupBy(F.col("arrived_at").cast("date").alias("arrival_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.isnull("post_id")).alias("set_aside_count"),
            F.count_if(F.col("delay") > LATE_THRESHOLD_SECONDS).alias("late_count"),
            F.max("delay").alias("max_delay_sec"),
        )
    )
    return sinks.start_versioned_sink(
        report, daily_metrics_df, "complete", report.replace, every
    )
