"""Run the streaming jobs to completion over a directory of raw tables.

Each query writes to a new scratch lake and returns the stored output. To run a job continuously or
resume it from a checkpoint, call it directly with your own `Lake`.
"""

from pyspark.sql import DataFrame, SparkSession

from zonelake import catalog
from zonelake.dashboard.tables import PublishedTables
from zonelake.dashboard.views import Dashboard
from zonelake.lake import Lake
from zonelake.schemas import POST_FIELDS
from zonelake.sources.tables import TableSource
from zonelake.streaming import delivery, mentions, messages, scans, sessions, snapshots
from zonelake.streaming.topics import EARLIEST, FolderTopic


def stream_publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each incoming forum post to the post topic as one JSON message.

    The archiver and counters consume the topic independently. Returns the published messages with
    their decoded values.
    """
    lake = Lake.scratch(spark, data_dir)
    output = TableSource(spark, lake.landing)
    delivery.publish_posts(lake, FolderTopic(output)).awaitTermination()
    published = messages.decode(output.read("topic_messages"))
    return published.selectExpr(*POST_FIELDS, "CAST(payload AS STRING) AS message")


def stream_archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every post on the topic exactly once, by arrival date, for later reprocessing.

    Messages that cannot be decoded as posts are quarantined with their raw payload.
    """
    lake = Lake.scratch(spark, data_dir)
    delivery.archive_posts(lake, FolderTopic(lake.source)).awaitTermination()
    return delivery.read_archived_posts(lake)


def stream_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily metrics on topic volume, undecodable messages and delivery latency.

    These reveal a broken or lagging producer before it is noticeable in the mention counts.
    """
    lake = Lake.scratch(spark, data_dir)
    delivery.report_health(lake, FolderTopic(lake.source)).awaitTermination()
    return lake.versioned(catalog.TOPIC_HEALTH).read()


def stream_mention_counts(
    spark: SparkSession, data_dir: str, start: str = EARLIEST
) -> DataFrame:
    """Maintain live all-time counts of the posts that mention each disorder.

    Complete totals are published after each batch, so a polling dashboard never sees a partial
    update and replays are idempotent. `start` controls whether a new counter consumes the backlog.
    """
    lake = Lake.scratch(spark, data_dir)
    mentions.count_mentions(
        lake, FolderTopic(lake.source), start=start
    ).awaitTermination()
    return lake.versioned(catalog.MENTION_TOTALS).read()


def live_mention_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live counter, then rank its totals as the dashboard does on each poll."""
    lake = Lake.scratch(spark, data_dir)
    mentions.count_mentions(lake, FolderTopic(lake.source)).awaitTermination()
    return Dashboard(PublishedTables(lake)).mention_leaderboard()


def stream_distinct_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live totals that count each post once, deduplicating redeliveries and edits.

    `repeat_count` shows how much duplicates inflate the raw totals.
    """
    lake = Lake.scratch(spark, data_dir)
    mentions.count_distinct_posts(lake, FolderTopic(lake.source)).awaitTermination()
    return lake.versioned(catalog.DISTINCT_POST_TOTALS).read()


def snapshot_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store end-of-day snapshots of the running mention totals.

    The live counter holds only current totals; these snapshots provide the history.
    """
    return snapshots.store_snapshots(Lake.scratch(spark, data_dir))


def stream_tag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each post's disorders and matched terms to a feed for downstream consumers."""
    lake = Lake.scratch(spark, data_dir)
    mentions.tag_mentions(lake).awaitTermination()
    return lake.table(catalog.MENTION_FEED).read()


def stream_hourly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain mention counts per disorder and event-time hour, for intraday activity charts.

    A late-arriving post updates the hour in which it was created.
    """
    lake = Lake.scratch(spark, data_dir)
    mentions.count_hourly(lake).awaitTermination()
    return lake.versioned(catalog.HOURLY_MENTIONS).read()


def stream_mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the days on which a disorder's mentions spiked relative to the preceding week.

    A spike is five or more mentions and at least twice that week's daily mean.
    """
    lake = Lake.scratch(spark, data_dir)
    mentions.alert_on_spikes(lake).awaitTermination()
    return lake.versioned(catalog.MENTION_SPIKES).read()


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's posts into sessions with inactivity gaps of at most 30 minutes.

    Long, dense sessions reveal flooding that inflates the mention counts.
    """
    lake = Lake.scratch(spark, data_dir)
    sessions.track_sessions(lake).awaitTermination()
    return sessions.read_sessions(lake)


def stream_scan_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate MRI files on arrival and track each subject's latest scan and validation result.

    This surfaces a corrupt download immediately, ahead of the next day's inventory.
    """
    lake = Lake.scratch(spark, data_dir)
    scans.track_scans(lake).awaitTermination()
    return lake.versioned(catalog.SCAN_STATES).read()
