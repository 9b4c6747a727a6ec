"""Sessionize each author's posts to detect flooding that inflates the mention counts.

Spark's session windows need a watermark to update a table, which would drop late posts. Instead,
the state holds each author's first post time, last post time and post count per time slot, where
a slot is as long as the session gap. A batch reads and writes only the slots its posts fall in,
regardless of the author's history size. Adjacent slots are merged into sessions at read time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake import catalog
from zonelake.functions.times import epoch_to_time
from zonelake.lake import Lake
from zonelake.operators.intervals import merge_intervals, merge_within_slots
from zonelake.streaming import sinks

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 1_800


def track_sessions(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain session state. A late-arriving post may extend a session or merge two sessions."""
    table = lake.versioned(catalog.AUTHOR_ACTIVITY)
    posts_with_author = lake.source.stream("forum_posts").filter("author IS NOT NULL")
    intervals = posts_with_author.selectExpr(
        "author", "created_utc AS start", "created_utc AS end", "1L AS weight"
    )
    slots = merge_within_slots(intervals, ["author"], SESSION_GAP_SECONDS)
    return sinks.start_versioned_sink(table, slots, "update", table.upsert, every)


def read_sessions(lake: Lake) -> DataFrame:
    """Return all sessions, including those still open."""
    slots = lake.versioned(catalog.AUTHOR_ACTIVITY).read().drop("slot")
    return merge_intervals(slots, ["author"], SESSION_GAP_SECONDS).select(
        "author",
        epoch_to_time(F.col("start")).alias("first_post_at"),
        epoch_to_time(F.col("end")).alias("last_post_at"),
        F.col("weight").alias("post_count"),
    )
