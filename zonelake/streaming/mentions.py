"""Streaming counts of disorder mentions in forum posts.

Posts are counted however late they arrive, so no stream uses a watermark. Counts are partially
aggregated before the shuffle, so a hot key (a disorder or a post) cannot overload a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake import catalog
from zonelake.analytics import forum
from zonelake.functions.times import epoch_to_hour
from zonelake.lake import Lake
from zonelake.streaming import sinks
from zonelake.streaming.messages import filter_valid_posts
from zonelake.streaming.topics import EARLIEST, Topic


def count_mentions(
    lake: Lake, topic: Topic, every: str | None = None, start: str = EARLIEST
) -> StreamingQuery:
    """Publish running totals after each micro-batch. The state is one row per disorder."""
    table = lake.versioned(catalog.MENTION_TOTALS)
    totals_df = forum.mention_totals(
        filter_valid_posts(topic.read(start, table.folder)), lake.source.vocabulary
    )
    return sinks.start_versioned_sink(
        table, totals_df, "complete", table.replace, every
    )


def count_distinct_posts(
    lake: Lake, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Publish distinct post counts per disorder, deduplicating redelivered and edited posts.

    The state store retains every (disorder, post) pair seen. Each micro-batch reads and writes
    only the state entries for its own keys.
    """
    table = lake.versioned(catalog.DISTINCT_POST_TOTALS)
    posts_df = filter_valid_posts(topic.read(EARLIEST, table.folder))
    mentions_df = forum.mentions(posts_df, lake.source.vocabulary).select(
        "disorder", "post_id"
    )
    distinct_df = mentions_df.mapInArrow(
        _deduplicate_within_batches, mentions_df.schema
    ).dropDuplicates()
    events_df = distinct_df.withColumn("is_first", F.lit(True)).union(
        mentions_df.select("*", F.lit(False))
    )
    totals_df = events_df.groupBy("disorder").agg(
        F.expr("count_if(is_first) AS post_count"),
        F.expr("count_if(NOT is_first) - count_if(is_first) AS repeat_count"),
    )
    return sinks.start_versioned_sink(
        table, totals_df, "complete", table.replace, every
    )


def tag_mentions(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Append each new post's disorders and matched terms to a feed for downstream consumers."""
    matches = lake.source.vocabulary.for_posts().matches_in(forum.post_text())
    tags_df = lake.source.stream("forum_posts").select(
        "post_id", "received_at", F.inline(matches)
    )
    return sinks.start_append_sink(lake.table(catalog.MENTION_FEED), tags_df, every)


def count_hourly(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain hourly mention counts by event time. Each micro-batch upserts only changed rows."""
    table = lake.versioned(catalog.HOURLY_MENTIONS)
    hour = epoch_to_hour(F.col("created_utc")).alias("hour_start")
    counts_df = forum.mention_totals(
        lake.source.stream("forum_posts"), lake.source.vocabulary, hour
    )
    return sinks.start_versioned_sink(table, counts_df, "update", table.upsert, every)


def alert_on_spikes(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain alerts for daily spikes in disorder mentions. Late posts can add or retract one."""
    table = lake.versioned(catalog.MENTION_SPIKES)
    daily_df = forum.count_daily_mentions(
        lake.source.stream("forum_posts"), lake.source.vocabulary
    )
    return sinks.start_versioned_sink(
        table,
        daily_df,
        "complete",
        lambda batch_df: table.replace(forum.detect_spikes(batch_df)),
        every,
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to reduce skew from heavily repeated posts.

    Streaming `dropDuplicates` only removes duplicates after the shuffle.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names).aggregate(
            []
        ).to_batches()
