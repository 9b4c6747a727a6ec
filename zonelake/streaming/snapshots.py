"""Daily snapshots of the running mention totals.

Totals are computed from a small stored table of daily counts. Each run decodes messages only from
the earliest day with a stale message count onward, which is normally just the most recent day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.analytics.forum import extract_mentioned_disorders
from zonelake.lake import Lake
from zonelake.streaming.messages import decode
from zonelake.vocabulary import Vocabulary


def compute_daily_counts(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return mention and message counts for every disorder on every `arrival_date`.

    Messages are pre-aggregated by their set of disorders, so only a few rows are exploded.
    """
    mentioned = F.when(F.isnotnull("post_id"), extract_mentioned_disorders(vocabulary))
    return (
        decode(messages)
        .groupBy(_arrival_date(), mentioned.alias("mentioned"))
        .count()
        .withColumn("disorder", F.explode(vocabulary.for_posts().disorder_array()))
        .groupBy("arrival_date", "disorder")
        .agg(
            F.expr(
                "sum(if(array_contains(mentioned, disorder), count, 0)) AS mention_count"
            ),
            F.expr("sum(count) AS message_count"),
        )
    )


def compute_running_totals(daily_counts: DataFrame) -> DataFrame:
    """Return cumulative end-of-day mention totals. Each window partition has one row per day."""
    running_total = F.sum("mention_count").over(
        Window.partitionBy("disorder").orderBy("arrival_date")
    )
    totals = daily_counts.select(
        F.col("arrival_date").alias("snapshot_date"),
        "disorder",
        running_total.alias("mention_count"),
    )
    return totals.filter("mention_count > 0")


def find_first_uncounted_day(
    messages: DataFrame, daily_counts: DataFrame
) -> date | None:
    """Return the earliest day missing or stale in `daily_counts`, without reading payloads."""
    arrival_counts = messages.groupBy(_arrival_date()).agg(
        F.count("*").alias("message_count")
    )
    uncounted = arrival_counts.join(
        daily_counts, ["arrival_date", "message_count"], "left_anti"
    )
    return uncounted.agg(F.min("arrival_date")).first()[0]


def store_snapshots(lake: Lake, day: date | None = None) -> DataFrame:
    """Write the snapshot for `day` (all days if None) and return every stored snapshot."""
    messages = lake.feed("topic_messages")
    daily_table = lake.versioned(catalog.DAILY_MENTIONS)
    if start_date := find_first_uncounted_day(messages, daily_table.read()):
        recent_messages = messages.filter(F.col("arrived_at") >= start_date)
        daily_table.upsert(
            compute_daily_counts(recent_messages, lake.source.vocabulary)
        )

    totals = compute_running_totals(daily_table.read())
    if day is not None:
        totals = totals.filter(F.col("snapshot_date") == day)
    table = lake.table(catalog.MENTION_SNAPSHOTS)
    table.replace_partitions(totals)
    return table.read_or_empty()


def _arrival_date() -> Column:
    return F.col("arrived_at").cast("date").alias("arrival_date")
