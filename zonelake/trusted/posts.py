"""Deduplicate and compact the forum post archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.times import epoch_to_date
from zonelake.lake import Lake


def get_latest_versions(posts: DataFrame) -> DataFrame:
    """Return each post's last received version, delivery count and first/last delivery times."""
    version = F.struct(
        "received_at", "selftext", "title", "author", "url", "created_utc"
    )
    return (
        posts.groupBy("post_id")
        .agg(
            F.max(version).alias("latest"),
            F.count("*").alias("delivery_count"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("post_id", "latest.*", "delivery_count", "first_received_at")
        .withColumnRenamed("received_at", "last_received_at")
        .withColumn("created_date", epoch_to_date(F.col("created_utc")))
    )


def compact_posts(lake: Lake) -> DataFrame:
    """Overwrite the compacted table, partitioned by creation month and time-sorted within files."""
    table = lake.table(catalog.COMPACTED_POSTS)
    latest = get_latest_versions(lake.feed("forum_posts"))
    table.replace(latest.withColumn("created_month", F.trunc("created_date", "month")))
    return table.read().drop("created_month")
