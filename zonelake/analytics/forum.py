"""Disorder mention and author analytics for forum posts.

A post mentions a disorder if one of that disorder's terms is a substring of the post's lower-cased
title and body. Posts are not deduplicated. The tagging and counting functions support both
streaming and batch DataFrames.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions.text import null_as_empty
from zonelake.functions.times import epoch_to_date
from zonelake.storage.scratch import materialize
from zonelake.vocabulary import Vocabulary

# Theta sketches with 2**14 entries are exact up to that many authors, with about 1% error beyond.
_SKETCH_BITS = 14


def post_text() -> Column:
    """Concatenate and lower-case the title and body. A matched term may span both fields."""
    return F.lower(F.concat_ws(" ", null_as_empty("title"), null_as_empty("selftext")))


def extract_mentioned_disorders(vocabulary: Vocabulary) -> Column:
    """Return the distinct disorders mentioned in a post, in ascending order."""
    return vocabulary.for_posts().mentioned_in(post_text())


def mentions(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode each post into one row per mentioned `disorder`."""
    return posts.withColumn(
        "disorder", F.explode(extract_mentioned_disorders(vocabulary))
    )


def mention_totals(
    posts: DataFrame, vocabulary: Vocabulary, *group_cols: Column
) -> DataFrame:
    """Count mentions by disorder and any additional grouping columns."""
    grouped = mentions(posts, vocabulary).groupBy(*group_cols, "disorder")
    return grouped.agg(F.count("*").alias("mention_count"))


def count_daily_mentions(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count mentions by disorder and `post_date`, the post's UTC creation date."""
    return mention_totals(
        posts, vocabulary, epoch_to_date(F.col("created_utc")).alias("post_date")
    )


def detect_spikes(
    daily_counts: DataFrame, min_mentions: int = 5, factor: int = 2
) -> DataFrame:
    """Find days when a disorder's mentions reach `factor` times its prior seven-day mean."""
    date_window = Window.partitionBy("disorder").orderBy(F.unix_date("post_date"))
    prior_week_window = date_window.rangeBetween(-7, -1)
    day_count = F.col("mention_count")
    prior_week_count = F.col("week_before_count")
    return (
        daily_counts.filter("post_date IS NOT NULL")
        .withColumn(
            "week_before_count",
            F.coalesce(F.sum(day_count).over(prior_week_window), F.lit(0)),
        )
        .filter(
            (day_count >= min_mentions) & (7 * day_count >= factor * prior_week_count)
        )
    )


def compute_comentions(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute co-occurrence counts and `lift` for pairs of disorders mentioned in the same post.

    Posts are pre-aggregated by their set of disorders, so the size of later stages is bounded by
    the vocabulary rather than the number of posts.
    """
    set_counts = materialize(
        posts.groupBy(
            extract_mentioned_disorders(vocabulary).alias("disorders")
        ).count()
    )
    post_count = set_counts.agg(F.sum("count")).scalar()
    exploded = set_counts.withColumn("disorder_a", F.explode("disorders"))
    disorder_counts = exploded.groupBy("disorder_a").agg(
        F.sum("count").alias("a_count")
    )
    pair_counts = (
        exploded.withColumn("disorder_b", F.explode("disorders"))
        .filter("disorder_a < disorder_b")
        .groupBy("disorder_a", "disorder_b")
        .agg(F.sum("count").alias("both_count"))
    )
    lift = F.col("both_count") / F.col("a_count") * post_count / F.col("b_count")
    return (
        pair_counts.join(F.broadcast(disorder_counts), "disorder_a")
        .join(F.broadcast(disorder_counts.toDF("disorder_b", "b_count")), "disorder_b")
        .select(*pair_counts.columns, "a_count", "b_count", lift.alias("lift"))
    )


def estimate_distinct_authors(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Estimate distinct authors per disorder and month, with an 'All' rollup across months."""
    month = F.substring(epoch_to_date(F.col("created_utc")).cast("string"), 1, 7)
    monthly_sketches = (
        mentions(posts.filter("author IS NOT NULL"), vocabulary)
        .groupBy("disorder", month.alias("month_label"))
        .agg(
            F.count("*").alias("mention_count"),
            F.theta_sketch_agg(F.xxhash64("author"), _SKETCH_BITS).alias("authors"),
        )
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("authors", _SKETCH_BITS))
    return (
        monthly_sketches.withColumn(
            "month_label", F.explode(F.array("month_label", F.lit("All")))
        )
        .groupBy("disorder", "month_label")
        .agg(
            F.sum("mention_count").alias("mention_count"),
            estimate.alias("author_estimate"),
        )
    )


def estimate_frequent_authors(
    posts: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find heavy-hitter authors among posts with a non-null author.

    Returns every author with at least `min_share` of those posts, and none below
    `min_share - max_error`. Each task builds a frequent-items sketch, so posts are scanned once
    with no shuffle by author. A sketch with m counters has an error of at most 3.5 / m of the post
    count, here half of `max_error`.
    """
    num_counters = math.ceil(7 / max_error)
    threshold = min_share - max_error / 2
    max_candidates = math.ceil(1 / (min_share - max_error))
    # Merge sketches in two stages so that no task has to merge one from every input split.
    partial_sketches = (
        posts.filter("author IS NOT NULL")
        .groupBy(F.shiftright(F.spark_partition_id(), 8))
        .agg(
            F.expr(f"approx_top_k_accumulate(author, {num_counters}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all posts")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("n").alias("total_posts"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_posts"
        )
        .toDF("author", "post_estimate", "total_posts")
        .filter(F.col("post_estimate") >= F.col("total_posts") * threshold)
    )
