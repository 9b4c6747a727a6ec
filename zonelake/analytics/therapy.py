"""Analyses of the trusted therapy rows, each of which covers an inclusive date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.operators.intervals import join_days_to_periods, merge_intervals
from zonelake.schemas import THERAPY_MEASURES

_DAYS_IN_YEAR = """1 + datediff(
    least(end_date, make_date(year, 12, 31)), greatest(start_date, make_date(year, 1, 1)))"""


def summarize_by_state_year(therapy: DataFrame) -> DataFrame:
    """Compute yearly means per state, weighting each row by its number of days in that year."""
    weighted_means = (
        F.expr(
            f"sum({measure} * days) / sum(days) FILTER (WHERE {measure} IS NOT NULL) AS {measure}_mean"
        )
        for measure in THERAPY_MEASURES
    )
    return (
        therapy.filter("state_name IS NOT NULL")
        .withColumn(
            "year", F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
        )
        .withColumn("days", F.expr(_DAYS_IN_YEAR))
        .groupBy("state_name", "year")
        .agg(F.count("*").alias("survey_rows"), *weighted_means)
    )


def compute_coverage_spans(therapy: DataFrame) -> DataFrame:
    """Merge each state's periods into contiguous spans, with the gap in days before each span."""
    periods = therapy.filter("state_name IS NOT NULL").selectExpr(
        "state_name",
        "unix_date(start_date) AS start",
        "unix_date(end_date) AS end",
        "1 AS weight",
    )
    previous_end = F.lag("end").over(Window.partitionBy("state_name").orderBy("start"))
    return merge_intervals(periods, ["state_name"], max_gap=1).select(
        "state_name",
        F.date_from_unix_date("start").alias("span_start"),
        F.date_from_unix_date("end").alias("span_end"),
        F.col("weight").alias("survey_rows"),
        (F.col("start") - previous_end - 1).alias("gap_days_before"),
    )


def join_period_mentions(therapy: DataFrame, daily_mentions: DataFrame) -> DataFrame:
    """Sum forum mentions per disorder and survey period, with the period's mean therapy share."""
    periods = therapy.groupBy("start_date", "end_date").agg(
        F.avg("therapy").alias("therapy_mean")
    )
    return (
        join_days_to_periods(
            daily_mentions, "post_date", periods, "start_date", "end_date"
        )
        .groupBy("start_date", "end_date", "disorder")
        .agg(
            F.sum("mention_count").alias("mention_count"),
            F.any_value("therapy_mean").alias("therapy_mean"),
        )
    )
