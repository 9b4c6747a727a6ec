"""Merging and joining closed intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: float
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart.

    Input and output have the key columns and the numeric columns `start`, `end` and `weight`;
    weights are summed. Intervals that start in the same slot of width `max_gap` always merge, so
    they are pre-aggregated before the shuffle. The window then processes at most one row per time
    slot for each key, however skewed the input is.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        merge_within_slots(intervals, keys, max_gap)
        .withColumn("_opens", F.col("start") - prev_max_end > max_gap)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(*_interval_aggregates())
        .drop("_run")
    )


def merge_within_slots(
    intervals: DataFrame, keys: Sequence[str], width: float
) -> DataFrame:
    """Merge intervals that share their keys and start in the same `slot`. Supports streaming."""
    slot = F.floor(F.col("start") / width).alias("slot")
    return intervals.groupBy(*keys, slot).agg(*_interval_aggregates())


def _interval_aggregates() -> list[Column]:
    agg_funcs = {"start": F.min, "end": F.max, "weight": F.sum}
    return [agg_func(column).alias(column) for column, agg_func in agg_funcs.items()]


def join_days_to_periods(
    days: DataFrame, date_col: str, periods: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row of `days` to every period that contains its date, with inclusive bounds.

    Each period is exploded into one row per month it overlaps, which turns the range join into an
    equi-join on the month.
    """
    months = F.sequence(
        F.trunc(start_col, "month"),
        F.trunc(end_col, "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return (
        days.withColumn("_month", F.trunc(date_col, "month"))
        .join(periods.withColumn("_month", F.explode(months)), "_month")
        .filter(F.col(date_col).between(F.col(start_col), F.col(end_col)))
        .drop("_month")
    )
