"""Trends and comparisons on the current prevalence table, which has one row per entity and year.

A window partition for one series therefore has one row per year, regardless of raw data volume.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.exploitation.by_disorder import prevalence_by_disorder
from zonelake.exploitation.by_geography import COUNTRY, with_continent
from zonelake.operators.ranking import top_k
from zonelake.schemas import DISORDER_COLUMNS
from zonelake.session import get_shuffle_partitions
from zonelake.storage.scratch import materialize
from zonelake.trusted.merges import release_order

SERIES_KEYS = ["entity", "disorder"]

_YEARS_PER_BLOCK = 10_000


def unpivot_series(prevalence: DataFrame) -> DataFrame:
    """Unpivot to one row per entity, disorder and year, dropping null percentages."""
    unpivoted = prevalence_by_disorder(
        prevalence.select("entity", "year", *DISORDER_COLUMNS)
    )
    return unpivoted.filter("percentage IS NOT NULL").select(
        *SERIES_KEYS, "year", "percentage"
    )


def compute_year_over_year(prevalence: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute the year-over-year change and moving mean by calendar year, not by row offset."""
    year_window = Window.partitionBy(SERIES_KEYS).orderBy("position")
    prior_year_window = year_window.rangeBetween(-1, -1)
    moving_window = year_window.rangeBetween(1 - window_years, 0)
    return (
        unpivot_series(prevalence.repartition("entity"))
        .withColumn("position", F.col("year").cast("bigint"))
        .withColumns(
            {
                "yearly_change": F.col("percentage")
                - F.max("percentage").over(prior_year_window),
                "moving_mean": F.avg("percentage").over(moving_window),
                "values_in_mean": F.count("*").over(moving_window).cast("int"),
            }
        )
        .drop("position")
    )


def get_top_entities(prevalence: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` countries by prevalence for each disorder and year.

    Regions have no entity code and are excluded.
    """
    series = unpivot_series(prevalence.filter("entity_code IS NOT NULL"))
    sort_order = [F.desc("percentage"), "entity"]
    ranked = top_k(series, ["disorder", "year"], sort_order, top_n, "list_pos")
    return ranked.select("disorder", "year", "list_pos", "entity", "percentage")


def interpolate_missing_years(prevalence: DataFrame) -> DataFrame:
    """Fill missing years within each series by linear interpolation.

    A single invalid year can create a gap of millions of years. To avoid skew, gaps are filled in
    blocks, and all blocks after the first are repartitioned across tasks.
    """
    year_window = Window.partitionBy(SERIES_KEYS).orderBy("year")
    years_to_next = F.lead("year").over(year_window).cast("bigint") - F.col("year")
    gaps = unpivot_series(prevalence.repartition("entity")).withColumns(
        {
            "years_to_next": F.coalesce(years_to_next, F.lit(1)),
            "rise": F.lead("percentage").over(year_window) - F.col("percentage"),
        }
    )
    block_starts = F.expr(
        f"explode(sequence(0, years_to_next - 1, {_YEARS_PER_BLOCK}))"
    )
    blocks = materialize(gaps.withColumn("first_step", block_starts))
    remaining_blocks = blocks.filter("first_step > 0").repartition(
        get_shuffle_partitions(gaps), *SERIES_KEYS, "first_step"
    )
    steps_sql = f"sequence(first_step, least(first_step + {_YEARS_PER_BLOCK}, years_to_next) - 1)"
    return (
        blocks.filter("first_step = 0")
        .union(remaining_blocks)
        .withColumn("step", F.explode(F.expr(steps_sql)))
        .selectExpr(
            *SERIES_KEYS,
            "CAST(year + step AS INT) AS year",
            "if(step = 0, percentage, percentage + rise * step / years_to_next) AS percentage",
            "step > 0 AS is_filled",
        )
    )


def roll_up_by_continent(prevalence: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate each disorder by continent and year, with 'All' subtotals over either or both."""
    enriched = with_continent(prevalence, "entity", places, COUNTRY)
    unpivoted = prevalence_by_disorder(enriched).filter("percentage IS NOT NULL")
    # Each entity belongs to one continent and has one value per year, so partial aggregates by
    # year and by entity can be combined into every subtotal, including distinct entity counts.
    group_cols = ["disorder", "continent"]
    partial_aggs = unpivoted.groupingSets(
        [[*group_cols, "year"], [*group_cols, "entity"]], *group_cols, "year", "entity"
    ).agg(
        F.expr("count(*) AS value_count"),
        F.expr("sum(percentage) AS total"),
        F.expr("min(percentage) AS least"),
        F.expr("max(percentage) AS greatest"),
    )
    return (
        partial_aggs.withColumn(
            "continent", F.explode(F.array("continent", F.lit("All")))
        )
        .groupBy(
            *group_cols, F.expr("coalesce(CAST(year AS STRING), 'All') AS year_label")
        )
        .agg(
            F.expr("sum(value_count) AS value_count"),
            F.expr("sum(if(year IS NULL, 1, value_count)) AS entity_count"),
            F.expr("sum(total) / sum(value_count) AS mean_percentage"),
            F.expr("min(least) AS min_percentage"),
            F.expr("max(greatest) AS max_percentage"),
        )
    )


def compute_unemployment_correlations(
    prevalence: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Compute each measure's Pearson correlation with unemployment; null if either is constant."""
    measures = [*DISORDER_COLUMNS, "suicide_deaths_rate"]
    pairs = prevalence.unpivot(
        ["entity", "unemployment"], measures, "measure", "value"
    ).dropna()
    has_variance = F.expr(
        "min(value) < max(value) AND min(unemployment) < max(unemployment)"
    )
    stddev_product = F.stddev_pop("value") * F.stddev_pop("unemployment")
    correlation = F.when(
        has_variance, F.try_divide(F.covar_pop("value", "unemployment"), stddev_product)
    )
    return (
        pairs.groupBy("entity", "measure")
        .agg(F.count("*").alias("pair_count"), correlation.alias("correlation"))
        .filter(F.col("pair_count") >= min_pairs)
    )


def build_revision_history(prevalence: DataFrame) -> DataFrame:
    """Build the version history (SCD Type 2) of each prevalence value across all releases.

    Rows are pre-aggregated so that each window partition has only one row per release.
    """
    key_cols = ["entity", "year", "disorder"]
    release_window = Window.partitionBy("entity", "year").orderBy(release_order())
    per_release = (
        prevalence.filter("entity IS NOT NULL AND year IS NOT NULL")
        .groupBy("entity", "year", "source_file")
        .agg(*(F.max(column).alias(column) for column in DISORDER_COLUMNS))
        .withColumn("release_no", F.row_number().over(release_window))
    )
    version_window = Window.partitionBy(key_cols).orderBy("release_no")
    return (
        prevalence_by_disorder(per_release)
        .filter("percentage IS NOT NULL")
        .withColumn("previous", F.lag("percentage").over(version_window))
        .filter("percentage IS DISTINCT FROM previous")
        .select(
            *key_cols,
            F.row_number().over(version_window).alias("version_no"),
            "percentage",
            F.col("source_file").alias("from_file"),
            F.lead("source_file").over(version_window).alias("until_file"),
        )
    )


def estimate_quantiles(prevalence: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile per disorder and year over all releases."""

    def summarize_column(column: str) -> Column:
        estimates = F.percentile_approx(
            column, [0.05, 0.5, 0.95], math.ceil(1 / rank_error)
        )
        return F.struct(
            F.count(column).alias("value_count"), estimates.alias("at")
        ).alias(column)

    rows_with_year = prevalence.filter("year IS NOT NULL")
    yearly_stats = rows_with_year.groupBy("year").agg(
        *map(summarize_column, DISORDER_COLUMNS)
    )
    return (
        prevalence_by_disorder(yearly_stats)
        .select("disorder", "year", "percentage.*")
        .filter("value_count > 0")
        .selectExpr("* EXCEPT (at)", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95")
    )
