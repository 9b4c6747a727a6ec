"""Dashboard queries that run against a directory of raw tables.

Queries about the published layout first publish to a scratch lake. The others are computed
directly from the raw tables. To query an existing lake, use `Dashboard(PublishedTables(lake))`.
"""

from pyspark.sql import DataFrame, SparkSession

from zonelake.dashboard.tables import DerivedTables, PublishedTables
from zonelake.dashboard.views import Dashboard
from zonelake.exploitation import by_disorder
from zonelake.lake import Lake
from zonelake.sources.tables import TableSource


def entity_options(
    spark: SparkSession, data_dir: str, disorder: str | None = None
) -> DataFrame:
    """List the countries and regions that can be selected for each disorder's trend chart."""
    return _build_derived_dashboard(spark, data_dir).entity_options(disorder)


def prevalence_trend(
    spark: SparkSession,
    data_dir: str,
    disorder: str | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Return the prevalence time series per disorder and country, numbered in plot order.

    Values are not aggregated across labels or releases, so a year may have several points. All
    series are returned unless filtered by `disorder` or `entity`.
    """
    return _build_derived_dashboard(spark, data_dir).prevalence_trend(disorder, entity)


def latest_articles(
    spark: SparkSession, data_dir: str, disorder: str | None = None
) -> DataFrame:
    """Return each disorder's article count and five latest articles, with display titles."""
    return _build_derived_dashboard(spark, data_dir).latest_articles(disorder)


def articles_per_year(
    spark: SparkSession, data_dir: str, disorder: str | None = None
) -> DataFrame:
    """Count articles by disorder and publication year for the bar chart."""
    return _build_derived_dashboard(spark, data_dir).articles_per_year(disorder)


def dataset_browser(
    spark: SparkSession, data_dir: str, disorder: str | None = None
) -> DataFrame:
    """List each disorder's MRI and EEG datasets, with fields formatted for display."""
    return _build_derived_dashboard(spark, data_dir).dataset_browser(disorder)


def mention_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank disorders by the number of posts that mention them, recomputed from the full history.

    Unlike the live totals, this applies the current vocabulary to all historical posts.
    """
    return _build_derived_dashboard(spark, data_dir).mention_leaderboard()


def disorder_evidence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per disorder summarising prevalence, articles, datasets and forum mentions.

    Disorders without data are included to expose coverage gaps in the lake.
    """
    return _build_derived_dashboard(spark, data_dir).evidence_profile()


def _build_derived_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard(DerivedTables(TableSource(spark, data_dir)))
