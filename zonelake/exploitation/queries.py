"""Publishing jobs that run against a directory of raw tables.

Each job loads the trusted zone of a new scratch lake, publishes from it, and returns the rows read
back from the published table.
"""

from pyspark.sql import DataFrame, SparkSession

from zonelake.exploitation import by_geography
from zonelake.lake import Lake
from zonelake.sources.tables import TableSource
from zonelake.trusted import statistics


def publish_prevalence_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each prevalence file by entity and year, and publish it by continent and year.

    Suicide rates are summed and the other measures averaged for regional analysis. Files without
    any year are reported in the `set_aside` table.
    """
    lake = Lake.scratch(spark, data_dir)
    statistics.store_prevalence(lake)
    return by_geography.publish_prevalence(lake)


def publish_therapy_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the therapy rows partitioned by continent and year, like the prevalence summaries.

    The year is the first one in the period text, and the continent is looked up by state.
    """
    lake = Lake.scratch(spark, data_dir)
    statistics.store_therapy(lake)
    return by_geography.publish_therapy(lake)


def publish_csv_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all downloaded CSV records that have a year, partitioned by continent and year.

    Headers and cells pass through unchanged, so schemas that the trusted zone does not support,
    and columns that it drops, can still be queried by location and year.
    """
    return by_geography.publish_downloads(Lake.scratch(spark, data_dir))


def unmapped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries and states in the statistics that are missing from the continent lookup.

    Their rows are published under the continent 'Unknown'. The row and file counts help
    prioritise additions to the lookup.
    """
    source = TableSource(spark, data_dir)
    prevalence_df = statistics.clean_prevalence(source.read("prevalence_rows"))
    therapy_df = statistics.clean_therapy(source.read("therapy_rows"))
    return by_geography.unmapped_places(
        prevalence_df, therapy_df, source.read("places")
    )
