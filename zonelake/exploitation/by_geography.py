"""Statistics partitioned by continent and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.cells import first_four_digits
from zonelake.functions.text import empty_as_null, normalize_text
from zonelake.lake import Lake
from zonelake.sources import csv_files
from zonelake.sources.downloads import filter_by_url_suffix
from zonelake.storage.scratch import materialize

COUNTRY, STATE = "country", "state"
UNKNOWN_CONTINENT = "Unknown"

# Candidate headers for the place column of a CSV file, in priority order.
PLACE_HEADERS = ["State", "Entity", "Code"]

_PLACE_JOIN_KEYS = ["place_kind", "place"]


def with_continent(
    df: DataFrame, place_col: str, places_df: DataFrame, place_kind: str
) -> DataFrame:
    """Add a `continent` column by looking up `place_col`, defaulting to 'Unknown'.

    `place_kind` disambiguates names that are both a country and a state.
    """
    filtered_places_df = places_df.filter(F.col("place_kind") == place_kind)
    lookup_df = filtered_places_df.select(F.col("place").alias(place_col), "continent")
    return df.join(lookup_df, place_col, "left").fillna(
        {"continent": UNKNOWN_CONTINENT}
    )


def summarize_by_country_year(prevalence_df: DataFrame) -> DataFrame:
    """Aggregate by file, entity and year, summing the suicide rate and averaging other measures.

    Rows with a null entity or year are kept and form their own groups.
    """
    return prevalence_df.groupBy("source_file", "entity", "year").agg(
        F.expr("coalesce(sum(suicide_deaths_rate), 0) AS total_suicide_deaths_rate"),
        *(F.avg(name).alias(f"{name}_mean") for name in catalog.AVERAGED_MEASURES),
        F.count("*").alias("record_count"),
    )


def unmapped_places(
    prevalence_df: DataFrame, therapy_df: DataFrame, places_df: DataFrame
) -> DataFrame:
    """Return row and file counts for places missing from the lookup, which map to 'Unknown'."""
    countries_df = prevalence_df.select(F.lit(COUNTRY), "entity", "source_file")
    states_df = therapy_df.select(F.lit(STATE), "state_name", "source_file")
    return (
        countries_df.union(states_df)
        .toDF(*_PLACE_JOIN_KEYS, "source_file")
        .filter("place IS NOT NULL")
        .groupBy(_PLACE_JOIN_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .join(places_df, _PLACE_JOIN_KEYS, "left_anti")
    )


def enrich_csv_records(parsed_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Add `year` and `continent` to CSV records of any schema, leaving their values unchanged."""
    place_header = csv_files.find_first_header(PLACE_HEADERS)
    files_df = parsed_df.withColumns(
        {
            "place_kind": F.when(place_header == "State", STATE).otherwise(COUNTRY),
            "place_position": csv_files.position_of(place_header),
        }
    )
    return (
        csv_files.extract_records_with_year(files_df)
        .withColumn(
            "place", normalize_text(empty_as_null(F.get("cells", "place_position")))
        )
        .join(places_df, _PLACE_JOIN_KEYS, "left")
        .fillna({"continent": UNKNOWN_CONTINENT})
        .select(*catalog.CSV_BY_GEOGRAPHY.columns)
    )


def find_files_without_years(
    df: DataFrame, file_id_col: str = "source_file"
) -> DataFrame:
    """Return the files whose `year` is null in every row, along with the skip reason."""
    counts_df = df.groupBy(file_id_col).agg(F.count("year").alias("dated_rows"))
    return counts_df.filter("dated_rows = 0").select(
        file_id_col, F.lit("no row has a year")
    )


def publish_prevalence(lake: Lake) -> DataFrame:
    """Overwrite the published country-year summaries using the trusted statistics."""
    summary_df = materialize(
        summarize_by_country_year(lake.table(catalog.PREVALENCE).read())
    )
    lake.set_aside(
        "publish_prevalence_by_geography", find_files_without_years(summary_df)
    )
    valid_df = summary_df.dropna(subset=["entity", "year"])
    enriched_df = with_continent(valid_df, "entity", lake.feed("places"), COUNTRY)
    return lake.replace(catalog.PREVALENCE_BY_GEOGRAPHY, enriched_df)


def publish_therapy(lake: Lake) -> DataFrame:
    """Overwrite the published therapy rows, deriving the year from `period_text` only."""
    therapy_df = lake.table(catalog.THERAPY).read()
    therapy_df = therapy_df.withColumn("year", first_four_digits("period_text"))
    lake.set_aside("publish_therapy_by_geography", find_files_without_years(therapy_df))
    dated_df = therapy_df.filter("year IS NOT NULL")
    enriched_df = with_continent(dated_df, "state_name", lake.feed("places"), STATE)
    return lake.replace(catalog.THERAPY_BY_GEOGRAPHY, enriched_df)


def publish_downloads(lake: Lake) -> DataFrame:
    """Overwrite the published records of all downloaded CSV files, regardless of schema."""
    parsed_df = csv_files.parse_files(
        filter_by_url_suffix(lake.feed("downloads"), ".csv")
    )
    records_df = materialize(enrich_csv_records(parsed_df, lake.feed("places")))
    lake.set_aside(
        "publish_csv_by_geography", find_files_without_years(records_df, "download_id")
    )
    return lake.replace(catalog.CSV_BY_GEOGRAPHY, records_df.filter("year IS NOT NULL"))
