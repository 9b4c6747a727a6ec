"""Clean the prevalence and therapy statistics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.cells import (
    clamp_percentage,
    null_if_token,
    parse_date,
    parse_number,
    whole_number,
)
from zonelake.functions.paths import file_name, to_safe_partition_value
from zonelake.functions.text import normalize_text
from zonelake.lake import Lake
from zonelake.schemas import (
    PREVALENCE_HEADERS,
    PREVALENCE_MEASURES,
    THERAPY_HEADERS,
    THERAPY_MEASURES,
)
from zonelake.storage.scratch import Workspace
from zonelake.storage.tables import TableSpec

# Each partition adds an output file and a listing task per read, regardless of its row count. Up to
# this limit, each source file gets its own partition; above it, files are hashed into a fixed set.
MAX_DEDICATED_PARTITIONS = 256
_NUM_SHARED_PARTITIONS = 32


def normalize_null_tokens(raw_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace tokens such as 'NA' and '' with null in the given columns."""
    return raw_df.withColumns({name: null_if_token(F.col(name)) for name in columns})


def deduplicate_records(raw_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Deduplicate records within each file. Records differing in case or padding stay distinct."""
    return normalize_null_tokens(raw_df, columns).distinct()


def judge_prevalence(records: DataFrame) -> DataFrame:
    """Normalise and parse prevalence columns. Flag rows with a code or a year as `usable`."""
    text_exprs = {name: normalize_text(name) for name in ("entity", "entity_code")}
    flagged_df = (
        records.withColumnRenamed("year_text", "year")
        .withColumns({**text_exprs, "year": parse_number(F.col("year"))})
        .withColumn("year", whole_number(F.col("year")))
        .withColumn("usable", F.expr("entity_code IS NOT NULL OR year IS NOT NULL"))
    )
    parsed_df = _parse_measures(flagged_df, PREVALENCE_MEASURES)
    return parsed_df.withColumn(
        "total_percentage", clamp_percentage(F.col("total_percentage"))
    )


def judge_therapy(records: DataFrame) -> DataFrame:
    """Normalise and parse therapy columns. Flag rows with `end_date >= start_date` as `usable`."""
    text_columns = [name for name in THERAPY_HEADERS if name not in THERAPY_MEASURES]
    flagged_df = (
        records.withColumns({name: normalize_text(name) for name in text_columns})
        .withColumnsRenamed({"start_text": "start_date", "end_text": "end_date"})
        .withColumns(
            {name: parse_date(F.col(name)) for name in ("start_date", "end_date")}
        )
        .withColumn("usable", F.expr("(end_date >= start_date) IS TRUE"))
    )
    parsed_df = _parse_measures(flagged_df, THERAPY_MEASURES)
    return parsed_df.withColumns(
        {name: clamp_percentage(F.col(name)) for name in THERAPY_MEASURES}
    )


def type_prevalence(records: DataFrame) -> DataFrame:
    """Return the parsed rows that `judge_prevalence` flags as usable."""
    return judge_prevalence(records).filter("usable").drop("usable")


def type_therapy(records: DataFrame) -> DataFrame:
    """Return the parsed rows that `judge_therapy` flags as usable."""
    return judge_therapy(records).filter("usable").drop("usable")


def clean_prevalence(raw_df: DataFrame) -> DataFrame:
    """Deduplicate, parse and filter raw prevalence rows for the trusted zone."""
    return type_prevalence(deduplicate_records(raw_df, PREVALENCE_HEADERS))


def clean_prevalence_with_duplicates(raw_df: DataFrame) -> DataFrame:
    """Clean prevalence rows without the deduplication shuffle. Use when duplicates are harmless."""
    return type_prevalence(normalize_null_tokens(raw_df, PREVALENCE_HEADERS))


def clean_therapy(raw_df: DataFrame) -> DataFrame:
    """Deduplicate, parse and filter raw therapy rows for the trusted zone."""
    return type_therapy(deduplicate_records(raw_df, THERAPY_HEADERS))


def store_prevalence(lake: Lake) -> DataFrame:
    """Overwrite the trusted prevalence table."""
    cleaned_df = clean_prevalence(lake.feed("prevalence_rows"))
    return store_by_source(lake, catalog.PREVALENCE, cleaned_df)


def store_therapy(lake: Lake) -> DataFrame:
    """Overwrite the trusted therapy table."""
    return store_by_source(
        lake, catalog.THERAPY, clean_therapy(lake.feed("therapy_rows"))
    )


def store_by_source(lake: Lake, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Overwrite a trusted table, writing each source file's rows to a single partition."""
    with Workspace(lake.spark) as workspace:
        df = workspace.save(df)
        within_limit = (
            df.select("source_file").distinct().count() <= MAX_DEDICATED_PARTITIONS
        )
        partition_fn = (
            _dedicated_partition_name if within_limit else _shared_partition_name
        )
        output_df = df.withColumn("source", partition_fn(F.col("source_file")))
        return lake.replace(spec, output_df).drop("source")


def read_source(lake: Lake, spec: TableSpec, source_file: str) -> DataFrame:
    """Read one file's rows from a table written by `store_by_source`, using partition pruning."""
    path = F.lit(source_file)
    partition_filter = F.col("source").isin(
        _dedicated_partition_name(path), _shared_partition_name(path)
    )
    return (
        lake.table(spec)
        .read()
        .filter(partition_filter & (F.col("source_file") == path))
        .drop("source")
    )


def _dedicated_partition_name(source_file: Column) -> Column:
    return to_safe_partition_value(file_name(source_file))


def _shared_partition_name(source_file: Column) -> Column:
    return F.concat(
        F.lit("shared-"), F.pmod(F.xxhash64(source_file), _NUM_SHARED_PARTITIONS)
    )


def _parse_measures(records: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse all measures in one expression to keep the query plan and generated code small."""
    parsed_df = records.withColumn(
        "_numbers", F.transform(F.array(*measures), parse_number)
    )
    measure_exprs = {
        name: F.col("_numbers")[index] for index, name in enumerate(measures)
    }
    return parsed_df.withColumns(measure_exprs).drop("_numbers")
