"""Parse CSV files with varying headers into DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.binding import expand_struct
from zonelake.functions.cells import (
    first_four_digits,
    parse_date,
    parse_decimal,
    whole_number,
)
from zonelake.functions.csv_text import parse_csv, split_cells
from zonelake.functions.text import normalize_text

PREVALENCE = "prevalence"
THERAPY = "therapy"
REJECTED = "rejected"
UNREADABLE = "unreadable"

# Required headers that identify each layout. The first matching layout is used.
LAYOUT_SIGNATURES = {
    PREVALENCE: ["Entity", "Code", "Year"],
    THERAPY: ["Period", "Start", "End"],
}

# Headers from which a record's year can be derived, in order of preference.
YEAR_HEADERS = ["Year", "Period", "Start", "End"]


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's `payload`, adding `header`, `records`, `problem` and `layout` columns."""
    return with_layout(files.select("*", expand_struct(parse_csv("payload"))))


def with_layout(files: DataFrame) -> DataFrame:
    """Add the `layout` detected from `header`, marking files with a `problem` as unreadable."""
    layout = F.when(F.isnotnull("problem"), UNREADABLE)
    for name, signature in LAYOUT_SIGNATURES.items():
        layout = layout.when(
            F.size(F.array_except(F.lit(signature), "header")) == 0, name
        )
    return files.withColumn("layout", layout.otherwise(REJECTED))


def find_first_header(names: Iterable[str]) -> Column:
    """Return the first of `names` present in a file's `header`, or null."""
    return F.get(F.array_intersect(F.lit(list(names)), "header"), 0)


def position_of(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in `header`, or -1."""
    return (F.array_position("header", name) - 1).cast("int")


def get_header_positions(headers: Mapping[str, str]) -> Column:
    """Return the index of each requested header, so names are resolved only once per file."""
    return F.transform(F.lit(list(headers.values())), position_of)


def map_cells_to_columns(
    records: DataFrame, headers: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    """Extract one string column per header from `cells`, using the indices in `positions`.

    Empty or missing cells become null.
    """
    cell_exprs = [
        f"nullif(get(cells, positions[{index}]), '') AS `{column}`"
        for index, column in enumerate(headers)
    ]
    return records.selectExpr(*passthrough_columns, *cell_exprs)


def read_by_header(
    parsed_files: DataFrame, id_column: str, layout: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read records from all files with the given layout as strings, aligned by header name."""
    files = parsed_files.filter(F.col("layout") == layout).withColumn(
        "positions", get_header_positions(headers)
    )
    records = files.select(id_column, "positions", F.explode("records").alias("record"))
    return map_cells_to_columns(
        records.withColumn("cells", split_cells(F.col("record"))), headers, id_column
    )


def extract_records_with_year(parsed_files: DataFrame) -> DataFrame:
    """Explode readable files into records with `record_no`, `cells` and a nullable `year`.

    The year comes from `year_source`, the first of `YEAR_HEADERS` present in the file, even if
    that cell is empty. A file with no records produces one row with a null `record_no`.
    """
    year_header = find_first_header(YEAR_HEADERS)
    return (
        parsed_files.filter("problem IS NULL")
        .withColumn("year_source", F.coalesce(year_header, F.lit("none")))
        .withColumn("year_position", position_of(year_header))
        .select("*", F.posexplode_outer("records").alias("index", "record"))
        .withColumns(
            {"record_no": F.col("index") + 1, "cells": split_cells(F.col("record"))}
        )
        .withColumn("year", normalize_text(F.get("cells", "year_position")))
        .withColumn("year", _parse_year(F.col("year"), F.col("year_source")))
        .drop("payload", "records", "index", "record", "year_position")
    )


def compute_year_coverage(parsed_files: DataFrame, id_column: str) -> DataFrame:
    """Return the years each readable file covers. It needs at least one to be `publishable`."""
    grouped = extract_records_with_year(parsed_files).groupBy(id_column, "year_source")
    return grouped.agg(
        F.count("record_no").alias("record_count"),
        F.count("year").alias("dated_count"),
        F.sort_array(F.collect_set("year")).alias("years"),
        (F.count("year") > 0).alias("publishable"),
    )


def _parse_year(cell: Column, header: Column) -> Column:
    return (
        F.when(header == "Year", whole_number(parse_decimal(cell)))
        .when(header == "Period", first_four_digits(cell))
        .otherwise(F.year(parse_date(cell)))
    )
