"""Clean whole CSV files according to the layout detected from each header."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.cells import null_if_token
from zonelake.functions.csv_text import join_cells, split_cells
from zonelake.functions.text import normalize_text
from zonelake.lake import Lake
from zonelake.operators.ranking import keep_greatest
from zonelake.schemas import PREVALENCE_HEADERS, THERAPY_HEADERS, Schema
from zonelake.session import get_shuffle_partitions
from zonelake.sources import csv_files
from zonelake.sources.downloads import filter_by_url_suffix
from zonelake.storage.scratch import Workspace, materialize
from zonelake.storage.tables import TableSpec
from zonelake.trusted import statistics


class Layout(NamedTuple):
    name: str
    headers: Mapping[str, str]
    type_records: Callable[[DataFrame], DataFrame]
    # Schema of the cells after `type_records`, in the same order as `headers`.
    fields: Schema
    # The downloads-only table, then the feed of stored releases and the combined table.
    table: TableSpec
    releases: str
    all_files: TableSpec


LAYOUTS = (
    Layout(
        csv_files.PREVALENCE,
        PREVALENCE_HEADERS,
        statistics.type_prevalence,
        catalog.PREVALENCE_FIELDS,
        catalog.DOWNLOADED_PREVALENCE,
        "prevalence_rows",
        catalog.PREVALENCE,
    ),
    Layout(
        csv_files.THERAPY,
        THERAPY_HEADERS,
        statistics.type_therapy,
        catalog.THERAPY_FIELDS,
        catalog.DOWNLOADED_THERAPY,
        "therapy_rows",
        catalog.THERAPY,
    ),
)


def clean_layout(
    parsed: DataFrame, layout: Layout, file_id_column: str = "download_id"
) -> DataFrame:
    """Return cleaned rows from the files matching `layout`, with `record_no` and raw `cells`.

    Records are deduplicated within each file on all cells, including those in extra columns.
    """
    files = parsed.filter(F.col("layout") == layout.name)
    files = files.withColumn(
        "positions", csv_files.get_header_positions(layout.headers)
    )
    padding = F.array_repeat(F.lit(0), F.size("header"))
    padded = F.zip_with(
        split_cells(F.col("col")), padding, lambda cell, _: null_if_token(cell)
    )
    records = files.select(
        file_id_column, "positions", "header", F.posexplode("records")
    )
    deduplicated = records.groupBy(
        file_id_column, "positions", padded.alias("cells")
    ).agg(F.expr("min(pos) + 1L AS record_no"))
    passthrough_columns = [file_id_column, "record_no", "positions", "cells"]
    return layout.type_records(
        csv_files.map_cells_to_columns(
            deduplicated, layout.headers, *passthrough_columns
        )
    )


def clean_layout_cells(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows from `clean_layout` with all `cells` cleaned, in source column order.

    Each cell is a struct of `text_value`, `number_value` and `date_value`; at most one is non-null.
    """
    fields = list(layout.fields.items())

    def clean_cell(cell: Column, position: Column) -> Column:
        field_index = F.array_position("positions", position).cast("int") - 1

        def get_typed_value(*dtypes: str) -> Column:
            values = (
                F.col(name) if dtype in dtypes else F.lit(None)
                for name, dtype in fields
            )
            return F.get(F.array(*values), field_index).cast(dtypes[0])

        is_typed = F.get(
            F.lit([dtype != "string" for _, dtype in fields]), field_index
        ).eqNullSafe(True)
        return F.struct(
            F.when(~is_typed, normalize_text(cell)).alias("text_value"),
            get_typed_value("double", "int").alias("number_value"),
            get_typed_value("date").alias("date_value"),
        )

    records = clean_layout(parsed, layout)
    return records.select(
        "download_id", "record_no", F.transform("cells", clean_cell).alias("cells")
    )


def store_csv_downloads(lake: Lake) -> DataFrame:
    """Clean and store files with known layouts, quarantine the rest, and return per-file counts."""
    parsed = materialize(_parse(filter_by_url_suffix(lake.feed("downloads"), ".csv")))
    lake.replace(catalog.QUARANTINED_CSV, parsed.filter("reason IS NOT NULL"))
    stored = [
        lake.replace(layout.table, clean_layout(parsed, layout)) for layout in LAYOUTS
    ]

    stored_rows = reduce(DataFrame.union, (df.select("download_id") for df in stored))
    stored_counts = stored_rows.groupBy("download_id").agg(
        F.count("*").alias("rows_kept")
    )
    files = parsed.select("download_id", "layout", "rows_read")
    return files.join(stored_counts, "download_id", "left").fillna({"rows_kept": 0})


def store_with_all_columns(lake: Lake) -> DataFrame:
    """Store each cleaned download as a CSV file with its original header, and return its cells."""
    parsed = materialize(
        _parse(filter_by_url_suffix(lake.feed("downloads"), ".csv")).drop("payload")
    )
    rejected = parsed.filter("reason IS NOT NULL").select("download_id", "reason")
    lake.set_aside("clean_csv_all_columns", rejected)
    records = materialize(
        reduce(
            DataFrame.union, (clean_layout_cells(parsed, layout) for layout in LAYOUTS)
        )
    )
    files = parsed.select("download_id", "layout", "header")
    lake.table(catalog.CLEANED_CSV_FILES).replace(_serialize_csv_files(records, files))

    cells = records.join(files, "download_id").select("*", F.posexplode("cells"))
    return cells.selectExpr(
        *("download_id", "layout", "record_no"),
        *("pos + 1 AS column_no", "header[pos] AS column_name", "col.*"),
    )


def read_landed_csv_files(lake: Lake) -> DataFrame:
    """Read the landed CSV downloads, with their object key as `source_file`."""
    objects = lake.table(catalog.LANDED_OBJECTS).read_or_empty()
    return objects.filter("source_type = 'CSV'").withColumnRenamed(
        "object_key", "source_file"
    )


def store_all_statistics(lake: Lake) -> DataFrame:
    """Rebuild both trusted statistics tables from the stored releases and the landed CSV files.

    When files share a name, the download with the highest ID supersedes the others and any stored
    release rows. Returns the quarantined files.
    """

    def store_layout(layout: Layout, lake: Lake) -> None:
        releases = lake.feed(layout.releases).join(
            landed_file_names, "source_file", "left_anti"
        )
        stored = layout.type_records(
            statistics.deduplicate_records(releases, layout.headers)
        )
        landed = clean_layout(parsed, layout, "source_file").select(stored.columns)
        statistics.store_by_source(lake, layout.all_files, stored.union(landed))

    with Workspace(lake.spark) as workspace:
        latest = keep_greatest(
            read_landed_csv_files(lake), ["source_file"], ["download_id"]
        )
        parsed = workspace.save(_parse(latest, "source_file"))
        landed_file_names = workspace.save(parsed.select("source_file"))
        lake.run_together(*(partial(store_layout, layout) for layout in LAYOUTS))
        return lake.replace(
            catalog.QUARANTINED_RELEASES, parsed.filter("reason IS NOT NULL")
        )


def _parse(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the CSV files. Only rejected files have a `reason` and retain their `payload`."""
    reason = F.when(
        F.col("layout") == csv_files.REJECTED, "the header shows no known layout"
    )
    parsed = (
        csv_files.parse_files(
            files.select("download_id", "url", "payload", *passthrough_columns)
        )
        .withColumn("reason", F.coalesce("problem", reason))
        .withColumn("payload", F.when(F.isnotnull("reason"), F.col("payload")))
        .withColumn(
            "rows_read", F.when(F.isnull("problem"), F.size("records").cast("bigint"))
        )
    )
    return parsed.drop("problem")


def _serialize_csv_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Serialize each file to one CSV string in `value`; it was also one value when downloaded."""

    def format_cell(cell: Column) -> Column:
        date = F.date_format(cell["date_value"], "dd/MM/yyyy")
        number = F.regexp_replace(cell["number_value"].cast("string"), r"\.0\z", "")
        return F.coalesce(cell["text_value"], number, date)

    line = F.struct(
        "record_no", join_cells(F.transform("cells", format_cell)).alias("text")
    )
    # File creation dominates the cost, so repartition across all tasks even if the files are small.
    file_lines = records.select("download_id", line.alias("line"))
    file_lines = file_lines.repartition(
        get_shuffle_partitions(records), "download_id"
    ).groupBy("download_id")
    bodies = file_lines.agg(F.sort_array(F.collect_list("line"))["text"].alias("lines"))
    text = F.concat_ws("\n", join_cells(F.col("header")), "lines")
    return bodies.join(files, "download_id").withColumn("value", text)
