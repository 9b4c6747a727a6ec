"""Read a folder of arbitrarily large CSV files with varying headers.

Each file is read as LF-delimited lines, in blocks distributed across tasks, and parsed with the
`csv_text` grammar. Results are therefore independent of file size, and no file is loaded as a
single value. Lines are only sorted for files with a line break inside a quoted cell or a repeated
header.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonelake.functions import csv_text
from zonelake.sources import csv_files
from zonelake.sources.files import FileSet
from zonelake.storage.scratch import Workspace, materialize


class _RecordSet(NamedTuple):
    files: DataFrame
    records: DataFrame
    is_header: Column


@dataclass(frozen=True)
class CsvFolder:
    """A snapshot of the CSV files in a folder. EOF is treated as a line break."""

    files: FileSet

    def records(self, layout: str, headers: Mapping[str, str]) -> DataFrame:
        """Return `file_path` and the requested columns from all files with the given layout."""
        positions = csv_files.get_header_positions(headers).alias("positions")

        def extract_data_rows(record_set: _RecordSet) -> DataFrame:
            matching_files = record_set.files.filter(F.col("layout") == layout)
            df = record_set.records.join(
                matching_files.select("file_path", "first", positions), "file_path"
            )
            df = df.filter("record <> ''").filter(~record_set.is_header)
            with_cells = df.withColumn("cells", csv_text.split_cells(F.col("record")))
            return csv_files.map_cells_to_columns(with_cells, headers, "file_path")

        return reduce(DataFrame.union, map(extract_data_rows, self._parts))

    def unreadable_files(self) -> DataFrame:
        """Return `file_path` and `problem` for malformed files, which produce no records."""
        files = reduce(
            DataFrame.union, (record_set.files for record_set in self._parts)
        )
        return files.filter("problem IS NOT NULL").select("file_path", "problem")

    @cached_property
    def _parts(self) -> list[_RecordSet]:
        """Split files into an order-independent record set and, if needed, an ordered one.

        In the first set, each line is a record and only one line per file matches the header.
        """
        lines = self.files.lines()
        records = lines.withColumn("record", _strip_trailing_cr(F.col("line")))
        files = materialize(_inspect_headers(records))
        needs_sort = F.expr("is_utf8 AND (NOT is_closed OR header_lookalikes > 1)")
        record_sets = [
            _RecordSet(
                files.filter(~needs_sort), records, F.expr("record = first.record")
            )
        ]
        if not files.filter(needs_sort).isEmpty():
            merged = _merge_multiline_records(
                lines.join(files.filter(needs_sort), "file_path", "left_semi")
            )
            is_header = F.expr("place = first.place")
            record_sets.append(
                _RecordSet(materialize(_inspect_headers(merged)), merged, is_header)
            )
        return record_sets


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _inspect_headers(records: DataFrame) -> DataFrame:
    """Return each file's `first` record, `header`, `problem` and `layout`."""
    record = F.col("record")
    unquoted = F.replace(record, F.lit('"'))
    signature_matches = (
        F.least(*map(unquoted.contains, names))
        for names in csv_files.LAYOUT_SIGNATURES.values()
    )
    files = records.groupBy("file_path").agg(
        F.count_if(F.greatest(*signature_matches)).alias("header_lookalikes"),
        F.min(F.when(record != "", F.struct("block", "place", record))).alias("first"),
        F.bool_and(csv_text.quotes_are_closed(record)).alias("is_closed"),
        F.bool_and(F.is_valid_utf8(record)).alias("is_utf8"),
        F.max(csv_text.count_cells(record)).alias("widest"),
    )
    error_msg = (
        F.when(~F.col("is_utf8"), csv_text.NOT_UTF8)
        .when(~F.col("is_closed"), csv_text.OPEN_QUOTE)
        .when(F.isnull("header"), csv_text.NO_HEADER)
        .when(F.col("widest") > F.size("header"), csv_text.TOO_MANY_FIELDS_ERROR)
    )
    files = files.withColumn("header", csv_text.split_cells(F.col("first.record")))
    return csv_files.with_layout(files.withColumn("problem", error_msg))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records that may span multiple lines.

    Whether a line ends inside a quoted cell depends on whether it starts inside one. Both initial
    states are propagated within each block, then across blocks to resolve the actual state.
    """
    line = F.col("line")
    block_keys = ["file_path", "block"]
    block_window = Window.partitionBy(block_keys).orderBy("place")
    file_window = Window.partitionBy("file_path").orderBy("block")
    line_by_state = {"from_outside": line, "from_inside": F.concat(F.lit('"'), line)}
    ends_in_quotes = {
        state: ~csv_text.quotes_are_closed(text)
        for state, text in line_by_state.items()
    }

    def select_by_start_state(name_template: str) -> Column:
        outside, inside = (
            F.col(name_template.format(state)) for state in line_by_state
        )
        return F.when(F.col("entered_inside"), inside).otherwise(outside)

    with Workspace(lines.sparkSession) as workspace:
        lines = workspace.save(
            _accumulate_quote_state(lines.withColumns(ends_in_quotes), block_window)
        )
        blocks = lines.groupBy(block_keys).agg(
            *(F.max_by(state, "place").alias(state) for state in line_by_state),
            *(
                F.count_if(~F.col(state)).alias(f"ends_{state}")
                for state in line_by_state
            ),
        )
        record_count = select_by_start_state("ends_{}")
        block_offsets = (
            _accumulate_quote_state(blocks, file_window)
            .withColumn(
                "entered_inside", F.lag("from_outside", 1, False).over(file_window)
            )
            .select(
                *block_keys,
                "entered_inside",
                (F.sum(record_count).over(file_window) - record_count).alias("earlier"),
                F.sum(record_count)
                .over(Window.partitionBy("file_path"))
                .alias("complete"),
            )
        )
        is_record_end = (~select_by_start_state("{}")).cast("int")
        record_index = (
            F.col("earlier") + F.sum(is_record_end).over(block_window) - is_record_end
        )
        indexed_lines = lines.join(
            workspace.save(block_offsets), block_keys
        ).withColumn("number", record_index)
        # An unterminated quote spans the rest of the file, so avoid collecting those lines.
        is_complete = F.col("number") < F.col("complete")
        sorted_lines = F.sort_array(
            F.collect_list(F.when(is_complete, F.struct("block", "place", line)))
        )
        text = F.when(
            is_complete, _strip_trailing_cr(F.array_join(sorted_lines["line"], "\n"))
        )
        records = indexed_lines.groupBy("file_path", "number", "complete").agg(
            text.otherwise('"').alias("record")
        )
        return materialize(records.selectExpr("*", "0L AS block", "number AS place"))


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the per-row `from_outside` and `from_inside` quote states with cumulative ones.

    Each transition preserves the state, toggles it, or resets it to a fixed value.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(window)
    start_states = {"from_outside": F.lit(False), "from_inside": F.lit(True)}
    end_states = {
        name: F.coalesce(last_reset, start) != flipped
        for name, start in start_states.items()
    }
    with_parity = transitions.withColumn(
        "flipped", F.count_if(outside & ~inside).over(window) % 2 == 1
    )
    return with_parity.withColumns(end_states).drop("flipped")
