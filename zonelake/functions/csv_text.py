"""Parse RFC 4180 CSV text into arrays of records and cells.

Spark's CSV reader operates on files, aligns columns by position and silently repairs malformed
quoting. Downloads are stored as rows, each has its own header, and malformed ones must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions.binding import let
from zonelake.functions.text import try_decode_utf8

# Parse failure reasons.
NOT_UTF8 = "not UTF-8"
OPEN_QUOTE = "a quote is left open"
NO_HEADER = "no header"
TOO_MANY_FIELDS_ERROR = "a record has more fields than the header"

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quote is special only at the start of a cell.
_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}'
_RECORD = rf"{_CELL}(?:,{_CELL})*+"


def quotes_are_closed(text: Column) -> Column:
    """Check whether every quoted cell in the CSV text has a closing quote."""
    return ~text.contains('"') | text.rlike(rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z")


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, skipping empty lines. Assumes all quotes are closed."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"\G({_RECORD})(?:\r?\n|\z)"), 1), ""
    )


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CELL}),"), 1
    )
    unquoted = F.transform(raw_cells, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def join_cells(cells: Column) -> Column:
    """Serialise cells as a CSV record, quoting where needed. Nulls are written as empty cells."""

    def quote_if_needed(cell: Column) -> Column:
        escaped = F.replace(cell, F.lit('"'), F.lit('""'))
        return F.when(
            cell.rlike('[,"\r\n]'), F.format_string('"%s"', escaped)
        ).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")


def count_cells(record: Column) -> Column:
    """Count the cells in a record."""
    quote_aware_count = F.regexp_count(
        F.concat(record, F.lit(",")), F.lit(rf"\G{_CELL},")
    )
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    trailing_text = F.regexp_extract(cell, pattern, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, trailing_text)).otherwise(
        cell
    )


def parse_csv(payload: Column | str) -> Column:
    """Parse a CSV payload into a struct of `header` cells, data `records` and `problem`.

    `problem` holds the failure reason, or null on success. A leading byte-order mark is ignored,
    and a record may have fewer cells than the header.
    """

    def build_result(text: Column, records: Column, header: Column) -> Column:
        column_count = F.array_size(header)
        failure_reason = (
            F.when(F.isnull(text), NOT_UTF8)
            .when(F.isnull(records), OPEN_QUOTE)
            .when(F.isnull(header), NO_HEADER)
            .when(
                F.exists(records, lambda record: count_cells(record) > column_count),
                TOO_MANY_FIELDS_ERROR,
            )
        )
        data_records = F.slice(records, 2, F.array_size(records))
        return F.struct(
            header.alias("header"),
            data_records.alias("records"),
            failure_reason.alias("problem"),
        )

    def parse_records(text: Column, records: Column) -> Column:
        return let(
            split_cells(F.get(records, 0)),
            lambda header: build_result(text, records, header),
        )

    def parse_text(text: Column) -> Column:
        records = F.when(quotes_are_closed(text), split_records(text))
        return let(records, lambda bound_records: parse_records(text, bound_records))

    return let(
        F.regexp_replace(try_decode_utf8(payload), r"\A\x{FEFF}", ""), parse_text
    )
