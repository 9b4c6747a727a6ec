"""Parse potentially malformed JSON and JSON Lines files into DataFrames."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.binding import expand_struct, let
from zonelake.functions.cells import parse_decimal, whole_number
from zonelake.functions.json_text import is_json, parse_object, parse_objects
from zonelake.functions.text import ASCII_WHITE_SPACE, try_decode_utf8
from zonelake.schemas import Schema


class JsonField(NamedTuple):
    """A top-level key of a JSON object and the data type of its value."""

    name: str
    kind: str


# Lake column -> JSON field in a paper export.
PAPER_JSON_FIELDS = {
    "paper_id": JsonField("paperId", "string"),
    "title": JsonField("title", "string"),
    "authors": JsonField("authors", "string"),
    "year": JsonField("year", "int"),
}

SKIP_LINE = "skip_line"
ABANDON_FILE = "abandon_file"
INVALID_JSON_REASON = "not one complete UTF-8 JSON document"


def is_valid_document(payload: Column | str) -> Column:
    """Check whether the payload is a single complete UTF-8 JSON value."""
    return let(try_decode_utf8(payload), is_json)


def read_documents(
    files_df: DataFrame, id_column: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Return one row per object from files containing a JSON object or an array of objects.

    An invalid file produces no rows, even if its leading objects are complete.
    """
    objects = let(
        try_decode_utf8("payload"), lambda text: parse_objects(text, _fields(fields))
    )
    records_df = files_df.select(id_column, F.explode(objects).alias("record"))
    return records_df.filter("record IS NOT NULL").select(
        id_column, *_build_field_columns(fields)
    )


def read_lines(
    files_df: DataFrame,
    id_column: str,
    fields: Mapping[str, JsonField],
    on_error: str = SKIP_LINE,
) -> DataFrame:
    """Return one row per line that is exactly one JSON object. Blank lines are ignored.

    Any other line is skipped; with `ABANDON_FILE`, so is the rest of its file. Each row includes
    its `line_no` and a `before_first_error` flag.
    """
    if on_error not in (SKIP_LINE, ABANDON_FILE):
        raise ValueError(f"Unknown policy for bad lines: {on_error!r}")

    def parse_line(line: Column) -> Column:
        text = try_decode_utf8(
            F.encode(F.btrim(line, F.lit(ASCII_WHITE_SPACE)), "ISO-8859-1")
        )
        record = let(text, lambda json_text: parse_object(json_text, _fields(fields)))
        return F.struct(record.alias("record"), line.rlike(r"\S").alias("is_filled"))

    def with_first_error(parsed_lines: Column) -> Column:
        is_malformed = F.transform(
            parsed_lines, lambda line: line["is_filled"] & F.isnull(line["record"])
        )
        return F.struct(
            parsed_lines["record"].alias("records"),
            F.array_position(is_malformed, True).alias("first_error"),
        )

    # Latin-1 preserves every byte, so invalid UTF-8 affects only the line that contains it.
    parsed_lines = F.transform(
        F.split(F.decode("payload", "ISO-8859-1"), "\n"), parse_line
    )
    records_df = (
        files_df.select(id_column, expand_struct(let(parsed_lines, with_first_error)))
        .select(
            id_column, "first_error", F.posexplode("records").alias("index", "record")
        )
        .filter("record IS NOT NULL")
        .select(
            id_column,
            F.expr("index + 1 AS line_no"),
            *_build_field_columns(fields),
            F.expr("first_error = 0 OR index < first_error AS before_first_error"),
        )
    )
    return (
        records_df.filter("before_first_error")
        if on_error == ABANDON_FILE
        else records_df
    )


def _fields(fields: Mapping[str, JsonField]) -> Schema:
    """Build the schema used to parse the JSON fields.

    String fields accept any JSON value. Other types are parsed as variants, so a type mismatch
    nulls only that value.
    """
    return {
        field.name: "string" if field.kind == "string" else "variant"
        for field in fields.values()
    }


def _build_field_columns(fields: Mapping[str, JsonField]) -> list[Column]:
    def cast_field(field: JsonField) -> Column:
        raw_value = F.col("record")[field.name]
        if field.kind == "int":
            # A plain cast would coerce true to 1 and truncate 2019.7 to 2019.
            return whole_number(parse_decimal(raw_value.try_cast("string")))
        return raw_value.try_cast(field.kind)

    return [cast_field(field).alias(column) for column, field in fields.items()]
