"""Helpers for building small test inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake import statements
from zonelake.lake import Lake
from zonelake.schemas import RAW_TABLES, Schema, to_ddl

NOON = datetime(2025, 4, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_new_run_id(lake: Lake) -> Lake:
    """Return the same lake with a new run ID."""
    return replace(lake, run_id=uuid.uuid4().hex)


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from row mappings, filling missing columns with null."""
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows. `schema` is either a schema or the name of a raw feed."""
    schema = RAW_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def append_feed_rows(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a raw feed as a single new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(RAW_TABLES[table], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def evaluate_column_function(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results."""
    result: Column = function(F.col("value"))
    df = make_df(spark, {"value": data_type}, ({"value": value} for value in values))
    return [row["result"] for row in collect_rows(df.select(result.alias("result")))]


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_statement(name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in RAW_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(statements.load(name))).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _row_key(row: dict) -> tuple:
    return _sort_key(list(row.values()))


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return (True, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (True, float(f"{value:.7g}"))
    return (value is not None, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
