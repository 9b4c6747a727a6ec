"""Helpers for reading documents and labels, and joining operator results back to source rows.

Operators work on narrow rows to avoid shuffling text. Since IDs may be null or duplicated, a narrow
row identifies its document by `ROW_KEY`, a composite key of the ID and a content hash.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_check"]

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def category(value: Column | str) -> Column:
    """Cast a column to a string grouping key, replacing null with 'unknown'."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit("unknown"))


def row_key(*extra_key_cols: Column) -> list[Column]:
    """Build the `ROW_KEY` columns. Rows with the same ID, text and `extra_key_cols` share a key."""
    content_hash = F.xxhash64(
        text_or_empty(), F.col("doc_id").isNull(), *extra_key_cols
    )
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("row_id"),
        content_hash.alias("row_check"),
    ]


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `label`, 0 or 1, per `doc_id`, dropping other values and conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    means = valid_labels.groupBy(doc_id()).agg(F.avg("quality").alias("mean"))
    return means.filter("mean IN (0, 1)").selectExpr(
        "doc_id", "CAST(mean AS INT) AS label"
    )


def drop_by_row_key(
    docs: DataFrame, keys_to_drop: DataFrame, *extra_key_cols: Column
) -> DataFrame:
    """Return the documents whose `ROW_KEY` is not in `keys_to_drop`."""
    keyed_docs = docs.select(*row_key(*extra_key_cols), F.struct("*").alias("row"))
    return keyed_docs.join(keys_to_drop.select(ROW_KEY), ROW_KEY, "left_anti").select(
        "row.*"
    )


def select_unique_by_row_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one document for each `ROW_KEY` in `keys_to_keep`.

    Rows that share a key are deduplicated to the one whose other columns sort first as JSON.
    """
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))
    tie_break = F.to_json(F.col("row").withField("text", F.col("row.text").isNull()))
    deduplicated = keyed_docs.groupBy(ROW_KEY).agg(
        F.min_by("row", tie_break).alias("row")
    )
    return deduplicated.join(keys_to_keep.select(ROW_KEY), ROW_KEY, "left_semi").select(
        "row.*"
    )
