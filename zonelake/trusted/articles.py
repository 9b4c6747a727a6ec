"""Clean the two literature feeds: full-text articles and paper search hits."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.cells import parse_integer
from zonelake.functions.json_text import flatten_text
from zonelake.functions.paths import search_keyword, extract_timestamp_suffix
from zonelake.functions.text import join_with_commas, normalize_text, null_as_empty
from zonelake.lake import Lake
from zonelake.operators.ranking import keep_greatest
from zonelake.sources.tables import TableSource
from zonelake.storage.tables import TableSpec

log = logging.getLogger(__name__)

_TEXT_COLUMNS = ("title", "abstract")


def flag_usable_records(raw: DataFrame, id_column: str) -> DataFrame:
    """Flag records with an ID and an abstract as `usable`, and add the trimmed ID as `paper_id`."""
    is_usable = F.isnotnull(id_column) & F.isnotnull("abstract")
    return raw.withColumns({"usable": is_usable, "paper_id": F.trim(id_column)})


def filter_usable_records(raw: DataFrame, id_column: str) -> DataFrame:
    """Return the records that `flag_usable_records` marks as usable."""
    return flag_usable_records(raw, id_column).filter("usable").drop("usable")


def file_recency_order() -> list[Column | str]:
    """Return the sort keys that order landed JSON files by recency."""
    return [extract_timestamp_suffix("file_path", ".json"), "file_path"]


def clean_pmc(raw: DataFrame) -> DataFrame:
    """Return one normalised row per full-text article, from the latest file containing it."""
    latest = keep_greatest(
        filter_usable_records(raw, "pmc_id"), ["paper_id"], file_recency_order()
    )
    return _normalize_text_columns(latest).select(
        "paper_id",
        *_TEXT_COLUMNS,
        parse_integer(F.col("year_text")).alias("year"),
        join_with_commas("disorders_found").alias("disorders"),
    )


def get_latest_search_hits(raw: DataFrame) -> DataFrame:
    """Return the latest normalised search hit for each paper, including its `file_path`."""
    precedence = [
        *file_recency_order(),
        "abstract",
        "title",
        "authors",
        "publication_date",
    ]
    latest = keep_greatest(
        filter_usable_records(raw, "paper_id"), ["paper_id"], precedence
    )
    year = parse_integer(F.substring("publication_date", 1, 4))
    return (
        _normalize_text_columns(latest)
        .withColumn("year", year)
        .select(*catalog.CLEAN_PAPER_FIELDS, "file_path")
    )


def clean_scholar(raw: DataFrame) -> DataFrame:
    """Return one normalised row per paper, labelled with the keyword of its latest search."""
    return (
        get_latest_search_hits(raw)
        .withColumn("disorders", search_keyword("file_path"))
        .drop("file_path")
    )


def union_feeds(pmc: DataFrame, scholar: DataFrame) -> DataFrame:
    """Union the cleaned feeds with a `feed` source column, without deduplicating across them."""
    return scholar.withColumn("feed", F.lit("scholar")).unionByName(
        pmc.withColumn("feed", F.lit("pmc")), allowMissingColumns=True
    )


def clean_feeds(source: TableSource) -> DataFrame:
    """Compute all trusted articles from a source on demand."""
    pmc = source.read("pmc_articles")
    scholar = source.read("scholar_papers")
    return union_feeds(clean_pmc(pmc), clean_scholar(scholar))


def store_pmc(lake: Lake) -> DataFrame:
    """Overwrite the trusted table of full-text articles."""
    raw = lake.feed("pmc_articles")
    return _store(lake, catalog.PMC_ARTICLES, raw, clean_pmc(raw))


def store_scholar(lake: Lake) -> DataFrame:
    """Overwrite the trusted table of paper search hits."""
    raw = lake.feed("scholar_papers")
    return _store(lake, catalog.SCHOLAR_PAPERS, raw, clean_scholar(raw))


def _normalize_text_columns(records: DataFrame) -> DataFrame:
    flattened = records.withColumns(
        {name: null_as_empty(flatten_text(F.col(name))) for name in _TEXT_COLUMNS}
    )
    return flattened.withColumns({name: normalize_text(name) for name in _TEXT_COLUMNS})


def _store(
    lake: Lake, spec: TableSpec, raw: DataFrame, cleaned: DataFrame
) -> DataFrame:
    stored = lake.replace(spec, cleaned)
    if log.isEnabledFor(logging.INFO):
        cleaned_count = lake.rows_written[spec.path]
        log.info(
            "%s: %d raw rows, %d cleaned rows", spec.path, raw.count(), cleaned_count
        )
    return stored
