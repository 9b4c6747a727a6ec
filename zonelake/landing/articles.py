"""Ingest full-text articles from search results, deduplicated across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.json_text import extract_text_array
from zonelake.functions.times import time_to_stamp
from zonelake.lake import Lake
from zonelake.landing import packages
from zonelake.landing.replies import get_latest_per_request, filter_successful
from zonelake.operators.joins import skew_safe_lookup
from zonelake.operators.ranking import keep_greatest
from zonelake.sources.downloads import filter_by_url_suffix
from zonelake.storage.scratch import materialize
from zonelake.vocabulary import find_matching_terms

# Default terms for tagging newly landed articles.
SEARCH_TERMS = ("anxiety",)


def extract_search_result_ids(responses: DataFrame) -> DataFrame:
    """Return the distinct `pmc_id` values from successful article searches."""
    ids = F.explode(extract_text_array("body", "esearchresult.idlist")).alias("pmc_id")
    return (
        filter_successful(responses, "article_search").select(ids).dropna().distinct()
    )


def get_archive_links(responses: DataFrame) -> DataFrame:
    """Return each search result's `archive_url` from its latest successful link response."""
    url = F.regexp_substr("body", F.lit(r"(?s)ftp://.*?\.tar\.gz"))
    links = get_latest_per_request(
        filter_successful(responses, "article_link").withColumn("archive_url", url)
    )
    return (
        links.filter("archive_url IS NOT NULL")
        .selectExpr("request AS pmc_id", "archive_url")
        .join(extract_search_result_ids(responses), "pmc_id", "left_semi")
    )


def with_latest_download(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add `download_id` and `fetched_at` from the latest download of each `archive_url`, if any."""
    archives = filter_by_url_suffix(downloads, packages.PACKAGE_SUFFIX)
    fetches = archives.selectExpr("url AS archive_url", "fetched_at", "download_id")
    latest_fetches = keep_greatest(
        fetches, ["archive_url"], ["fetched_at", "download_id"]
    )
    return skew_safe_lookup(links, latest_fetches, ["archive_url"])


def build_article_records(
    links: DataFrame, downloads: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Build a tagged record for each link whose latest download contains a parsable article."""
    # Select downloads on metadata columns first, so that only the selected packages are unpacked.
    fetched = with_latest_download(links, downloads).filter("download_id IS NOT NULL")
    selected = materialize(fetched.drop("archive_url"))
    articles = packages.parse_packages(
        downloads.join(selected, "download_id", "left_semi")
    )

    text = F.lower(F.concat_ws(" ", "title", "abstract", "body_text", "year_text"))
    tagged = articles.withColumn(
        "disorders_found", find_matching_terms(text, terms)
    ).drop("body_text")
    key = F.format_string(
        "data/json/pmc/pmc_%s_%s.json", "pmc_id", time_to_stamp(F.col("fetched_at"))
    )
    return tagged.join(selected, "download_id").withColumn("object_key", key)


def ingest_articles(lake: Lake, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """Land previously unseen articles, then record their IDs in the ledger.

    An article that is stored but missing from the ledger, after a crash between the two writes,
    also counts as seen. Failed articles are not recorded, so the next run retries them.
    """
    seen_ids = (
        lake.table(catalog.ARTICLE_LEDGER).read_or_empty().union(_read_stored_ids(lake))
    )
    links = get_archive_links(lake.feed("api_replies")).join(
        seen_ids, "pmc_id", "left_anti"
    )
    records = build_article_records(links, lake.feed("downloads"), terms)
    landed = lake.land(catalog.LANDED_ARTICLES, records)
    advance_ledger(lake)
    return landed


def advance_ledger(lake: Lake) -> None:
    """Append the stored article IDs that are missing from the ledger."""
    ledger = lake.table(catalog.ARTICLE_LEDGER)
    ledger.append(
        _read_stored_ids(lake).join(ledger.read_or_empty(), "pmc_id", "left_anti")
    )


def compute_ledger_outcomes(lake: Lake, landed: DataFrame) -> DataFrame:
    """Return the ingestion outcome of each article in the ledger or the search results.

    `landed` is the output of the run to report on. The `outcome` is landed, seen, or a retry
    reason: no_link, not_fetched or unusable.
    """
    responses = lake.feed("api_replies")
    links = with_latest_download(get_archive_links(responses), lake.feed("downloads"))
    ledger = (
        lake.table(catalog.ARTICLE_LEDGER)
        .read()
        .selectExpr("pmc_id", "true AS in_ledger")
    )
    outcome = (
        F.when(F.col("is_landed"), "landed")
        .when(F.col("in_ledger"), "seen")
        .when(F.isnull("archive_url"), "no_link")
        .when(F.isnull("download_id"), "not_fetched")
        .otherwise("unusable")
    )
    return (
        extract_search_result_ids(responses)
        .join(links, "pmc_id", "left")
        .join(landed.selectExpr("pmc_id", "true AS is_landed"), "pmc_id", "left")
        .join(ledger, "pmc_id", "full")
        .select(
            "pmc_id",
            outcome.alias("outcome"),
            F.isnotnull("in_ledger").alias("in_ledger"),
        )
    )


def _read_stored_ids(lake: Lake) -> DataFrame:
    return (
        lake.feed("pmc_articles")
        .selectExpr("trim(pmc_id) AS pmc_id")
        .dropna()
        .distinct()
    )
