"""Ingest paper search results into the landing zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.cells import parse_iso_date
from zonelake.functions.json_text import extract_object_array
from zonelake.functions.text import join_with_commas
from zonelake.functions.times import time_to_stamp
from zonelake.lake import Lake
from zonelake.landing.replies import filter_successful, find_invalid_responses
from zonelake.operators.joins import exclude_existing_keys
from zonelake.operators.ranking import keep_first, top_k

NO_ID = "No ID available"
NO_TITLE = "No title available"

# Column -> (JSON key in a search hit, default when the key is missing).
HIT_KEYS = {
    "paper_id": ("paperId", NO_ID),
    "title": ("title", NO_TITLE),
    "publication_date": ("publicationDate", "No publicationDate available"),
    "abstract": ("abstract", "No abstract available"),
}


def flatten_hits(responses: DataFrame) -> DataFrame:
    """Flatten successful searches into one row per hit, with its `list_pos` and `object_key`."""
    # Variants distinguish a missing key from an explicit null; only missing keys get a default.
    field_types = {key: "variant" for key, _ in HIT_KEYS.values()} | {
        "authors": "variant"
    }
    hits = extract_object_array("body", "data", field_types)
    authors = F.col("hit.authors").try_cast("array<struct<name: string>>")["name"]
    fields = [
        F.expr(
            f"if(hit.{key} IS NULL, '{default}', try_cast(hit.{key} AS STRING)) AS {column}"
        )
        for column, (key, default) in HIT_KEYS.items()
    ]
    return (
        filter_successful(responses, "paper_search")
        .withColumn("object_key", _build_object_key())
        .select("*", F.posexplode(hits).alias("index", "hit"))
        .filter("hit IS NOT NULL")
        .select(
            "reply_id",
            F.expr("index + 1 AS list_pos"),
            F.expr("request AS keyword"),
            *fields,
            join_with_commas(authors).alias("authors"),
            "object_key",
            "fetched_at",
        )
    )


def select_recent_hits(hits: DataFrame, days: int = 7, per_day: int = 10) -> DataFrame:
    """Return the first distinct papers at most `days` days old, per keyword and search date."""
    dated_hits = hits.withColumns(
        {
            "search_date": F.col("fetched_at").cast("date"),
            "published_on": parse_iso_date(F.col("publication_date")),
        }
    )
    is_recent = F.datediff("search_date", "published_on").between(0, days)
    recent_hits = dated_hits.filter(is_recent & (F.col("paper_id") != NO_ID))

    group_keys = ["keyword", "search_date"]
    sort_order = ["fetched_at", "reply_id", "list_pos"]
    deduplicated = keep_first(recent_hits, [*group_keys, "paper_id"], sort_order)
    top_hits = top_k(deduplicated, group_keys, sort_order, per_day, "hit_no")
    return top_hits.select(*group_keys, "hit_no", "paper_id", "title", "published_on")


def ingest_papers(lake: Lake) -> DataFrame:
    """Land the hits from new search responses and record invalid responses as rejected."""
    responses = lake.feed("api_replies").filter("endpoint = 'paper_search'")
    table = lake.table(catalog.LANDED_PAPERS)
    if table.folder.exists():
        keyed_responses = responses.withColumn("object_key", _build_object_key())
        responses = exclude_existing_keys(
            keyed_responses, table.read(), table.spec.keys
        )
    lake.set_aside("ingest_scholar_papers", find_invalid_responses(responses))
    return lake.land(table.spec, flatten_hits(responses))


def _build_object_key() -> Column:
    pattern = "data/json/semantic_scholar/semantic_scholar_%s_%s.json"
    return F.format_string(pattern, "request", time_to_stamp(F.col("fetched_at")))
