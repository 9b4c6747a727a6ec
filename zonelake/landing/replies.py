"""Filter and validate API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.json_text import is_json
from zonelake.operators.ranking import keep_greatest

_SUCCESS_CONDITION = "http_status <=> 200"


def filter_successful(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the HTTP 200 responses from `endpoint`."""
    return responses.filter(F.col("endpoint") == endpoint).filter(_SUCCESS_CONDITION)


def get_latest_per_request(responses: DataFrame) -> DataFrame:
    """Return the latest response per request, with no fallback to older ones if it is invalid."""
    return keep_greatest(responses, ["request"], ["fetched_at", "reply_id"])


def get_failure_reason() -> Column:
    """Return the reason a response is invalid, or null if it is valid.

    Every endpoint except `article_link` is expected to return JSON.
    """
    is_malformed = (F.col("endpoint") != "article_link") & ~is_json("body")
    return (
        F.when(F.isnull("http_status"), "no answer")
        .when(
            ~F.expr(_SUCCESS_CONDITION),
            F.format_string("HTTP status %s", "http_status"),
        )
        .when(F.isnull("body"), "no body")
        .when(is_malformed, "the body is not JSON")
    )


def find_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the `reply_id` and `reason` of each failed or unparsable response."""
    return responses.select("reply_id", get_failure_reason().alias("reason")).filter(
        "reason IS NOT NULL"
    )
