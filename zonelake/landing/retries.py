"""Determine which failed requests the downloader should retry, and when."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.lake import Lake
from zonelake.landing.replies import get_failure_reason
from zonelake.operators.joins import skew_safe_lookup
from zonelake.storage.scratch import materialize

# Transient client errors: Request Timeout and Too Many Requests.
RETRYABLE_CLIENT_ERRORS = [408, 429]

_REQUEST_KEYS = ["endpoint", "request"]


def find_failing_requests(responses: DataFrame) -> DataFrame:
    """Summarize the failures since the last success for requests whose latest attempt failed."""
    sort_key = F.struct("fetched_at", "reply_id").alias("moment")
    # Materialize so that bodies are parsed only once; later steps need just these columns.
    attempts = materialize(
        responses.select(
            *_REQUEST_KEYS,
            sort_key,
            "http_status",
            get_failure_reason().alias("problem")
        )
    )
    last_success = (
        attempts.filter("problem IS NULL")
        .groupBy(_REQUEST_KEYS)
        .agg(F.max("moment").alias("good"))
    )
    failures = skew_safe_lookup(
        attempts.filter("problem IS NOT NULL"), last_success, _REQUEST_KEYS
    )
    # Spark splits a skewed join key only if no aggregation on the same key follows in the plan.
    return (
        materialize(failures.filter("good IS NULL OR moment > good"))
        .groupBy(_REQUEST_KEYS)
        .agg(
            F.count("*").alias("failed_attempts"),
            F.max("moment.fetched_at").alias("last_tried_at"),
            F.max_by("http_status", "moment").alias("http_status"),
            F.max_by("problem", "moment").alias("problem"),
        )
    )


def with_retry_decision(
    failing_requests: DataFrame, max_attempts: int = 5, backoff_seconds: int = 2
) -> DataFrame:
    """Add `next_step` (retry, refused or exhausted) and, for retries, `retry_at`.

    The backoff grows linearly with each failure, so that a rate-limited service can recover.
    """
    status = F.col("http_status")
    attempts = F.col("failed_attempts")
    next_step = (
        F.when(
            status.between(400, 499) & ~status.isin(RETRYABLE_CLIENT_ERRORS), "refused"
        )
        .when(attempts >= max_attempts, "exhausted")
        .otherwise("retry")
    )
    retry_at = F.timestamp_add("SECOND", attempts * backoff_seconds, "last_tried_at")
    return failing_requests.withColumns(
        {"next_step": next_step, "retry_at": F.when(next_step == "retry", retry_at)}
    )


def plan_retries(lake: Lake) -> DataFrame:
    """Overwrite the downloader's failing requests table, based on initial attempts and retries."""
    failing_requests = find_failing_requests(
        lake.feed("api_replies").union(lake.feed("retry_replies"))
    )
    return lake.replace(catalog.FAILING_REQUESTS, with_retry_decision(failing_requests))
