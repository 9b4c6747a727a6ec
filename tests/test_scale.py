"""Scalability tests that simulate large inputs by scaling down Spark's size thresholds."""

import re

import pytest
from pyspark.sql import functions as F

from tests.events import SCALED_DOWN_CONF, force_evaluation, capture_metrics
from tests.support import make_df, session_settings, collect_tuples
from zonelake import catalog
from zonelake.analytics import coauthors, prevalence
from zonelake.models.regression import forecast
from zonelake.queries import QUERIES
from zonelake.schemas import RAW_TABLES

ROWS = 9_000

# Synthetic feeds, as SQL expressions over `id` and `key`. A third of all rows share one hot key.
SKEWED_FEEDS = {
    "forum_posts": {
        "post_id": "key",
        "title": "'anxiety'",
        "created_utc": "id",
        "author": "key",
        "received_at": "'2025-01-01'",
    },
    "topic_messages": {
        "message_id": "id",
        "arrived_at": "'2025-01-01'",
        "payload": "to_json(named_struct('id', key, 'title', 'anxiety'))",
    },
    "prevalence_rows": {
        "source_file": "right(key, 2)",
        "entity": "key",
        "year_text": "2000",
        "unemployment": "id",
    },
    "therapy_rows": {
        "source_file": "'one.csv'",
        "state_name": "key",
        "start_text": "'1/1/2020'",
        "end_text": "'1/9/2020'",
        "therapy": "id / 100",
    },
    "scholar_papers": {
        "file_path": "concat('semantic_scholar_anxiety_20250101_', id)",
        "paper_id": "key",
        "authors": "concat('Hub, ', id)",
        "abstract": "'text'",
    },
    "dataset_records": {
        "file_path": "concat('data/eeg/', key, '/', id)",
        "dataset_id": "key",
    },
    "scan_files": {
        "file_path": """concat('data/eeg/', key, '/', id,
            if(id % 10 = 0, '_a.eeg_20250101_000000.eeg', '_sub-1.vhdr'))""",
        "size_bytes": "0",
        "payload": "'DataFile=a.eeg'",
    },
    "api_replies": {
        "reply_id": "id",
        "endpoint": "'article_link'",
        "request": "key",
        "http_status": "if(id < 900, 200, 429)",
        "fetched_at": "'2025-01-01'",
        "body": "''",
    },
}


@pytest.fixture(scope="module")
def hot_tables(spark, sample, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hot")
    ids_df = spark.range(ROWS, numPartitions=12)
    skewed_df = ids_df.selectExpr("id", "if(id % 3 = 0, 'hot', string(id)) AS key")
    for table, schema in RAW_TABLES.items():
        if column_exprs := SKEWED_FEEDS.get(table):
            cast_exprs = (
                f"CAST({column_exprs.get(name, 'NULL')} AS {dtype})"
                for name, dtype in schema.items()
            )
            df = skewed_df.selectExpr(*cast_exprs).toDF(*schema)
        else:
            df = spark.read.parquet(f"{sample}/{table}.parquet")
        df.write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "plan_request_retries",
        "clean_prevalence",
        "clean_scholar_papers",
        "upsert_prevalence_releases",
        "upsert_scholar_papers",
        "compact_post_archive",
        "eeg_inventory",
        "prevalence_trend",
        "latest_articles",
        "prevalence_revision_history",
        "therapy_coverage_spans",
        "coauthor_groups",
        "stream_distinct_post_counts",
        "stream_author_sessions",
    ],
)
def test_hot_key_does_not_cause_shuffle_skew(spark, hot_tables, name):
    with session_settings(spark, SCALED_DOWN_CONF):
        metrics = capture_metrics(
            spark, lambda: force_evaluation(QUERIES[name](spark, hot_tables))
        )
    assert any(map(sum, metrics.shuffled_rows))
    for rows_per_task in metrics.shuffled_rows:
        assert max(rows_per_task) <= max(sum(rows_per_task), ROWS) / 5
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in metrics.plans


def test_list_landed_objects_prunes_payload_column(spark, sample):
    metrics = capture_metrics(
        spark, lambda: force_evaluation(QUERIES["list_landed_objects"](spark, sample))
    )
    assert "size_bytes" in metrics.plans and "payload" not in metrics.plans


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("flatten_dataset_catalog", "EqualTo(endpoint,dataset_catalog)"),
        ("mri_geometry_check", "StringStartsWith(file_path,data/nii/)"),
    ],
)
def test_filters_are_pushed_down_to_parquet_scan(spark, sample, name, pushed):
    assert (
        pushed
        in capture_metrics(
            spark, lambda: force_evaluation(QUERIES[name](spark, sample))
        ).plans
    )


@pytest.mark.parametrize(
    "name",
    [
        "prevalence_trend",
        "entity_options",
        "latest_articles",
        "dataset_browser",
        "cleaning_row_counts",
    ],
)
def test_each_feed_is_scanned_once(spark, sample, name):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scanned_tables = capture_metrics(
            spark, lambda: force_evaluation(QUERIES[name](spark, sample))
        ).tables_scanned
    assert len(scanned_tables) == len(set(scanned_tables)) > 1


def test_entity_filter_is_applied_before_shuffle(spark, hot_tables):
    def run_trend_query() -> None:
        assert (
            QUERIES["prevalence_trend"](spark, hot_tables, "anxiety", "7").count() == 1
        )

    assert (
        max(map(sum, capture_metrics(spark, run_trend_query).shuffled_rows))
        < ROWS / 100
    )


def test_author_pairs_of_large_overlapping_teams_are_partitioned_by_block(spark):
    # Use each bit of the author ID to derive ten distinct, overlapping subsets of a 600-author team.
    teams = [[n for n in range(600) if n >> bit & 1] for bit in range(10)] + [
        range(600)
    ]
    rows = ({"authors": ", ".join(map(str, team))} for team in teams)
    papers_df = make_df(spark, {"authors": "string"}, rows)
    ranks = []
    metrics = capture_metrics(
        spark,
        lambda: ranks.extend(
            collect_tuples(coauthors.compute_author_pagerank(papers_df, 1, 8))
        ),
    )
    assert [row[1:] for row in ranks] == [(599, pytest.approx(1 / 600))] * 600
    assert re.search(
        r"hashpartitioning\(team_id#\d+, left_block#\d+L, right_block", metrics.plans
    )


def test_outlier_year_does_not_cause_overflow_or_skew(spark):
    def make_series(*years: int):
        rows = (
            {"entity": "a", "year": year, "schizophrenia": float(year)}
            for year in years
        )
        return make_df(spark, catalog.PREVALENCE_FIELDS, rows)

    interpolated_df = prevalence.interpolate_missing_years(make_series(2018, 2_019_101))
    errors_df = interpolated_df.selectExpr(
        "spark_partition_id() AS task", "abs(percentage - year) AS error"
    )
    task_stats = collect_tuples(
        errors_df.groupBy("task").agg(F.count("*"), F.max("error")).drop("task")
    )
    assert sum(count for count, _ in task_stats) == 2_017_084 > 2 * max(task_stats)[0]
    assert all(error < 1e-6 for _, error in task_stats)
    forecast_years = collect_tuples(
        forecast(make_series(1, 2, 3, 4, 2**31 - 2)), "forecast_year"
    )
    assert forecast_years == [(None,), (None,), (2**31 - 1,)]
