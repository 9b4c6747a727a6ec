"""Test streaming jobs across micro-batches, restarts and replays. All test data is synthetic."""

import json
import time
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests import builders
from tests.builders import make_message, make_post, make_scan
from tests.support import (
    NOON,
    assert_same_rows,
    collect_rows,
    sample_rows,
    session_settings,
    collect_tuples,
)
from zonelake import catalog
from zonelake.schemas import POST_FIELDS
from zonelake.session import CLUSTER_DEFAULTS
from zonelake.sources.tables import TableSource
from zonelake.streaming import delivery, mentions, queries, scans, sessions, snapshots
from zonelake.streaming.messages import decode
from zonelake.streaming.topics import LATEST, FolderTopic, from_kafka_records

SECONDS_PER_DAY = 86_400


@pytest.fixture
def topic(lake) -> FolderTopic:
    return FolderTopic(lake.source)


@pytest.fixture
def run_with_stops(lake, feed):
    """Run a job batch by batch, deleting the last checkpoint commit each time to force a replay."""

    def run(start_job, table: str, *batches: list[dict]) -> None:
        for rows in batches:
            feed(table, *rows)
            start_job().awaitTermination()
            [commits_dir] = Path(lake.landing).parent.rglob("_checkpoint/commits")
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
            start_job().awaitTermination()

    return run


def test_posts_are_published_once_and_can_be_archived(
    spark, lake, run_with_stops, tmp_path
):
    output_topic = FolderTopic(TableSource(spark, str(tmp_path / "topic")))
    first_post = make_post("a", 'Line\n"two" \U0001f642', 1_735_690_069.123456)
    batches = [first_post, first_post], [make_post("b", None, author="someone")]
    run_with_stops(
        lambda: delivery.publish_posts(lake, output_topic), "forum_posts", *batches
    )

    delivery.archive_posts(lake, output_topic).awaitTermination()
    assert collect_tuples(
        delivery.read_archived_posts(lake), "post_id", "title", "created_utc", "author"
    ) == [
        *[("a", first_post["title"], first_post["created_utc"], "None")] * 2,
        ("b", None, 0.0, "someone"),
    ]


def test_published_messages_match_sample_posts(spark, sample):
    published = collect_rows(queries.stream_publish_posts(spark, sample))
    for row in published:
        decoded = json.loads(row.pop("message"))
        assert {"post_id": decoded.pop("id"), **decoded} == row
    posts = [
        {name: row[name] for name in POST_FIELDS}
        for row in sample_rows(sample, "forum_posts")
    ]
    expected = [
        row | {"author": "None"} if row["author"] is None else row for row in posts
    ]
    assert_same_rows(published, expected)


def test_archive_stores_each_message_exactly_once(lake, topic, run_with_stops):
    invalid_payloads = [
        None,
        b'{"id": 7}',
        b'{"id": "a"} x',
        b'[{"id": "a"}]',
        b'{"id": "\xff"}',
        b'{"id": "a"',
    ]
    run_with_stops(
        lambda: delivery.archive_posts(lake, topic),
        "topic_messages",
        [make_message(10, {"id": "a", "created_utc": 5, "extra": [1]})],
        [
            make_message(11, {"id": "a"}),
            *(
                make_message(index, payload)
                for index, payload in enumerate(invalid_payloads)
            ),
        ],
    )
    assert collect_tuples(
        delivery.read_archived_posts(lake), "message_id", "created_utc", "arrival_date"
    ) == [
        (10, 5.0, NOON.date()),
        (11, None, NOON.date()),
    ]
    quarantined_df = delivery.read_quarantined_messages(lake)
    assert collect_tuples(quarantined_df, "message_id", "payload") == list(
        enumerate(invalid_payloads)
    )


def test_health_metrics_accumulate_across_restarts(lake, topic, run_with_stops):
    arrival_time = datetime(1970, 1, 1, 2)
    run_with_stops(
        lambda: delivery.report_health(lake, topic),
        "topic_messages",
        [
            make_message(1, {"id": "a", "created_utc": 3_600}, arrival_time),
            make_message(2, b"x", arrival_time),
        ],
        [
            make_message(3, {"id": "a", "created_utc": 3_599.5}, arrival_time),
            make_message(4, {"id": "a", "created_utc": "1"}),
        ],
    )
    assert collect_tuples(lake.versioned(catalog.TOPIC_HEALTH).read()) == [
        (date(1970, 1, 1), 3, 1, 1, 3_600.5),
        (NOON.date(), 1, 0, 0, None),
    ]


def test_mention_totals_are_correct_after_restarts_and_replays(
    lake, topic, run_with_stops
):
    run_with_stops(
        lambda: mentions.count_mentions(lake, topic),
        "topic_messages",
        [
            make_message(1, {"id": "a", "title": "PTSD and anxiety"}),
            make_message(2, b"anxiety"),
        ],
        [
            make_message(
                3,
                {
                    "id": "a",
                    "title": "Agoraphobia, mental",
                    "selftext": "Health, Parkinson",
                },
            )
        ],
    )
    assert collect_tuples(lake.versioned(catalog.MENTION_TOTALS).read()) == [
        ("anxiety", 2),
        ("mental health", 1),
    ]


def test_starting_from_latest_skips_backlog(lake, topic, feed):
    for message_id in range(3):
        feed(
            "topic_messages", make_message(message_id, {"id": "a", "title": "anxiety"})
        )
        mentions.count_mentions(lake, topic, start=LATEST).awaitTermination()
    assert collect_tuples(lake.versioned(catalog.MENTION_TOTALS).read()) == [
        ("anxiety", 2)
    ]


def test_mention_totals_are_readable_while_query_runs(lake, topic, feed):
    totals = lake.versioned(catalog.MENTION_TOTALS)
    query = mentions.count_mentions(lake, topic, every="100 milliseconds")
    try:
        feed(
            "topic_messages",
            make_message(1, {"id": "a", "title": "anxiety and depression"}),
        )
        deadline = time.monotonic() + 120
        while (
            not (actual := collect_tuples(totals.read()))
            and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert actual == [("anxiety", 1), ("depression", 1)]


@pytest.fixture(
    params=[{}, CLUSTER_DEFAULTS], ids=["state on the heap", "state in RocksDB"]
)
def either_state_store(spark, request):
    with session_settings(spark, request.param):
        yield


def test_duplicates_are_detected_across_batches(
    lake, topic, run_with_stops, either_state_store
):
    def make_post_message(message_id: int, post_id: str, title: str) -> dict:
        return make_message(message_id, {"id": post_id, "title": title})

    run_with_stops(
        lambda: mentions.count_distinct_posts(lake, topic),
        "topic_messages",
        [
            make_post_message(1, "a", "anxiety"),
            make_post_message(2, "a", "anxiety"),
            make_post_message(3, "c", "addiction"),
        ],
        [
            make_post_message(4, "a", "ptsd, depression"),
            make_post_message(5, "b", "anxiety"),
            make_post_message(6, "c", ""),
        ],
    )
    assert collect_tuples(lake.versioned(catalog.DISTINCT_POST_TOTALS).read()) == [
        ("anxiety", 2, 2),
        ("depression", 1, 0),
        ("substance abuse", 1, 0),
    ]


def test_backlog_is_processed_in_multiple_batches(lake, feed):
    for message_id in range(3):
        feed(
            "topic_messages", make_message(message_id, {"id": "a", "title": "anxiety"})
        )
    rate_limited_topic = FolderTopic(replace(lake.source, batch_bytes=1))
    mentions.count_distinct_posts(lake, rate_limited_topic).awaitTermination()
    table = lake.versioned(catalog.DISTINCT_POST_TOTALS)
    assert table.last_version() >= 2
    assert collect_tuples(table.read()) == [("anxiety", 1, 2)]


def test_mention_feed_has_duplicates_only_for_duplicate_posts(lake, run_with_stops):
    batch = [
        make_post("a", "PTSD", selftext="phobia"),
        make_post("b", "mental  health"),
    ]
    run_with_stops(lambda: mentions.tag_mentions(lake), "forum_posts", batch, batch)
    stored_df = lake.table(catalog.MENTION_FEED).read()
    assert collect_tuples(stored_df) == [("a", NOON, "anxiety", ["phobia", "ptsd"])] * 2


def test_late_posts_update_past_hourly_counts(lake, run_with_stops):
    run_with_stops(
        lambda: mentions.count_hourly(lake),
        "forum_posts",
        [
            make_post("a", "anxiety", 10),
            make_post("b", "anxiety", 365 * SECONDS_PER_DAY),
        ],
        [make_post("c", "anxiety", 3_599.9999999)],
    )
    assert collect_tuples(lake.versioned(catalog.HOURLY_MENTIONS).read()) == [
        (datetime(1970, 1, 1), "anxiety", 2),
        (datetime(1971, 1, 1), "anxiety", 1),
    ]


def test_late_posts_retract_spike_alert(lake, run_with_stops):
    run_with_stops(
        lambda: mentions.alert_on_spikes(lake),
        "forum_posts",
        [make_post("a", "anxiety", 7 * SECONDS_PER_DAY)] * 5
        + [make_post("b", "depression", 8 * SECONDS_PER_DAY)] * 5,
        [make_post("c", "anxiety depression", 0)] * 18,
    )
    assert collect_tuples(lake.versioned(catalog.MENTION_SPIKES).read()) == [
        ("anxiety", date(1970, 1, 1), 18, 0),
        ("depression", date(1970, 1, 1), 18, 0),
        ("depression", date(1970, 1, 9), 5, 0),
    ]


def test_late_post_merges_two_sessions(lake, run_with_stops):
    def make_author_posts(author: str | None, *timestamps: float) -> list[dict]:
        return [
            make_post("p", None, timestamp, author=author) for timestamp in timestamps
        ]

    run_with_stops(
        lambda: sessions.track_sessions(lake),
        "forum_posts",
        make_author_posts("a", 0, 3_600, 3_600, 5_400.5)
        + make_author_posts("b", 1)
        + make_author_posts(None, 2),
        make_author_posts("a", 1_800),
    )
    isolated_post_time = datetime(1970, 1, 1, 1, 30, 0, 500_000)
    assert collect_tuples(sessions.read_sessions(lake)) == [
        ("a", datetime(1970, 1, 1), datetime(1970, 1, 1, 1), 4),
        ("a", isolated_post_time, isolated_post_time, 1),
        ("b", datetime(1970, 1, 1, 0, 0, 1), datetime(1970, 1, 1, 0, 0, 1), 1),
    ]
    table = lake.versioned(catalog.AUTHOR_ACTIVITY)
    last_version_df = lake.spark.read.parquet(
        (table.folder / f"version={table.last_version()}").uri
    )
    assert collect_tuples(last_version_df) == [("a", 1, 1_800, 1_800, 1)]


def test_out_of_order_scan_only_updates_counts(lake, run_with_stops):
    def make_nifti_scan(name: str, payload: bytes) -> dict:
        return make_scan(f"data/nii/d/{name}.nii.gz", payload)

    run_with_stops(
        lambda: scans.track_scans(lake),
        "scan_files",
        [
            make_nifti_scan("b_sub-1_20250202_000000", b"cut"),
            make_nifti_scan("sub-2", builders.make_nifti()),
        ],
        [
            make_nifti_scan("a_sub-1", builders.make_nifti()),
            make_nifti_scan("c_sub-1_20250202_000000", builders.make_nifti()),
        ],
    )
    assert collect_tuples(lake.versioned(catalog.SCAN_STATES).read()) == [
        (
            "d",
            "1",
            "data/nii/d/b_sub-1_20250202_000000.nii.gz",
            "20250202_000000",
            False,
            3,
            2,
        ),
        ("d", "2", "data/nii/d/sub-2.nii.gz", "", True, 1, 1),
    ]


def test_snapshot_rerun_overwrites_only_its_date(lake, feed):
    first_day = datetime(2025, 1, 1)
    third_day = datetime(2025, 1, 3)
    feed(
        "topic_messages",
        make_message(1, {"id": "a", "title": "anxiety"}, first_day),
        make_message(2, None, third_day),
    )
    assert collect_tuples(snapshots.store_snapshots(lake)) == [
        (day.date(), "anxiety", 1) for day in (first_day, third_day)
    ]
    feed("topic_messages", make_message(3, {"id": "a", "title": "anxiety"}, first_day))
    assert collect_tuples(
        snapshots.store_snapshots(lake, third_day.date()), "mention_count"
    ) == [(1,), (2,)]


def test_snapshots_decode_only_changed_days(lake, feed, monkeypatch):
    def feed_message(message_id: int, day: int) -> None:
        payload = {"id": "a", "title": "anxiety"}
        feed(
            "topic_messages", make_message(message_id, payload, datetime(2025, 1, day))
        )

    def decode_spy(messages_df):
        decoded_ids.extend(collect_tuples(messages_df, "message_id"))
        return decode(messages_df)

    decoded_ids = []
    feed_message(1, day=1)
    feed_message(2, day=2)
    snapshots.store_snapshots(lake)
    monkeypatch.setattr(snapshots, "decode", decode_spy)
    feed_message(3, day=2)
    feed_message(4, day=5)
    for _ in range(2):
        assert collect_tuples(snapshots.store_snapshots(lake), "mention_count") == [
            (1,),
            (3,),
            (4,),
        ]
        assert decoded_ids == [(2,), (3,), (4,)]


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.sql(
        "SELECT 1 AS `partition`, 5L AS `offset`, "
        "timestamp_seconds(60) AS `timestamp`, X'7B' AS value"
    )
    assert collect_tuples(from_kafka_records(records_df)) == [
        (2**48 + 5, datetime(1970, 1, 1, 0, 1), b"{")
    ]
