"""Test trusted-zone jobs. All rows and files, including the malformed ones, are synthetic."""

from datetime import date, datetime
from itertools import groupby, permutations
from pathlib import Path

import pytest

from tests.builders import (
    make_catalog_response,
    make_download,
    make_paper,
    make_post,
    prevalence,
    make_study,
)
from tests.events import capture_metrics
from tests.support import NOON, make_df, collect_tuples
from zonelake import catalog
from zonelake.storage.versioned import VersionedTable
from zonelake.trusted import (
    articles,
    csv_downloads,
    datasets,
    merges,
    posts,
    quality,
    statistics,
)


def test_prevalence_is_deduplicated_before_normalising(spark):
    rows = [
        prevalence("Spain", "2019.0", total_percentage=130, unemployment=130),
        prevalence(
            "Spain",
            "2019.0",
            total_percentage=130,
            unemployment=130,
            schizophrenia="NA",
        ),
        prevalence("SPAIN", "2019.0", total_percentage=130, unemployment=130),
        prevalence(" ", "2019.5", entity_code=" NA", total_percentage=-4),
        prevalence("Nowhere", "n.d.", entity_code="N/A"),
    ]
    cleaned_df = statistics.clean_prevalence(make_df(spark, "prevalence_rows", rows))
    assert collect_tuples(
        cleaned_df, "entity", "entity_code", "year", "total_percentage", "unemployment"
    ) == [
        ("", "na", None, 0.0, None),
        ("spain", None, 2019, 100.0, 130.0),
        ("spain", None, 2019, 100.0, 130.0),
    ]


def test_therapy_is_partitioned_by_source_file_with_day_first_dates(lake, feed):
    periods = [
        ("a.csv", "3/4/2020", "2020-3-4"),
        ("a.csv", "3/4/2020", "3/3/2020"),
        ("b.csv", "x", None),
    ]
    feed(
        "therapy_rows",
        *(dict(zip(["source_file", "start_text", "end_text"], row)) for row in periods),
    )
    assert collect_tuples(statistics.store_therapy(lake), "start_date") == [
        (date(2020, 3, 4),)
    ]
    [file] = Path(lake.table(catalog.THERAPY).folder.uri).glob("*/*.csv")
    assert file.parent.name == "source=a.csv"
    assert file.read_text().splitlines()[1].startswith("a.csv,,,04/03/2020,04/03/2020")


def test_many_source_files_are_bucketed_with_contiguous_rows(lake, feed):
    rows = [(f"{index}.csv", year) for year in (2000, 2001) for index in range(300)]
    feed(
        "prevalence_rows",
        *({"source_file": name, "year_text": str(year)} for name, year in rows),
    )
    assert collect_tuples(
        statistics.store_prevalence(lake), "source_file", "year"
    ) == sorted(rows)
    files = list(Path(lake.table(catalog.PREVALENCE).folder.uri).glob("*/*.csv"))
    assert len(files) <= 32
    source_names = (
        line.split(",")[0]
        for file in files
        for line in file.read_text().splitlines()[1:]
    )
    assert len(list(groupby(source_names))) == 300


@pytest.mark.parametrize("sources", [20, 300])
def test_read_source_prunes_partitions(lake, feed, sources):
    rows = (
        {"source_file": f"data/{n}.csv", "year_text": str(n)} for n in range(sources)
    )
    feed("prevalence_rows", *rows)
    statistics.store_prevalence(lake)
    source_df = statistics.read_source(lake, catalog.PREVALENCE, "data/7.csv")
    actual = []
    metrics = capture_metrics(
        lake.spark,
        lambda: actual.extend(collect_tuples(source_df, "source_file", "year")),
    )
    assert actual == [("data/7.csv", 7)]
    assert "PartitionFilters: [source#" in metrics.plans


def test_csv_files_are_cleaned_by_layout_or_quarantined(lake, feed):
    feed(
        "downloads",
        make_download(
            1,
            "a.csv",
            "Entity,Code,Year,Note\nA,a,1,x\nA,a,1,y\nA,a,1,NA\nA,a,1\nB,,\n",
        ),
        make_download(
            2, "b.csv", "Start,End,Period\n1/1/2020,1/2/2020,p\n1/3/2020,1/2/2020,p\n"
        ),
        make_download(3, "c.csv", "a,b\n1,2\n"),
        make_download(4, "d.csv", 'Entity,Code,Year\n"'),
        make_download(5, "e.csv", "Entity,Code,Year\n"),
    )
    assert collect_tuples(csv_downloads.store_csv_downloads(lake)) == [
        (1, "prevalence", 5, 3),
        (2, "therapy", 2, 1),
        (3, "rejected", 1, 0),
        (4, "unreadable", None, 0),
        (5, "prevalence", 0, 0),
    ]
    assert collect_tuples(
        lake.table(catalog.QUARANTINED_CSV).read(), "download_id", "reason"
    ) == [
        (3, "the header shows no known layout"),
        (4, "a quote is left open"),
    ]


def test_keeps_latest_valid_record_per_article(lake, feed, caplog):
    feed(
        "pmc_articles",
        {"file_path": "z.json", "pmc_id": "1", "abstract": "No stamp"},
        {"file_path": "y_20240101_000000.json", "pmc_id": "1", "abstract": "Older"},
        {
            "file_path": "a_20250101_000000.json",
            "pmc_id": " 1 ",
            "abstract": '["New", 4]',
        },
        {"file_path": "b_20260101_000000.json", "pmc_id": "1"},
        {
            "file_path": "c.json",
            "pmc_id": "2",
            "abstract": "",
            "disorders_found": ["A", None, ""],
        },
    )
    with caplog.at_level("INFO", "zonelake"):
        stored_df = articles.store_pmc(lake)
    assert collect_tuples(stored_df) == [
        ("1", "", "new", None, ""),
        ("2", "", "", None, "A, "),
    ]
    assert "5 raw rows, 2 cleaned rows" in caplog.text


def test_scholar_deduplication_breaks_ties_by_greatest_raw_text(spark):
    rows = [
        make_paper("p", abstract="Zebra"),
        make_paper("p", abstract="apple"),
        make_paper("p", abstract="apple", title="T"),
    ]
    cleaned_df = articles.clean_scholar(make_df(spark, "scholar_papers", rows))
    assert collect_tuples(cleaned_df, "title", "abstract", "disorders") == [
        ("t", "apple", "anxiety")
    ]


def test_tagging_upserts_only_tagged_datasets(lake, feed):
    feed(
        "dataset_records",
        make_study("eeg", "ds000001", "ＰＴＳＤ study"),
        make_study("eeg", "ds000001", "No tag")
        | {"file_path": "data/eeg/ds000001/ds9_metadata.json"},
        make_study("nii", "ds000002", "Anxiety") | {"dataset_id": "other"},
        make_study("nii", "ds3", "Anxiety"),
    )
    feed(
        "api_replies",
        make_catalog_response(
            1, "EEG", ("ds000001", "Anxiety"), ("ds000004", "Depression")
        ),
        make_catalog_response(2, "EEG", ("ds000001", "Untagged now")),
        make_catalog_response(3, "MRI", ("ds000002", "Depression")),
    )
    assert collect_tuples(
        datasets.store_tagged(lake), "dataset_id", "disorder", "record_id"
    ) == [
        ("ds000001", "ptsd", "ds000001"),
        ("ds000002", "anxiety", "other"),
    ]
    assert collect_tuples(
        datasets.refresh_from_catalog(lake), "dataset_id", "disorder", "outcome"
    ) == [
        ("ds000001", "ptsd", "kept"),
        ("ds000002", "depression", "replaced"),
        ("ds000004", "depression", "inserted"),
    ]
    table = lake.versioned(catalog.TAGGED_DATASETS)
    refreshed_rows = collect_tuples(table.read())
    datasets.refresh_from_catalog(lake)
    assert collect_tuples(table.read()) == refreshed_rows
    datasets.store_tagged(lake)
    assert collect_tuples(table.read()) == refreshed_rows
    # Rerunning the refresh and retagging unchanged records both produce empty commits.
    commit_markers = sorted((table.folder / "_commits").names())
    assert commit_markers == ["0.full", "1.changes", "2.empty", "3.empty"]


@pytest.mark.parametrize("order", list(permutations(range(2))))
def test_paper_merge_is_order_independent_and_idempotent(spark, lake, order):
    batches = [
        [make_paper("p", "OCD", "20250202_000000", title="New"), make_paper("q", "")],
        [
            make_paper(" p", "panic%20disorder", title="Old"),
            make_paper("p", "ocd"),
            make_paper("p", "x", abstract=None),
        ],
    ]
    for index in (*order, order[0]):
        merges.merge_papers(lake, make_df(spark, "scholar_papers", batches[index]))
    merged_df = lake.versioned(catalog.MERGED_PAPERS).read()
    assert collect_tuples(merged_df, "paper_id", "title", "labels", "file_count") == [
        ("p", "new", ["ocd", "panic disorder"], 3),
        ("q", "", [], 1),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, lake, monkeypatch
):
    def merge(*rows: dict) -> None:
        merges.merge_releases(lake, make_df(spark, "prevalence_rows", rows))

    def read_current_rows() -> list[tuple]:
        df = lake.versioned(catalog.CURRENT_PREVALENCE).read()
        return collect_tuples(
            df, "entity", "schizophrenia", "unemployment", "release_count"
        )

    merge(prevalence("A", 2000, unemployment=1), prevalence("B", 2000, unemployment=1))
    revised_rows = [
        prevalence("A", 2000, "20250202", schizophrenia=value) for value in (2, 3, None)
    ]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(VersionedTable, "upsert", None)
        merge(*revised_rows)
    assert read_current_rows() == [("a", None, 1.0, 1), ("b", None, 1.0, 1)]
    merge(*revised_rows)
    assert read_current_rows() == [("a", 3.0, None, 2), ("b", None, 1.0, 1)]


def test_overlapping_batches_count_each_release_once(lake, feed):
    table = lake.versioned(catalog.CURRENT_PREVALENCE)
    feed("prevalence_rows", prevalence("A", 2000, "20250202", unemployment=2))
    merges.merge_release_feed(lake)
    feed(
        "prevalence_rows", prevalence("A", 2000, unemployment=1), prevalence("B", 2000)
    )
    for _ in range(2):
        merged_df = merges.merge_release_feed(lake)
        columns = ["entity", "unemployment", "release_count"]
        assert collect_tuples(merged_df, *columns) == [("a", 2.0, 2), ("b", None, 1)]
        assert table.last_version() == 1


def test_failed_batch_can_be_retried_after_another_batch_commits(
    spark, lake, monkeypatch
):
    releases = ("20250101", "20250202")
    first_df, second_df = (
        make_df(spark, "prevalence_rows", [prevalence("A", 2000, r)]) for r in releases
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(VersionedTable, "upsert", None)
        merges.merge_releases(lake, first_df)
    merges.merge_releases(lake, second_df)
    merges.merge_releases(lake, first_df)
    assert collect_tuples(
        lake.versioned(catalog.CURRENT_PREVALENCE).read(), "release_count"
    ) == [(2,)]


def test_compaction_keeps_latest_delivery(lake, feed):
    later = datetime(2025, 4, 2)
    rows = [
        make_post("p", "First"),
        make_post("p", "First"),
        make_post("p", None, received_at=later),
    ]
    rows.append(make_post("p", "Edited", 86_400.5, received_at=later))
    feed("forum_posts", *rows)
    compacted_df = posts.compact_posts(lake)
    columns = [
        "title",
        "created_date",
        "delivery_count",
        "first_received_at",
        "last_received_at",
    ]
    assert collect_tuples(compacted_df, *columns) == [
        ("Edited", date(1970, 1, 2), 4, NOON, later)
    ]


def test_reconciliation_reports_zero_counts_for_empty_feeds(lake):
    row_counts = collect_tuples(quality.reconcile_row_counts(lake.source))
    assert [row[1:] for row in row_counts] == [(0, 0, 0, 0)] * 5
