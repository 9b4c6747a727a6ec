"""Tests for the exploitation zone and the dashboard that reads it."""

from pathlib import Path

import pytest

from tests.builders import make_download, make_paper, prevalence, make_study
from tests.events import capture_metrics
from tests.support import collect_tuples
from zonelake import catalog
from zonelake.dashboard.tables import DerivedTables, PublishedTables
from zonelake.dashboard.views import Dashboard
from zonelake.exploitation import by_disorder, by_geography, queries
from zonelake.trusted import articles, datasets, statistics


def list_partition_dirs(lake, spec) -> list[str]:
    root = Path(lake.table(spec).folder.uri)
    return sorted({str(file.parent.relative_to(root)) for file in root.rglob("part-*")})


def publish_articles(lake):
    lake.run_together(articles.store_pmc, articles.store_scholar)
    return by_disorder.publish_articles(lake)


def test_disorder_labels_round_trip(lake, feed):
    labels = [
        "grief/loss",
        "100% a%20b",
        "sleep+mood",
        "café",
        "x" * 300,
        "..",
        "007",
        "ocd",
        "ocd",
    ]
    article = {
        "file_path": "a.json",
        "pmc_id": "1",
        "abstract": "A",
        "disorders_found": [*labels, " "],
    }
    feed(
        "pmc_articles", article, {"file_path": "b.json", "pmc_id": "2", "abstract": "B"}
    )
    published_rows = collect_tuples(publish_articles(lake), "paper_id", "disorder")
    assert published_rows == [
        ("1", None),
        *(("1", label) for label in sorted(labels)),
        ("2", None),
    ]
    assert (
        by_disorder.read_articles(lake, ["café", "grief/loss", "absent"]).count() == 2
    )
    assert by_disorder.read_articles(lake, []).count() == 0


def test_read_articles_prunes_partitions_by_disorder(lake, feed):
    feed("scholar_papers", make_paper("p", "addiction"), make_paper("q", "ocd"))
    publish_articles(lake)
    filtered_df = by_disorder.read_articles(
        lake, lake.source.vocabulary.labels_of("substance abuse")
    )
    # The reader has already listed these files, so the read fails unless their partition is pruned.
    for file in Path(lake.table(catalog.ARTICLES_BY_DISORDER).folder.uri).glob(
        "*=ocd/part-*"
    ):
        file.unlink()
    assert collect_tuples(filtered_df, "paper_id") == [("p",)]


def test_prevalence_is_aggregated_by_country_file_and_year(lake, feed):
    feed(
        "prevalence_rows",
        prevalence("Georgia", 2001, unemployment=1, suicide_deaths_rate=2),
        prevalence("GEORGIA", 2001, unemployment=3, suicide_deaths_rate=5),
        prevalence("Atlantis", 2002),
        prevalence("Spain", None, "20250202", entity_code="ESP"),
    )
    statistics.store_prevalence(lake)
    published_df = by_geography.publish_prevalence(lake)
    assert collect_tuples(
        published_df, "entity", "total_suicide_deaths_rate", "unemployment_mean"
    ) == [
        ("atlantis", 0.0, None),
        ("georgia", 7.0, 2.0),
    ]
    assert list_partition_dirs(lake, catalog.PREVALENCE_BY_GEOGRAPHY) == [
        "continent=Asia/year=2001",
        "continent=Unknown/year=2002",
    ]
    rejected_items = collect_tuples(lake.table(catalog.REJECTED_ITEMS).read(), "item")
    assert rejected_items == [("data/csv/rates_20250202_000000.csv",)]


def test_therapy_derives_year_from_period_and_continent_from_state(lake, feed):
    row = {
        "source_file": "t",
        "state_name": "Georgia",
        "start_text": "1/1/1999",
        "end_text": "1/2/1999",
    }
    feed(
        "therapy_rows",
        row | {"period_text": "Dec 2020 - Jan 2021"},
        row | {"period_text": "Week 3"},
    )
    statistics.store_therapy(lake)
    by_geography.publish_therapy(lake)
    assert by_geography.publish_therapy(lake).count() == 1
    assert list_partition_dirs(lake, catalog.THERAPY_BY_GEOGRAPHY) == [
        "continent=North America/year=2020"
    ]


def test_csv_files_with_any_schema_are_published_by_continent_and_year(lake, feed):
    feed(
        "downloads",
        make_download(
            1,
            "a.csv",
            "Entity,State,End,Beds\nSpain, GEORGIA,13/1/2020,7\nSpain,Ohio,soon,8",
        ),
        make_download(2, "b.csv", "Year,Entity\n2001,Georgia\n2002"),
        make_download(3, "c.csv", "Entity\nSpain"),
    )
    published_df = by_geography.publish_downloads(lake)
    assert collect_tuples(
        published_df, "continent", "year", "record_no", "place", "cells"
    ) == [
        ("Asia", 2001, 1, "georgia", ["2001", "Georgia"]),
        ("North America", 2020, 1, "georgia", ["Spain", " GEORGIA", "13/1/2020", "7"]),
        ("Unknown", 2002, 2, None, ["2002"]),
    ]
    assert collect_tuples(lake.table(catalog.REJECTED_ITEMS).read(), "item") == [("3",)]


def test_place_is_unmapped_unless_name_and_type_match(spark, lake, feed):
    atlantis_rows = [prevalence("Atlantis", 2001), prevalence("ATLANTIS", 2001)]
    feed(
        "prevalence_rows",
        *atlantis_rows,
        prevalence("Spain", 2001),
        prevalence(None, 2001)
    )
    period = {"start_text": "1/1/2020", "end_text": "1/2/2020"}
    feed("therapy_rows", {"source_file": "t", "state_name": "Spain", **period})
    assert collect_tuples(queries.unmapped_places(spark, lake.source.folder)) == [
        ("country", "atlantis", 2, 1),
        ("state", "spain", 1, 1),
    ]


def test_available_disorders_lists_partitions_without_full_scan(spark, lake, feed):
    feed(
        "disorder_terms",
        {"term": "Dépression", "canonical": "depression", "in_stream": False},
    )
    feed("scholar_papers", *(make_paper(str(i), "D%C3%89PRESSION") for i in range(500)))
    lake.run_together(
        statistics.store_prevalence, datasets.store_tagged, publish_articles
    )
    lake.run_together(by_disorder.publish_prevalence, by_disorder.publish_datasets)
    disorders_df = Dashboard(PublishedTables(lake)).available_disorders()
    assert capture_metrics(spark, disorders_df.collect).rows_scanned < 10
    assert collect_tuples(disorders_df) == [("depression", 1)]


@pytest.mark.parametrize("is_published", [True, False])
def test_dashboard_views_filter_by_disorder(lake, feed, is_published):
    feed(
        "prevalence_rows",
        prevalence("Spain", None, entity_code="ESP"),
        prevalence("Spain", 2001, alcohol_use_disorders=1, drug_use_disorders=2),
        prevalence("Chad", 2001),
    )
    feed(
        "scholar_papers",
        make_paper(
            "p", "PTSD", title="self-harm IN adults", publication_date="2020-01-01"
        ),
        make_paper("q", "phobia"),
        make_paper("r", "burnout"),
    )
    feed(
        "dataset_records",
        make_study("eeg", "ds000001", "Parkinson", modalities=["EEG", None, "MRI"]),
    )
    if is_published:
        lake.run_together(
            statistics.store_prevalence, datasets.store_tagged, publish_articles
        )
        lake.run_together(by_disorder.publish_prevalence, by_disorder.publish_datasets)
    dashboard = Dashboard(
        PublishedTables(lake) if is_published else DerivedTables(lake.source)
    )

    assert collect_tuples(dashboard.available_disorders()) == [
        ("anxiety", 1),
        ("parkinson", 2),
        ("substance abuse", 3),
    ]
    assert collect_tuples(dashboard.entity_options("anxiety")) == [
        ("anxiety", "chad", 1),
        ("anxiety", "spain", 2),
    ]
    trend_df = dashboard.prevalence_trend("substance abuse", "spain")
    assert collect_tuples(trend_df, "point_no", "year", "percentage") == [
        (1, 2001, 1.0),
        (2, 2001, 2.0),
        (3, None, None),
        (4, None, None),
    ]
    assert collect_tuples(dashboard.latest_articles("anxiety")) == [
        ("anxiety", 1, "scholar", "p", "Self-harm In Adults", "2020", 2),
        ("anxiety", 2, "scholar", "q", "", "n.d.", 2),
    ]
    assert collect_tuples(dashboard.articles_per_year("anxiety")) == [
        ("anxiety", 2020, 1)
    ]
    assert collect_tuples(dashboard.articles_per_year("no such disorder")) == []
    browser_df = dashboard.dataset_browser("parkinson")
    assert collect_tuples(
        browser_df, "modality_list", "created_day", "dataset_count"
    ) == [("EEG, MRI", "", 1)]
    assert ("articles", "burnout", 1, None) in collect_tuples(
        dashboard.published_labels()
    )
