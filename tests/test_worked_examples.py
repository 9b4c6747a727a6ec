"""Test queries end to end on synthetic feeds small enough to compute the results by hand."""

from datetime import date, datetime

import pytest

from tests.builders import (
    make_message,
    make_paper,
    make_post,
    prevalence,
    make_response,
    make_scan,
    make_study,
)
from tests.support import NOON, collect_tuples
from zonelake.queries import QUERIES

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(lake):
    return lambda name: QUERIES[name](lake.spark, lake.source.folder)


def make_catalog_response_from_nodes(
    reply_id: int, modality: str, *nodes, **overrides
) -> dict:
    body = {
        "data": {"datasets": {"edges": [node and {"node": node} for node in nodes]}}
    }
    return make_response(reply_id, "dataset_catalog", modality, body, **overrides)


def make_survey_row(
    start: str, end: str, therapy: str | None, state: str = "Ohio"
) -> dict:
    fields = {
        "state_name": state,
        "start_text": start,
        "end_text": end,
        "therapy": therapy,
    }
    return {"source_file": "survey.csv", **fields}


def test_catalog_positions_include_skipped_entries(run, feed):
    metadata = {"datasetName": " N ", "modalities": ["mri", None], "species": "Human"}
    feed(
        "api_replies",
        make_catalog_response_from_nodes(
            1,
            "MRI",
            None,
            {"created": "x"},
            {"id": "a", "metadata": metadata},
            {"id": "a"},
        ),
        make_catalog_response_from_nodes(2, "EEG", {"id": "b", "created": "2020"}),
        make_catalog_response_from_nodes(3, "PET", {"id": "c"}),
        make_catalog_response_from_nodes(4, "EEG", {"id": "d"}, http_status=500),
    )
    assert collect_tuples(run("flatten_dataset_catalog")) == [
        (1, 3, NOON, "nii", "a", None, " N ", ["mri", None], None, None, "Human"),
        (1, 4, NOON, "nii", "a", *[None] * 6),
        (2, 1, NOON, "eeg", "b", "2020", *[None] * 5),
    ]


def test_newest_datasets_are_ranked_using_latest_catalog_entry(run, feed):
    tied_nodes = [{"id": f"t{n:02}", "created": "2020"} for n in range(21)]
    feed(
        "api_replies",
        make_catalog_response_from_nodes(
            1,
            "MRI",
            *tied_nodes,
            {"id": "z", "created": "2021"},
            {"id": "y", "created": "2022"},
        ),
        make_catalog_response_from_nodes(2, "MRI", {"id": "y", "created": "2019"}),
        make_catalog_response_from_nodes(
            3, "EEG", {"id": "a"}, {"id": "b", "created": "1999"}
        ),
    )
    actual = collect_tuples(
        run("newest_datasets_per_modality"), "folder", "newest_pos", "dataset_id"
    )
    assert actual[:4] == [
        ("eeg", 1, "b"),
        ("eeg", 2, "a"),
        ("nii", 1, "z"),
        ("nii", 2, "t00"),
    ]
    assert actual[-1] == ("nii", 20, "t18")


def test_profile_counts_missing_unparsable_and_out_of_range_cells(run, feed):
    cells = [None, "NA", " ", "na", "1,5", "inf", "0", "100", "100", "100.5", " -1 "]
    feed(
        "prevalence_rows",
        *(prevalence("a", 2000, total_percentage=cell) for cell in cells),
    )
    profile = {
        row[1]: row[2:] for row in collect_tuples(run("prevalence_cell_profile"))
    }
    assert profile.pop("total_percentage") == (11, 2, 4, 2, -1, 100.5)
    assert list(profile.values()) == [(11, 11, 0, 0, None, None)] * 9


def test_landed_objects_are_counted_by_extension(run, feed):
    later = datetime(2025, 5, 1)
    sizes = {
        "sub-01_a.nii.gz": 3,
        "sub-01_b.nii.gz": 0,
        "sub-.nii.gz": 1,
        "a.GZ": 2,
        "plain": 0,
    }
    feed(
        "scan_files",
        *(make_scan(f"data/nii/d/{name}", bytes(size)) for name, size in sizes.items()),
        make_scan("data/nii/d/sub-1.nii.gz", b"x") | {"modified_at": later},
        make_scan("data/nii/d/deeper/sub-2.nii.gz", b"x"),
    )
    assert collect_tuples(run("list_landed_objects")) == [
        ("nii", "d", "", 1, 1, 0, 0, NOON),
        ("nii", "d", "GZ", 1, 0, 2, 0, NOON),
        ("nii", "d", "nii.gz", 4, 1, 5, 2, later),
    ]


def test_evidence_profile_has_no_fan_out_across_sources(run, feed):
    feed(
        "prevalence_rows",
        prevalence("a", 2000, alcohol_use_disorders=1, drug_use_disorders=2),
        prevalence("b", 2000, drug_use_disorders=6),
        prevalence("c", 2000),
        prevalence(None, 2000, drug_use_disorders=50),
    )
    labels = ["addiction", "substance abuse"]
    feed(
        "pmc_articles",
        dict(file_path="a.json", pmc_id="1", abstract="", disorders_found=labels),
    )
    feed("scholar_papers", make_paper("1", "addiction"))
    feed(
        "dataset_records",
        *(make_study(folder, "ds000001", "PTSD") for folder in ("nii", "eeg")),
    )
    feed(
        "forum_posts",
        make_post("p", "addiction and substance abuse"),
        make_post("p", "addiction"),
    )
    assert collect_tuples(run("disorder_evidence_profile")) == [
        ("anxiety", 0, None, 0, 1, 1, 0),
        *(
            (name, 0, None, 0, 0, 0, 0)
            for name in ("depression", "mental health", "parkinson")
        ),
        ("substance abuse", 2, 3, 2, 0, 0, 2),
    ]


def test_new_revision_starts_when_value_changes(run, feed):
    values = [(1, 1), (2, 1), (3, None), (4, 2), (4, 0.5), (5, 1)]
    rows = (
        prevalence("a", 2000, f"2025010{day}", schizophrenia=value)
        for day, value in values
    )
    feed("prevalence_rows", *rows)
    first_release, fourth_release, fifth_release = (
        f"data/csv/rates_2025010{day}_000000.csv" for day in (1, 4, 5)
    )
    assert collect_tuples(run("prevalence_revision_history")) == [
        ("a", 2000, "schizophrenia", 1, 1, first_release, fourth_release),
        ("a", 2000, "schizophrenia", 2, 2, fourth_release, fifth_release),
        ("a", 2000, "schizophrenia", 3, 1, fifth_release, None),
    ]


def test_top_entities_are_limited_to_ten_countries_despite_ties(run, feed):
    values = {**dict.fromkeys("abcdefghijk", 1), "z": 2, "unknown": None}
    rows = [
        prevalence(name, 2000, entity_code="X", schizophrenia=n)
        for name, n in values.items()
    ]
    feed("prevalence_rows", *rows, prevalence("region", 2000, schizophrenia=9))
    actual = collect_tuples(run("prevalence_top_entities"), "list_pos", "entity")
    assert actual == list(enumerate("zabcdefghi", 1))


def test_rollup_subtotals_average_underlying_values(run, feed):
    values = [
        ("spain", 2000, 1),
        ("spain", 2001, 2),
        ("mu", 2000, 9),
        ("georgia", 2000, None),
    ]
    feed(
        "prevalence_rows",
        *(prevalence(*key, schizophrenia=value) for *key, value in values),
    )
    assert [row[1:] for row in collect_tuples(run("continent_prevalence_rollup"))] == [
        ("All", "2000", 2, 2, 5, 1, 9),
        ("All", "2001", 1, 1, 2, 2, 2),
        ("All", "All", 3, 2, 4, 1, 9),
        ("Europe", "2000", 1, 1, 1, 1, 1),
        ("Europe", "2001", 1, 1, 2, 2, 2),
        ("Europe", "All", 2, 1, 1.5, 1, 2),
        ("Unknown", "2000", 1, 1, 9, 9, 9),
        ("Unknown", "All", 1, 1, 9, 9, 9),
    ]


def test_post_is_counted_in_every_survey_period_containing_its_date(run, feed):
    feed(
        "therapy_rows",
        make_survey_row("1/2/1970", "1/3/1970", "10"),
        make_survey_row("1970-01-02", "1/3/1970", "20", "Utah"),
        make_survey_row("1/3/1970", "2/1/1970", None),
    )
    timestamps = [
        SECONDS_PER_DAY - 0.5,
        SECONDS_PER_DAY,
        3 * SECONDS_PER_DAY - 0.5,
        32 * SECONDS_PER_DAY - 1,
        32 * SECONDS_PER_DAY - 1,
        32 * SECONDS_PER_DAY,
    ]
    feed(
        "forum_posts",
        *(make_post("p", "PTSD phobia", timestamp) for timestamp in timestamps),
    )
    assert collect_tuples(run("mentions_during_surveys")) == [
        (date(1970, 1, 2), date(1970, 1, 3), "anxiety", 2, 15),
        (date(1970, 1, 3), date(1970, 2, 1), "anxiety", 3, None),
    ]


def test_vocabulary_tags_flag_disorders_missing_from_labels(run, feed):
    text_fields = {
        "title": "PTSD, Agoraphobia and Mental",
        "abstract": "health in Parkinsons, ptsd",
    }
    feed(
        "scholar_papers",
        make_paper("p", "Anxiety", **text_fields),
        make_paper("none", "ptsd"),
    )
    assert collect_tuples(run("tag_articles_by_vocabulary")) == [
        ("scholar", "p", "anxiety", ["phobia", "ptsd"], True),
        ("scholar", "p", "mental health", ["mental health"], False),
        ("scholar", "p", "parkinson", ["parkinson"], False),
    ]


def test_top_authors_are_limited_to_ten_despite_ties(run, feed):
    feed(
        "scholar_papers",
        make_paper("1", "ptsd", authors="Z, Z,, B", publication_date="2001-01-01"),
        make_paper("2", "Phobia", authors=" Z ", publication_date="2005-01-01"),
        make_paper("3", "anxiety", authors=", ".join("ZACDEFGHIJ")),
        make_paper("4", "unknown", authors="J"),
        make_paper("5", "anxiety"),
    )
    assert [row[1:] for row in collect_tuples(run("top_authors_per_disorder"))] == [
        (1, "Z", 3, 2001, 2005),
        (2, "A", 1, None, None),
        (3, "B", 1, 2001, 2001),
        *((rank, name, 1, None, None) for rank, name in enumerate("CDEFGHI", 4)),
    ]


def test_forecasts_and_correlations(run, feed):
    # Centred on 2003, the years are -3, -1, 0, 1, 3, so the slope is (-15 - 3 + 2 + 3) / 20.
    values = zip([2000, 2002, 2003, 2004, 2006], [5, 3, 4, 2, 1], [1, 2, 3, None, None])
    rows = [
        prevalence("a", year, schizophrenia=n, unemployment=rate)
        for year, n, rate in values
    ]
    feed("prevalence_rows", *rows, *(row | {"entity": "short"} for row in rows[1:]))
    assert collect_tuples(run("prevalence_forecast")) == [
        ("a", "schizophrenia", year, pytest.approx(value), 5)
        for year, value in [(2007, 0.4), (2008, -0.25), (2009, -0.9)]
    ]
    assert collect_tuples(run("prevalence_correlations")) == [
        ("a", "schizophrenia", 3, pytest.approx(-0.5))
    ]


def test_row_count_reconciliation_follows_cleaning_step_order(run, feed):
    valid_rows = [
        prevalence("a", 2000),
        prevalence("a", 2000, unemployment="NA"),
        prevalence("A", 2000),
    ]
    feed("prevalence_rows", *valid_rows, *[prevalence("a", "n.d.")] * 3)
    feed(
        "therapy_rows",
        make_survey_row("1/1/2020", "1/1/2020", "1"),
        *[make_survey_row("1/2/2020", "x", "1")] * 2,
    )
    feed("pmc_articles", {"file_path": "a.json", "abstract": "no ID"})
    feed(
        "scholar_papers",
        make_paper("p"),
        make_paper(" p"),
        *[make_paper("q", abstract=None)] * 3,
    )
    path_override = {"file_path": "data/eeg/ds000001/ds000001_v2_metadata.json"}
    tagged_study = make_study("eeg", "ds000001", "PTSD")
    feed(
        "dataset_records",
        tagged_study,
        tagged_study | path_override,
        make_study("nii", "ds1", "PTSD"),
    )
    feed("dataset_records", make_study("nii", "ds000001", None))
    assert collect_tuples(run("cleaning_row_counts")) == [
        ("dataset_records", 4, 2, 1, 1),
        ("pmc_articles", 1, 1, 0, 0),
        ("prevalence_rows", 6, 1, 3, 2),
        ("scholar_papers", 5, 3, 1, 1),
        ("therapy_rows", 3, 1, 1, 1),
    ]


@pytest.mark.parametrize("name", ["mention_leaderboard", "live_mention_leaderboard"])
def test_leaderboards_rank_by_count_and_then_by_name(run, feed, name):
    titles = ["addiction", "addiction depression", "ptsd phobia", "parkinson"]
    feed("forum_posts", *(make_post("p", title) for title in titles))
    messages = (
        make_message(n, {"id": "p", "title": title}) for n, title in enumerate(titles)
    )
    feed("topic_messages", *messages)
    assert collect_tuples(run(name), "list_pos", "disorder", "mention_count") == [
        (1, "substance abuse", 2),
        (2, "anxiety", 1),
        (3, "depression", 1),
    ]
