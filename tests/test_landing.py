"""Tests for the landing jobs. All responses and files, including malformed ones, are synthetic."""

import gzip
import json
from datetime import date, datetime, timedelta

import pytest

from tests import brute_force
from tests.builders import (
    make_article_archive,
    make_catalog_response,
    make_download,
    make_archive,
    make_response,
    make_scan,
    make_study,
    make_title_xml,
    make_file_tree_response,
)
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    with_new_run_id,
    collect_rows,
    run_statement,
    sample_rows,
    collect_tuples,
)
from zonelake import catalog
from zonelake.landing import (
    articles,
    datasets,
    downloads,
    manifests,
    packages,
    papers,
    queries,
    retries,
)

LATER = datetime(2025, 4, 2)


def test_downloads_are_classified_keyed_and_stored_unchanged(lake, feed):
    binary = {"content_type": "application/octet-stream"}
    text = {"content_type": "text/plain"}
    rows = [
        make_download(1, "x.nii.gz", b"", content_type="text/csv", dataset_id="ds1"),
        make_download(2, "x.vmrk", b"m", file_name="a.b.vmrk", dataset_id=""),
        make_download(3, "x", b"\xff" * 97 + b"EDF", **binary),
        make_download(4, "x", b"\xff" * 98 + b"EDF", **binary),
        make_download(5, "x", b"NRRD", **binary),
        make_download(6, "x", "a,b\n1,2", **text),
        make_download(7, "x", "a\n1,2", **text),
        make_download(8, "x", "{", content_type="text/json; charset=utf-8"),
        make_download(9, "x.EDF", b"EDF"),
    ]
    feed("downloads", *rows)
    assert collect_tuples(
        downloads.land_downloads(lake), "download_id", "object_key", "mime_type"
    ) == [
        (1, "data/nii/ds1/site_file_20250401_120000.nii.gz", "application/gzip"),
        (2, "data/eeg/site_a.b.vmrk_20250401_120000.vmrk", "application/octet-stream"),
        (3, "data/eeg/site_file_20250401_120000", "application/octet-stream"),
        (
            4,
            "data/unknown binary/site_file_20250401_120000.bin",
            "application/octet-stream",
        ),
        (5, "data/nii/site_file_20250401_120000.nii.gz", "application/gzip"),
        (6, "data/csv/site_file_20250401_120000.csv", "text/csv"),
        (7, "data/plain text/site_file_20250401_120000.txt", "text/plain"),
        (8, "data/json/site_file_20250401_120000.json", "application/json"),
    ]
    assert collect_tuples(lake.table(catalog.REJECTED_ITEMS).read(), "item") == [("9",)]
    assert collect_tuples(downloads.land_downloads(with_new_run_id(lake))) == []
    stored_payloads = collect_tuples(
        lake.table(catalog.LANDED_OBJECTS).read(), "download_id", "payload"
    )
    assert stored_payloads == [(row["download_id"], row["payload"]) for row in rows[:8]]


def test_unpack_packages_assigns_status_to_every_package(spark):
    valid_archive = make_archive(
        ("dir.nxml", None), ("z.nxml", b"<z/>"), ("a.nxml", b"<a/>")
    )
    large_member_tar = gzip.decompress(
        make_archive(("a.nxml", b"<a/>"), ("b.bin", bytes(5_000)))
    )
    payloads = [
        valid_archive,
        make_archive(("a.NXML", b"<a/>")),
        make_archive(("a.nxml", b"\xff")),
        valid_archive[:-4],
        gzip.compress(large_member_tar[:3_000]),
        gzip.decompress(valid_archive),
        gzip.compress(b"no tar"),
        b"",
    ]
    rows = [
        make_download(index, "x.tar.gz", payload)
        for index, payload in enumerate(payloads)
    ]
    assert collect_tuples(
        packages.unpack_packages(make_df(spark, "downloads", rows))
    ) == [
        (0, "ok", "z.nxml", "<z/>"),
        (1, "no_member", None, None),
        (2, "bad_text", "a.nxml", None),
        *((index, "corrupt", None, None) for index in range(3, 8)),
    ]


def test_parse_packages_extracts_article_fields_with_defaults(spark):
    metadata_xml = (
        make_title_xml(" CO<sub>2</sub>\n &amp;\u00a0more&hellip; ")
        + "<pub-date><month>1</month></pub-date><pub-date><year>2020</year></pub-date>"
        + "<abstract><p>One<!-- c --></p><sec><p>Deep</p></sec><p><![CDATA[<Two>]]></p></abstract>"
        + "<abstract><p>Second</p></abstract>"
    )
    doctype = '<!DOCTYPE article SYSTEM "http://unreachable.example/article.dtd">'
    payloads = [
        make_article_archive(metadata_xml, "<body><p>A</p><p>B</p></body>", doctype),
        make_article_archive("<pub-date><year> 2021 </year></pub-date>"),
        make_article_archive(make_title_xml("<i> </i>")),
        make_article_archive(make_title_xml("a & b")),
    ]
    rows = [
        make_download(index, "x.tar.gz", payload)
        for index, payload in enumerate(payloads)
    ]
    assert collect_tuples(
        packages.parse_packages(make_df(spark, "downloads", rows))
    ) == [
        (0, "CO2 &\u00a0more…", "One <Two>", "No Date", "AB"),
        (1, "No Title", "No Abstract", "2021", ""),
    ]


def test_sample_packages_match_reference_implementation(spark, tables):
    rows = [
        row
        for row in sample_rows(tables, "downloads")
        if row["url"].endswith(".tar.gz")
    ]
    expected_unpacked, expected_parsed = [], []
    for row in rows:
        expected_unpacked.append(
            {
                "download_id": row["download_id"],
                **brute_force.unpack_archive(row["payload"]),
            }
        )
        if article := brute_force.parse_article(row["payload"]):
            expected_parsed.append({"download_id": row["download_id"], **article})
    assert_same_rows(
        collect_rows(queries.unpack_article_archives(spark, tables)), expected_unpacked
    )
    assert_same_rows(
        collect_rows(queries.parse_article_xml(spark, tables)), expected_parsed
    )


def test_sample_ingest_and_ledger_match_reference_implementation(spark, tables):
    existing_ids = [row["pmc_id"] for row in sample_rows(tables, "pmc_articles")]
    outcomes = {
        pmc_id.strip(" "): "seen" for pmc_id in existing_ids if pmc_id is not None
    }
    download_rows = sample_rows(tables, "downloads")
    download_rows.sort(key=lambda row: (row["fetched_at"], row["download_id"]))
    latest_by_url = {row["url"]: row for row in download_rows}
    expected_records = []
    for link in run_statement("extract_archive_links", tables):
        pmc_id, download = link["pmc_id"], latest_by_url.get(link["archive_url"])
        article = download and brute_force.parse_article(download["payload"])
        outcome = "landed" if article else "unusable" if download else "not_fetched"
        if outcomes.setdefault(pmc_id, outcome) == "landed":
            timestamp = download["fetched_at"].strftime("%Y%m%d_%H%M%S")
            expected_records.append(
                {
                    "pmc_id": pmc_id,
                    "title": article["title"],
                    "abstract": article["abstract"],
                    "disorders_found": ["anxiety"]
                    * ("anxiety" in " ".join(article.values()).lower()),
                    "year_text": article["year_text"],
                    "object_key": f"data/json/pmc/pmc_{pmc_id}_{timestamp}.json",
                }
            )
    for row in sample_rows(tables, "api_replies"):
        if (row["endpoint"], row["http_status"]) == ("article_search", 200):
            try:
                result_ids = json.loads(row["body"])["esearchresult"]["idlist"]
            except (TypeError, ValueError, KeyError):
                continue
            outcomes = {
                str(key): "no_link" for key in result_ids or [] if key is not None
            } | outcomes

    assert_same_rows(
        collect_rows(queries.ingest_pmc_articles(spark, tables)), expected_records
    )
    assert collect_tuples(queries.advance_article_ledger(spark, tables)) == sorted(
        (pmc_id, outcome, outcome in ("seen", "landed"))
        for pmc_id, outcome in outcomes.items()
    )


@pytest.fixture
def article_searches(feed):
    """Seed articles 1 to 5: already stored, new, missing a link, never fetched, and corrupt."""
    link_responses = [
        make_response(n, "article_link", str(n), f"x ftp://h/{n}.tar.gz y.tar.gz")
        for n in (1, 2, 4, 5)
    ]
    search_response = make_response(
        9,
        "article_search",
        "anxiety",
        {"esearchresult": {"idlist": ["1", 2, "2", 3, 4, 5]}},
    )
    valid_archive = make_article_archive(
        make_title_xml("Calm"), "<body><anxiety>PTSD</anxiety></body>"
    )
    feed("api_replies", search_response, *link_responses)
    feed("pmc_articles", {"file_path": "old.json", "pmc_id": " 1 "})
    feed(
        "downloads",
        *(make_download(n, f"ftp://h/{n}.tar.gz", valid_archive) for n in (1, 2, 5)),
    )
    feed(
        "downloads",
        make_download(6, "ftp://h/5.tar.gz", valid_archive[:40], fetched_at=LATER),
    )


def test_articles_are_ingested_once_and_failures_are_retried(
    lake, feed, article_searches
):
    landed_df = articles.ingest_articles(lake, ["anxiety", "ptsd"])
    assert collect_tuples(landed_df, "pmc_id", "disorders_found") == [("2", ["ptsd"])]
    assert collect_tuples(articles.compute_ledger_outcomes(lake, landed_df)) == [
        ("1", "seen", True),
        ("2", "landed", True),
        ("3", "no_link", False),
        ("4", "not_fetched", False),
        ("5", "unusable", False),
    ]
    assert collect_tuples(articles.ingest_articles(with_new_run_id(lake))) == []
    feed(
        "downloads",
        make_download(
            7, "ftp://h/4.tar.gz", make_article_archive(make_title_xml("Late"))
        ),
    )
    assert collect_tuples(
        articles.ingest_articles(with_new_run_id(lake)), "pmc_id"
    ) == [("4",)]


def test_failure_before_ledger_write_creates_no_duplicates_on_rerun(
    lake, article_searches, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(articles, "advance_ledger", None)
        articles.ingest_articles(lake)
    articles.ingest_articles(with_new_run_id(lake))
    assert collect_tuples(lake.table(catalog.LANDED_ARTICLES).read(), "pmc_id") == [
        ("2",)
    ]
    assert collect_tuples(lake.table(catalog.ARTICLE_LEDGER).read()) == [("1",), ("2",)]


def test_ingest_papers_defaults_missing_keys_and_preserves_nulls(lake, feed):
    hits = [
        {
            "abstract": None,
            "authors": [{"name": "A"}, {"name": None}, 3, {"name": "B"}],
        },
        7,
        {},
    ]
    feed(
        "api_replies",
        make_response(1, "paper_search", "panic disorder", {"data": hits}),
        make_response(2, "paper_search", "ocd", {"data": hits}, http_status=None),
        make_response(3, "paper_search", "ocd", '{"data": [{}, {'),
        make_response(4, "paper_search", "ocd", {"data": []}),
    )
    assert collect_tuples(
        papers.ingest_papers(lake), "list_pos", "paper_id", "authors", "abstract"
    ) == [
        (1, "No ID available", "A, B", None),
        (3, "No ID available", "", "No abstract available"),
    ]
    assert collect_tuples(lake.table(catalog.REJECTED_ITEMS).read(), "item") == [
        ("2",),
        ("3",),
    ]
    assert papers.ingest_papers(lake).count() == 2
    assert papers.ingest_papers(with_new_run_id(lake)).count() == 0


def test_duplicate_json_key_uses_last_value(lake, feed):
    feed(
        "api_replies",
        make_response(
            1, "paper_search", "ocd", '{"data": [{"title": "a", "title": "b"}]}'
        ),
    )
    assert collect_tuples(papers.ingest_papers(lake), "title") == [("b",)]
    assert collect_tuples(lake.table(catalog.REJECTED_ITEMS).read()) == []


def test_recent_hits_are_deduplicated_and_limited_to_past_week(spark):
    publication_dates = [
        ("a", "03-25"),
        ("b", "03-24"),
        ("a", "03-30"),
        ("c", "04-02"),
        ("d", "4-1"),
        ("e", "04-01"),
    ]
    hits = [
        {"paperId": paper_id, "publicationDate": f"2025-{day}"}
        for paper_id, day in publication_dates
    ]
    responses_df = make_df(
        spark, "api_replies", [make_response(1, "paper_search", "ocd", {"data": hits})]
    )
    recent_df = papers.select_recent_hits(papers.flatten_hits(responses_df))
    assert collect_tuples(recent_df, "hit_no", "paper_id", "published_on") == [
        (1, "a", date(2025, 3, 25)),
        (2, "e", date(2025, 4, 1)),
    ]


def test_only_datasets_new_to_their_folder_are_ingested_and_planned(lake, feed):
    feed("dataset_records", make_study("nii", "ds1", "Stored"))
    feed(
        "scan_files",
        make_scan("data/eeg/ds2/deep/x.edf", b""),
        make_scan("data/nii/ds33/x.edf", b""),
    )
    listing = [
        "derivatives/s/anat/d_T1w.nii.gz",
        "s1/anat/z_T2w.nii.gz",
        "s1/anat/a_T1w.nii.gz",
    ]
    listing += ["s1/eeg/r.VMRK", "s1/eeg/r.edf", "s2/func/f_T1w.nii.gz", "top.set"]
    feed(
        "api_replies",
        make_catalog_response(1, "MRI", ("ds1", "Old"), ("ds3", "First")),
        make_catalog_response(2, "MRI", ("ds3", "Second")),
        make_catalog_response(3, "EEG", ("ds1", "Other folder"), ("ds2", "Started")),
        make_file_tree_response(4, "ds3", "old.edf"),
        make_file_tree_response(5, "ds3", *listing),
        make_file_tree_response(6, "ds2", "s1/x.edf"),
    )
    assert collect_tuples(
        datasets.ingest_metadata(lake), "object_key", "dataset_name"
    ) == [
        ("data/eeg/ds1/ds1_metadata.json", "Other folder"),
        ("data/nii/ds3/ds3_metadata.json", "First"),
    ]
    assert collect_tuples(
        manifests.plan_downloads(lake), "folder", "subject", "file_name"
    ) == [
        ("eeg", "s1", "r.VMRK"),
        ("eeg", "top.set", "top.set"),
        ("nii", "s1", "z_T2w.nii.gz"),
    ]
    assert collect_tuples(lake.table(catalog.REJECTED_ITEMS).read(), "item") == [
        ("ds1",)
    ]
    rerun_lake = with_new_run_id(lake)
    assert (
        collect_tuples(datasets.ingest_metadata(rerun_lake))
        == collect_tuples(manifests.plan_downloads(rerun_lake))
        == []
    )
    assert rerun_lake.table(catalog.PLANNED_DOWNLOADS).read().count() == 3


def test_plans_missing_files_for_partially_downloaded_datasets(lake, feed):
    feed(
        "api_replies",
        make_file_tree_response(
            1, "d", "s1/a.set.edf", "s2/b.EDF", "s3/c.edf", "s4/anat/T1w.nii.gz"
        ),
    )
    existing_files = [
        "src_a.set.edf_20250101_000000.edf",
        "src_b.edf_1.edf",
        "sub/src_c.edf",
        "x_y_c.edf",
    ]
    feed(
        "scan_files", *(make_scan(f"data/eeg/d/{name}", b"") for name in existing_files)
    )
    assert collect_tuples(manifests.plan_missing_downloads(lake), "file_name") == [
        ("b.EDF",),
        ("c.edf",),
    ]


def test_plans_missing_companion_files_for_multi_file_recordings(lake, feed):
    listing = [
        "s1/a.eeg",
        "s1/a.VHDR",
        "s1/a.vmrk",
        "s1/a.vmrk",
        "s1/a.edf",
        "s1/b.vhdr",
    ]
    listing += ["s2/c.edf", "s2/c.vhdr", "s3/d.vhdr", "s3/d.eeg"]
    feed(
        "api_replies",
        make_file_tree_response(1, "started", *listing),
        make_file_tree_response(2, "unknown", *listing),
    )
    feed("scan_files", make_scan("data/eeg/started/src_d.eeg_20250101_000000.eeg", b""))
    assert collect_tuples(
        manifests.plan_companions(lake), "dataset_id", "repo_path"
    ) == [
        ("started", "s1/a.VHDR"),
        ("started", "s1/a.vmrk"),
    ]


def test_retry_plan_includes_only_requests_that_still_fail(lake, feed):
    statuses_by_request = {
        "recovered": [429, 200],
        "limited": [500, 200, None, 429],
        "gone": [404],
        "hopeless": [503] * 5,
    }
    attempts = [
        (request, status)
        for request, statuses in statuses_by_request.items()
        for status in statuses
    ]
    for response_id, (request, status) in enumerate(attempts):
        feed(
            "api_replies",
            make_response(response_id, "file_tree", request, {}, http_status=status),
        )
    feed(
        "api_replies",
        make_response(99, "paper_search", "cut off", '{"data": [', fetched_at=LATER),
    )
    retry_plan_df = retries.plan_retries(lake)
    assert collect_tuples(
        retry_plan_df, "request", "failed_attempts", "next_step", "retry_at"
    ) == [
        ("cut off", 1, "retry", LATER + timedelta(seconds=2)),
        ("gone", 1, "refused", None),
        ("hopeless", 5, "exhausted", None),
        ("limited", 2, "retry", NOON + timedelta(seconds=4)),
    ]


def test_parse_packages_handles_unloaded_dtd_entities_and_namespaces(spark):
    prolog = '<!DOCTYPE article SYSTEM "https://dtd.example/article.dtd">'
    metadata_xml = (
        f"<front><article-meta>{make_title_xml('Spaced')}</article-meta></front>"
    )
    namespaced_xml = (
        f'<article xmlns="urn:example">{metadata_xml}<body>Text</body></article>'
    )
    payloads = [
        make_article_archive(make_title_xml("&lsqb;1&rsqb; &agr;wave"), prolog=prolog),
        make_archive(("a.nxml", namespaced_xml.encode())),
        make_article_archive(make_title_xml("&agr; is malformed without a DTD")),
    ]
    rows = [
        make_download(index, "a.tar.gz", payload)
        for index, payload in enumerate(payloads)
    ]
    parsed_df = packages.parse_packages(make_df(spark, "downloads", rows))
    assert collect_tuples(parsed_df, "download_id", "title", "body_text") == [
        (0, "[1] wave", ""),
        (1, "Spaced", "Text"),
    ]


def test_archive_is_corrupt_unless_end_of_archive_marker_is_reached(spark):
    tar = gzip.decompress(make_archive(("a.nxml", b"<a/>"), ("b.txt", b"b")))
    # Truncated in the second header, truncated before the end marker, and a corrupt second header.
    corrupt_tars = [tar[:1_100], tar[:2_048], tar[:1_024] + b"x" * 512 + tar[1_536:]]
    rows = [
        make_download(n, "a.tar.gz", gzip.compress(raw))
        for n, raw in enumerate([tar, *corrupt_tars])
    ]
    statuses = collect_tuples(
        packages.unpack_packages(make_df(spark, "downloads", rows)),
        "download_id",
        "status",
    )
    assert statuses == [(0, "ok"), (1, "corrupt"), (2, "corrupt"), (3, "corrupt")]


def test_flatten_hits_skips_strings_even_if_they_contain_json(spark):
    hits = (
        r'"{oops", "{\"paperId\": \"x\"}", "\u007b}", {"paperId": "p", "title": "{T}"}'
    )
    responses_df = make_df(
        spark,
        "api_replies",
        [make_response(1, "paper_search", "k", f'{{"data": [{hits}]}}')],
    )
    actual = collect_tuples(
        papers.flatten_hits(responses_df), "list_pos", "paper_id", "title"
    )
    assert actual == [(4, "p", "{T}")]
