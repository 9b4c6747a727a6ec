"""Tests for file readers. All files, including the malformed ones, are synthetic."""

import json
import random
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests import builders
from tests.builders import make_download
from tests.support import make_df, session_settings, collect_tuples
from zonelake import catalog
from zonelake.scans import inventories
from zonelake.schemas import PREVALENCE_HEADERS, RAW_TABLES
from zonelake.sources import csv_files, downloads, json_files
from zonelake.sources.csv_folder import CsvFolder
from zonelake.sources.files import FileSet
from zonelake.sources.folders import FolderSource
from zonelake.storage.folders import Folder
from zonelake.streaming.scans import track_scans
from zonelake.trusted import articles, datasets, statistics


@pytest.fixture
def file_lake(lake):
    return replace(lake, source=FolderSource(lake.spark, lake.source.folder))


def write_object(lake, path: str, content) -> None:
    target = Path(lake.source.folder) / path
    target.parent.mkdir(parents=True, exist_ok=True)
    is_bytes = isinstance(content, bytes)
    target.write_bytes(content if is_bytes else json.dumps(content, indent=2).encode())


def test_csv_columns_are_mapped_by_header_name(lake, feed):
    feed(
        "downloads",
        make_download(
            1, "a.csv", 'Year,Note,Code,Entity,Year\r\n2001,x,""," A,\nB ",1999\r\n2002'
        ),
        make_download(2, "b.csv", "\ufeffEntity,Code,Year,Unemployment\nC,NA,2003,4\n"),
        make_download(3, "c.csv", "Entity,Code,Year\nD,d,2004,extra\n"),
        make_download(4, "d.csv", "entity,code,year\nE,e,2005\n"),
        make_download(5, "e.txt", "Entity,Code,Year\nF,f,2006\n"),
    )
    df = downloads.load_prevalence_files(lake)
    assert collect_tuples(
        df, "download_id", "entity", "entity_code", "year_text", "unemployment"
    ) == [
        (1, None, None, "2002", None),
        (1, " A,\nB ", None, "2001", None),
        (2, "C", "NA", "2003", "4"),
    ]
    assert collect_tuples(lake.table(catalog.REJECTED_ITEMS).read(), "job", "item") == [
        ("read_csv_by_header", "3")
    ]


def test_year_coverage_uses_only_highest_priority_date_column(spark):
    files = [
        make_download(1, "a.csv", "Period,Year\nJan 2020,\nJan 2021,2019.0\nx,2019.5"),
        make_download(2, "b.csv", "End,Period\n1/1/2000,Week 3"),
        make_download(
            3, "c.csv", "End,Start\n1/1/2000,13/2/2021\n,2020-1-1\n,2020-1-1"
        ),
        make_download(4, "d.csv", "a\n2020-1-1"),
        make_download(5, "e.csv", "Year\n"),
        make_download(6, "f.csv", ""),
    ]
    parsed_df = csv_files.parse_files(make_df(spark, "downloads", files))
    assert collect_tuples(
        csv_files.compute_year_coverage(parsed_df, "download_id")
    ) == [
        (1, "Year", 3, 1, [2019], True),
        (2, "Period", 1, 0, [], False),
        (3, "Start", 3, 3, [2020, 2021], True),
        (4, "none", 1, 0, [], False),
        (5, "Year", 0, 0, [], False),
    ]


def test_invalid_json_documents_are_skipped_and_quarantined(lake, feed):
    feed(
        "downloads",
        make_download(
            1,
            "a.json",
            '\n[{"paperId": "a", "year": 2001}, 4, null, "{}", {"x": {"year": 1}}]',
        ),
        make_download(2, "b.json", '{"paperId": "b", "year": "soon"}'),
        make_download(3, "c.json", '[{"paperId": "c"}, {"paperId"'),
        make_download(4, "d.json", '{"paperId": "d"} {"paperId": "e"}'),
        make_download(5, "e.json", '[[{"paperId": "nested"}], ""]'),
        make_download(6, "f.json", b'{"paperId": "\xff"}'),
    )
    papers = collect_tuples(
        downloads.load_paper_documents(lake), "download_id", "paper_id", "year"
    )
    assert papers == [(1, None, None), (1, "a", 2001), (2, "b", None)]
    assert collect_tuples(
        lake.table(catalog.QUARANTINED_JSON).read(), "download_id"
    ) == [(3,), (4,), (6,)]


def test_malformed_json_lines_follow_error_policy(spark):
    lines = [
        b'{"paperId": "a\xe2\x80\xa8"}\r',
        b" \t",
        b'{"paperId": "\xff"}',
        b"7",
        b"{} {}",
        b" {} ",
    ]
    files_df = make_df(
        spark, "downloads", [make_download(1, "a.jsonl", b"\n".join(lines))]
    )

    def read_with_policy(policy: str) -> list[tuple]:
        df = json_files.read_lines(
            files_df, "download_id", json_files.PAPER_JSON_FIELDS, policy
        )
        return collect_tuples(df, "line_no", "paper_id", "before_first_error")

    assert read_with_policy(json_files.SKIP_LINE) == [
        (1, "a\u2028", True),
        (6, None, False),
    ]
    assert read_with_policy(json_files.ABANDON_FILE) == [(1, "a\u2028", True)]
    with pytest.raises(ValueError, match="policy"):
        read_with_policy("ignore")


@pytest.mark.parametrize("name", list(RAW_TABLES))
def test_empty_folder_returns_empty_feeds_with_declared_schema(file_lake, name):
    df = file_lake.feed(name)
    assert df.dtypes == list(RAW_TABLES[name].items())
    assert name in ("disorder_terms", "places") or df.isEmpty()


def test_statistics_are_cleaned_from_csv_folder(file_lake):
    write_object(file_lake, "data/csv/a b.csv", b"Entity,Code,Year\nSpain,ESP,2001\n")
    write_object(
        file_lake, "data/csv/c.csv", b"Year,Entity,Code,Unemployment\n2002,Peru,PER,4\n"
    )
    write_object(
        file_lake,
        "data/csv/t.csv",
        b"End,Start,Period,Therapy\n3/5/2020,3/4/2020,x,120\n",
    )
    write_object(file_lake, "data/csv/broken.csv", b'Entity,Code,Year\n"open')
    write_object(file_lake, "data/csv/notes.txt", b"Entity,Code,Year\nChad,TCD,2003\n")
    cleaned_df = statistics.store_prevalence(file_lake)
    assert collect_tuples(cleaned_df, "source_file", "entity", "unemployment") == [
        ("data/csv/a b.csv", "spain", None),
        ("data/csv/c.csv", "peru", 4.0),
    ]
    assert collect_tuples(statistics.store_therapy(file_lake), "therapy") == [(100.0,)]
    assert collect_tuples(file_lake.source.damaged_files()) == [
        ("data/csv/broken.csv", "a quote is left open")
    ]


@pytest.mark.parametrize("block_bytes", [23, 10_000])
def test_csv_parsing_is_independent_of_input_split_size(file_lake, block_bytes):
    files = {
        "plain": b"\xef\xbb\xbfEntity,Code,Year\r\n\r\n A ,NA,2001\r\nEntity,Code,Year\r\n#B\r\n",
        "quoted": b'\n"Year",Note,Code,Entity,Year\n2002,5" disk,"","C, ""D""\\",1999',
        "line break": b'Entity,Code,Year\n"E\nF,f,2003\nG",g,2004\n',
        "therapy": b"End,Start,Period\n3/5/2020,3/4/2020,x\n",
        "ragged": b"Entity,Code,Year\nH,h,2005\nI,i,2006,extra\n",
        "bad bytes": b"Entity,Code,Year\nJ,j,2007\n\xff,k,2008\n",
        "open quote": b'Entity,Code,Year\nL,l,2009\n"M',
        "lone CR": b'Entity,Code,Year\nSpa\rin,ESP,2001\n"Spain" north,ESP,2001\n   \n',
        "only CR": b"Entity,Code,Year\rN,n,2010\rO,o,2011",
        "blank": b"\r\n\n",
    }
    rng = random.Random(5)
    tokens = ["a", " ", ",", '"', '""', '"a\n,"', "\n", "\n", "\r", "\r\n"]
    for i in range(60):
        body = "".join(rng.choices(tokens, k=rng.randrange(25)))
        files[f"random {i}"] = f"Entity,Code,Year\n{body}\n".encode()
    for name, content in files.items():
        write_object(file_lake, f"data/csv/{name}.csv", content)

    rows = [
        builders.make_scan(f"data/csv/{name}.csv", content)
        for name, content in files.items()
    ]
    whole_files_df = csv_files.parse_files(make_df(file_lake.spark, "scan_files", rows))
    expected_df = csv_files.read_by_header(
        whole_files_df, "file_path", "prevalence", PREVALENCE_HEADERS
    )
    split_conf = {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    with session_settings(file_lake.spark, split_conf):
        folder = CsvFolder(
            FileSet(Folder(file_lake.spark, file_lake.source.folder), "data/csv/*")
        )
        lines = folder.files.lines().toArrow()
    with patch.object(
        FileSet, "lines", lambda _: file_lake.spark.createDataFrame(lines)
    ):
        actual = collect_tuples(folder.records("prevalence", PREVALENCE_HEADERS))
        malformed_files = collect_tuples(folder.unreadable_files())
    assert (max(lines["block"].to_pylist()) > 0) == (block_bytes == 23)
    assert actual == collect_tuples(expected_df)
    assert [row[1] for row in actual if "CR" in row[0]] == [
        "   ",
        "Spa\rin",
        "Spain north",
    ]
    assert malformed_files == collect_tuples(
        whole_files_df.filter("problem IS NOT NULL"), "file_path", "problem"
    )


def test_large_csv_file_is_not_loaded_as_single_blob(file_lake):
    records = "".join(f"place {year},,{year}\n" for year in range(5_000))
    write_object(
        file_lake, "data/csv/large.csv", f"Entity,Code,Year\n{records}".encode()
    )
    write_object(file_lake, "data/csv/small.csv", b"Year,Code,Entity\n5000,,other\n")
    size_limits = {
        "spark.sql.sources.binaryFile.maxLength": "10000",
        "spark.sql.files.maxPartitionBytes": "10000",
    }
    with session_settings(file_lake.spark, size_limits):
        df = file_lake.source.read("prevalence_rows")
        assert collect_tuples(df, "year_text") == sorted(
            (str(year),) for year in range(5_001)
        )


def test_articles_are_cleaned_from_json_folders(file_lake):
    nested_article = {
        "PMC_ID": "1",
        "Title": {"z": "A", "b": "B"},
        "Abstract": ["C", {"i": "D"}],
        "Year": "2020",
    }
    write_object(
        file_lake,
        "data/json/pmc/pmc_1_20250101_000000.json",
        nested_article | {"Disorders Found": ["x", "y"]},
    )
    write_object(
        file_lake,
        "data/json/pmc/pmc_2_20250101_000000.json",
        {"PMC_ID": "2", "Abstract": "Plain"},
    )
    write_object(
        file_lake, "data/json/pmc/pmc_3_20250101_000000.json", b'{"PMC_ID": "3", "Abs'
    )
    search_results = [
        {"paperId": "p", "abstract": "E", "publicationDate": "2024-03-09"},
        {"paperId": "q"},
    ]
    write_object(
        file_lake,
        "data/json/semantic_scholar/semantic_scholar_a b+c%2520d_20250101_000000.json",
        search_results,
    )

    assert collect_tuples(articles.store_pmc(file_lake)) == [
        ("1", "a b", "c d", 2020, "x, y"),
        ("2", "", "plain", None, ""),
    ]
    assert collect_tuples(articles.store_scholar(file_lake)) == [
        ("p", "", None, "e", 2024, "a b+c%20d")
    ]


def test_inventories_are_built_from_dataset_folders(file_lake):
    record = {"id": "ds000001", "name": "PTSD at rest", "modalities": ["EEG"]}
    write_object(file_lake, "data/eeg/ds000001/ds000001_metadata.json", record)
    write_object(
        file_lake,
        "data/eeg/ds000001/x_sub-01.edf_20250101_000000.edf",
        builders.make_edf(),
    )
    write_object(
        file_lake, "data/eeg/ds000001/x_sub-02 empty.edf_20250101_000000.edf", b""
    )
    write_object(
        file_lake,
        "data/nii/ds000002/x_sub-01_20250101_000000.nii.gz",
        builders.make_nifti(),
    )
    write_object(
        file_lake,
        "data/nii/ds000002/x_sub-02_20250101_000000.nii.gz",
        builders.make_nifti(),
    )
    write_object(file_lake, "data/nii/ds000002/x_sub-02_20250202_000000.nii.gz", b"")

    eeg_df = inventories.store_eeg_inventory(file_lake)
    assert collect_tuples(eeg_df, "subject_id", "is_valid", "modality") == [
        ("01", True, "EEG"),
        ("02", False, "EEG"),
    ]
    assert collect_tuples(inventories.store_mri_inventory(file_lake), "subject_id") == [
        ("01",)
    ]
    assert collect_tuples(
        datasets.store_tagged(file_lake), "dataset_id", "disorder"
    ) == [("ds000001", "ptsd")]


def test_scans_are_streamed_from_dataset_folders(file_lake):
    for file_date, content in [
        ("20250101", builders.make_nifti()),
        ("20250202", b"link text"),
    ]:
        write_object(
            file_lake, f"data/nii/d/x_sub-01_{file_date}_000000.nii.gz", content
        )
        track_scans(file_lake).awaitTermination()
    states_df = file_lake.versioned(catalog.SCAN_STATES).read()
    assert collect_tuples(states_df, "file_stamp", "is_valid", "version_count") == [
        ("20250202_000000", False, 2)
    ]


def test_stream_and_inventory_treat_empty_latest_scan_as_invalid(file_lake):
    scan_versions = [("01", "20250101", builders.make_nifti()), ("01", "20250202", b"")]
    for subject, file_date, content in [
        *scan_versions,
        ("02", "20250101", builders.make_nifti()),
    ]:
        write_object(
            file_lake,
            f"data/nii/d 1/x_sub-{subject}_{file_date}_000000.nii.gz",
            content,
        )
        track_scans(file_lake).awaitTermination()
    states_df = file_lake.versioned(catalog.SCAN_STATES).read()
    assert collect_tuples(
        states_df, "dataset", "subject_id", "is_valid", "version_count"
    ) == [
        ("d 1", "01", False, 2),
        ("d 1", "02", True, 1),
    ]
    assert collect_tuples(inventories.store_mri_inventory(file_lake), "subject_id") == [
        ("02",)
    ]


def test_non_integer_or_out_of_range_year_is_null(spark):
    years = [2019, 2019.0, True, 2019.7, 1e12, [2019]]
    papers = [{"paperId": str(i), "year": year} for i, year in enumerate(years)]
    files_df = make_df(
        spark, "downloads", [make_download(1, "a.json", json.dumps(papers))]
    )
    df = json_files.read_documents(
        files_df, "download_id", json_files.PAPER_JSON_FIELDS
    )
    assert [year for _, year in collect_tuples(df, "paper_id", "year")] == [
        2019,
        2019,
        *[None] * 4,
    ]
