from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import make_message, prevalence
from tests.support import collect_tuples
from zonelake import cli
from zonelake.queries import QUERIES


@pytest.fixture
def run(lake, capsys):
    """Provide a function that runs a CLI command against the test lake and returns its stdout."""

    def run_command(*args: str) -> str:
        cli.main(
            [
                "--source",
                lake.source.folder,
                "--lake",
                str(Path(lake.landing).parent),
                *args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_single_job_reports_row_count(run, feed):
    feed("prevalence_rows", prevalence("Spain", 2001))
    stdout = run("job", "upsert_prevalence_releases", "--run-id", "first")
    assert stdout == "upsert_prevalence_releases: 1 rows (run first)\n"


def test_stream_populates_leaderboard(run, feed):
    feed("topic_messages", make_message(1, {"id": "a", "title": "PTSD"}))
    run("stream", "count_mentions")
    assert "anxiety" in run("show", "mention_leaderboard")


def test_download_queue_requires_base_url(run):
    with pytest.raises(SystemExit, match="base_url"):
        run("job", "track_planned_downloads")
    assert "0 rows" in run(
        "job", "track_planned_downloads", "--base-url", "https://host.example/"
    )


def test_rejects_unsupported_option(run):
    with pytest.raises(SystemExit, match="takes no entity"):
        run("show", "latest_articles", "--entity", "spain")


def test_rejects_run_id_that_is_not_a_valid_directory_name(run):
    with pytest.raises(ValueError, match="run ID"):
        run("job", "land_downloads", "--run-id", "../elsewhere")


def test_query_writes_output_and_fails_if_path_exists(spark, lake, feed, tmp_path):
    feed("prevalence_rows", prevalence("Atlantis", 2001))
    output_path = str(tmp_path / "result")
    command = [
        "--source",
        lake.source.folder,
        "query",
        "unmapped_places",
        "--output",
        output_path,
    ]
    cli.main(command)
    assert collect_tuples(spark.read.parquet(output_path), "place") == [("atlantis",)]
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)


def test_describe_lists_every_query(capsys):
    cli.main(["describe"])
    stdout = capsys.readouterr().out
    assert all(f"{name}\n    " in stdout for name in QUERIES)
