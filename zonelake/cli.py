"""Refresh a lake, run its jobs and streams, look at its dashboard, or query raw data."""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from zonelake.dashboard.tables import PublishedTables
from zonelake.dashboard.views import Dashboard
from zonelake.exploitation.by_geography import publish_downloads
from zonelake.lake import Lake
from zonelake.landing.manifests import plan_companions, plan_missing_downloads
from zonelake.landing.queue import track_downloads
from zonelake.landing.retries import plan_retries
from zonelake.models.classifier import train_and_test
from zonelake.plans import daily, fetched
from zonelake.queries import QUERIES
from zonelake.session import build_session
from zonelake.sources.folders import FolderSource
from zonelake.sources.tables import TableSource
from zonelake.streaming import delivery, mentions, scans, sessions
from zonelake.streaming.topics import EARLIEST, LATEST, FolderTopic, KafkaTopic
from zonelake.trusted import csv_downloads, datasets, merges, posts

JOBS = {
    **{job.name: job.run for job in daily.list_jobs(daily.PATHS)},
    "resume_dataset_downloads": plan_missing_downloads,
    "plan_companion_downloads": plan_companions,
    "track_planned_downloads": track_downloads,
    "refresh_scan_inventories": fetched.refresh_inventories,
    "refresh_published_statistics": fetched.refresh_statistics,
    "clean_csv_all_columns": csv_downloads.store_with_all_columns,
    "plan_request_retries": plan_retries,
    "publish_csv_by_geography": publish_downloads,
    "refresh_changed_datasets": datasets.refresh_from_catalog,
    "upsert_scholar_papers": merges.merge_paper_feed,
    "upsert_prevalence_releases": merges.merge_release_feed,
    "compact_post_archive": posts.compact_posts,
    "paper_disorder_classifier": train_and_test,
}
STREAMS = {
    stream.__name__: stream
    for stream in (
        delivery.publish_posts,
        delivery.archive_posts,
        delivery.report_health,
        mentions.count_mentions,
        mentions.count_distinct_posts,
        mentions.tag_mentions,
        mentions.count_hourly,
        mentions.alert_on_spikes,
        sessions.track_sessions,
        scans.track_scans,
    )
}
VIEWS = [name for name in vars(Dashboard) if not name.startswith("_")]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonelake").setLevel(logging.INFO)
    options.command(options)


def _open_lake(options: argparse.Namespace) -> Lake:
    if not options.source or not (options.lake or options.zones):
        raise SystemExit(
            "zonelake: this command needs --source and either --lake or --zones"
        )
    source_cls = FolderSource if options.landed_files else TableSource
    source = source_cls(build_session(options.local), options.source)
    return (
        Lake(source, *options.zones)
        if options.zones
        else Lake.under(options.lake, source)
    )


def _refresh(options: argparse.Namespace) -> None:
    lake = _open_lake(options)
    report = daily.refresh(
        lake.source, lake.landing, lake.trusted, lake.exploitation, options.date
    )
    report.show(len(JOBS), truncate=False)


def _job(options: argparse.Namespace) -> None:
    lake = _open_lake(options)
    lake = replace(lake, run_id=options.run_id or lake.run_id)
    result = _call_with_supplied_args(
        JOBS[options.name], lake=lake, base_url=options.base_url
    )
    print(f"{options.name}: {result.count()} rows (run {lake.run_id})")


def _stream(options: argparse.Namespace) -> None:
    lake = _open_lake(options)
    stream = STREAMS[options.name]
    topic = None
    if options.kafka:
        topic = KafkaTopic(lake.spark, *options.kafka)
    elif "topic" in inspect.signature(stream).parameters:
        topic = FolderTopic(lake.source)
    query = _call_with_supplied_args(
        stream, lake=lake, topic=topic, every=options.every, start=options.start
    )
    query.awaitTermination()


def _show(options: argparse.Namespace) -> None:
    view = getattr(Dashboard(PublishedTables(_open_lake(options))), options.view)
    _call_with_supplied_args(
        view, disorder=options.disorder, entity=options.entity
    ).show(options.rows, truncate=80)


def _query(options: argparse.Namespace) -> None:
    if not options.source or options.landed_files or options.lake or options.zones:
        raise SystemExit(
            "zonelake: a query needs a --source of raw tables, and no lake"
        )
    result = QUERIES[options.name](build_session(options.local), options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=80)


def _describe(options: argparse.Namespace) -> None:
    names = [options.name] if options.name else QUERIES
    descriptions = (
        f"{name}\n{textwrap.indent(inspect.getdoc(QUERIES[name]), '    ')}"
        for name in names
    )
    print("\n\n".join(descriptions))


def _call_with_supplied_args(function: Callable, **kwargs):
    """Call `function` with the non-None arguments; exit if any are unsupported or missing."""
    supplied = {name: value for name, value in kwargs.items() if value is not None}
    if unsupported := sorted(
        supplied.keys() - inspect.signature(function).parameters.keys()
    ):
        raise SystemExit(
            f"zonelake: {function.__name__} takes no {' and no '.join(unsupported)}"
        )
    try:
        inspect.signature(function).bind(**supplied)
    except TypeError as error:
        raise SystemExit(f"zonelake: {function.__name__} is {error}") from None
    return function(**supplied)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zonelake", description=__doc__)
    parser.add_argument("--source", help="folder of the raw feeds")
    parser.add_argument(
        "--landed-files",
        action="store_true",
        help="read stored feeds from files in SOURCE/data",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    root_group = parser.add_mutually_exclusive_group()
    root_group.add_argument(
        "--lake", metavar="ROOT", help="one root for all three zones"
    )
    root_group.add_argument(
        "--zones", nargs=3, metavar=("LANDING", "TRUSTED", "EXPLOITATION")
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh = subparsers.add_parser(
        "refresh", help="run, or resume, a day's batch jobs"
    )
    refresh.add_argument("date", type=date.fromisoformat, help="the day, as yyyy-mm-dd")
    refresh.set_defaults(command=_refresh)

    job = subparsers.add_parser("job", help="run one batch job")
    job.add_argument("name", choices=JOBS)
    job.add_argument("--run-id", help="continue this run instead of starting a new one")
    job.add_argument(
        "--base-url", help="where datasets are fetched from, for the download queue"
    )
    job.set_defaults(command=_job)

    stream = subparsers.add_parser("stream", help="start, or resume, one streaming job")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='keep running, with a batch every "5 seconds" or the like'
    )
    stream.add_argument(
        "--start", choices=[EARLIEST, LATEST], help="where a new counter begins"
    )
    stream.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    stream.set_defaults(command=_stream)

    show = subparsers.add_parser(
        "show", help="print a dashboard view of the published tables"
    )
    show.add_argument("view", choices=VIEWS)
    show.add_argument("--disorder")
    show.add_argument("--entity")
    show.add_argument("--rows", type=int, default=50, help="how many rows to print")
    show.set_defaults(command=_show)

    query = subparsers.add_parser("query", help="run a query on the raw feeds")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the describe command"
    )
    query.add_argument("--output", help="write all rows to this new Parquet folder")
    query.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )
    query.set_defaults(command=_query)

    describe = subparsers.add_parser(
        "describe", help="say what one query, or each, does and why"
    )
    describe.add_argument("name", nargs="?", choices=QUERIES, metavar="NAME")
    describe.set_defaults(command=_describe)
    return parser
