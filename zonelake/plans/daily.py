"""Daily refresh pipeline: ingest, clean and publish data, and snapshot the streaming counts."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from zonelake import catalog
from zonelake.catalog import EXPLOITATION, LANDING, TRUSTED
from zonelake.exploitation import by_disorder, by_geography
from zonelake.lake import Lake
from zonelake.landing.articles import ingest_articles
from zonelake.landing.datasets import ingest_metadata
from zonelake.landing.downloads import land_downloads
from zonelake.landing.manifests import plan_downloads
from zonelake.landing.papers import ingest_papers
from zonelake.scans.inventories import store_eeg_inventory, store_mri_inventory
from zonelake.sources.folders import FolderSource
from zonelake.sources.tables import TableSource
from zonelake.storage.folders import Folder
from zonelake.storage.tables import TableSpec
from zonelake.streaming.snapshots import store_snapshots
from zonelake.trusted.articles import store_pmc, store_scholar
from zonelake.trusted.csv_downloads import store_csv_downloads
from zonelake.trusted.datasets import store_tagged
from zonelake.trusted.statistics import store_prevalence, store_therapy

log = logging.getLogger(__name__)


class Job(NamedTuple):
    """A step of the refresh pipeline.

    Set `replaces` if the job overwrites a table and returns its rows. The report then uses the row
    count recorded during the write instead of reading the table again.
    """

    name: str
    zone: str
    run: Callable[[Lake], DataFrame]
    replaces: TableSpec | None = None


Stages = Sequence[Sequence[Job]]

# Jobs within a stage run concurrently and read the output of earlier stages.
COLD_PATH: Stages = (
    (
        Job("land_downloads", LANDING, land_downloads),
        Job("ingest_pmc_articles", LANDING, ingest_articles),
        Job("ingest_scholar_papers", LANDING, ingest_papers),
        Job("ingest_dataset_metadata", LANDING, ingest_metadata),
    ),
    (Job("plan_dataset_downloads", LANDING, plan_downloads),),
    (
        Job("clean_csv_folder", TRUSTED, store_csv_downloads),
        Job("clean_prevalence", TRUSTED, store_prevalence, catalog.PREVALENCE),
        Job("clean_therapy", TRUSTED, store_therapy, catalog.THERAPY),
        Job("clean_pmc_articles", TRUSTED, store_pmc, catalog.PMC_ARTICLES),
        Job("clean_scholar_papers", TRUSTED, store_scholar, catalog.SCHOLAR_PAPERS),
        Job("tag_datasets", TRUSTED, store_tagged),
        Job("eeg_inventory", TRUSTED, store_eeg_inventory, catalog.EEG_INVENTORY),
        Job("mri_inventory", TRUSTED, store_mri_inventory, catalog.MRI_INVENTORY),
    ),
    (
        Job(
            "publish_prevalence_by_disorder",
            EXPLOITATION,
            by_disorder.publish_prevalence,
            catalog.PREVALENCE_BY_DISORDER,
        ),
        Job(
            "publish_articles_by_disorder",
            EXPLOITATION,
            by_disorder.publish_articles,
            catalog.ARTICLES_BY_DISORDER,
        ),
        Job(
            "publish_datasets_by_disorder",
            EXPLOITATION,
            by_disorder.publish_datasets,
            catalog.DATASETS_BY_DISORDER,
        ),
        Job(
            "publish_prevalence_by_geography",
            EXPLOITATION,
            by_geography.publish_prevalence,
            catalog.PREVALENCE_BY_GEOGRAPHY,
        ),
        Job(
            "publish_therapy_by_geography",
            EXPLOITATION,
            by_geography.publish_therapy,
            catalog.THERAPY_BY_GEOGRAPHY,
        ),
    ),
)
HOT_PATH: Stages = ((Job("snapshot_mention_counts", "hot", store_snapshots),),)
PATHS = (COLD_PATH, HOT_PATH)


def list_jobs(paths: Sequence[Stages]) -> list[Job]:
    return [job for stages in paths for stage in stages for job in stage]


def refresh(
    source: TableSource,
    landing: str,
    trusted: str,
    exploitation: str,
    run_date: date,
    paths: Sequence[Stages] = PATHS,
) -> DataFrame:
    """Run the jobs for `run_date` and return the `row_count` of each.

    A failed job stops its path after the current stage, and the error is raised once the other path
    has finished. Rerunning with the same date skips the jobs that already finished.
    """
    lake = Lake(source, landing, trusted, exploitation, run_id=run_date.isoformat())
    if isinstance(source, FolderSource):
        lake.set_aside("read_landed_files", source.damaged_files())
    lake.run_together(*(partial(_run_stages, stages) for stages in paths))

    jobs = list_jobs(paths)
    row_counts = get_finished_jobs(lake)
    report = {
        "job": [job.name for job in jobs],
        "zone": [job.zone for job in jobs],
        "row_count": [row_counts[job.name] for job in jobs],
    }
    return lake.spark.createDataFrame(pa.table(report))


def get_finished_jobs(lake: Lake) -> dict[str, int]:
    """Return the row count of each finished job in the current run, keyed by job name."""
    markers = (name.split("=") for name in _checkpoint_folder(lake).names())
    return {job_name: int(row_count) for job_name, row_count in markers}


def _run_stages(stages: Stages, lake: Lake) -> None:
    finished = get_finished_jobs(lake)
    for stage in stages:
        lake.run_together(
            *(partial(_run_job, job) for job in stage if job.name not in finished)
        )


def _run_job(job: Job, lake: Lake) -> None:
    lake.spark.sparkContext.setJobDescription(job.name)
    result_df = job.run(lake)
    row_count = (
        lake.rows_written[job.replaces.path] if job.replaces else result_df.count()
    )
    _checkpoint_folder(lake).mark(f"{job.name}={row_count}")
    log.info("%s finished with %d rows", job.name, row_count)


def _checkpoint_folder(lake: Lake) -> Folder:
    return lake.zone(TRUSTED) / "_refreshes" / lake.run_id
