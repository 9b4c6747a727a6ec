"""Specs for every table that the jobs write: zone, path, format, schema and layout."""

from dataclasses import replace

from zonelake.schemas import (
    ARTICLE_FIELDS,
    CONTEXT_MEASURES,
    PAPER_FIELDS,
    POST_FIELDS,
    PREVALENCE_MEASURES,
    RAW_TABLES,
    STUDY_FIELDS,
    THERAPY_MEASURES,
    build_uniform_schema,
)
from zonelake.storage.tables import WriteDistribution, TableSpec

LANDING = "landing"
TRUSTED = "trusted"
EXPLOITATION = "exploitation"

PREVALENCE_FIELDS = {
    "entity": "string",
    "entity_code": "string",
    "year": "int",
    **build_uniform_schema("double", PREVALENCE_MEASURES),
}
THERAPY_FIELDS = {
    "state_name": "string",
    "period_text": "string",
    "start_date": "date",
    "end_date": "date",
    **build_uniform_schema("double", THERAPY_MEASURES),
}
CLEAN_PAPER_FIELDS = {
    **build_uniform_schema("string", ["paper_id", "title", "authors", "abstract"]),
    "year": "int",
}
RECORDING_FIELDS = {
    "is_valid": "boolean",
    "sampling_rate": "double",
    "channel_count": "int",
    "duration_sec": "double",
    "error_msg": "string",
}
AVERAGED_MEASURES = tuple(
    name for name in PREVALENCE_MEASURES if name != "suicide_deaths_rate"
)
_STUDY_SUMMARY_FIELDS = build_uniform_schema(
    "string",
    [
        "metadata_date",
        "dataset_name",
        "modality",
        "study_design",
        "study_domain",
        "species",
    ],
)
_TAGGED_STUDY_FIELDS = {
    **build_uniform_schema("string", ["folder", "dataset_id", "disorder", "record_id"]),
    **STUDY_FIELDS,
}

# Landing zone. These tables are append-only; `run_id` identifies the run that ingested each row.

LANDED_OBJECTS = TableSpec(
    LANDING,
    "objects",
    "parquet",
    {
        "download_id": "bigint",
        **build_uniform_schema("string", ["source_type", "object_key", "mime_type"]),
        "size_bytes": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "binary",
        "run_id": "string",
    },
    partition_by=("source_type", "run_id"),
    keys=("download_id", "url", "fetched_at"),
)
LANDED_RECORDINGS = TableSpec(
    LANDING,
    "recordings",
    "parquet",
    {**RAW_TABLES["matlab_files"], "run_id": "string"},
    partition_by=("run_id",),
    keys=("file_path", "modified_at", "url"),
)
LANDED_ARTICLES = TableSpec(
    LANDING,
    "articles",
    "json",
    {**ARTICLE_FIELDS, "object_key": "string", "run_id": "string"},
    partition_by=("run_id",),
)
LANDED_PAPERS = TableSpec(
    LANDING,
    "papers",
    "json",
    {
        "reply_id": "bigint",
        "list_pos": "int",
        "keyword": "string",
        **PAPER_FIELDS,
        "object_key": "string",
        "run_id": "string",
    },
    partition_by=("run_id",),
    keys=("reply_id", "object_key"),
)
LANDED_DATASETS = TableSpec(
    LANDING,
    "datasets",
    "json",
    {
        **build_uniform_schema("string", ["folder", "dataset_id", "object_key"]),
        **STUDY_FIELDS,
        "run_id": "string",
    },
    partition_by=("folder", "run_id"),
)
ARTICLE_LEDGER = TableSpec(LANDING, "article_ledger", "parquet", {"pmc_id": "string"})

# Download manifests. Those for new datasets are retained per run; the others are overwritten.

_PLANNED_FILE_FIELDS = build_uniform_schema(
    "string", ["dataset_id", "folder", "subject", "repo_path", "file_name"]
)
PLANNED_DOWNLOADS = TableSpec(
    LANDING,
    "to_fetch/new_datasets",
    "parquet",
    {**_PLANNED_FILE_FIELDS, "run_id": "string"},
    partition_by=("run_id",),
)
MISSING_DOWNLOADS = TableSpec(
    LANDING, "to_fetch/started_datasets", "parquet", _PLANNED_FILE_FIELDS
)
COMPANION_DOWNLOADS = replace(MISSING_DOWNLOADS, path="to_fetch/companions")
DOWNLOAD_QUEUE = TableSpec(
    LANDING,
    "to_fetch/queue",
    "parquet",
    {
        **_PLANNED_FILE_FIELDS,
        **build_uniform_schema("string", ["url", "status"]),
        "fetch_count": "bigint",
        "last_fetched_at": "timestamp_ntz",
    },
    keys=("dataset_id", "repo_path"),
)
FAILING_REQUESTS = TableSpec(
    LANDING,
    "to_fetch/failing_requests",
    "parquet",
    {
        **build_uniform_schema("string", ["endpoint", "request"]),
        "failed_attempts": "bigint",
        "last_tried_at": "timestamp_ntz",
        "http_status": "int",
        **build_uniform_schema("string", ["problem", "next_step"]),
        "retry_at": "timestamp_ntz",
    },
)

# Trusted zone. `source` is the folder containing the source file.

REJECTED_ITEMS = TableSpec(
    TRUSTED,
    "set_aside",
    "json",
    build_uniform_schema("string", ["job", "run_id", "item", "reason"]),
    partition_by=("job", "run_id"),
)
PREVALENCE = TableSpec(
    TRUSTED,
    "prevalence",
    "csv",
    {"source_file": "string", **PREVALENCE_FIELDS, "source": "string"},
    partition_by=("source",),
    gather=WriteDistribution.BY_SIZE,
    sort_by=("source_file",),
)
THERAPY = TableSpec(
    TRUSTED,
    "therapy",
    "csv",
    {"source_file": "string", **THERAPY_FIELDS, "source": "string"},
    partition_by=("source",),
    gather=WriteDistribution.BY_SIZE,
    sort_by=("source_file",),
)
DOWNLOADED_PREVALENCE = TableSpec(
    TRUSTED,
    "downloaded_csv/prevalence",
    "csv",
    {"download_id": "bigint", **PREVALENCE_FIELDS},
    sort_by=("download_id",),
)
DOWNLOADED_THERAPY = TableSpec(
    TRUSTED,
    "downloaded_csv/therapy",
    "csv",
    {"download_id": "bigint", **THERAPY_FIELDS},
    sort_by=("download_id",),
)
QUARANTINED_CSV = TableSpec(
    TRUSTED,
    "downloaded_csv/quarantine",
    "parquet",
    {"download_id": "bigint", "url": "string", "reason": "string", "payload": "binary"},
)
CLEANED_CSV_FILES = TableSpec(
    TRUSTED,
    "downloaded_csv/all_columns",
    "text",
    {"download_id": "bigint", "value": "string"},
    partition_by=("download_id",),
)
QUARANTINED_RELEASES = replace(QUARANTINED_CSV, path="landed_csv/quarantine")
QUARANTINED_JSON = replace(QUARANTINED_CSV, path="downloaded_json/quarantine")
SCHOLAR_PAPERS = TableSpec(
    TRUSTED, "articles/scholar", "json", {**CLEAN_PAPER_FIELDS, "disorders": "string"}
)
PMC_ARTICLES = TableSpec(
    TRUSTED,
    "articles/pmc",
    "json",
    {
        name: data_type
        for name, data_type in SCHOLAR_PAPERS.columns.items()
        if name != "authors"
    },
)
EEG_INVENTORY = TableSpec(
    TRUSTED,
    "inventories/eeg",
    "parquet",
    {
        **build_uniform_schema(
            "string", ["file_path", "file_name", "dataset", "subject_id"]
        ),
        **RECORDING_FIELDS,
        **_STUDY_SUMMARY_FIELDS,
    },
)
MRI_INVENTORY = TableSpec(
    TRUSTED,
    "inventories/mri",
    "parquet",
    {
        **build_uniform_schema(
            "string", ["dataset", "subject_id", "file_path", "file_name", "file_stamp"]
        ),
        "shape": "array<int>",
        "affine": "array<array<double>>",
        **_STUDY_SUMMARY_FIELDS,
    },
)
MENTION_SNAPSHOTS = TableSpec(
    TRUSTED,
    "mention_snapshots",
    "parquet",
    {"snapshot_date": "date", "disorder": "string", "mention_count": "bigint"},
    partition_by=("snapshot_date",),
    gather=WriteDistribution.BY_RANGE,
)
COMPACTED_POSTS = TableSpec(
    TRUSTED,
    "posts",
    "parquet",
    {
        **POST_FIELDS,
        "created_date": "date",
        "delivery_count": "bigint",
        **build_uniform_schema(
            "timestamp_ntz", ["first_received_at", "last_received_at"]
        ),
        "created_month": "date",
    },
    partition_by=("created_month",),
    gather=WriteDistribution.BY_SIZE,
    sort_by=("created_utc",),
)

# Trusted zone: versioned tables, upserted by key.

TAGGED_DATASETS = TableSpec(
    TRUSTED,
    "datasets",
    "json",
    _TAGGED_STUDY_FIELDS,
    partition_by=("folder",),
    keys=("folder", "dataset_id"),
)
REFRESHED_DATASETS = TableSpec(
    TRUSTED,
    "refreshed_datasets",
    "parquet",
    build_uniform_schema("string", TAGGED_DATASETS.keys),
    keys=TAGGED_DATASETS.keys,
)
MERGED_PAPERS = TableSpec(
    TRUSTED,
    "merged_papers/current",
    "parquet",
    {
        **CLEAN_PAPER_FIELDS,
        "labels": "array<string>",
        "file_count": "bigint",
        "file_path": "string",
    },
    keys=("paper_id",),
)
CURRENT_PREVALENCE = TableSpec(
    TRUSTED,
    "merged_prevalence/current",
    "parquet",
    {
        "entity": "string",
        "year": "int",
        "source_file": "string",
        **PREVALENCE_FIELDS,
        "release_count": "bigint",
    },
    keys=("entity", "year"),
)
DAILY_MENTIONS = TableSpec(
    TRUSTED,
    "daily_mentions",
    "parquet",
    {
        "arrival_date": "date",
        "disorder": "string",
        **build_uniform_schema("bigint", ["mention_count", "message_count"]),
    },
    keys=("arrival_date",),
)

# Ledgers of the source files ingested by each version of a merged table.

MERGED_PAPER_FILES = TableSpec(
    TRUSTED,
    "merged_papers/ledger",
    "parquet",
    {"file_path": "string", "version": "int"},
    partition_by=("version",),
)
MERGED_RELEASES = TableSpec(
    TRUSTED,
    "merged_prevalence/ledger",
    "parquet",
    {"source_file": "string", "version": "int"},
    partition_by=("version",),
)

# Exploitation zone.

PREVALENCE_BY_DISORDER = TableSpec(
    EXPLOITATION,
    "by_disorder/prevalence",
    "csv",
    {
        **build_uniform_schema("string", ["source_file", "entity", "entity_code"]),
        "year": "int",
        "disorder": "string",
        **build_uniform_schema("double", ["percentage", *CONTEXT_MEASURES]),
    },
    partition_by=("disorder",),
)
# Article labels are free text: `label` holds the text and `disorder` its partition directory name.
ARTICLES_BY_DISORDER = TableSpec(
    EXPLOITATION,
    "by_disorder/articles",
    "json",
    {
        "feed": "string",
        **SCHOLAR_PAPERS.columns,
        "disorder_array": "array<string>",
        "label": "string",
        "disorder": "string",
    },
    partition_by=("disorder",),
    gather=WriteDistribution.BY_SIZE,
)
DATASETS_BY_DISORDER = TableSpec(
    EXPLOITATION,
    "by_disorder/datasets",
    "json",
    _TAGGED_STUDY_FIELDS,
    partition_by=("folder", "disorder"),
    gather=WriteDistribution.BY_SIZE,
)
PREVALENCE_BY_GEOGRAPHY = TableSpec(
    EXPLOITATION,
    "by_geography/prevalence",
    "csv",
    {
        "source_file": "string",
        "entity": "string",
        "year": "int",
        "continent": "string",
        "total_suicide_deaths_rate": "double",
        **build_uniform_schema(
            "double", [f"{name}_mean" for name in AVERAGED_MEASURES]
        ),
        "record_count": "bigint",
    },
    partition_by=("continent", "year"),
    gather=WriteDistribution.BY_RANGE,
)
THERAPY_BY_GEOGRAPHY = TableSpec(
    EXPLOITATION,
    "by_geography/therapy",
    "csv",
    {"continent": "string", "year": "int", "source_file": "string", **THERAPY_FIELDS},
    partition_by=("continent", "year"),
    gather=WriteDistribution.BY_SIZE,
)
CSV_BY_GEOGRAPHY = TableSpec(
    EXPLOITATION,
    "by_geography/downloaded_csv",
    "parquet",
    {
        "continent": "string",
        "year": "int",
        "download_id": "bigint",
        "record_no": "int",
        "place": "string",
        **build_uniform_schema("array<string>", ["header", "cells"]),
    },
    partition_by=("continent", "year"),
    gather=WriteDistribution.BY_RANGE,
)

# Append-only streaming sinks.

POST_ARCHIVE = TableSpec(
    LANDING,
    "post_archive",
    "parquet",
    {
        "message_id": "bigint",
        **POST_FIELDS,
        "arrived_at": "timestamp_ntz",
        "payload": "binary",
        "kind": "string",
        "arrival_date": "date",
    },
    partition_by=("kind", "arrival_date"),
)
MENTION_FEED = TableSpec(
    EXPLOITATION,
    "live/mention_feed",
    "parquet",
    {
        "post_id": "string",
        "received_at": "timestamp_ntz",
        "disorder": "string",
        "matched_terms": "array<string>",
    },
)

# Versioned tables maintained by streaming jobs.

MENTION_TOTALS = TableSpec(
    EXPLOITATION,
    "live/mention_totals",
    "parquet",
    {"disorder": "string", "mention_count": "bigint"},
)
DISTINCT_POST_TOTALS = TableSpec(
    EXPLOITATION,
    "live/distinct_post_totals",
    "parquet",
    {"disorder": "string", "post_count": "bigint", "repeat_count": "bigint"},
)
HOURLY_MENTIONS = TableSpec(
    EXPLOITATION,
    "live/hourly_mentions",
    "parquet",
    {"hour_start": "timestamp_ntz", "disorder": "string", "mention_count": "bigint"},
    keys=("hour_start", "disorder"),
)
MENTION_SPIKES = TableSpec(
    EXPLOITATION,
    "live/mention_spikes",
    "parquet",
    {
        "disorder": "string",
        "post_date": "date",
        **build_uniform_schema("bigint", ["mention_count", "week_before_count"]),
    },
)
AUTHOR_ACTIVITY = TableSpec(
    EXPLOITATION,
    "live/author_activity",
    "parquet",
    {
        "author": "string",
        "slot": "bigint",
        "start": "double",
        "end": "double",
        "weight": "bigint",
    },
    keys=("author", "slot"),
)
TOPIC_HEALTH = TableSpec(
    EXPLOITATION,
    "live/topic_health",
    "parquet",
    {
        "arrival_date": "date",
        **build_uniform_schema(
            "bigint", ["message_count", "set_aside_count", "late_count"]
        ),
        "max_delay_sec": "double",
    },
)
SCAN_STATES = TableSpec(
    TRUSTED,
    "inventories/mri_states",
    "parquet",
    {
        **build_uniform_schema(
            "string", ["dataset", "subject_id", "file_path", "file_stamp"]
        ),
        "is_valid": "boolean",
        **build_uniform_schema("bigint", ["version_count", "valid_version_count"]),
    },
    keys=("dataset", "subject_id"),
)
