"""Explicit schemas for the raw feeds. The lake never uses schema inference."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a column-to-type mapping to a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def build_uniform_schema(data_type: str, names: Iterable[str]) -> dict[str, str]:
    """Build a schema whose columns all have the same type."""
    return dict.fromkeys(names, data_type)


# Lake column name -> prevalence CSV header.
PREVALENCE_HEADERS = {
    "entity": "Entity",
    "entity_code": "Code",
    "year_text": "Year",
    "alcohol_use_disorders": "AlcoholUseDisorders",
    "drug_use_disorders": "DrugUseDisorders",
    "depressive_disorders": "DepressiveDisorders",
    "bipolar_disorder": "BipolarDisorder",
    "anxiety_disorders": "AnxietyDisorders",
    "eating_disorders": "EatingDisorders",
    "schizophrenia": "Schizophrenia",
    "total_percentage": "TotalPercentageOfPopulation",
    "unemployment": "Unemployment",
    "suicide_deaths_rate": "SuicideDeathsRate",
}
DISORDER_COLUMNS = (
    "alcohol_use_disorders",
    "drug_use_disorders",
    "depressive_disorders",
    "bipolar_disorder",
    "anxiety_disorders",
    "eating_disorders",
    "schizophrenia",
)
CONTEXT_MEASURES = ("total_percentage", "unemployment", "suicide_deaths_rate")
PREVALENCE_MEASURES = DISORDER_COLUMNS + CONTEXT_MEASURES

# Lake column name -> therapy CSV header.
THERAPY_HEADERS = {
    "state_name": "State",
    "period_text": "Period",
    "start_text": "Start",
    "end_text": "End",
    "no_therapy": "NoTherapy",
    "therapy": "Therapy",
    "medication": "Medication",
}
THERAPY_MEASURES = ("no_therapy", "therapy", "medication")

STUDY_FIELDS = {
    "created_text": "string",
    "dataset_name": "string",
    "modalities": "array<string>",
    "study_design": "string",
    "study_domain": "string",
    "species": "string",
}
ARTICLE_FIELDS = {
    "pmc_id": "string",
    "title": "string",
    "abstract": "string",
    "disorders_found": "array<string>",
    "year_text": "string",
}
PAPER_FIELDS = build_uniform_schema(
    "string", ["paper_id", "title", "publication_date", "authors", "abstract"]
)
POST_FIELDS = {
    "post_id": "string",
    "title": "string",
    "selftext": "string",
    "created_utc": "double",
    "author": "string",
    "url": "string",
}

# The columns of Spark's binaryFile source.
BINARY_FILE_FIELDS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

_STORED_FILE_FIELDS = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "size_bytes": "bigint",
    "payload": "binary",
}
_API_RESPONSE_FIELDS = {
    "reply_id": "bigint",
    "endpoint": "string",
    "request": "string",
    "http_status": "int",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

RAW_TABLES: dict[str, Schema] = {
    "forum_posts": {**POST_FIELDS, "received_at": "timestamp_ntz"},
    "topic_messages": {
        "message_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "payload": "binary",
    },
    "prevalence_rows": build_uniform_schema(
        "string", ["source_file", *PREVALENCE_HEADERS]
    ),
    "therapy_rows": build_uniform_schema("string", ["source_file", *THERAPY_HEADERS]),
    "pmc_articles": {"file_path": "string", **ARTICLE_FIELDS},
    "scholar_papers": {"file_path": "string", **PAPER_FIELDS},
    "dataset_records": {"file_path": "string", "dataset_id": "string", **STUDY_FIELDS},
    "scan_files": _STORED_FILE_FIELDS,
    "matlab_files": {**_STORED_FILE_FIELDS, "url": "string"},
    "api_replies": _API_RESPONSE_FIELDS,
    "retry_replies": _API_RESPONSE_FIELDS,
    "downloads": {
        "download_id": "bigint",
        "url": "string",
        "content_type": "string",
        "source_name": "string",
        "file_name": "string",
        "dataset_id": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "binary",
    },
    "disorder_terms": {
        "term": "string",
        "canonical": "string",
        "in_stream": "boolean",
        "tag_rank": "int",
    },
    "places": build_uniform_schema("string", ["place", "place_kind", "continent"]),
}
