"""Build a copy of a sample dataset with deliberately corrupted cells. All injected values are synthetic."""

import random
from datetime import datetime
from pathlib import Path

from tests.support import append_feed_rows, sample_rows
from zonelake.schemas import PREVALENCE_MEASURES, RAW_TABLES, THERAPY_MEASURES

LOOKUP_TABLES = ("disorder_terms", "places")

# Columns excluded from fuzzing: unique keys and metadata that describes other columns in the row.
_PRESERVED_COLUMNS = {
    "topic_messages": ["message_id"],
    "pmc_articles": ["file_path"],
    "dataset_records": ["file_path"],
    "scan_files": ["file_path", "size_bytes"],
    "matlab_files": ["file_path", "size_bytes"],
    "api_replies": ["reply_id", "endpoint"],
    "retry_replies": ["reply_id", "endpoint"],
    "downloads": ["download_id"],
}
_NON_NULLABLE_COLUMNS = {
    "forum_posts": ["post_id", "created_utc", "received_at"],
    "topic_messages": ["arrived_at"],
    "prevalence_rows": ["source_file"],
    "therapy_rows": ["source_file"],
    "scholar_papers": ["file_path"],
    "scan_files": ["modified_at", "payload"],
    "matlab_files": ["modified_at", "payload"],
    "api_replies": ["request", "fetched_at"],
    "retry_replies": ["request", "fetched_at"],
    "downloads": ["url", "source_name", "file_name", "fetched_at", "payload"],
}

_BLANK_STRINGS = ["", " ", "\t", "\u2028z\u0085", "\ufeffmark"]
_CSV_EDGE_CASES = ["a\nb", "x\r\ny", 'q"q', "a,b", "\\", "#c", "NULL", "null", "a\x00b"]
_PATH_EDGE_CASES = [
    "100%",
    "..",
    "a=b",
    "a:b*[c]{d}?",
    "_hidden",
    "__HIVE_DEFAULT_PARTITION__",
]
_OTHER_TEXTS = [
    "x" * 400,
    "\U0001f600",
    "\ufffd",
    "ａｎｘｉｅｔｙ",
    '["a",{"b":"C"}]',
    " ptsd ,OCD,, ",
]
_TEXTS = _BLANK_STRINGS + _CSV_EDGE_CASES + _PATH_EDGE_CASES + _OTHER_TEXTS
_NUMBERS = [
    "-0",
    "0.0",
    "1e3",
    "+5.",
    ".5",
    " 7 ",
    "１２.５",
    "1e",
    "1e999",
    "0x1p3",
    "1f",
    "\t3\n",
]
_DATES = [
    "2/29/2021",
    "2/29/2020",
    "10/10/1582",
    "1/1/2100",
    "31/12/2024",
    " 2025-3-31 ",
]
_TIMES = [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
_VALUES_BY_COLUMN = {
    **dict.fromkeys(PREVALENCE_MEASURES + THERAPY_MEASURES, _NUMBERS),
    **dict.fromkeys(["start_text", "end_text"], _DATES),
    "year_text": ["1900", "2019.", "2.019e3", "+2000", "1e10", " 1999 ", "２００１"],
    "created_utc": [0.0, -1.5, -86_400.0, 1e10, 1_741_487_405.25],
    "http_status": [200, 429, 404],
}
_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "timestamp_ntz": _TIMES,
    "array<string>": [
        [],
        [None],
        [None, "EEG"],
        _BLANK_STRINGS,
        _CSV_EDGE_CASES,
        _PATH_EDGE_CASES,
    ],
}


def write_fuzzed_copy(source_dir: str, output_dir: Path) -> None:
    """Copy a sample, corrupting one cell in a third of the rows and adding duplicates where allowed."""
    rng = random.Random(7)
    for table, schema in RAW_TABLES.items():
        rows = sample_rows(source_dir, table)
        if table not in LOOKUP_TABLES:
            columns = [
                name for name in schema if name not in _PRESERVED_COLUMNS.get(table, [])
            ]
            for row in rng.sample(rows, len(rows) // 3):
                column = rng.choice(columns)
                row[column] = rng.choice(
                    _get_edge_case_values(table, column, row[column], rows[0][column])
                )
                if "size_bytes" in row:
                    row["size_bytes"] = len(row["payload"])
            if table not in _PRESERVED_COLUMNS:
                rows += rng.choices(rows, k=len(rows) // 5)
        append_feed_rows(output_dir, table, rows)


def _get_edge_case_values(table: str, column: str, original, duplicate_value) -> list:
    if column in ("payload", "body"):
        values = (
            [original[: len(original) // 2], original + original, original[:0]]
            if original
            else []
        )
    else:
        values = (
            _VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[RAW_TABLES[table][column]]
        )
    generic_values = (
        [duplicate_value]
        if column in _NON_NULLABLE_COLUMNS.get(table, [])
        else [duplicate_value, None]
    )
    return values + generic_values * (len(values) // 4 + 1)
