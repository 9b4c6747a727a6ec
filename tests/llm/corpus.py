"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, collect_rows

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS\n",
    "no break em\x1cseparator\x85next",
    "nul\x00byte and \U0001f600 faces, ÄÖÜ äöü é",
    "same line\nsame line\n\n \nsame line \r\nsame line",
    "ha " * 400,
    "x" * 5_000,
]

_SYLLABLES = [a + b for a in "bdfgklmnprstvz" for b in "aeiouäé"]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random replacements, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 2)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs starting at zero."""
    rows = ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts))
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def collect_sorted_by_id(result: DataFrame | pa.Table) -> list[dict]:
    return sorted(collect_rows(result), key=lambda row: row["doc_id"])
