import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
)
from tests.support import make_df, collect_tuples
from zonelake.llm import exact_dedup
from zonelake.llm.exact_dedup import MergeTree, drop_exact_duplicates, exact_duplicates


@pytest.mark.parametrize(
    "partitions, fan_in, digest_bits",
    [
        (1, 8, 62),
        (11, 2, 62),
        (11, 3, 62),
        pytest.param(11, 4, 2, id="colliding digests"),
    ],
)
def test_duplicate_groups_match_brute_force_for_any_merge_tree(
    spark, partitions, fan_in, digest_bits
):
    rng = random.Random(1)
    separators = [" ", "  ", "\t", "\r\n", " "]
    texts = [f"text{rng.choice(separators)}{rng.randrange(150)}" for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, " one", "one ", "ONE"] + ["hot"] * 200
    rng.shuffle(texts)
    result = exact_duplicates(
        make_documents_df(spark, texts, partitions), MergeTree(fan_in, digest_bits)
    )
    assert collect_sorted_by_id(result) == brute_force.find_exact_duplicates(texts)


def test_keeps_one_row_per_group_with_duplicate_rows_or_null_ids(spark):
    rows = [
        (7, "a", "fr"),
        (7, "a", "de"),
        (None, "a", None),
        (7, "b", None),
        (-1, "b", None),
    ]
    rows += [(None, "c", None)] * 2
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, (dict(zip(DOCUMENTS_SCHEMA, row)) for row in rows)
    )
    assert collect_tuples(
        exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 7, 3, False),
        (-1, -1, 2, True),
        (7, -1, 2, False),
        (7, 7, 3, False),
        (7, 7, 3, True),
    ]
    deduplicated = collect_tuples(drop_exact_duplicates(docs), "doc_id", "text", "lang")
    assert deduplicated == [(None, "c", None), (-1, "b", None), (7, "a", "de")]


def test_verification_hash_collision_raises_instead_of_merging_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_proof", lambda text: F.lit(bytes(32)))
    with pytest.raises(RuntimeError, match="Different texts"):
        exact_duplicates(make_documents_df(spark, "abc"), MergeTree(digest_bits=1))
