import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.support import make_df, collect_tuples
from zonelake.llm.jaccard import (
    SimilarityConfig,
    build_adaptive_prefix_index,
    drop_near_duplicates,
    near_duplicates,
)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(5, 80, max_matches=1)]
)
def test_components_match_brute_force(spark, similarity):
    rng = random.Random(3)
    base_texts = [generate_words(rng, size) for size in (3, 6, 30, 60, 90, 90, 200)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in base_texts
        for _ in range(30)
    ]
    # Add a transitive chain with disjoint endpoints, and variants of a text not in the corpus.
    chain_words = generate_words(rng, 300)
    cluster_centre = generate_words(rng, 120)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 7)]
    texts += [apply_random_edits(rng, cluster_centre, 2) for _ in range(120)]
    texts = [" ".join(words) for words in texts]
    texts += EDGE_CASE_TEXTS * 2 + ["two words", "ÄB", "äb", "Äb"]
    rng.shuffle(texts)
    expected = brute_force.find_near_duplicates(texts, similarity)
    assert 30 < len({row["component_id"] for row in expected}) < len(texts) - 100
    assert (
        collect_sorted_by_id(
            near_duplicates(make_documents_df(spark, texts), similarity)
        )
        == expected
    )


@pytest.mark.parametrize("percent", [55, 100])
def test_short_texts_with_small_vocabulary_match_brute_force(spark, percent):
    rng = random.Random(percent)
    words = generate_words(rng, 40)
    texts = [" ".join(rng.sample(words, rng.randint(1, 16))) for _ in range(400)]
    similarity = SimilarityConfig(1, percent)
    result = near_duplicates(make_documents_df(spark, texts), similarity)
    assert collect_sorted_by_id(result) == brute_force.find_near_duplicates(
        texts, similarity
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 20), ("a", 17), ("b", 100), ("b", 84)]
    texts = [
        " ".join(f"{prefix}{index}" for index in range(size + 3))
        for prefix, size in sizes
    ]
    result = near_duplicates(make_documents_df(spark, texts), SimilarityConfig(4, 85))
    assert collect_tuples(result) == [(0, 20, 0), (1, 17, 0), (2, 100, 2), (3, 84, 3)]


def test_adaptive_prefix_extends_while_shingles_are_rare(spark):
    sets = spark.range(3).selectExpr(
        "id AS node", "sequence(id * 100, id * 100 + 99) AS shingles"
    )
    # The three sets have 21, 24 and 60 rare shingles; the minimum prefix length is 21.
    is_rare = F.col("id") % 100 < F.get(
        F.lit([21, 24, 60]), (F.col("id") / 100).cast("int")
    )
    frequencies = spark.range(300).select("id", F.when(is_rare, 2).otherwise(10_000))
    postings = build_adaptive_prefix_index(
        sets, frequencies.toDF("shingle", "frequency"), SimilarityConfig()
    )
    prefix_lengths = postings.groupBy("node", "matches").count()
    assert collect_tuples(prefix_lengths) == [(0, 1, 21), (1, 4, 24), (2, 8, 28)]


def test_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A B C"),
        (9, "a  b c"),
        (5, "other"),
        (None, "z"),
    ]
    rows += [(1, ""), (2, None)]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, (dict(zip(DOCUMENTS_SCHEMA, row)) for row in rows)
    )
    components = collect_tuples(near_duplicates(docs), "doc_id", "component_id")
    assert components == [
        (None, None),
        (None, 5),
        (1, 1),
        (2, 2),
        *[(5, 5)] * 3,
        (9, 5),
    ]
    deduplicated = collect_tuples(drop_near_duplicates(docs), "doc_id", "text")
    assert deduplicated == [(None, "z"), (1, ""), (2, None), (5, "a b c"), (5, "other")]
