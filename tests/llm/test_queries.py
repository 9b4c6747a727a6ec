"""End-to-end tests of the queries and the pipeline, on sample data and edge-case tables."""

import hashlib
import os
import random
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from tests.events import SCALED_DOWN_CONF, force_evaluation, capture_metrics
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    apply_random_edits,
    generate_words,
)
from tests.support import (
    make_arrow_table,
    collect_rows,
    sample_dir,
    sample_rows,
    session_settings,
    collect_tuples,
)
from zonelake import statements
from zonelake.llm import queries
from zonelake.storage.scratch import materialize

PER_DOCUMENT_QUERIES = [
    queries.source_mixture,
    queries.license_notices,
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.repeated_passages,
    queries.exact_duplicates,
    queries.pseudo_likelihoods,
    queries.quality_verdicts,
    queries.personal_data,
    queries.near_duplicates,
]
# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = "row row_id row_check count kept label words lines cell stratum serial col a.b".split()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def write_tables(
    data_dir, doc_rows: list[dict], label_rows: list[dict], schema=DOCUMENTS_SCHEMA
) -> str:
    pq.write_table(
        make_arrow_table(schema, doc_rows),
        data_dir / "documents.parquet",
        row_group_size=100,
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, label_rows), data_dir / "labels.parquet"
    )
    return str(data_dir)


def run_queries(spark, data_dir: str, query_funcs) -> list[pa.Table]:
    with ThreadPoolExecutor(4) as pool:
        return list(
            pool.map(lambda query: query(spark, data_dir).toArrow(), query_funcs)
        )


@pytest.fixture(scope="module")
def small() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(small) -> list[str]:
    return [
        row["text"]
        for row in collect_sorted_by_id(pq.read_table(f"{small}/documents.parquet"))
    ]


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.near_duplicates])
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = pa.table(conn.sql(statements.load(query.__name__)))
    assert collect_sorted_by_id(query(spark, sample)) == collect_sorted_by_id(expected)


def test_token_digests_match_reference_tokenizer(spark, small, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append((doc_id, len(ids), *map(sha256, payloads)))
    assert collect_tuples(queries.bpe_round_trip(spark, small)) == expected


def test_passage_digests_match_brute_force(spark, small, texts):
    expected = brute_force.find_repeated_passages(texts, 200)
    assert collect_tuples(queries.repeated_passages(spark, small)) == [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in map(dict.values, expected)
    ]


def test_base_span_digests_match_reference_patterns(spark, small, texts):
    for text, row in zip(
        texts, collect_sorted_by_id(queries.personal_data(spark, small)), strict=True
    ):
        spans = [
            ":".join(map(str, span)) for span in brute_force.find_base_pii_spans(text)
        ]
        assert row["base_sha256"] == sha256(",".join(spans).encode())
        assert set(spans) <= set(row["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, sample, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, sample))
    }
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in rows_by_id.items()
    )
    labels = sample_rows(sample, "labels")
    holdout_labels = [label for label in labels if is_held_out(label["doc_id"])]
    num_correct = sum(
        rows_by_id[label["doc_id"]]["predicted"] == label["quality"]
        for label in holdout_labels
    )
    assert num_correct >= 0.95 * len(holdout_labels)

    for label in holdout_labels:
        label["quality"] ^= 1
    flipped_dir = write_tables(tmp_path, sample_rows(sample, "documents"), labels)
    assert {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, flipped_dir))
    } == rows_by_id


@pytest.mark.parametrize(
    "query", [queries.source_mixture, queries.license_notices, queries.quality_verdicts]
)
def test_query_runs_no_python_on_executors(spark, small, query):
    plans = capture_metrics(spark, lambda: force_evaluation(query(spark, small))).plans
    assert not [
        node for node in ("Python", "Pandas", "Arrow", "ExistingRDD") if node in plans
    ]


def test_queries_and_pipeline_handle_edge_case_and_empty_tables(spark, tmp_path):
    rng = random.Random(19)
    schema = DOCUMENTS_SCHEMA | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string")
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        {"text": " ".join(generate_words(rng, 80)), "doc_id": n}
        for n in (None, 3, -(2**63), 99)
    ]
    rows = [row | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra") for row in rows] * 2
    label_rows = [
        {},
        {"doc_id": 3},
        {"quality": 1},
        *({"doc_id": 99, "quality": n} for n in range(3)),
    ]
    for name in ("odd", "empty"):
        (tmp_path / name).mkdir()
    edge_case_dir = write_tables(tmp_path / "odd", rows, label_rows, schema)
    empty_dir = write_tables(tmp_path / "empty", [], [])

    results = run_queries(
        spark, edge_case_dir, [*PER_DOCUMENT_QUERIES, corpus_pipeline.run]
    )
    assert [len(result) for result in results[:-1]] == [len(rows)] * len(
        PER_DOCUMENT_QUERIES
    )
    for result, empty_result in zip(
        results,
        run_queries(spark, empty_dir, [*PER_DOCUMENT_QUERIES, corpus_pipeline.run]),
    ):
        assert (len(empty_result), empty_result.column_names) == (
            0,
            result.column_names,
        )
    docs_df = spark.read.parquet(f"{edge_case_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_rows, input_rows = collect_rows(
            stage(spark, docs_df, edge_case_dir)
        ), collect_rows(docs_df)
        assert 0 < len(output_rows) < len(input_rows) and all(
            row in input_rows for row in output_rows
        )


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    rng = random.Random(20)
    word_lists = [generate_words(rng, 200) for _ in range(60)]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        " ".join(apply_random_edits(rng, word_lists[1], 1) + ["more"]),
        "\n".join(word_lists[0]),
        "too short",
    ]
    rows = [
        {"doc_id": n, "text": text, "source": f"s{n % 3}"}
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, rows, [])

    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage.append([doc_id for doc_id, in collect_tuples(docs_df, "doc_id")])
    assert ids_by_stage[:3] == [list(range(count)) for count in (62, 61, 60)]
    assert 20 < len(ids_by_stage[3]) < 40 and ids_by_stage[4] == ids_by_stage[3]
    assert collect_tuples(corpus_pipeline.run(spark, data_dir)) == collect_tuples(
        docs_df
    )


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.repeated_passages, queries.near_duplicates],
)
def test_large_duplicate_groups_do_not_cause_shuffle_skew(spark, tmp_path, query):
    rng = random.Random(21)
    duplicate_words = generate_words(rng, 32)
    shared_prefix = generate_words(rng, 32)
    factories = [
        lambda: duplicate_words,
        lambda: shared_prefix + generate_words(rng, 2),
        lambda: generate_words(rng, 32),
    ]
    rows = [{"doc_id": n, "text": " ".join(factories[n % 3]())} for n in range(9_000)]
    data_dir = write_tables(tmp_path, rows, [])
    conf_overrides = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, SCALED_DOWN_CONF | conf_overrides):
        metrics = capture_metrics(
            spark, lambda: force_evaluation(query(spark, data_dir))
        )
    for rows_per_task in metrics.shuffled_rows:
        assert max(rows_per_task) <= max(sum(rows_per_task), len(rows)) / 5
    # An all-pairs comparison of the near-duplicates would produce 4.5 million rows.
    assert max(map(sum, metrics.shuffled_rows)) < 500_000
    assert "CartesianProduct" not in metrics.plans and "NestedLoop" not in metrics.plans
