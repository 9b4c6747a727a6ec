"""Queries that run each operator on the full `documents` table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm import (
    bpe,
    exact_dedup,
    jaccard,
    licenses,
    mixing,
    pii,
    quality_rules,
    repeats,
)
from zonelake.llm.documents import read_documents, read_labels
from zonelake.llm.language_model import fit_language_model, score_documents
from zonelake.llm.pii_patterns import BASE_KINDS
from zonelake.llm.quality_classifier import fit_quality_model, score_quality

TOKENIZER_FILE = "word_bpe_49k.json"


def production_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the corpus tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and random draw for a sample of half the tokens
    that upweights underrepresented sources, languages and topics."""
    return mixing.plan_mixture(read_documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public license notices in each document, with their positions."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(docs, production_tokenizer(), with_decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a third from training."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scores_df = score_quality(docs, fit_quality_model(docs, labels.filter(~is_holdout)))
    return scores_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for 200-byte repeats and a hash of the remaining bytes."""
    return repeats.remove_repeats(
        read_documents(spark, data_dir), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a language model trained on the full corpus."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, fit_language_model(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base and calibrated rules."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    return quality_rules.evaluate_quality(docs, labels)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of its base spans."""
    docs = read_documents(spark, data_dir)
    pii_df = pii.find_pii(docs, pii.fit_pii_model(docs))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity on 4-word shingles."""
    config = jaccard.SimilarityConfig(shingle_words=4, percent=85)
    return jaccard.near_duplicates(read_documents(spark, data_dir), config)
