"""Five-stage pipeline that turns raw documents into training tokens.

Filters run first so that the source mix is computed on the actual training data, and exact
deduplication runs before the more expensive near-duplicate search. Each stage consumes the full
output of the previous one, and all but the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from zonelake.llm import bpe, exact_dedup, jaccard, mixing, quality_rules
from zonelake.llm.documents import read_documents, read_labels
from zonelake.llm.queries import production_tokenizer
from zonelake.storage.scratch import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using thresholds calibrated on the `labels` table in `sf_dir`."""
    return quality_rules.drop_low_quality(docs, read_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard >= 80% on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and decoded text."""
    return bpe.encode(docs, production_tokenizer(), with_decoded=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared scratch directory and read back by
    the next stage. Only the final output is retained.
    """
    docs = read_documents(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return workspace.keep(docs)
