"""Document quality scoring with a sparse rule ensemble over text statistics.

The model is trained on a bounded sample of labeled documents. Scoring is a single projection of
built-in functions over whole texts, with no shuffle or Python UDFs.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm import text_counts
from zonelake.llm.documents import doc_id, clean_quality_labels, text_or_empty, words
from zonelake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from zonelake.llm.text_counts import (
    UPPERCASE_CHARS,
    DIGIT_CHARS,
    SYMBOL_CHARS,
    count_characters,
    count_duplicates,
    safe_ratio,
)
from zonelake.storage.scratch import Workspace

MAX_TRAINING_ROWS = 20_000


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a classifier that predicts `labels.quality` (0 or 1) from the text alone.

    At most `max_rows` labeled documents are sampled by ID hash. Null labels and IDs with
    conflicting labels are excluded, and rows are deduplicated. With fewer than two classes, the
    model predicts a constant score.
    """
    sample_key = F.xxhash64("doc_id")
    valid_labels = clean_quality_labels(labels).join(
        docs.select(doc_id()), "doc_id", "left_semi"
    )
    with Workspace(docs.sparkSession) as workspace:
        train_labels = F.broadcast(
            workspace.save(valid_labels.orderBy(sample_key, "doc_id").limit(max_rows))
        )
        features_df = compute_text_statistics(
            docs.join(train_labels, "doc_id", "left_semi")
        ).distinct()
        train_df = (
            features_df.join(train_labels, "doc_id")
            .orderBy(sample_key, *features_df.columns)
            .limit(max_rows)
        )
        feature_names = features_df.columns[1:]
        train_matrix = np.array(
            train_df.select("label", *feature_names).collect(), float
        )
    train_matrix = train_matrix.reshape(-1, len(feature_names) + 1)
    return fit_rule_ensemble(feature_names, train_matrix[:, 1:], train_matrix[:, 0])


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for each row.

    `score` is the probability that quality is 1, and `predicted` is 1 when `score >= 0.5`. Empty
    texts are scored normally, with all statistics equal to zero.
    """
    scored_df = compute_text_statistics(docs).select(
        "doc_id", model.probability().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the text statistics used as model features."""
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs.select(doc_id(), text_or_empty()).withColumns(
        {"words": words(text), "lines": text_counts.non_blank_lines(text)}
    )
    tokenized_df = tokenized_df.withColumn(
        "word_chars", text_counts.count_word_characters(tokens)
    )
    n_words = F.size(tokens)
    n_lines = F.size(lines)
    word_chars = F.col("word_chars")
    trigram_hashes = text_counts.map_windows(
        tokens, 3, lambda window, _: F.xxhash64(*window)
    )
    statistics = {
        "word_count": n_words.cast("double"),
        "word_length": safe_ratio(word_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "symbol_share": safe_ratio(count_characters(text, SYMBOL_CHARS), word_chars),
        "capital_share": safe_ratio(
            count_characters(text, UPPERCASE_CHARS), word_chars
        ),
        "digit_share": safe_ratio(count_characters(text, DIGIT_CHARS), word_chars),
        "stops_per_word": safe_ratio(count_characters(text, ".,;:"), n_words),
        "exclamations_per_word": safe_ratio(count_characters(text, "!?"), n_words),
        "repeated_word_share": safe_ratio(count_duplicates(tokens), n_words),
        "repeated_triple_share": safe_ratio(count_duplicates(trigram_hashes), n_words),
        "repeated_line_share": safe_ratio(count_duplicates(lines), n_lines),
    }
    return tokenized_df.select(
        "doc_id", *(expr.alias(name) for name, expr in statistics.items())
    )
