"""Topic model that finds research themes beyond the fixed disorder vocabulary.

Non-negative matrix factorization (NMF) decomposes the abstracts' TF-IDF matrix into topics and
per-document topic weights. In each pass over the corpus, tasks compute every abstract's weights and
aggregate the sufficient statistics for the next topic update. The first passes find the leading
singular vectors, which give well-separated initial topics (Boutsidis and Gallopoulos, 2008).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.models.words import build_tokenizer_stages
from zonelake.operators.ranking import top_k
from zonelake.storage.scratch import Workspace, materialize

_WORDS_PER_THEME = 8
_STARTING_PASSES, _FITTING_PASSES = 5, 7


def extract_article_themes(
    articles: DataFrame, num_topics: int = 12, seed: int = 1, num_features: int = 2**18
) -> DataFrame:
    """Return each article's topic distribution (`theme_mix`), `main_theme` and its top words.

    Every pass reads every word of every abstract. Words are hashed into `num_features` slots, which
    bounds the model size on any corpus. An abstract without words gets a uniform distribution and
    a null `main_theme`.
    """
    tokenizer = PipelineModel(build_tokenizer_stages("abstract", "words"))
    slots = F.transform(
        "words", lambda word: F.pmod(F.xxhash64(word), F.lit(num_features))
    )
    tokenized = tokenizer.transform(articles).select(
        "feed", "paper_id", "words", slots.alias("slots")
    )

    weights = F.col("weights")
    total = F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x)
    main_topic = F.when(
        total > 0, F.array_position(weights, F.array_max(weights)) - 1
    ).cast("int")
    distribution = F.transform(
        weights, lambda w: F.when(total > 0, w / total).otherwise(1 / num_topics)
    )
    with Workspace(articles.sparkSession) as workspace:
        documents = workspace.save(tokenized)
        weighted = _with_theme_weights(
            documents, _fit_topic_model(documents.select("slots"), num_topics, seed)
        )
        doc_topics = materialize(
            weighted.withColumns({"theme_mix": distribution, "main_theme": main_topic})
        )
    result = doc_topics.join(
        F.broadcast(materialize(_get_top_theme_words(doc_topics))), "main_theme", "left"
    )
    return result.select(
        "feed", "paper_id", "theme_mix", "main_theme", "main_theme_words"
    )


class _TopicModel(NamedTuple):
    # The hash slots in use, ascending, each with an IDF weight in `rarity` and a row in `basis`.
    slots: np.ndarray
    rarity: np.ndarray
    basis: np.ndarray
    is_non_negative: bool = False

    def apply(self, doc_slots: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' weights `W` in the basis, and `X.T @ W` for TF-IDF matrix `X`."""
        columns = np.searchsorted(self.slots, doc_slots.flatten().to_numpy())
        flat_indices = (
            doc_slots.value_parent_indices().to_numpy() * len(self.slots) + columns
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, len(self.slots))
        tfidf = (1 + np.log(counts)) * self.rarity[columns]
        tfidf /= np.sqrt(np.bincount(rows, tfidf**2))[rows]

        def sparse_matmul(
            out_idx: np.ndarray, size: int, factors: np.ndarray, in_idx: np.ndarray
        ) -> np.ndarray:
            sums = [
                np.bincount(out_idx, tfidf * factor[in_idx], size)
                for factor in factors.T
            ]
            return np.array(sums, float).T

        weights = sparse_matmul(rows, len(doc_slots), self.basis, columns)
        if self.is_non_negative:
            weights = _solve_nnls(self.basis.T @ self.basis, weights)
        return weights, sparse_matmul(columns, len(self.slots), weights, rows)


def _fit_topic_model(documents: DataFrame, num_topics: int, seed: int) -> _TopicModel:
    slot_counts = (
        documents.select(F.explode(F.array_distinct("slots")))
        .groupBy("col")
        .count()
        .toArrow()
    )
    slots, doc_freqs = (
        column.to_numpy() for column in slot_counts.sort_by("col").columns
    )
    # Inverse document frequency downweights filler words that occur in many abstracts.
    idf = np.log((documents.count() + 1) / doc_freqs)
    model = _TopicModel(
        slots,
        idf,
        np.random.default_rng(seed).normal(size=(len(slots), 2 * num_topics)),
    )
    if not len(slots):
        return model._replace(basis=model.basis[:, :num_topics])

    for _ in range(_STARTING_PASSES):
        vectors = np.linalg.svd(
            _compute_sufficient_statistics(documents, model)[1], full_matrices=False
        ).U
        model = model._replace(basis=vectors)
    leading = np.pad(vectors, ((0, 0), (0, num_topics)))[:, :num_topics]
    initial_basis = np.maximum(
        leading * np.sign((leading * np.abs(leading)).sum(axis=0) + 1e-9), 0
    )
    model = model._replace(basis=initial_basis + 1e-6, is_non_negative=True)
    for _ in range(_FITTING_PASSES):
        # Add an epsilon to every topic-word weight so that every non-empty abstract gets a topic.
        basis = _solve_nnls(*_compute_sufficient_statistics(documents, model)) + 1e-9
        model = model._replace(basis=basis / np.linalg.norm(basis, axis=0))
    return model


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for `solution @ gram = rhs` by coordinate descent."""
    solution = np.zeros_like(rhs)
    for topic in np.tile(np.flatnonzero(np.diag(gram)), 15):
        step = (rhs[:, topic] - solution @ gram[topic]) / gram[topic, topic]
        solution[:, topic] = np.maximum(solution[:, topic] + step, 0)
    return solution


def _compute_sufficient_statistics(
    documents: DataFrame, model: _TopicModel
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `W.T @ W` and `X.T @ W` over the corpus, for topic weights `W` and TF-IDF matrix `X`."""
    model_bc = documents.sparkSession.sparkContext.broadcast(tuple(model))
    width = len(model.basis.T)
    columns = [f"sum_{i}" for i in range(width)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            _TopicModel(*model_bc.value).apply(batch["slots"]) for batch in batches
        )
        initial = np.zeros((1, width))
        total = sum(
            (np.vstack([w.T @ w, term_sums]) for w, term_sums in partials), initial
        )
        row_indices = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch([row_indices, *total[row_indices].T], ["line", *columns])

    schema = ", ".join(["line bigint", *(f"{name} double" for name in columns)])
    row_indices, *sums = (
        documents.mapInArrow(sum_partition, schema)
        .groupBy("line")
        .sum(*columns)
        .toArrow()
    )
    model_bc.destroy()
    total = np.zeros((width + len(model.slots), width))
    total[row_indices.to_numpy()] = np.column_stack(sums)
    return total[:width], total[width:]


def _with_theme_weights(documents: DataFrame, model: _TopicModel) -> DataFrame:
    model_bc = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("array<double>")
    def infer_weights(slots: pa.Array) -> pa.Array:
        return pa.array(
            _TopicModel(*model_bc.value).apply(slots)[0].tolist(),
            pa.list_(pa.float64()),
        )

    return documents.withColumn("weights", infer_weights("slots")).drop("slots")


def _get_top_theme_words(doc_topics: DataFrame) -> DataFrame:
    """Return the top words for each `main_theme`: those frequent in it and rare elsewhere."""
    doc_words = doc_topics.select(
        "main_theme", F.explode(F.array_distinct("words")).alias("word")
    )
    counts = doc_words.groupBy("main_theme", "word").count()
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    order_by = [F.expr("count / total * count").desc(), "word"]
    top_words = top_k(
        counts.join(totals, "word"), ["main_theme"], order_by, _WORDS_PER_THEME, "rank"
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top_words.groupBy("main_theme").agg(ranked["word"].alias("main_theme_words"))
