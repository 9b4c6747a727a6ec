"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. A document's score is the
sum of these conditional log-probabilities. Each probability has two factors: P(class | context)
from a window network, and P(word | class) from corpus counts.

Both factors are fitted on the full corpus. Word counts grow with the corpus, so they stay in a
distributed table: only the head (the most frequent words) is broadcast, and the tail is joined in.
The network is trained by parameter averaging: in each round, every task updates the current weights
on its partition of that round's documents, and the results are averaged.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.batches import (
    Words,
    split_batches_by_size,
    make_list_array,
    sizes_to_offsets,
)
from zonelake.llm.documents import doc_id, text_or_empty
from zonelake.llm.lexicon import (
    CLASSES,
    ENDING_CLASSES,
    SMOOTHING,
    SYMBOLS,
    WORD_CLASSES,
    Head,
    hash_words,
)
from zonelake.llm.window_network import Adagrad, NetworkConfig, WindowNetwork
from zonelake.storage.scratch import materialize

NETWORK_CONFIG = NetworkConfig(SYMBOLS, CLASSES)

_BATCH_WORDS = 1024
# Average weights in blocks of this size so no single task has to read every copy of the full model.
_BLOCK_WEIGHTS = 64
_WEIGHT_SUMS_SCHEMA = "block bigint, words bigint, sums binary"


@dataclass(frozen=True)
class LanguageModel:
    # Corpus frequency (`count`) per word hash (`word`).
    word_counts: DataFrame
    head: Head
    # Total smoothed word count per class, including one unseen word.
    class_totals: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    epochs: int = 1,
    rounds_per_epoch: int = 4,
    learning_rate: float = 0.2,
    head_size: int = 2**17,
) -> LanguageModel:
    """Count words and train the network on the full corpus, visiting each document once per epoch.

    `head_size` caps how many word counts are collected and broadcast; it does not affect scores.
    The weights vary slightly with the input partitioning.
    """
    if head_size < SYMBOLS:
        raise ValueError(f"head_size must be at least {SYMBOLS}.")
    texts = docs.select(doc_id(), text_or_empty())
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    top_words = word_counts.orderBy(F.desc("count"), "word").limit(head_size).toArrow()
    keys, counts = (column.to_numpy() for column in top_words.columns)
    head = Head.of(keys, counts)
    class_totals = _compute_class_totals(word_counts, keys, counts)

    broadcast_head = docs.sparkSession.sparkContext.broadcast(tuple(head))
    weights = NETWORK_CONFIG.initial_weights(class_totals)
    for global_round in range(epochs * rounds_per_epoch):
        epoch, epoch_round = divmod(global_round, rounds_per_epoch)
        round_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id", F.lit(epoch)), rounds_per_epoch) == epoch_round
        )
        train_fn = partial(
            _train_partition,
            broadcast_head,
            weights,
            learning_rate / (global_round + 1),
        )
        weights = _average_weights(
            round_texts.select("text").mapInArrow(train_fn, _WEIGHT_SUMS_SCHEMA),
            weights,
        )
    return LanguageModel(word_counts, head, class_totals, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_likelihood` and `pseudo_perplexity` for each input row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Scores use natural logarithms. A
    document with no words has zero log-likelihood and null perplexity. Identical texts get the same
    score, up to rounding. The documents do not have to come from the training corpus.
    """
    broadcast_head = docs.sparkSession.sparkContext.broadcast(tuple(model.head))
    score_fn = partial(
        _score_partition, broadcast_head, model.class_totals, model.weights
    )
    schema = "doc_id bigint, n_words bigint, known_part double, rare array<bigint>"
    scored = docs.select(doc_id(), text_or_empty()).mapInArrow(score_fn, schema)
    scored = materialize(scored.withColumn("serial", F.monotonically_increasing_id()))

    # Words outside the head were scored as unseen. Join in their counts to correct the score.
    rare_counts = scored.select("serial", F.explode("rare").alias("word")).join(
        model.word_counts, "word"
    )
    correction = F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("rare_part")
    totals = scored.join(
        rare_counts.groupBy("serial").agg(correction), "serial", "left"
    ).selectExpr(
        "doc_id", "n_words", "known_part + coalesce(rare_part, 0) AS log_likelihood"
    )
    return totals.selectExpr(
        "*", "exp(-try_divide(log_likelihood, n_words)) AS pseudo_perplexity"
    )


def _compute_class_totals(
    word_counts: DataFrame, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    keys = keys[:WORD_CLASSES]
    counts = counts[:WORD_CLASSES]
    totals = np.full(CLASSES, SMOOTHING)
    totals[ENDING_CLASSES:][: len(counts)] += counts
    remaining_words = word_counts.filter(~F.col("word").isin(keys.tolist()))
    suffix_totals = remaining_words.groupBy(F.pmod("word", ENDING_CLASSES)).agg(
        F.sum(F.col("count") + SMOOTHING)
    )
    for suffix_class, total in suffix_totals.collect():
        totals[suffix_class] += total
    return totals


def _average_weights(
    weight_sums: DataFrame, fallback_weights: np.ndarray
) -> np.ndarray:
    """Average the per-task model weights, weighting each task by its training word count."""
    blocks = sorted(
        weight_sums.repartition("block")
        .mapInArrow(_merge_weight_sums, _WEIGHT_SUMS_SCHEMA)
        .collect()
    )
    means = [np.frombuffer(sums) / n_words for _, n_words, sums in blocks]
    return np.concatenate(means).astype(np.float32) if means else fallback_weights


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, size=8 * 2**20):
        words = Words.of(batch["text"])
        yield pa.record_batch(
            {"word": hash_words(words), "count": np.bincount(words.sequence)}
        )


def _train_partition(
    head: Broadcast,
    weights: np.ndarray,
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network, rng, n_words = (
        WindowNetwork(NETWORK_CONFIG, weights),
        np.random.default_rng(0),
        0,
    )
    optimizer = Adagrad(network, learning_rate)
    for batch in split_batches_by_size(batches):
        examples = Head(*head.value).examples(
            Words.of(batch["text"]), NETWORK_CONFIG.reach
        )
        order = rng.permutation(len(examples.classes))
        contexts = examples.contexts.take(order, axis=0)
        classes = examples.classes[order]
        for mini_batch in _mini_batches(len(order)):
            optimizer.step(contexts[mini_batch], classes[mini_batch])
        n_words += len(order)
    if n_words:
        sums = network.weights.astype(np.float64) * n_words
        blocks = np.split(sums, range(_BLOCK_WEIGHTS, len(sums), _BLOCK_WEIGHTS))
        yield _build_weight_sums_batch(
            {block_id: (n_words, block) for block_id, block in enumerate(blocks)}
        )


def _merge_weight_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: (0, 0.0))
    for batch in batches:
        for block_id, n_words, sums in zip(*batch.to_pydict().values()):
            totals[block_id] = totals[block_id][0] + n_words, totals[block_id][
                1
            ] + np.frombuffer(sums)
    if totals:
        yield _build_weight_sums_batch(totals)


def _build_weight_sums_batch(
    blocks: dict[int, tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    word_counts, sums = zip(*blocks.values())
    serialized_sums = [block.tobytes() for block in sums]
    return pa.record_batch(
        {"block": list(blocks), "words": word_counts, "sums": serialized_sums}
    )


def _score_partition(
    head: Broadcast,
    class_totals: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(NETWORK_CONFIG, weights)
    for batch in split_batches_by_size(batches):
        words = Words.of(batch["text"])
        keys, contexts, classes, counts = Head(*head.value).examples(
            words, NETWORK_CONFIG.reach
        )
        log_probs = np.log((counts + SMOOTHING) / class_totals[classes])
        for mini_batch in _mini_batches(len(log_probs)):
            log_probs[mini_batch] += network.log_probabilities(
                contexts[mini_batch], classes[mini_batch]
            )
        doc_lengths = np.diff(words.offsets)
        is_rare = counts == 0
        row_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": doc_lengths,
                "known_part": np.bincount(
                    row_indices, log_probs, len(doc_lengths)
                ).astype(np.float64),
                "rare": make_list_array(
                    keys[is_rare], sizes_to_offsets(is_rare)[words.offsets]
                ),
            }
        )


def _mini_batches(n_examples: int) -> Iterator[slice]:
    return (
        slice(start, start + _BATCH_WORDS)
        for start in range(0, n_examples, _BATCH_WORDS)
    )
