"""Sampling a corpus so that its tokens follow target shares of source, language and topic.

Tokens are added up per cell, that is per combination of values. Iterative proportional fitting
then scales the cells' sampling rates, one dimension after the other, until the expected tokens
meet all marginals at once (Deming and Stephan, 1940). A rate counts as 1 at most while it is
fitted, so other cells make up for one that is exhausted. Only built-in functions are used, and the
cells stay distributed, so there may be any number of sources.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.binding import let
from zonelake.llm.documents import (
    ROW_KEY,
    category,
    doc_id,
    row_key,
    text_or_empty,
    drop_by_row_key,
    words,
)
from zonelake.storage.scratch import Workspace, materialize

log = logging.getLogger(__name__)

KEYWORD_TOPICS = 8
_MIN_KEYWORD_LENGTH = 5


@dataclass(frozen=True)
class MixtureConfig:
    """What to draw: `token_share` of all tokens (words), spread over the `dimensions`.

    `targets` gives a dimension the weights of its values. They are scaled to add up to 1 over the
    values that have tokens; a value without a weight is never drawn. Any other dimension gets its
    present shares raised to the power `flattening`, which lifts the small values if below 1.
    """

    dimensions: Sequence[str] = ("source", "lang", "topic")
    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    token_share: float = 0.5
    flattening: float = 0.7
    seed: int = 0
    # Fitting ends once a sweep moves less than this part of the drawn tokens.
    tolerance: float = 1e-3
    max_sweeps: int = 100

    def __post_init__(self) -> None:
        if not self.dimensions or not self.targets.keys() <= set(self.dimensions):
            raise ValueError(
                "There must be dimensions, and every target must name one of them."
            )
        weights = [
            weight for target in self.targets.values() for weight in target.values()
        ]
        if not 0 < self.token_share <= 1 or min(weights, default=0) < 0:
            raise ValueError(
                "token_share must lie in (0, 1], and no weight may be negative."
            )


def plan_mixture(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """For every row: `doc_id`, its dimensions, `n_tokens`, its `probability` and `selected`.

    Null in a dimension counts as 'unknown'. Without a `topic` column, `keyword_topic` stands in.
    No document is drawn twice: a value with too few tokens for its target is taken whole. The draw
    is a hash of the row and the seed, so reruns agree and repeated rows share their fate. Texts
    without words weigh nothing and are drawn at the rate of their cell.
    """
    values = [
        F.col("cell")[place].alias(name)
        for place, name in enumerate(mixture.dimensions)
    ]
    return _sample_documents(docs, mixture).select(
        "doc_id", *values, "n_tokens", "probability", "selected"
    )


def mix_documents(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """The documents that `plan_mixture` selects."""
    passed_over = _sample_documents(docs, mixture).filter("NOT selected")
    return drop_by_row_key(
        docs, passed_over, *_input_dimension_columns(docs, mixture).values()
    )


def keyword_topic(text_words: Column) -> Column:
    """A rough topic that needs no model: texts whose most frequent long word is equal share one.

    That word is hashed into `KEYWORD_TOPICS` classes. A text without a long word has no topic.
    """

    def most_frequent(ordered: Column) -> Column:
        def end_of_run(value: Column, place: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(ordered, place + 1)), place)

        def longest_run(ends: Column) -> Column:
            def run(end: Column, number: Column) -> Column:
                size = end - F.coalesce(F.get(ends, number - 1), F.lit(-1))
                return F.struct(size, end.alias("end"))

            return F.array_max(F.transform(ends, run))["end"]

        return F.get(
            ordered, let(F.array_compact(F.transform(ordered, end_of_run)), longest_run)
        )

    long_words = F.filter(
        text_words, lambda word: F.length(word) >= _MIN_KEYWORD_LENGTH
    )
    hashes = F.sort_array(
        F.transform(long_words, lambda word: F.xxhash64(F.lower(word)))
    )
    return F.concat(
        F.lit("topic"), F.pmod(let(hashes, most_frequent), F.lit(KEYWORD_TOPICS))
    )


def _input_dimension_columns(
    docs: DataFrame, mixture: MixtureConfig
) -> dict[str, Column]:
    derived = {"topic"} - set(docs.columns)
    return {name: category(name) for name in mixture.dimensions if name not in derived}


def _sample_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    given = _input_dimension_columns(docs, mixture)

    def describe(text_words: Column) -> Column:
        topic = category(keyword_topic(text_words))
        cell = F.array(*(given.get(name, topic) for name in mixture.dimensions))
        return F.struct(
            cell.alias("cell"), F.size(text_words).cast("bigint").alias("n_tokens")
        )

    facts = F.inline(F.array(let(words(text_or_empty()), describe)))
    rows = materialize(docs.select(*row_key(*given.values()), doc_id(), facts))
    rates = _fit_sampling_rates(
        rows.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), mixture
    )
    lot = F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), *ROW_KEY), 11) / 2.0**53
    return rows.join(rates, "cell").withColumn("selected", lot < F.col("probability"))


def _fit_sampling_rates(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """The sampling `probability` of each `cell`."""
    probability = F.least("rate", F.lit(1.0))
    places = range(len(mixture.dimensions))
    with Workspace(cells.sparkSession) as work:
        counted = work.save(cells)
        budget = mixture.token_share * _sum_column(counted, F.col("tokens"))
        cells = counted.withColumn("rate", F.lit(float(mixture.token_share)))
        for place in places:
            cells = _join_on_dimension(
                cells, place, _compute_token_targets(counted, place, mixture, budget)
            )
        cells = work.replace(counted, cells)

        for _ in range(mixture.max_sweeps):
            for place in places:
                marked = cells if place else cells.withColumn("before", probability)
                cells = work.replace(cells, _rake(marked, place))
            moved = _sum_column(
                cells, F.col("tokens") * F.abs(probability - F.col("before"))
            )
            if moved <= mixture.tolerance * budget:
                break
        else:
            log.warning(
                "The mixture had not settled after %d sweeps.", mixture.max_sweeps
            )
        return work.keep(cells).select("cell", probability.alias("probability"))


def _compute_token_targets(
    cells: DataFrame, place: int, mixture: MixtureConfig, budget: float
) -> DataFrame:
    """The tokens, as `goal_<place>`, that each `value` of one dimension should contribute."""
    margin = cells.groupBy(F.col("cell")[place].alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    weight = F.col("tokens") ** mixture.flattening
    if (target := mixture.targets.get(mixture.dimensions[place])) is not None:
        entries = (
            F.lit(part) for name, size in target.items() for part in (name, float(size))
        )
        weights = F.create_map(*entries).cast("map<string, double>")
        weight = F.coalesce(F.try_element_at(weights, F.col("value")), F.lit(0.0))
    total = _sum_column(margin.filter("tokens > 0"), weight)
    return margin.select(
        "value", (weight * (budget / (total or 1))).alias(f"goal_{place}")
    )


def _rake(cells: DataFrame, place: int) -> DataFrame:
    """Scale the rates so that the expected tokens of each value of one dimension meet its goal."""
    goal = F.max(f"goal_{place}")
    reached = F.expr("sum(tokens * least(rate, 1))")
    factor = F.coalesce(F.try_divide(goal, reached), F.sign(goal)).alias("factor")
    factors = cells.groupBy(F.col("cell")[place].alias("value")).agg(factor)
    # The rates of an exhausted value would grow without end, to no effect.
    rate = F.least(F.col("rate") * F.col("factor"), F.lit(1e100))
    return (
        _join_on_dimension(cells, place, factors)
        .withColumn("rate", rate)
        .drop("factor")
    )


def _join_on_dimension(cells: DataFrame, place: int, facts: DataFrame) -> DataFrame:
    return (
        cells.withColumn("value", F.col("cell")[place])
        .join(facts, "value")
        .drop("value")
    )


def _sum_column(rows: DataFrame, value: Column) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0
