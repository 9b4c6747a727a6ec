"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

The labelled documents are split in two. The first part proposes, for each stratum and rule, the
cutoff that best tells bad from good. The proposal and ever more lenient versions of it are then
put to an exact binomial test on the holdout. Of those that pass, the one that errs least is used.

Several tests are made, so two corrections apply. The versions of a stratum are nested, which makes
their tests a fixed sequence that costs nothing. Across strata the error is divided (Bonferroni).
See Angelopoulos et al., "Learn then Test" (2021). Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm import text_counts
from zonelake.llm.binomial import binomial_p_value
from zonelake.llm.documents import (
    ROW_KEY,
    category,
    doc_id,
    clean_quality_labels,
    row_key,
    text_or_empty,
    drop_by_row_key,
    words,
)
from zonelake.llm.text_counts import (
    UPPERCASE_CHARS,
    DIGIT_CHARS,
    SYMBOL_CHARS,
    safe_ratio,
)
from zonelake.storage.scratch import Workspace, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Every rule measures a text on a scale from 0 to this, and rejects it above its cutoff.
SCALE = 200
# A step of leniency raises each cutoff by this many standard deviations of the good texts.
_LENIENCY_STEP = 1 / 16


@dataclass(frozen=True)
class CalibrationConfig:
    """With this `confidence`, in all strata at once, the calibrated rules reject no more than
    `false_rejection` of the good documents that pass the base rules.

    It holds if the labelled texts of a stratum are a random sample of its texts.
    """

    strata: Sequence[str] = ("lang",)
    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1.")

    def stratum(self) -> Column:
        return (
            F.array(*map(category, self.strata)).cast("array<string>").alias("stratum")
        )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """For every row: `doc_id`, the `COUNTS`, `base_failed`, `kept` and the `failed_rules`.

    The base rules reject texts of under 50 words, empty ones included, and texts with over half
    their words in repeated three-word windows. `labels` gives some IDs a `quality` of 0 or 1. Null
    in a stratum column counts as 'unknown'. A stratum with too few labels for the guarantee gets
    the base rules alone. A text exactly at a cutoff stays, and repeated rows are judged alike.
    """
    verdicts = _apply_quality_rules(docs, labels, guarantee)
    return verdicts.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """The documents that `judge_quality` keeps."""
    rejected = _apply_quality_rules(docs, labels, guarantee).filter("NOT kept")
    return drop_by_row_key(docs, rejected, guarantee.stratum())


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """The `cutoffs` of each `stratum` that has any, with the figures that justify them.

    Of `n_holdout` good texts they reject `n_rejected`, and of the bad ones `n_caught`.
    """
    return _calibrate(
        materialize(_compute_quality_metrics(docs, guarantee)), labels, guarantee
    )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, guarantee: CalibrationConfig
) -> DataFrame:
    measured = materialize(_compute_quality_metrics(docs, guarantee))
    judged = measured.join(_calibrate(measured, labels, guarantee), "stratum", "left")
    judged = judged.withColumn("failed_rules", _failed_rules(F.col("cutoffs")))
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _compute_quality_metrics(
    docs: DataFrame, guarantee: CalibrationConfig
) -> DataFrame:
    stratum = guarantee.stratum()
    text = F.col("text")
    split = F.col("words")
    texts = docs.select(
        *row_key(stratum),
        doc_id(),
        stratum,
        text_or_empty(),
        words(text_or_empty()).alias("words")
    ).withColumn("lines", text_counts.non_blank_lines(text))
    counts = {
        "n_words": F.size(split),
        "word_chars": text_counts.count_word_characters(split),
        "n_symbols": text_counts.count_characters(text, SYMBOL_CHARS),
        "n_dup_lines": text_counts.count_duplicates(F.col("lines")),
        "n_repeat_words": text_counts.count_words_in_repeated_windows(split),
        "n_lines": F.size("lines"),
        "n_capitals": text_counts.count_characters(text, UPPERCASE_CHARS),
        "n_digits": text_counts.count_characters(text, DIGIT_CHARS),
        "text_hash": F.xxhash64(text),
    }
    counted = texts.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )

    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    rules = {
        "symbols": safe_ratio(F.col("n_symbols"), word_chars),
        "capitals": safe_ratio(F.col("n_capitals"), word_chars),
        "digits": safe_ratio(F.col("n_digits"), word_chars),
        "duplicate_lines": safe_ratio(F.col("n_dup_lines"), F.col("n_lines")),
        "repeated_words": safe_ratio(F.col("n_repeat_words"), n_words),
        "short_words": safe_ratio(n_words, word_chars),
        "long_words": 1 - safe_ratio(n_words, word_chars),
    }
    steps = (F.ceil(SCALE * value).cast("int") for value in rules.values())
    measures = F.map_from_arrays(F.lit(list(rules)), F.array(*steps)).alias("measures")
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = ((n_words < MIN_WORDS) | repetitive).alias("base_failed")
    return counted.select(
        *ROW_KEY,
        "doc_id",
        "stratum",
        "text_hash",
        *COUNT_COLUMNS,
        base_failed,
        measures
    )


def _failed_rules(cutoffs: Column) -> Column:
    return F.map_keys(
        F.map_filter(
            "measures", lambda rule, value: value > F.try_element_at(cutoffs, rule)
        )
    )


def _calibrate(
    measured: DataFrame, labels: DataFrame, guarantee: CalibrationConfig
) -> DataFrame:
    labelled = measured.filter("NOT base_failed").join(
        clean_quality_labels(labels), "doc_id"
    )
    # Copies are no independent evidence: each text counts once, and in one part only.
    texts = labelled.groupBy("stratum", "text_hash").agg(
        F.first("measures").alias("measures"), F.max("label").alias("label")
    )
    proposes = F.pmod("text_hash", F.lit(3)) == 0
    with Workspace(measured.sparkSession) as work:
        texts = work.save(texts)
        proposals = work.save(
            _propose_cutoffs(texts.filter(proposes), guarantee.false_rejection)
        )
        error = (1 - guarantee.confidence) / max(proposals.count(), 1)
        holdout = texts.filter(~proposes)
        return materialize(
            _validate_on_holdout(proposals, holdout, guarantee.false_rejection, error)
        )


def _propose_cutoffs(texts: DataFrame, rate: float) -> DataFrame:
    """Per stratum, the `proposal`: a `cutoff` for each rule that can reject more bad than good.

    A cutoff may reject at most `rate` of these good texts. Of equally good ones the most lenient
    is taken, halfway between two measured values. It comes with the `step` by which it is relaxed.
    """
    values = texts.select(
        "stratum", "label", F.explode("measures").alias("rule", "value")
    )
    histogram = values.groupBy("stratum", "rule", "value").agg(*_label_counts())
    one_rule = Window.partitionBy("stratum", "rule")
    downwards = one_rule.orderBy(F.desc("value"))
    choices = histogram.withColumns(
        {
            "gain": F.sum(F.col("bad") - F.col("good")).over(downwards),
            "affordable": F.sum("good").over(downwards)
            <= rate * F.sum("good").over(one_rule),
            "cutoff": (F.col("value") + F.lead("value").over(downwards)) / 2,
        }
    ).filter("gain > 0 AND affordable AND cutoff IS NOT NULL")
    best = choices.groupBy("stratum", "rule").agg(
        F.expr("max((gain, cutoff)).cutoff AS cutoff")
    )
    spread = F.greatest(
        F.ceil(F.expr("stddev(value) FILTER (WHERE label = 1)")), F.lit(1)
    )
    steps = values.groupBy("stratum", "rule").agg(
        (spread * _LENIENCY_STEP).alias("step")
    )
    entries = F.sort_array(F.collect_list(F.struct("rule", F.struct("cutoff", "step"))))
    rules = best.join(steps, ["stratum", "rule"])
    return rules.groupBy("stratum").agg(F.map_from_entries(entries).alias("proposal"))


def _validate_on_holdout(
    proposals: DataFrame, holdout: DataFrame, rate: float, error: float
) -> DataFrame:
    """Per stratum, the best of the versions of its proposal that the holdout vouches for."""

    def needed(rule: Column, proposed: Column) -> Column:
        return F.ceil((F.col("measures")[rule] - proposed["cutoff"]) / proposed["step"])

    def relaxed(rule: Column, proposed: Column) -> Column:
        return proposed["cutoff"] + proposed["step"] * F.col("leniency")

    # The least leniency that lets a text pass. A version rejects the texts that need more.
    least = F.greatest(
        F.array_max(F.map_values(F.transform_values("proposal", needed))), F.lit(0)
    )
    needs = holdout.join(proposals, "stratum").groupBy(
        "stratum", least.alias("leniency")
    )
    stratum = Window.partitionBy("stratum")
    beyond = stratum.orderBy(F.desc("leniency")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tests = needs.agg(*_label_counts()).withColumns(
        {
            "n_holdout": F.sum("good").over(stratum),
            "n_rejected": F.coalesce(F.sum("good").over(beyond), F.lit(0)),
            "n_caught": F.coalesce(F.sum("bad").over(beyond), F.lit(0)),
        }
    )
    p_value = binomial_p_value(F.col("n_rejected"), F.col("n_holdout"), rate)
    passed = tests.withColumn("p_value", p_value).filter(F.col("p_value") <= error)
    figures = ["n_holdout", "n_rejected", "n_caught", "p_value"]
    test = F.max(F.struct(F.expr("n_caught - n_rejected"), "leniency", *figures)).alias(
        "test"
    )
    best = passed.groupBy("stratum").agg(test).select("stratum", "test.*")
    cutoffs = F.transform_values("proposal", relaxed).alias("cutoffs")
    return best.join(proposals, "stratum").select("stratum", cutoffs, *figures)


def _label_counts() -> list[Column]:
    return [F.expr("sum(label) AS good"), F.expr("sum(1 - label) AS bad")]
