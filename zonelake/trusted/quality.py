"""Data quality profiling and row count reconciliation for the raw feeds."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.cells import parse_number
from zonelake.schemas import PREVALENCE_HEADERS, PREVALENCE_MEASURES, THERAPY_HEADERS
from zonelake.sources.tables import TableSource
from zonelake.trusted.articles import flag_usable_records
from zonelake.trusted.datasets import annotate_records
from zonelake.trusted.statistics import (
    normalize_null_tokens,
    judge_prevalence,
    judge_therapy,
)


def profile_cells(raw_prevalence: DataFrame) -> DataFrame:
    """Profile missing, unparsable and out-of-range cells per measure and raw prevalence file."""
    cells = (
        normalize_null_tokens(raw_prevalence, PREVALENCE_MEASURES)
        .unpivot("source_file", list(PREVALENCE_MEASURES), "measure", "cell")
        .withColumn("number", parse_number(F.col("cell")))
    )
    return cells.groupBy("source_file", "measure").agg(
        F.expr("count(*) AS cell_count"),
        F.expr("count(*) - count(cell) AS missing_count"),
        F.expr("count(cell) - count(number) AS unparsable_count"),
        F.expr("count_if(number NOT BETWEEN 0 AND 100) AS out_of_range_count"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
    )


def reconcile_row_counts(source: TableSource) -> DataFrame:
    """Break down each feed's raw row count into rejected, duplicate and clean rows.

    Each feed is read once and grouped once, by its deduplication key.
    """
    prevalence = source.read("prevalence_rows")
    therapy = source.read("therapy_rows")
    pmc = source.read("pmc_articles")
    scholar = source.read("scholar_papers")
    records = annotate_records(source.read("dataset_records"), source.vocabulary)
    counts_by_feed = {
        "prevalence_rows": _count_deduplicating_first(
            prevalence, PREVALENCE_HEADERS, judge_prevalence
        ),
        "therapy_rows": _count_deduplicating_first(
            therapy, THERAPY_HEADERS, judge_therapy
        ),
        "pmc_articles": _count_rejecting_first(
            flag_usable_records(pmc, "pmc_id"), "paper_id"
        ),
        "scholar_papers": _count_rejecting_first(
            flag_usable_records(scholar, "paper_id"), "paper_id"
        ),
        "dataset_records": _count_rejecting_first(records, "folder", "dataset_id"),
    }
    labelled_counts = (
        df.select(F.lit(feed).alias("source_table"), "*")
        for feed, df in counts_by_feed.items()
    )
    return reduce(DataFrame.unionByName, labelled_counts)


def _count_deduplicating_first(
    raw: DataFrame,
    columns: Iterable[str],
    flag_usable: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    groups = flag_usable(
        normalize_null_tokens(raw, columns).groupBy(raw.columns).count()
    )
    return _sum_row_counts(groups, rejected="if(usable, 0, 1)")


def _count_rejecting_first(flagged: DataFrame, *keys: str) -> DataFrame:
    groups = flagged.groupBy("usable", *keys).count()
    return _sum_row_counts(groups, rejected="if(usable, 0, count)")


def _sum_row_counts(groups: DataFrame, rejected: str) -> DataFrame:
    """Sum row counts over groups of `count` duplicates. A `usable` group yields one clean row."""
    count_exprs = {
        "raw_rows": "count",
        "rejected_rows": rejected,
        "repeated_rows": f"count - {rejected} - int(usable)",
        "clean_rows": "int(usable)",
    }
    return groups.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items())
    )
