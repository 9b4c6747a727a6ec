"""Statistics, articles and datasets partitioned by disorder label."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.paths import to_safe_partition_value
from zonelake.functions.text import empty_as_null, normalize_label, split_labels
from zonelake.lake import Lake
from zonelake.schemas import DISORDER_COLUMNS
from zonelake.trusted.articles import union_feeds

# The published label of a disorder column is its name without underscores.
COLUMN_LABELS = {column: column.replace("_", "") for column in DISORDER_COLUMNS}


def prevalence_by_disorder(prevalence_df: DataFrame) -> DataFrame:
    """Unpivot the disorder columns into rows, keeping null percentages.

    Unlike `unpivot`, `stack` preserves partitioning, so callers can shuffle in wide format instead
    of long format, which has seven times as many rows.
    """
    stack_args = (
        arg for column, label in COLUMN_LABELS.items() for arg in (F.lit(label), column)
    )
    stacked = F.stack(F.lit(len(COLUMN_LABELS)), *stack_args).alias(
        "disorder", "percentage"
    )
    return prevalence_df.select(*prevalence_df.drop(*COLUMN_LABELS).columns, stacked)


def articles_by_disorder(articles_df: DataFrame) -> DataFrame:
    """Explode articles into one row per label. Empty or missing labels become null."""
    return (
        articles_df.withColumn("disorder_array", split_labels("disorders"))
        .withColumn("disorder", F.explode_outer("disorder_array"))
        .withColumn("disorder", empty_as_null(normalize_label("disorder")))
    )


def datasets_by_disorder(tagged_df: DataFrame) -> DataFrame:
    """Normalise each dataset's disorder tag without mapping it to a canonical name."""
    return tagged_df.withColumn("disorder", normalize_label("disorder"))


def publish_prevalence(lake: Lake) -> DataFrame:
    """Overwrite the published statistics with data from the trusted zone."""
    prevalence_df = lake.table(catalog.PREVALENCE).read()
    return lake.replace(
        catalog.PREVALENCE_BY_DISORDER, prevalence_by_disorder(prevalence_df)
    )


def publish_articles(lake: Lake) -> DataFrame:
    """Overwrite the published articles with the union of both trusted-zone feeds."""
    pmc_spec = replace(catalog.PMC_ARTICLES, columns=catalog.SCHOLAR_PAPERS.columns)
    articles_df = union_feeds(
        lake.table(pmc_spec).read(), lake.table(catalog.SCHOLAR_PAPERS).read()
    )
    labelled_df = articles_by_disorder(articles_df).withColumnRenamed(
        "disorder", "label"
    )
    output_df = labelled_df.withColumn(
        "disorder", to_safe_partition_value(F.col("label"))
    )
    lake.replace(catalog.ARTICLES_BY_DISORDER, output_df)
    return read_articles(lake)


def publish_datasets(lake: Lake) -> DataFrame:
    """Overwrite the published MRI and EEG datasets with data from the trusted zone."""
    tagged_df = lake.versioned(catalog.TAGGED_DATASETS).read()
    return lake.replace(catalog.DATASETS_BY_DISORDER, datasets_by_disorder(tagged_df))


def read_articles(lake: Lake, labels: Sequence[str] | None = None) -> DataFrame:
    """Read the published articles, pruning partitions by `labels` if given."""
    df = lake.table(catalog.ARTICLES_BY_DISORDER).read()
    if labels is not None:
        df = df.filter(
            F.col("disorder").isin(
                [to_safe_partition_value(F.lit(label)) for label in labels]
            )
        )
    return df.drop("disorder").withColumnRenamed("label", "disorder")
