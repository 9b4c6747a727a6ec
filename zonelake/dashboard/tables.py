"""Dashboard data sources, backed by either published lake tables or raw data.

Both expose the published label in the `disorder` column and support optional filtering by
label.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.analytics.forum import mention_totals
from zonelake.exploitation import by_disorder
from zonelake.functions.paths import to_safe_partition_value
from zonelake.functions.text import normalize_text
from zonelake.lake import Lake
from zonelake.sources.tables import TableSource
from zonelake.trusted import articles, datasets, statistics
from zonelake.vocabulary import Vocabulary

Labels = Sequence[str] | None

_BY_DISORDER_TABLES = (
    catalog.PREVALENCE_BY_DISORDER,
    catalog.ARTICLES_BY_DISORDER,
    catalog.DATASETS_BY_DISORDER,
)


def label_key(label: Column) -> Column:
    """Return a case-insensitive key that is the same for a label and its partition value."""
    return to_safe_partition_value(F.lower(label))


@dataclass(frozen=True)
class PublishedTables:
    """Tables read from the exploitation zone. Filtering by label prunes partitions."""

    lake: Lake

    @property
    def vocabulary(self) -> Vocabulary:
        return self.lake.source.vocabulary

    def prevalence(self, labels: Labels = None, entity: str | None = None) -> DataFrame:
        df = _filter_by_labels(
            self.lake.table(catalog.PREVALENCE_BY_DISORDER).read(), labels
        )
        return df if entity is None else df.filter(F.col("entity") == entity)

    def entities(self, labels: Labels = None) -> DataFrame:
        """Return the entities that have statistics for each label. May contain duplicates."""
        return self.prevalence(labels).select("disorder", "entity")

    def articles(self, labels: Labels = None) -> DataFrame:
        return by_disorder.read_articles(self.lake, labels)

    def datasets(self, labels: Labels = None) -> DataFrame:
        return _filter_by_labels(
            self.lake.table(catalog.DATASETS_BY_DISORDER).read(), labels
        )

    def label_keys(self) -> DataFrame:
        """Return the keys of all labels in use from partition values, without scanning data."""
        return _get_label_keys(
            self.lake.table(spec).partition_values() for spec in _BY_DISORDER_TABLES
        )

    def mentions(self) -> DataFrame:
        """Return the latest mention totals published by the live counter."""
        return self.lake.versioned(catalog.MENTION_TOTALS).read()


@dataclass(frozen=True)
class DerivedTables:
    """The same tables computed on demand from raw data, without waiting for a refresh."""

    source: TableSource

    @property
    def vocabulary(self) -> Vocabulary:
        return self.source.vocabulary

    def prevalence(self, labels: Labels = None, entity: str | None = None) -> DataFrame:
        raw_df = self.source.read("prevalence_rows")
        if entity is not None:
            # Filter before cleaning: Spark cannot push predicates down past the normalisation.
            raw_df = raw_df.filter(normalize_text("entity") == entity)
        return _filter_by_labels(
            by_disorder.prevalence_by_disorder(statistics.clean_prevalence(raw_df)),
            labels,
        )

    def entities(self, labels: Labels = None) -> DataFrame:
        """Return the entities with statistics per label. Each row is published under all labels."""
        cleaned_df = statistics.clean_prevalence_with_duplicates(
            self.source.read("prevalence_rows")
        )
        label = F.explode(F.lit(list(by_disorder.COLUMN_LABELS.values()))).alias(
            "disorder"
        )
        return _filter_by_labels(
            cleaned_df.select("entity").distinct().select(label, "entity"), labels
        )

    def articles(self, labels: Labels = None) -> DataFrame:
        return _filter_by_labels(
            by_disorder.articles_by_disorder(articles.clean_feeds(self.source)), labels
        )

    def datasets(self, labels: Labels = None) -> DataFrame:
        tagged_df = datasets.tag_records(
            self.source.read("dataset_records"), self.vocabulary
        )
        return _filter_by_labels(by_disorder.datasets_by_disorder(tagged_df), labels)

    def label_keys(self) -> DataFrame:
        """Return the keys of all labels in use."""
        return _get_label_keys([self.prevalence(), self.articles(), self.datasets()])

    def mentions(self) -> DataFrame:
        """Recompute mention totals from the full post history."""
        return mention_totals(self.source.read("forum_posts"), self.vocabulary)


def _get_label_keys(dfs: Iterable[DataFrame]) -> DataFrame:
    labels_df = reduce(
        DataFrame.union, (df.select("disorder") for df in dfs)
    ).distinct()
    return labels_df.select(label_key(F.col("disorder")).alias("label_key"))


def _filter_by_labels(df: DataFrame, labels: Labels) -> DataFrame:
    return df if labels is None else df.filter(F.col("disorder").isin(list(labels)))
