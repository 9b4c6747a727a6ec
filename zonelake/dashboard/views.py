"""Dashboard views. Labels are grouped by canonical disorder name."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.dashboard.tables import DerivedTables, Labels, PublishedTables, label_key
from zonelake.functions.text import capitalize_words, join_with_commas, null_as_empty
from zonelake.operators.ranking import SortOrder, number_rows, top_k
from zonelake.storage.scratch import materialize


@dataclass(frozen=True)
class Dashboard:
    """Views that cover all disorders, or a single `disorder` given by its canonical name.

    Per-disorder totals are safe to broadcast: they have one row per vocabulary entry, and the
    vocabulary size is validated.
    """

    tables: PublishedTables | DerivedTables

    def available_disorders(self) -> DataFrame:
        """Return a sorted list of the disorders that have statistics, articles or datasets."""
        disorders = self.tables.vocabulary.disorders_where(
            lambda term: label_key(term) == F.col("label_key")
        )
        available_df = (
            self.tables.label_keys()
            .select(F.explode(disorders).alias("disorder"))
            .distinct()
        )
        return self._list_disorders(available_df, ["disorder"])

    def published_labels(self) -> DataFrame:
        """Count rows by table and label. Other views exclude labels with a null `canonical`."""
        grouped = self._labels().groupBy("published_table", "label")
        counts_df = grouped.agg(F.count("*").alias("row_count"))
        return counts_df.withColumn(
            "canonical", self.tables.vocabulary.canonical_of("label")
        )

    def entity_options(self, disorder: str | None = None) -> DataFrame:
        """Return a sorted list of the countries and regions that have statistics."""
        non_null_df = self.tables.entities(self._labels_of(disorder)).filter(
            "entity IS NOT NULL"
        )
        entities_df = materialize(
            self._canonical(non_null_df).select("disorder", "entity").distinct()
        )
        return number_rows(entities_df, ["disorder"], ["entity"], "list_pos")

    def prevalence_trend(
        self, disorder: str | None = None, entity: str | None = None
    ) -> DataFrame:
        """Return numbered points per yearly series, without aggregating across labels or files."""
        series_cols = ["disorder", "entity"]
        point_cols = ["year", "label", "source_file", "percentage"]
        order_by = [F.asc_nulls_last(column) for column in point_cols]
        points_df = materialize(
            self._prevalence(disorder, entity).select(*series_cols, *point_cols)
        )
        return number_rows(points_df, series_cols, order_by, "point_no").select(
            *series_cols, "point_no", *point_cols
        )

    def latest_articles(self, disorder: str | None = None, limit: int = 5) -> DataFrame:
        """Return each disorder's latest articles with display fields and its article count."""
        columns = ["disorder", "feed", "paper_id", "title", "year"]
        articles_df = materialize(self._articles(disorder).select(columns))
        order_by = [F.desc("year"), "paper_id", "feed"]
        latest_df = top_k(
            articles_df, ["disorder"], order_by, limit, "list_pos"
        ).select(
            "disorder",
            "list_pos",
            "feed",
            "paper_id",
            capitalize_words("title").alias("display_title"),
            F.expr("coalesce(CAST(year AS STRING), 'n.d.') AS display_year"),
        )
        return _with_disorder_total(latest_df, articles_df, "article_count")

    def articles_per_year(self, disorder: str | None = None) -> DataFrame:
        """Count published article rows by disorder and year, omitting years without articles."""
        dated_df = self._articles(disorder).filter("year IS NOT NULL")
        return dated_df.groupBy("disorder", "year").agg(
            F.count("*").alias("article_count")
        )

    def dataset_browser(self, disorder: str | None = None) -> DataFrame:
        """Return MRI and EEG datasets with display fields and the dataset count per disorder."""
        datasets_df = materialize(self._datasets(disorder))
        display_df = datasets_df.select(
            "folder",
            "dataset_id",
            "disorder",
            "dataset_name",
            "species",
            join_with_commas("modalities").alias("modality_list"),
            "study_design",
            "study_domain",
            null_as_empty(F.substring("created_text", 1, 10)).alias("created_day"),
        )
        return _with_disorder_total(display_df, datasets_df, "dataset_count")

    def mention_leaderboard(self) -> DataFrame:
        """Rank disorders by the number of forum posts that mention them."""
        return self._list_disorders(
            self.tables.mentions(), [F.desc("mention_count"), "disorder"]
        )

    def evidence_profile(self) -> DataFrame:
        """Summarise all sources in the lake, with one row per disorder in the vocabulary."""
        prevalence_df = self._prevalence(None).filter("percentage IS NOT NULL")
        # Aggregate each source to one row per disorder first to avoid join fan-out.
        summary_dfs = [
            prevalence_df.groupBy("disorder").agg(
                F.count_distinct("entity").alias("entity_count"),
                F.avg("percentage").alias("mean_percentage"),
            ),
            self._articles(None)
            .groupBy("disorder")
            .agg(F.count_distinct("feed", "paper_id").alias("article_count")),
            self._datasets(None)
            .groupBy("disorder")
            .agg(
                F.expr("count_if(folder = 'nii') AS mri_dataset_count"),
                F.expr("count_if(folder = 'eeg') AS eeg_dataset_count"),
            ),
            self.tables.mentions(),
        ]
        disorder_col = F.explode(self.tables.vocabulary.disorder_array()).alias(
            "disorder"
        )
        profile_df = prevalence_df.sparkSession.range(1, numPartitions=1).select(
            disorder_col
        )
        for summary_df in summary_dfs:
            profile_df = profile_df.join(F.broadcast(summary_df), "disorder", "left")
        return profile_df.fillna(
            0, [name for name in profile_df.columns if name.endswith("_count")]
        )

    def _prevalence(self, disorder: str | None, entity: str | None = None) -> DataFrame:
        df = self.tables.prevalence(self._labels_of(disorder), entity)
        return self._canonical(df.filter("entity IS NOT NULL"))

    def _articles(self, disorder: str | None) -> DataFrame:
        return self._canonical(self.tables.articles(self._labels_of(disorder)))

    def _datasets(self, disorder: str | None) -> DataFrame:
        return self._canonical(self.tables.datasets(self._labels_of(disorder)))

    def _labels_of(self, disorder: str | None) -> Labels:
        return None if disorder is None else self.tables.vocabulary.labels_of(disorder)

    def _canonical(self, df: DataFrame) -> DataFrame:
        """Canonicalise `disorder`, keep the original as `label` and drop unmapped rows."""
        return (
            df.withColumnRenamed("disorder", "label")
            .withColumn("disorder", self.tables.vocabulary.canonical_of("label"))
            .filter("disorder IS NOT NULL")
        )

    def _labels(self) -> DataFrame:
        dfs_by_name_expr = {
            "'prevalence'": self.tables.prevalence(),
            "'articles'": self.tables.articles(),
            "folder": self.tables.datasets(),
        }
        label_dfs = (
            df.selectExpr(f"{name_expr} AS published_table", "disorder AS label")
            for name_expr, df in dfs_by_name_expr.items()
        )
        return reduce(DataFrame.union, label_dfs).filter("label IS NOT NULL")

    def _list_disorders(self, df: DataFrame, order_by: SortOrder) -> DataFrame:
        """Add row numbers as `list_pos`. Expects at most one row per disorder."""
        return top_k(
            df, [], order_by, len(self.tables.vocabulary.disorders), "list_pos"
        )


def _with_disorder_total(
    display_df: DataFrame, source_df: DataFrame, count_col: str
) -> DataFrame:
    totals_df = source_df.groupBy("disorder").agg(F.count("*").alias(count_col))
    return display_df.join(F.broadcast(totals_df), "disorder").select(
        *display_df.columns, count_col
    )
