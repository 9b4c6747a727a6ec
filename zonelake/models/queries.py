"""Entry points that fit the models on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.lake import Lake
from zonelake.models import classifier, clusters, regression, topics
from zonelake.schemas import DISORDER_COLUMNS
from zonelake.sources.tables import TableSource
from zonelake.trusted.articles import clean_feeds
from zonelake.trusted.merges import get_latest_prevalence


def paper_disorder_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier that predicts a paper's disorder, to categorize unlabelled articles.

    Saves the model to the lake and logs its accuracy. Returns the predicted and actual label for
    each held-out paper.
    """
    return classifier.train_and_test(Lake.scratch(spark, data_dir))


def suicide_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress suicide rates on disorder prevalence and unemployment using least squares.

    Returns an unstandardized coefficient per predictor and the proportion of variance explained
    (R squared).
    """
    predictors = [*DISORDER_COLUMNS, "unemployment"]
    return regression.fit_least_squares(
        _read_current_prevalence(spark, data_dir), "suicide_deaths_rate", predictors
    )


def prevalence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each prevalence series of five or more years three years ahead by linear trend.

    The statistics are published years late, so this gives a preliminary estimate for recent years.
    """
    return regression.forecast(_read_current_prevalence(spark, data_dir))


def entity_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries and regions into five clusters with similar disorder profiles.

    The clusters suggest peers for comparison, and a large `centre_distance` indicates an outlier.
    """
    return clusters.cluster_entities(_read_current_prevalence(spark, data_dir))


def abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the trusted abstracts and return each article's topic distribution.

    Topics are independent of the fixed vocabulary. Each article's dominant topic is returned with
    its top words.
    """
    return topics.extract_article_themes(clean_feeds(TableSource(spark, data_dir)))


def _read_current_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_prevalence(TableSource(spark, data_dir).read("prevalence_rows"))
