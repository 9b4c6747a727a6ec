"""Entry points that run the analytics queries on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.analytics import coauthors, forum, literature, prevalence, therapy
from zonelake.sources.tables import TableSource
from zonelake.trusted.articles import clean_feeds, clean_pmc, clean_scholar
from zonelake.trusted.merges import get_latest_prevalence
from zonelake.trusted.statistics import (
    clean_prevalence,
    clean_therapy,
    clean_prevalence_with_duplicates,
)


def prevalence_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each prevalence value across releases.

    Each version records the release that introduced it and the one that superseded it, so
    previously cited values can be traced.
    """
    raw = TableSource(spark, data_dir).read("prevalence_rows")
    return prevalence.build_revision_history(clean_prevalence_with_duplicates(raw))


def prevalence_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change and five-year moving mean of current prevalence values.

    Both use calendar-year ranges, so a gap in a series is not mistaken for a one-year change.
    """
    return prevalence.compute_year_over_year(_load_current_prevalence(spark, data_dir))


def prevalence_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten countries with the highest prevalence of each disorder in each year.

    Regions and districts have no country code and are excluded.
    """
    return prevalence.get_top_entities(_load_current_prevalence(spark, data_dir))


def continent_prevalence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each disorder by continent and year, with 'All' subtotals to drill down from."""
    places = TableSource(spark, data_dir).read("places")
    return prevalence.roll_up_by_continent(
        _load_current_prevalence(spark, data_dir), places
    )


def prevalence_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate the missing years in each series for charting.

    Interpolated values are flagged. Nothing is extrapolated beyond the observed range.
    """
    return prevalence.interpolate_missing_years(
        _load_current_prevalence(spark, data_dir)
    )


def prevalence_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each entity, correlate unemployment with each disorder and with the suicide rate.

    Series with fewer than three overlapping years are too short to be meaningful and are excluded.
    """
    return prevalence.compute_unemployment_correlations(
        _load_current_prevalence(spark, data_dir)
    )


def therapy_state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the therapy and medication shares per state and year.

    Periods vary in length and can span years, so each is weighted by its days within the year.
    """
    return therapy.summarize_by_state_year(_load_therapy(spark, data_dir))


def therapy_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each state's survey periods into contiguous spans to show gaps in coverage."""
    return therapy.compute_coverage_spans(_load_therapy(spark, data_dir))


def mentions_during_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each disorder's forum mention count to the therapy share for the same survey period.

    This allows online activity to be compared with reported treatment. Where periods overlap, a
    post is counted in each.
    """
    source = TableSource(spark, data_dir)
    daily_mentions = forum.count_daily_mentions(
        source.read("forum_posts"), source.vocabulary
    )
    return therapy.join_period_mentions(_load_therapy(spark, data_dir), daily_mentions)


def disorder_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of disorders mentioned in the same post.

    A `lift` above 1 means that a pair occurs more often than it would by chance.
    """
    source = TableSource(spark, data_dir)
    return forum.compute_comentions(source.read("forum_posts"), source.vocabulary)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors mentioning each disorder, per month and overall.

    Alongside the exact mention count, this distinguishes broad interest from a few highly active
    accounts.
    """
    source = TableSource(spark, data_dir)
    return forum.estimate_distinct_authors(
        source.read("forum_posts"), source.vocabulary
    )


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, such as bots, that write at least 0.5% of the posts with a non-null author.

    These accounts skew the mention counts. Estimates are within 0.1% of the total post count.
    """
    return forum.estimate_frequent_authors(
        TableSource(spark, data_dir).read("forum_posts")
    )


def approx_prevalence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 5th and 95th percentiles of prevalence per disorder and year.

    These provide a reference range for identifying outlier countries.
    """
    raw = TableSource(spark, data_dir).read("prevalence_rows")
    return prevalence.estimate_quantiles(clean_prevalence(raw))


def tag_articles_by_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every trusted title and abstract against the full disorder vocabulary.

    Stored labels come from the search that returned an article. When `already_labelled` is false,
    the dashboard omits the article for that disorder.
    """
    source = TableSource(spark, data_dir)
    return literature.vocabulary_tags(clean_feeds(source), source.vocabulary)


def cross_feed_article_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match articles that appear in both feeds under different IDs, using title and year.

    The dashboard double-counts these articles.
    """
    pmc = clean_pmc(TableSource(spark, data_dir).read("pmc_articles"))
    return literature.match_articles_across_feeds(pmc, _load_papers(spark, data_dir))


def top_authors_per_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten researchers with the most papers on each disorder, with their active years."""
    return literature.get_top_authors(
        _load_papers(spark, data_dir), TableSource(spark, data_dir).vocabulary
    )


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into research communities: connected components of the co-authorship graph."""
    return coauthors.groups(_load_papers(spark, data_dir))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the co-authorship graph.

    Well-connected co-authors raise the score. Edges are unweighted, so repeat collaborations don't.
    """
    return coauthors.compute_author_pagerank(_load_papers(spark, data_dir))


def _load_current_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_prevalence(TableSource(spark, data_dir).read("prevalence_rows"))


def _load_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_therapy(TableSource(spark, data_dir).read("therapy_rows"))


def _load_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_scholar(TableSource(spark, data_dir).read("scholar_papers"))
