"""Analyses of the trusted articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.text import normalize_label, split_names
from zonelake.operators.ranking import top_k
from zonelake.session import get_shuffle_partitions
from zonelake.storage.scratch import materialize
from zonelake.vocabulary import Vocabulary

# Cleaned values that indicate a missing title.
_PLACEHOLDER_TITLES = ["", "no title", "no title available"]

_SHARD_JOIN_KEYS = ["title", "pmc_when", "scholar_when", "shard"]


def vocabulary_tags(articles: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tag each article with the disorders in its text, flagging those already in its labels."""
    labelled_disorders = F.transform(
        F.split("disorders", ","),
        lambda label: vocabulary.canonical_of(normalize_label(label)),
    )
    matches = vocabulary.matches_in(F.concat_ws(" ", "title", "abstract"))
    return (
        articles.withColumn("labelled", labelled_disorders)
        .select("feed", "paper_id", "labelled", F.inline(matches))
        .withColumn(
            "already_labelled", F.expr("array_contains(labelled, disorder) IS TRUE")
        )
        .drop("labelled")
    )


def with_disorder(papers: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Map each paper's search keyword to its canonical `disorder`, dropping unmatched papers."""
    disorder = vocabulary.canonical_of(F.lower("disorders"))
    return papers.withColumn("disorder", disorder).filter("disorder IS NOT NULL")


def get_top_authors(
    papers: DataFrame, vocabulary: Vocabulary, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` authors by paper count for each disorder."""
    author_stats = (
        with_disorder(papers, vocabulary)
        .withColumn("author", F.explode(split_names("authors")))
        .groupBy("disorder", "author")
        .agg(
            F.count("*").alias("paper_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    ranked = top_k(
        author_stats, ["disorder"], [F.desc("paper_count"), "author"], top_n, "list_pos"
    )
    return ranked.select(
        "disorder", "list_pos", "author", "paper_count", "first_year", "last_year"
    )


def match_articles_across_feeds(
    pmc: DataFrame, scholar: DataFrame, pairs_per_shard: int = 1_000_000
) -> DataFrame:
    """Join the two feeds on title where the years differ by at most one or either is null.

    Row counts per title and year are joined first to find matching blocks. Articles are then joined
    only within those blocks, so the cost scales with the output size. To mitigate skew, blocks
    with many pairs are sharded by salting their larger side.
    """
    left = _select_titled_articles(pmc, "pmc")
    right = _select_titled_articles(scholar, "scholar")
    blocks = materialize(
        _count_by_title_and_year(left, "pmc")
        .join(_count_by_title_and_year(right, "scholar"), "title")
        .filter("coalesce(abs(CAST(pmc_year AS BIGINT) - scholar_year), 0) <= 1")
        .withColumn(
            "shards", F.expr(f"ceil(pmc_rows / {pairs_per_shard:d} * scholar_rows)")
        )
        .selectExpr(
            "title",
            "struct(pmc_year) AS pmc_when",
            "struct(scholar_year) AS scholar_when",
            "least(shards, greatest(pmc_rows, scholar_rows)) AS shards",
            "if(pmc_rows >= scholar_rows, 'pmc', 'scholar') AS longer_side",
        )
    )
    pairs = _assign_shards(left, "pmc", blocks).join(
        _assign_shards(right, "scholar", blocks), _SHARD_JOIN_KEYS
    )
    return pairs.select(
        "pmc_paper_id", "scholar_paper_id", "title", "pmc_year", "scholar_year"
    )


def _select_titled_articles(articles: DataFrame, feed: str) -> DataFrame:
    titled_articles = articles.filter(~F.col("title").isin(_PLACEHOLDER_TITLES))
    return materialize(
        titled_articles.selectExpr(
            f"paper_id AS {feed}_paper_id", "title", f"year AS {feed}_year"
        )
    )


def _count_by_title_and_year(articles: DataFrame, feed: str) -> DataFrame:
    return articles.groupBy("title", f"{feed}_year").agg(
        F.count("*").alias(f"{feed}_rows")
    )


def _assign_shards(articles: DataFrame, feed: str, blocks: DataFrame) -> DataFrame:
    """Hash each block's larger side into shards and replicate the other side to every shard."""
    hashed_shard = F.array(F.pmod(F.xxhash64(f"{feed}_paper_id"), "shards"))
    all_shards = F.expr("sequence(0, shards - 1)")
    shard_ids = F.when(F.col("longer_side") == feed, hashed_shard).otherwise(all_shards)
    return (
        # Wrap the year in a struct to make the join null-safe.
        articles.withColumn(f"{feed}_when", F.struct(f"{feed}_year"))
        .join(blocks, ["title", f"{feed}_when"])
        .withColumn("shard", F.explode(shard_ids))
        .repartition(get_shuffle_partitions(articles), *_SHARD_JOIN_KEYS)
    )
