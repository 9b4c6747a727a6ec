import bisect
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_post
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_statement,
    sample_rows,
    collect_tuples,
)
from zonelake import catalog
from zonelake.analytics import forum, literature, prevalence, queries, therapy


def make_series_df(spark, values: dict[int, float | None], **constants):
    rows = (
        {"entity": "a", "year": y, "schizophrenia": v, **constants}
        for y, v in values.items()
    )
    return make_df(spark, catalog.PREVALENCE_FIELDS, rows)


def test_year_over_year_change_is_null_after_missing_year(spark):
    changes_df = prevalence.compute_year_over_year(
        make_series_df(spark, {2000: 1.0, 2001: 3.0, 2003: 8.0, 2005: 1.0})
    )
    assert collect_tuples(
        changes_df, "year", "yearly_change", "moving_mean", "values_in_mean"
    ) == [
        (2000, None, 1.0, 1),
        (2001, 2.0, 2.0, 2),
        (2003, None, 4.0, 3),
        (2005, None, 4.0, 3),
    ]


def test_interpolates_only_between_known_values(spark):
    filled_df = prevalence.interpolate_missing_years(
        make_series_df(spark, {1999: None, 2000: 1.0, 2001: None, 2003: 4.0})
    )
    assert collect_tuples(filled_df, "year", "percentage", "is_filled") == [
        (2000, 1.0, False),
        (2001, 2.0, True),
        (2002, 3.0, True),
        (2003, 4.0, False),
    ]


def test_correlation_is_null_for_constant_series(spark):
    df = make_series_df(spark, {2000: 1.0, 2001: 2.0, 2002: 4.0}, unemployment=0.1)
    assert collect_tuples(prevalence.compute_unemployment_correlations(df)) == [
        ("a", "schizophrenia", 3, None)
    ]


def test_period_spanning_year_boundary_counts_in_both_years(spark):
    periods = [
        (date(2020, 12, 31), date(2021, 1, 3), 10.0),
        (date(2021, 1, 4), date(2021, 1, 4), 50.0),
    ]
    periods.append((date(2021, 1, 6), date(2021, 1, 9), None))
    columns = ["state_name", "start_date", "end_date", "therapy"]
    df = make_df(
        spark,
        catalog.THERAPY_FIELDS,
        (dict(zip(columns, ("s", *row))) for row in periods),
    )
    summary_df = therapy.summarize_by_state_year(df)
    assert collect_tuples(summary_df) == [
        ("s", 2020, 1, None, 10.0, None),
        ("s", 2021, 3, None, 20.0, None),
    ]
    assert collect_tuples(therapy.compute_coverage_spans(df)) == [
        ("s", date(2020, 12, 31), date(2021, 1, 4), 2, None),
        ("s", date(2021, 1, 6), date(2021, 1, 9), 1, 1),
    ]


def test_lift_counts_posts_without_mentions(spark, vocabulary):
    titles = ["anxiety depression", "anxiety", "nothing", None]
    posts_df = make_df(
        spark, "forum_posts", (make_post("p", title) for title in titles)
    )
    assert collect_tuples(forum.compute_comentions(posts_df, vocabulary)) == [
        ("anxiety", "depression", 1, 2, 1, 2.0)
    ]


@pytest.mark.parametrize("pairs_per_shard", [3, 1_000])
def test_skewed_title_join_yields_each_pair_once(spark, pairs_per_shard):
    def make_articles(years: list) -> list[dict]:
        titles = ["common", "no title"]
        return [
            {"paper_id": f"{title} {index}", "title": title, "year": year}
            for title in titles
            for index, year in enumerate(years)
        ]

    left = make_articles([2000] * 9 + [None, 2005])
    right = make_articles([2001, 2001, 2002] + [None] * 7)
    expected = sorted(
        (a["paper_id"], b["paper_id"], "common", a["year"], b["year"])
        for a in left
        for b in right
        if a["title"] == b["title"] == "common"
        and (None in (a["year"], b["year"]) or abs(a["year"] - b["year"]) <= 1)
    )
    feed_dfs = (
        make_df(spark, catalog.CLEAN_PAPER_FIELDS, rows) for rows in (left, right)
    )
    assert (
        collect_tuples(
            literature.match_articles_across_feeds(*feed_dfs, pairs_per_shard)
        )
        == expected
    )


def test_sample_coauthor_network(spark, tables):
    author_lists = [
        row["authors"] for row in run_statement("clean_scholar_papers", tables)
    ]
    graph = brute_force.build_coauthor_graph(author_lists)
    paper_counts = Counter(
        row["author"] for row in run_statement("authorships", tables)
    )
    assert collect_tuples(queries.coauthor_groups(spark, tables)) == sorted(
        (author, min(component), len(component), paper_counts[author])
        for author, component in brute_force.find_connected_components(graph).items()
    )
    ranked_authors = collect_rows(queries.author_influence_rank(spark, tables))
    assert_same_rows(ranked_authors, brute_force.page_rank(graph))
    assert sum(row["score"] for row in ranked_authors) == pytest.approx(1)


def test_sample_author_estimates(spark, tables):
    terms = [row for row in sample_rows(tables, "disorder_terms") if row["in_stream"]]
    authors_by_group = defaultdict(list)
    for row in sample_rows(tables, "forum_posts"):
        text = f"{row['title'] or ''} {row['selftext'] or ''}".lower()
        month = f"{datetime.fromtimestamp(row['created_utc'], timezone.utc):%Y-%m}"
        for disorder in {term["canonical"] for term in terms if term["term"] in text}:
            for label in (month, "All") if row["author"] is not None else ():
                authors_by_group[disorder, label].append(row["author"])
    estimates = collect_tuples(queries.approx_distinct_authors(spark, tables))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(authors)) for key, authors in authors_by_group.items()
    )
    for disorder, label, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(authors_by_group[disorder, label])), rel=0.05, abs=2
        )


def test_author_estimates_are_accurate_beyond_sketch_size_and_ignore_duplicates(
    spark, vocabulary
):
    posts_df = spark.range(100_000).selectExpr(
        "string(id) AS author",
        "'anxiety' AS title",
        "'' AS selftext",
        "id * 60D AS created_utc",
    )
    duplicated_df = posts_df.union(posts_df.orderBy(F.desc("author")))
    estimates, estimates_with_duplicates = (
        dict(
            collect_tuples(
                forum.estimate_distinct_authors(df, vocabulary),
                "month_label",
                "author_estimate",
            )
        )
        for df in (posts_df, duplicated_df)
    )
    assert estimates["All"] == pytest.approx(100_000, rel=0.05)
    assert estimates_with_duplicates == estimates


def check_frequent_authors(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    frequent_authors = {name for name, n in exact_counts.items() if n >= 0.005 * total}
    assert frequent_authors <= {row[0] for row in estimates}
    for author, estimate, total_posts in estimates:
        assert exact_counts[author] >= 0.004 * total
        assert abs(estimate - exact_counts[author]) <= 0.001 * total
        assert total_posts == total


def test_sample_frequent_authors(spark, tables):
    names = (row["author"] for row in sample_rows(tables, "forum_posts"))
    counts = Counter(name for name in names if name is not None)
    check_frequent_authors(
        collect_tuples(queries.approx_frequent_authors(spark, tables)), counts
    )


def test_frequent_authors_when_cardinality_exceeds_sketch_size(spark):
    counts = Counter({f"rare {n}": 1 for n in range(138_202)})
    counts.update({"bot": 60_000, "": 1_000, "almost": 798})
    posts_df = make_df(
        spark, {"author": "string"}, ({"author": name} for name in counts.elements())
    )
    check_frequent_authors(
        collect_tuples(forum.estimate_frequent_authors(posts_df)), counts
    )
    assert collect_tuples(forum.estimate_frequent_authors(posts_df.limit(0))) == []
