import random
from collections import defaultdict
from datetime import date

import pytest

from tests import brute_force
from tests.events import SCALED_DOWN_CONF, capture_metrics
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    session_settings,
    collect_tuples,
)
from zonelake.analytics import coauthors
from zonelake.operators import pagerank
from zonelake.operators.components import connected_components
from zonelake.operators.intervals import join_days_to_periods, merge_intervals
from zonelake.operators.joins import exclude_existing_keys
from zonelake.operators.ranking import keep_greatest, number_rows, top_k

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}
# Disable AQE partition coalescing so small test inputs span several tasks, as large inputs would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_key_value_df(spark, rows):
    return make_df(
        spark, KEY_VALUE_SCHEMA, (dict(zip(KEY_VALUE_SCHEMA, row)) for row in rows)
    )


def test_top_k_and_keep_greatest(spark):
    df = make_key_value_df(spark, [("a", 1), ("a", None), ("a", 3), ("b", None)])
    assert collect_tuples(keep_greatest(df, ["key"], ["value"])) == [
        ("a", 3),
        ("b", None),
    ]
    expected = [("a", None, 1), ("a", 1, 2), ("b", None, 1)]
    assert collect_tuples(top_k(df, ["key"], ["value"], 2, "n")) == expected


def test_number_rows_is_consecutive_across_range_partitions_of_skewed_key(spark):
    rng = random.Random(1)
    data = [(rng.choice("aaaaaabcd"), rng.randrange(200)) for _ in range(2_000)]
    counts_by_key, expected = defaultdict(int), []
    for key, value in sorted(data):
        counts_by_key[key] += 1
        expected.append((key, value, counts_by_key[key]))
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            collect_tuples(
                number_rows(make_key_value_df(spark, data), ["key"], ["value"], "n")
            )
            == expected
        )


def test_number_rows_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).selectExpr(
        "'a' AS key", "int(id / 7999) AS value"
    )
    results = []
    with session_settings(spark, NO_COALESCE_CONF):
        metrics = capture_metrics(
            spark,
            lambda: results.append(number_rows(duplicates_df, ["key"], ["value"], "n")),
        )
    assert max(map(max, metrics.shuffled_rows)) <= 4_000
    assert collect_tuples(results[0], "value", "n") == [
        (n // 8_000, n) for n in range(1, 8_001)
    ]


def test_number_rows_does_not_materialize_small_groups(spark):
    numbered_df = number_rows(
        make_key_value_df(spark, [("a", 2), ("a", 1), ("b", 5)]),
        ["key"],
        ["value"],
        "n",
    )
    assert collect_tuples(numbered_df) == [("a", 1, 1), ("a", 2, 2), ("b", 5, 1)]
    assert numbered_df.inputFiles() == []


def test_number_rows_handles_empty_input(spark):
    assert (
        collect_tuples(
            number_rows(make_key_value_df(spark, []), ["key"], ["value"], "n")
        )
        == []
    )


@pytest.mark.parametrize("max_gap", [1, 7])
def test_merge_intervals_matches_sweep_line_reference(spark, max_gap):
    rng = random.Random(max_gap)
    starts = [(rng.choice("ab"), rng.randrange(-500, 500)) for _ in range(150)]
    data = sorted(
        (key, start, start + rng.choice([0, 0, 3, 40])) for key, start in starts
    )
    expected = []
    for key, start, end in data:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            _, prev_start, prev_end, weight = expected.pop()
            expected.append((key, prev_start, max(prev_end, end), weight + 1))
        else:
            expected.append((key, start, end, 1))
    schema = {"key": "string", "start": "int", "end": "int", "weight": "int"}
    intervals_df = make_df(
        spark, schema, (dict(zip(schema, (*row, 1))) for row in data)
    )
    assert collect_tuples(merge_intervals(intervals_df, ["key"], max_gap)) == expected


def test_range_join_matches_each_day_once_per_containing_period(spark):
    days = [date(2020, 1, 30), date(2020, 1, 31), date(2020, 3, 1), date(2020, 3, 2)]
    periods_df = make_df(
        spark, {"a": "date", "b": "date"}, [{"a": days[1], "b": days[2]}]
    )
    days_df = make_df(spark, {"day": "date"}, ({"day": day} for day in days))
    joined_df = join_days_to_periods(days_df, "day", periods_df, "a", "b")
    assert collect_tuples(joined_df, "day") == [(days[1],), (days[2],)]


def test_exclude_existing_keys_returns_only_new_rows(spark):
    incoming_df = make_key_value_df(spark, [("a", 1), ("b", 2)])
    existing_df = make_key_value_df(spark, [("a", 5), ("a", 6), ("z", 0)])
    assert collect_tuples(exclude_existing_keys(incoming_df, existing_df, ["key"])) == [
        ("b", 2)
    ]
    mostly_existing_df = incoming_df.union(make_key_value_df(spark, [("z", 3)]))
    assert collect_tuples(
        exclude_existing_keys(mostly_existing_df, existing_df, ["key"])
    ) == [("b", 2)]


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1_000), 300)
    edges = list(zip(chain, chain[1:])) + [(2_500, 2_000 + i) for i in range(100)]
    edges += [(3_000 + rng.randrange(80), 3_000 + rng.randrange(80)) for _ in range(40)]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_ids = {
        node: min(members)
        for node, members in brute_force.find_connected_components(adjacency).items()
    }

    edges_df = make_df(
        spark, {"a": "int", "b": "int"}, ({"a": a, "b": b} for a, b in edges)
    )
    with session_settings(spark, NO_COALESCE_CONF):
        actual = collect_tuples(connected_components(edges_df))
    assert actual == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )


@pytest.mark.parametrize(
    "max_direct_team, max_broadcast",
    [(3, 1_000), (100, 1_000), (100, 0), (3, 100_000), (100, 100_000)],
)
def test_author_pagerank_matches_reference_for_every_strategy(
    spark, monkeypatch, max_direct_team, max_broadcast
):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_VALUES", max_broadcast)
    rng = random.Random(3)
    names = [f"Author {number}" for number in range(40)]
    author_lists = [
        ", ".join(rng.sample(names, rng.choice([1, 2, 2, 3, 8, 15]))) for _ in range(25)
    ]
    author_lists += [author_lists[-1], "Solo", "Twin, Twin", "Left, Right", None]
    papers_df = make_df(
        spark, {"authors": "string"}, ({"authors": authors} for authors in author_lists)
    )
    ranked_df = coauthors.compute_author_pagerank(
        papers_df, max_direct_team=max_direct_team
    )
    assert_same_rows(
        collect_rows(ranked_df),
        brute_force.page_rank(brute_force.build_coauthor_graph(author_lists)),
    )


def rank_star_graph(spark, num_leaves: int, iterations: int):
    """Compute PageRank for a star graph in which every leaf is connected only to node 0."""
    leaves_df = spark.range(1, num_leaves + 1, numPartitions=12)
    hub_edges_df = leaves_df.selectExpr("0L AS source", "id AS target", "1 AS weight")
    edges_df = hub_edges_df.union(hub_edges_df.select("target", "source", "weight"))
    nodes_df = spark.range(num_leaves + 1, numPartitions=12).toDF("node")
    return pagerank.page_rank(nodes_df, [edges_df], iterations)


def test_pagerank_does_not_collect_large_graph_scores_to_driver(spark):
    num_leaves, results = 120_000, []
    metrics = capture_metrics(
        spark, lambda: results.append(rank_star_graph(spark, num_leaves, 20))
    )
    assert max(metrics.bytes_to_driver) < 100_000

    hub_score = leaf_score = uniform_score = 1 / (num_leaves + 1)
    for _ in range(20):
        hub_score, leaf_score = (
            0.15 * uniform_score + 0.85 * leaf_score * num_leaves,
            0.15 * uniform_score + 0.85 * hub_score / num_leaves,
        )
    assert collect_tuples(results[0].groupBy("degree", "score").count()) == [
        (1, pytest.approx(leaf_score), num_leaves),
        (num_leaves, pytest.approx(hub_score), 1),
    ]


def test_pagerank_avoids_shuffle_skew_for_high_degree_node(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_VALUES", 0)
    with session_settings(
        spark, SCALED_DOWN_CONF | {"spark.sql.files.maxPartitionBytes": "1m"}
    ):
        metrics = capture_metrics(spark, lambda: rank_star_graph(spark, 9_000, 3))
    assert max(map(max, metrics.shuffled_rows)) < 9_000 / 2
