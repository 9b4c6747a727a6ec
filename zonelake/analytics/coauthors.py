"""Connected components and PageRank on the co-authorship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.text import split_names
from zonelake.operators.components import connected_components
from zonelake.operators.joins import skew_safe_lookup, tiled_join
from zonelake.operators.pagerank import page_rank
from zonelake.session import get_shuffle_partitions
from zonelake.storage.scratch import Workspace, materialize

# Teams up to this size get pairwise edges. Larger teams are connected through hub nodes,
# which gives exactly the same result.
MAX_DIRECT_TEAM_SIZE = 256


def count_papers_by_team(papers_df: DataFrame) -> DataFrame:
    """Return each distinct set of authors as a sorted `team` array, with its `paper_count`."""
    team = F.sort_array(split_names("authors")).alias("team")
    return papers_df.groupBy(team).agg(F.count("*").alias("paper_count"))


def groups(papers_df: DataFrame) -> DataFrame:
    """Assign each author to their connected component in the co-authorship graph."""
    members_df = (
        materialize(count_papers_by_team(papers_df))
        .withColumn("first_author", F.get("team", 0))
        .select("first_author", F.explode("team").alias("author"), "paper_count")
    )
    # One edge from each member to the team's first gives the same components as pairwise edges.
    components_df = connected_components(members_df.select("author", "first_author"))
    authors_df = (
        members_df.groupBy("author")
        .agg(F.sum("paper_count").alias("paper_count"))
        .join(components_df.withColumnRenamed("node", "author"), "author", "left")
        .withColumn("group_name", F.coalesce("component", "author"))
    )
    non_root_counts_df = components_df.groupBy(
        F.col("component").alias("group_name")
    ).count()
    return skew_safe_lookup(authors_df, non_root_counts_df, ["group_name"]).selectExpr(
        "author", "group_name", "coalesce(count, 0) + 1 AS group_size", "paper_count"
    )


def compute_author_pagerank(
    papers_df: DataFrame,
    iterations: int = 20,
    max_direct_team: int = MAX_DIRECT_TEAM_SIZE,
) -> DataFrame:
    """Compute PageRank for every author with a co-author. Edges are not weighted by paper count."""
    with Workspace(papers_df.sparkSession) as workspace:
        teams_df = workspace.save(
            count_papers_by_team(papers_df).filter("size(team) > 1").select("team")
        )
        authors_df = teams_df.select(F.explode("team").alias("node")).distinct()
        is_small = F.size("team") <= max_direct_team
        direct_edges_df = _build_direct_edges(teams_df.filter(is_small))
        large_teams_df = teams_df.filter(~is_small)
        nodes_df, hops = authors_df, [direct_edges_df]
        if not large_teams_df.isEmpty():
            author_groups_df, group_pairs_df = _build_author_groups(
                workspace, large_teams_df
            )
            nodes_df = authors_df.union(author_groups_df.select("circle").distinct())
            hops = _build_author_group_hops(
                authors_df, direct_edges_df, author_groups_df, group_pairs_df
            )
        return page_rank(nodes_df, hops, iterations).toDF(
            "author", "coauthor_count", "score"
        )


def _build_direct_edges(small_teams_df: DataFrame) -> DataFrame:
    # Exploding teams into edges multiplies the row count, so repartition first to spread the work.
    return (
        small_teams_df.repartition(get_shuffle_partitions(small_teams_df), "team")
        .select("team", F.explode("team").alias("source"))
        .select("source", F.explode("team").alias("target"))
        .filter("source <> target")
        .distinct()
        .withColumn("weight", F.lit(1))
    )


def _build_author_group_hops(
    authors_df: DataFrame,
    direct_edges_df: DataFrame,
    author_groups_df: DataFrame,
    group_pairs_df: DataFrame,
) -> list[DataFrame]:
    """Build three hops that reach each co-author once without pairwise edges for large teams.

    Authors on exactly the same large teams form a group (the `circle` column). A value propagates
    from an author to their group, to each group sharing a team with it, then to that group's
    members. This also returns the author's own value, which a self-loop of weight -1 cancels.
    """
    # Keep small-team edges only if no large team already connects the two authors.
    direct_only_df = direct_edges_df
    for endpoint in ("source", "target"):
        direct_only_df = direct_only_df.join(
            author_groups_df.toDF(endpoint, f"{endpoint}_circle"), endpoint, "left"
        )
        direct_only_df = direct_only_df.withColumn(
            f"{endpoint}_circle", F.coalesce(f"{endpoint}_circle", endpoint)
        )
    direct_only_df = direct_only_df.join(
        group_pairs_df, group_pairs_df.columns, "left_anti"
    ).select(direct_edges_df.columns)

    self_loops_df = _select_edges(authors_df, "node", "node")
    author_to_group_df = _select_edges(author_groups_df, "author", "circle")
    group_to_author_df = _select_edges(author_groups_df, "circle", "author")
    group_to_group_df = _select_edges(group_pairs_df, "source_circle", "target_circle")
    negative_self_loops_df = _select_edges(
        author_groups_df, "author", "author", weight=-1
    )
    return [
        self_loops_df.union(author_to_group_df),
        self_loops_df.union(group_to_group_df),
        direct_only_df.union(group_to_author_df).union(negative_self_loops_df),
    ]


def _build_author_groups(
    workspace: Workspace, large_teams_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each large-team author's group (`circle`) and the group pairs sharing a large team."""
    teams_df = large_teams_df.withColumn("team_id", F.md5(F.array_join("team", ",")))
    memberships_df = teams_df.select("team_id", F.explode("team").alias("author"))
    # A group ID is a 128-bit digest of its teams. The comma prevents collisions with author names.
    digests = (F.bit_xor(F.xxhash64("team_id", F.lit(seed))) for seed in (1, 2))
    author_groups_df = workspace.save(
        memberships_df.groupBy("author").agg(F.concat_ws(",", *digests).alias("circle"))
    )
    team_groups_df = workspace.save(
        memberships_df.join(author_groups_df, "author")
        .select("team_id", "circle")
        .distinct()
    )
    count_exprs = (F.count("*").alias(f"{side}_rows") for side in ("left", "right"))
    with_counts_df = team_groups_df.join(
        team_groups_df.groupBy("team_id").agg(*count_exprs), "team_id"
    )
    join_sides = (
        with_counts_df.withColumnRenamed("circle", f"{endpoint}_circle")
        for endpoint in ("source", "target")
    )
    return author_groups_df, workspace.save(
        tiled_join(*join_sides, "team_id").drop("team_id").distinct()
    )


def _select_edges(
    df: DataFrame, source_col: str, target_col: str, weight: int = 1
) -> DataFrame:
    return df.selectExpr(
        f"{source_col} AS source", f"{target_col} AS target", f"{weight} AS weight"
    )
