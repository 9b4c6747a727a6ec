"""PageRank on an undirected graph, without requiring a full edge list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.storage.scratch import Workspace

# Maximum number of values broadcast across all joins of a run, since they pass through the driver.
MAX_BROADCAST_VALUES = 2_000_000

# Iterations between checkpoints of the scores, which bounds the work lost on a failure.
_ITERATIONS_PER_STAGE = 5


def page_rank(
    nodes: DataFrame,
    hops: Sequence[DataFrame],
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of each `node` that has a neighbour.

    The adjacency matrix is the product of `hops`: sparse matrices with the columns `source`,
    `target` and `weight`. A single hop is a plain edge list; with multiple hops, a dense subgraph
    can be routed through a hub instead of listing all its edges. `nodes` must list each node and
    hub exactly once.
    """
    strategy = _choose_join_strategy(nodes.count(), len(hops), iterations)
    with Workspace(
        nodes.sparkSession, free_shuffle_files=strategy != "broadcast"
    ) as workspace:
        node_ids = workspace.save(
            nodes.withColumn("id", F.monotonically_increasing_id())
        ).hint(strategy)
        hops = [workspace.save(_encode_node_ids(hop, node_ids)) for hop in hops]
        neighbour_counts = _propagate_values(
            node_ids.selectExpr("id", "1D AS value"), hops, strategy
        )
        degrees = workspace.save(
            neighbour_counts.selectExpr("id", "CAST(value AS BIGINT) AS degree")
        )
        # Attach the target's degree to the last hop to save a join per iteration. This also makes
        # both sides of the next join shuffle, so adaptive execution can split a hot node's edges.
        target_degrees = degrees.withColumnRenamed("id", "target").hint(strategy)
        hops[-1] = workspace.replace(hops[-1], hops[-1].join(target_degrees, "target"))

        uniform_score = 1 / max(degrees.count(), 1)
        score = ((1 - damping) * uniform_score + damping * F.col("value")).alias(
            "score"
        )
        scores = checkpoint = degrees.withColumn("score", F.lit(uniform_score))
        for iteration in range(1, iterations + 1):
            contribs = _propagate_values(
                scores.selectExpr("id", "score / degree AS value"), hops, strategy
            )
            scores = contribs.select("id", "degree", score)
            if iteration % _ITERATIONS_PER_STAGE == 0 and iteration < iterations:
                scores = checkpoint = workspace.replace(checkpoint, scores)
        return workspace.keep(
            workspace.save(
                scores.join(node_ids, "id").select("node", "degree", "score")
            )
        )


def _choose_join_strategy(node_count: int, hop_count: int, iterations: int) -> str:
    """Choose broadcast only if the total over all joins, at one value per node, fits the limit."""
    # Each hop is joined once per endpoint, once for the degrees and once per iteration. Two more
    # joins attach the degrees and map the IDs back to the original nodes.
    join_count = hop_count * (3 + iterations) + 2
    return (
        "broadcast"
        if node_count * join_count <= MAX_BROADCAST_VALUES
        else "shuffle_hash"
    )


def _encode_node_ids(hop: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Encode endpoints as integer IDs and partition by target to aid map-side aggregation."""
    for endpoint in ("source", "target"):
        joined = hop.withColumnRenamed(endpoint, "node").join(node_ids, "node")
        hop = joined.drop("node").withColumnRenamed("id", endpoint)
    return hop.hint("rebalance", "target").sortWithinPartitions("target")


def _propagate_values(
    values: DataFrame, hops: Sequence[DataFrame], strategy: str
) -> DataFrame:
    """Multiply a vector by each hop matrix. Extra hop columns are kept as target attributes."""
    for hop in hops:
        target_cols = [
            column for column in hop.columns if column not in ("source", "weight")
        ]
        values = (
            hop.join(values.withColumnRenamed("id", "source").hint(strategy), "source")
            .groupBy(target_cols)
            .agg(F.expr("sum(weight * value) AS value"))
            .withColumnRenamed("target", "id")
        )
    return values
