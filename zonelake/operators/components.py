"""Connected components of an undirected graph.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which need few iterations even for long chains and never
add edges. Between iterations, each task also applies path compression within its own partition.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.storage.scratch import Workspace

# Maximum number of Arrow batches of edges that a task holds in memory.
_BATCHES_IN_MEMORY = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by the component's minimum node.

    `edges` must have two columns of the same orderable type. The minimum nodes themselves are
    omitted from the result.
    """
    with Workspace(edges.sparkSession) as workspace:
        pairs = edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
        links = workspace.save(_compress_paths(pairs))
        while not _is_star_forest(links):
            min_parents = workspace.save(_get_min_parents(links))
            links = workspace.replace(links, _large_star(links, min_parents))
            min_parents = workspace.replace(min_parents, _get_min_parents(links))
            links = workspace.replace(
                links, _compress_paths(_small_star(links, min_parents))
            )
            workspace.discard(min_parents)
        return workspace.keep(links).withColumnRenamed("parent", "component")


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Redirect each link from its parent to that parent's minimum parent, if it has one."""
    joined = links.join(
        min_parents.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(links: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    joined = links.join(min_parents, "node", "left")
    return joined.selectExpr("if(parent = least, node, parent)", "least")


def _compress_paths(pairs: DataFrame) -> DataFrame:
    links = (
        pairs.toDF("node", "parent")
        .filter("node > parent")
        .distinct()
        .hint("rebalance", "node")
    )
    return links.mapInArrow(_link_to_local_roots, links.schema)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has one parent and every parent is a root."""
    occurrences = links.select("node").union(links.select("parent").distinct())
    return occurrences.groupBy("node").count().filter("count > 1").isEmpty()


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
        links = pa.Table.from_batches(chunk)
        labels = (
            pa.chunked_array(links["node"].chunks + links["parent"].chunks)
            .unique()
            .sort()
        )
        nodes, parents = (
            pc.index_in(column, labels).to_numpy() for column in links.columns
        )
        roots = np.arange(len(labels))
        while (roots[nodes] != roots[parents]).any():
            edge_roots = roots[nodes], roots[parents]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        children = np.flatnonzero(roots != np.arange(len(labels)))
        yield pa.record_batch(
            [labels.take(children), labels.take(roots[children])], links.column_names
        )
