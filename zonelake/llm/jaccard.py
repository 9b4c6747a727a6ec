"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles.

The join uses prefix filtering. If all sets use the same ordering, and a similar set can lack at
most `slack` of a set's shingles, then two similar sets share at least m shingles among their first
`slack + m`. A longer prefix costs more lookups but yields fewer false positives, so each document
chooses its own m by estimated cost (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
The steps are:

1. Prefilter all documents with a long prefix in hash order. Most overlap too little with any other.
2. Deduplicate identical sets into one node, order shingles by ascending frequency, and choose each
   node's prefix.
3. Join on prefixes and verify the candidates. Early rounds compare nodes with only one hub per
   shingle, which connects a large cluster of near duplicates in linear work. The final round checks
   all pairs that are still in different components, so no edge that affects the result is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.batches import (
    split_batches_by_size,
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from zonelake.llm.documents import (
    ROW_KEY,
    doc_id,
    select_unique_by_row_key,
    row_key,
    text_or_empty,
)
from zonelake.llm.shingles import (
    PARITY_WORDS,
    compute_parity_sketches,
    build_shingle_sets,
)
from zonelake.operators.components import connected_components
from zonelake.operators.joins import tiled_join
from zonelake.storage.scratch import Workspace, materialize

# Cost model: verifying this many shingles of a pair costs about as much as one prefix match.
_SHINGLES_PER_MATCH = 10
# Hub rounds stop once at most this many cross-component pairs remain per posting.
_PAIRS_PER_POSTING = 8

_ID_SCHEMA = "row_id bigint, row_check bigint, doc_id bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80
    # Upper bound on the shared prefix shingles a document may require. Does not affect results.
    max_matches: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.max_matches) < 1
            or not 1 <= self.percent <= 100
        ):
            raise ValueError("Sizes must be positive, and percent between 1 and 100.")

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a similar set can lack."""
        return F.floor(size.cast("bigint") * (100 - self.percent) / 100)

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of shingles two sets of these sizes must share to match."""
        return F.ceil(
            (size.cast("bigint") + other_size) * self.percent / (100 + self.percent)
        )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, its component's smallest ID.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with too few words
    becomes a single shingle; one without words has no shingles and matches nothing. Shingles are
    compared by 64-bit hashes. A row with a null ID matches like any other but never supplies the
    component ID, so `component_id` is null only if no member has an ID. Duplicate rows get
    identical results.
    """
    return _assign_component_leaders(docs, similarity).selectExpr(
        "doc_id", "n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the smallest ID in each `near_duplicates` component."""
    rows = _assign_component_leaders(docs, similarity)
    leaders = rows.filter("row_id = leader.row_id AND row_check = leader.row_check")
    return select_unique_by_row_key(docs, leaders)


def _assign_component_leaders(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's key, ID, `n_shingles` and `leader`, the first row of its component."""
    texts = docs.select(*row_key(), doc_id(), text_or_empty())
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    with Workspace(docs.sparkSession, free_shuffle_files=True) as workspace:
        rows = workspace.keep(_prefilter_candidates(workspace, texts, similarity))
        candidates = texts.join(
            rows.filter("may_link").select(ROW_KEY), ROW_KEY, "left_semi"
        )
        schema = (
            f"{_ID_SCHEMA}, digest binary, shingles array<bigint>, parity array<bigint>"
        )
        sets = workspace.save(
            candidates.mapInArrow(partial(_compute_shingle_sets, similarity), schema)
        )
        distinct_sets = sets.groupBy("digest").agg(
            F.min(sort_key).alias("leader"),
            *(F.first(column).alias(column) for column in ("shingles", "parity")),
        )
        nodes = workspace.save(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

        components = _cluster_similar_sets(workspace, nodes, similarity)
        clustered = workspace.save(
            _with_component(nodes.drop("shingles", "parity"), components)
        )
        leaders = clustered.groupBy("component").agg(F.min("leader").alias("leader"))
        set_leaders = clustered.select("digest", "component").join(
            workspace.save(leaders), "component"
        )
        members = sets.select(*ROW_KEY, "digest").distinct().join(set_leaders, "digest")
        members = materialize(members.select(*ROW_KEY, "leader"))
    return rows.join(members, ROW_KEY, "left").withColumn(
        "leader", F.coalesce("leader", sort_key)
    )


def _prefilter_candidates(
    workspace: Workspace, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row with `n_shingles` and `may_link`: whether enough of its prefix is shared."""
    schema = f"{_ID_SCHEMA}, n_shingles bigint, max_lonely bigint, prefix array<bigint>"
    prefixes = texts.mapInArrow(partial(_compute_hash_prefixes, similarity), schema)
    prefixes = workspace.save(
        prefixes.withColumn("serial", F.monotonically_increasing_id())
    )
    postings = prefixes.select("serial", F.explode("prefix").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("serial").alias("serial")
    )
    singleton_counts = shingle_counts.filter("n = 1").groupBy("serial").count()
    may_link = "n_shingles > 0 AND coalesce(count, 0) <= max_lonely AS may_link"
    rows = prefixes.join(singleton_counts, "serial", "left")
    return workspace.replace(
        prefixes, rows.selectExpr(*ROW_KEY, "doc_id", "n_shingles", may_link)
    )


def _compute_hash_prefixes(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def slack(size: np.ndarray) -> np.ndarray:
        return size * (100 - similarity.percent) // 100

    for batch in split_batches_by_size(batches):
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        # Each prefix is sized for `slack + 1` matches, but only the match count of the smallest
        # possible similar set is guaranteed.
        lengths = np.minimum(2 * slack(sizes) + 1, sizes)
        min_matches = slack(sizes - slack(sizes)) + 1
        prefixes = make_list_array(
            shingles[concat_ranges(offsets[:-1], lengths)], sizes_to_offsets(lengths)
        )
        yield _with_id_columns(
            batch, n_shingles=sizes, max_lonely=lengths - min_matches, prefix=prefixes
        )


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        sets = make_list_array(shingles, offsets)
        parity = compute_parity_sketches(shingles, offsets)
        yield _with_id_columns(batch, digest=digests, shingles=sets, parity=parity)


def _with_id_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name] for name in (*ROW_KEY, "doc_id")} | columns
    )


def build_adaptive_prefix_index(
    sets: DataFrame, frequencies: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build an inverted index with one posting per `node` and shared `shingle` in its prefix.

    Each posting has the set's `size`, the shingle's position in the set (`place`), the number of
    `matches` the node requires, and `crowding`: how many postings of other nodes its shortest
    prefix matches.
    """
    exploded = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles")
    )
    shared = exploded.withColumnRenamed("col", "shingle").join(frequencies, "shingle")
    sorted_sets = shared.groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("shared")
    )
    # Shingles unique to a set sort first and count against its slack.
    size = F.col("size")
    unique_count = size - F.size("shared")
    remaining_slack = (similarity.slack(size) - unique_count).cast("int")

    def count_lookups(matches: Column) -> Column:
        prefix_frequencies = F.slice("shared", 1, remaining_slack + matches)[
            "frequency"
        ]
        return F.aggregate(
            prefix_frequencies, F.lit(0.0), lambda acc, freq: acc + freq - 1
        )

    def with_cost(matches: Column) -> Column:
        # Each candidate accounts for `matches` lookups, which bounds the number of candidates.
        cost = count_lookups(matches) * (1 + size / _SHINGLES_PER_MATCH / matches)
        return F.struct(cost, matches.alias("matches"))

    max_matches = F.least(
        F.lit(similarity.max_matches), size - similarity.slack(size)
    ).cast("int")
    matches = F.array_min(F.transform(F.sequence(F.lit(1), max_matches), with_cost))[
        "matches"
    ]
    eligible_sets = sorted_sets.filter(remaining_slack >= 0).withColumns(
        {
            "matches": matches,
            "crowding": count_lookups(F.lit(1)),
            "unique": unique_count,
        }
    )
    prefix = F.slice("shared", 1, remaining_slack + F.col("matches"))["shingle"]
    node_cols = ["node", "size", "matches", "crowding"]
    postings = eligible_sets.select(
        *node_cols, "unique", F.posexplode(prefix).alias("rank", "shingle")
    )
    return postings.selectExpr("shingle", *node_cols, "unique + rank AS place")


def _cluster_similar_sets(
    workspace: Workspace, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node`, omitting the smallest node of each component."""
    counts = (
        sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    )
    frequencies = workspace.save(
        counts.filter("count > 1").withColumnRenamed("count", "frequency")
    )
    prefix_index = build_adaptive_prefix_index(sets, frequencies, similarity)
    postings = workspace.replace(
        frequencies, prefix_index.withColumn("component", F.col("node"))
    )
    components = sets.selectExpr("node", "node AS component").limit(0)
    prev_n_pairs = math.inf
    for round_no in count():
        # The first round uses each group's most typical member as hub; later rounds pick by hash.
        priority = (
            F.xxhash64("node", F.lit(round_no)) if round_no else F.col("crowding")
        )
        shingle_hubs = workspace.save(
            _find_cross_component_shingles(postings, priority)
        )
        totals = shingle_hubs.selectExpr(
            "sum(1D * left_rows * right_rows)", "sum(right_rows)"
        )
        n_pairs, n_postings = totals.first()
        if not n_pairs:
            return components

        is_last = round_no and (
            n_pairs <= _PAIRS_PER_POSTING * n_postings or n_pairs > 0.9 * prev_n_pairs
        )
        postings_with_hub = workspace.replace(
            postings, postings.join(shingle_hubs, "shingle")
        )
        pairs = (
            _generate_posting_pairs(postings_with_hub, sets, similarity)
            if is_last
            else _pair_with_hubs(postings_with_hub)
        )
        edges = _verify_candidate_pairs(
            _filter_candidate_pairs(pairs, similarity), sets, similarity
        )
        components = connected_components(components.union(edges))
        if is_last:
            return components
        remaining = postings_with_hub.select(postings.columns).drop("component")
        postings = workspace.replace(
            postings_with_hub, _with_component(remaining, components)
        )
        prev_n_pairs = n_pairs


def _posting_struct() -> Column:
    return F.struct("node", "component", "size", "matches", "place")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_cross_component_shingles(postings: DataFrame, priority: Column) -> DataFrame:
    """Return the shingles whose postings span multiple components.

    `hub` is the highest-priority posting of the component with the most postings. `left_rows`
    counts the postings outside that component, and `right_rows` counts all of them.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("n"),
        F.max(F.struct(priority, _posting_struct().alias("hub"))).alias("best"),
    )
    shingle_hubs = component_stats.groupBy("shingle").agg(
        F.expr("max((n, best)).best.hub AS hub"),
        F.expr("sum(n) - max(n) AS left_rows"),
        F.expr("sum(n) AS right_rows"),
    )
    return shingle_hubs.filter("left_rows > 0")


def _pair_with_hubs(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's hub if the two are in different components."""
    outside_postings = postings.filter("component != hub.component")
    return outside_postings.select(
        _posting_struct().alias("one"), F.col("hub").alias("other")
    )


def _generate_posting_pairs(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each shingle's cross-component posting pairs that may match, once per pair.

    Sets just below the threshold share much of their prefixes, so parity sketches prune them early:
    the Hamming distance of two sketches is a lower bound on the sets' symmetric difference.
    """
    postings = postings.join(sets.select("node", "parity"), "node")
    is_outside = F.expr("component != hub.component")
    posting = (
        _posting_struct()
        .withField("is_outside", is_outside)
        .withField("parity", F.col("parity"))
    )
    left, right = (
        df.select("shingle", "left_rows", "right_rows", posting.alias(name))
        for name, df in (("one", postings.filter(is_outside)), ("other", postings))
    )
    pairs = tiled_join(left, right, "shingle")
    pairs = pairs.filter("NOT other.is_outside OR one.component < other.component")
    bit_diffs = (
        F.expr(f"bit_count(one.parity[{i}] ^ other.parity[{i}])")
        for i in range(PARITY_WORDS)
    )
    sizes = F.col("one.size"), F.col("other.size")
    return pairs.filter(sum(bit_diffs) <= sum(sizes) - 2 * similarity.overlap(*sizes))


def _filter_candidate_pairs(
    pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs whose shared prefix shingles reach the smaller of their `matches`.

    A pair's set sizes determine its required overlap, which shortens both prefixes further.
    """
    left, right = F.col("one"), F.col("other")
    min_overlap = similarity.overlap(left["size"], right["size"])
    min_matches = F.least(left["matches"], right["matches"])
    for side in (left, right):
        slack = side["size"] - min_overlap
        pairs = pairs.filter((slack >= 0) & (side["place"] < slack + min_matches))
    # Put each pair in canonical order, since the left node can differ from shingle to shingle.
    endpoints = (func(left["node"], right["node"]) for func in (F.least, F.greatest))
    node_pairs = pairs.select(*endpoints, min_matches).toDF("low", "high", "needed")
    return node_pairs.groupBy("low", "high", "needed").count().filter("count >= needed")


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sets = sets.select("node", "shingles")
    pairs = candidates.join(sets.toDF("low", "a"), "low").join(
        sets.toDF("high", "b"), "high"
    )
    is_similar = F.size(F.array_intersect("a", "b")) >= similarity.overlap(
        F.size("a"), F.size("b")
    )
    return pairs.filter(is_similar).select("low", "high")
