"""Top-k selection, deduplication and row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.operators.joins import skew_safe_lookup
from zonelake.session import get_shuffle_partitions
from zonelake.storage.scratch import materialize

SortOrder = Sequence[Column | str]

# Groups with at most this many rows are never worth splitting across partitions.
SMALL_GROUP_THRESHOLD = 1_000


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so even a very large group shuffles
    at most `k` rows per task.
    """
    return df.withColumn(rank_col, _row_number(keys, order_by)).filter(
        F.col(rank_col) <= k
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order."""
    return top_k(df, keys, order_by, 1, "_position").drop("_position")


def keep_greatest(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the first row when sorted by `order_by` descending, nulls last."""
    return keep_first(df, keys, [F.desc(column) for column in order_by])


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Number the rows of each group from 1, keeping tasks balanced when groups are skewed.

    Group sizes are computed first, and range partitioning is used only if a group is too large for
    a window. The input is therefore read twice and should be materialized if it is expensive to
    compute. Keys must not be null.
    """
    max_group_size, row_count = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if row_count and max_group_size > max(
        SMALL_GROUP_THRESHOLD, row_count / get_shuffle_partitions(df)
    ):
        return _number_rows_by_range_partition(df, keys, order_by, rank_col)
    return df.withColumn(rank_col, _row_number(keys, order_by))


def _row_number(keys: Sequence[str], order_by: SortOrder) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def _number_rows_by_range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Number rows using range partitioning, which splits a large group across partitions.

    Within a group, a row's number is its position in its partition plus the group's row count in
    earlier partitions.
    """
    # The order of groups does not matter, and hashes compare faster than keys. The source partition
    # ID breaks ties, so that even a large set of identical rows can be split.
    tagged = df.withColumns(
        {"_hash": F.xxhash64(*keys), "_task": F.spark_partition_id()}
    )
    sort_cols = ["_hash", *keys, *order_by]
    ordered = tagged.repartitionByRange(*sort_cols, "_task").sortWithinPartitions(
        *sort_cols
    )
    # Range bounds come from sampling, so materialize the positions before using them twice.
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(ordered.select(df.columns).withColumns(position_cols))
    range_keys = [*keys, "_range"]
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*keys).orderBy("_range")
    )
    offsets = indexed.groupBy(*range_keys).agg(
        (cumulative_count - F.max("_place")).alias("_shift")
    )
    row_number = F.expr("CAST(_place + _shift AS INT)")
    return skew_safe_lookup(indexed, offsets, range_keys).select(
        *df.columns, row_number.alias(rank_col)
    )
