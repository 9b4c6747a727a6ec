"""Joins that handle skewed keys.

When the smaller side is a computed DataFrame, it is materialized first. Spark then broadcasts it if
its actual size is below the session's threshold. Otherwise it plans a plain shuffle join, whose
skewed partitions adaptive query execution (AQE) can split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.session import get_shuffle_partitions
from zonelake.storage.scratch import materialize


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `df`, whose keys may be skewed, to `lookup_df`, which has one row per key."""
    return df.join(materialize(lookup_df), list(keys), "left")


def exclude_existing_keys(
    df: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `history`. Keys must not be null.

    Intended for rows that are expensive to shuffle, so only the keys are compared. The rows are
    then joined to the existing keys or to the new keys, whichever set is smaller: an initial load
    has few existing keys, and an incremental load has few new ones.
    """
    keys = list(keys)
    input_keys = df.select(keys).distinct()
    existing_keys = materialize(
        input_keys.join(history.select(keys).distinct(), keys, "left_semi")
    )
    if 2 * existing_keys.count() <= df.count():
        return df.join(existing_keys, keys, "left_anti")
    return df.join(
        materialize(input_keys.join(existing_keys, keys, "left_anti")),
        keys,
        "left_semi",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = 256
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to spread hot keys across tasks.

    AQE cannot detect this skew, because the join's input is small. Each key's row pairs are split
    into tiles of about `tile_size` rows per side, which go to different tasks. Both sides must
    provide the key's exact or estimated row counts as `left_rows` and `right_rows`.
    """

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.ceil(F.col(f"{side}_rows") / tile_size)
            for side in (this_side, other_side)
        )
        salted = df.select(
            "*",
            F.pmod(F.xxhash64(*df.columns), num_blocks).alias(f"{this_side}_block"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return salted.drop("left_rows", "right_rows").repartition(
            get_shuffle_partitions(df), *join_keys
        )

    join_keys = [key, "left_block", "right_block"]
    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left"), join_keys
    )
    return joined.drop("left_block", "right_block")
