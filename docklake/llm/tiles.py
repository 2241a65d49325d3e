"""Tiled pairwise comparison within groups, which bounds task size and avoids materialising the pairs.

Members with ``host`` set are compared with all other members of their group. Non-hosts are not compared with each other.
Each group is hash-partitioned into blocks, and a tile is a pair of blocks, so a small group needs only one tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.operators.skew import balanced_join

TILE_COLUMNS = ("group", "left_block", "right_block")


def assign_tiles(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Assign members (``group``, ``id``, ``host``, ``weight``) to tiles so each pair is compared in exactly one.

    Returns :data:`TILE_COLUMNS`, ``id``, and the ``on_left`` and ``on_right`` flags for the member in that tile.
    """
    is_host = F.col("host")
    host_blocks = F.col("host_blocks")
    non_host_blocks = F.col("guest_blocks")
    host_weight = F.sum(F.when(is_host, F.col("weight")))
    non_host_weight = F.sum(F.when(~is_host, F.col("weight")))
    block_counts_df = members_df.groupBy("group").agg(
        F.ceil(host_weight / block_weight).alias("host_blocks"),
        F.greatest(F.ceil(non_host_weight / block_weight), F.lit(1)).alias(
            "guest_blocks"
        ),
    )
    joined_df = balanced_join(
        members_df,
        block_counts_df.filter(host_blocks > 0),
        ["group"],
        dealt_by=F.xxhash64("id"),
    )
    # The last host block is also the first non-host block.
    member_hash = F.xxhash64("id", "group")
    block = F.when(is_host, F.pmod(member_hash, host_blocks)).otherwise(
        host_blocks - 1 + F.pmod(member_hash, non_host_blocks)
    )
    last_paired_block = F.when(is_host, host_blocks + non_host_blocks - 2).otherwise(
        host_blocks - 1
    )
    assignments_df = joined_df.select(
        "group",
        "id",
        "host",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), last_paired_block)).alias("partner"),
    )
    return assignments_df.selectExpr(
        "group",
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
        "id",
        "host AND block <= partner AS on_left",
        "block >= partner AS on_right",
    )


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's left and right sides."""
    return np.flatnonzero(tile["on_left"].to_numpy()), np.flatnonzero(
        tile["on_right"].to_numpy()
    )


def build_pair_mask(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of the row pairs to compare. Two rows that are each on both sides are paired once."""
    return ~tile["on_left"].to_numpy()[right] | (left[:, None] < right)
