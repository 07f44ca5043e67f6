"""Compare the left and right rows of a group in bounded tiles, without materializing each pair."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from linkrank.operators.lineage import ScratchTables
from linkrank.operators.skew import lookup_join
from linkrank.session import get_shuffle_partitions

TILE = ("group", "left_block", "right_block")


def _assign_blocks(is_own_side: Column, count_col: str) -> Column:
    """Hash each row to one block on its own side, or replicate it to every block on the other."""
    own_block = F.array(F.pmod(F.xxhash64("id"), F.col(count_col)))
    return F.explode(
        F.when(is_own_side, own_block).otherwise(
            F.sequence(F.lit(0), F.col(count_col) - 1)
        )
    )


def tiled(
    rows: DataFrame, left_weight: int, right_weight: int, scratch: ScratchTables
) -> DataFrame:
    """Replicate rows into tiles so that each left-right pair in a group shares exactly one tile.

    Each side of a group is hash-partitioned into blocks of about the given weight, and a tile pairs
    one left block with one right block. Skewed groups are therefore split across many tasks, and
    groups with rows on only one side are dropped.

    Args:
        rows: ``(group, is_left, id, weight)`` plus any other columns. Scanned more than once.

    Returns:
        The rows with ``weight`` dropped and the ``TILE`` columns added, for ``group_by_tile``.
    """
    is_left = F.col("is_left")
    weight = F.col("weight")
    block_counts = rows.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_left, weight)) / left_weight).alias("left_blocks"),
        F.ceil(F.sum(F.when(~is_left, weight)) / right_weight).alias("right_blocks"),
    )
    return (
        lookup_join(
            rows,
            scratch.keep(block_counts.filter("left_blocks > 0 AND right_blocks > 0")),
            "group",
        )
        .withColumn("left_block", _assign_blocks(is_left, "left_blocks"))
        .withColumn("right_block", _assign_blocks(~is_left, "right_blocks"))
        .drop("weight", "left_blocks", "right_blocks")
    )


def group_by_tile(tiles: DataFrame) -> GroupedData:
    """Repartition and group by tile. Spark would otherwise keep a group's tiles co-located."""
    return tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *TILE).groupBy(
        *TILE
    )


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its left and right rows; either side may be empty."""
    return tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
