"""Reports on final ``(id, rank)`` vectors: positions, concentration and changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.totals import total
from linkrank.operators.ordering import (
    order_by_score_desc,
    top_per_group,
    with_positions,
)
from linkrank.operators.skew import lookup_join


def places(ranks: DataFrame) -> DataFrame:
    """Add a consecutive ``position`` and ``tied_position``, the minimum position among ties."""
    numbered = with_positions(ranks, order_by_score_desc())
    tied_positions = numbered.groupBy("rank").agg(
        F.min("position").alias("tied_position")
    )
    return lookup_join(numbered, tied_positions, "rank", keys_like=ranks).select(
        *numbered.columns, "tied_position"
    )


def concentration(ranks: DataFrame) -> DataFrame:
    """Return each vertex percentile's share of the total rank; percentile 1 ranks highest."""
    vertex_count = max(ranks.count(), 1)
    percentiles = (
        with_positions(ranks, order_by_score_desc())
        .groupBy(
            F.expr(f"int((100 * position - 1) DIV {vertex_count} + 1) AS percentile")
        )
        .agg(
            F.count("*").alias("page_count"),
            F.min("rank").alias("min_rank"),
            F.max("rank").alias("max_rank"),
            F.sum("rank").alias("mass"),
        )
    )
    # Unpartitioned windows are safe here: both cover at most 100 rows.
    cumulative_window = Window.orderBy("percentile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_mass = F.sum("mass").over(full_window)
    return percentiles.withColumns(
        {
            "share": F.col("mass") / total_mass,
            "cumulative_share": F.sum("mass").over(cumulative_window) / total_mass,
        }
    ).drop("mass")


def top_ranks_per_group(ranks: DataFrame, group_column: str, k: int = 10) -> DataFrame:
    """Return each group's top ``k`` rows with ``position``, ``group_size`` and ``group_rank``."""
    totals = ranks.groupBy(group_column).agg(
        F.count("*").alias("group_size"), F.sum("rank").alias("group_rank")
    )
    return top_per_group(ranks, group_column, order_by_score_desc(), k).join(
        totals, group_column
    )


def diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the change set from ``old`` to ``new`` as ``(id, old_rank, new_rank, action)``."""
    action = (
        F.when(F.col("old_rank").isNull(), "insert")
        .when(F.col("new_rank").isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.selectExpr("id", "rank AS old_rank")
        .join(new.selectExpr("id", "rank AS new_rank"), "id", "full")
        .withColumn("action", action)
    )


def biggest_movers(old: DataFrame, new: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` gains and top ``k`` losses as ``(id, direction, old_rank, rank)``.

    The old ranking is first normalised to sum to 1. Only ids in both rankings are compared.
    """
    old_mass = old.agg(total("rank")).first()[0]
    joined = new.join(
        old.select("id", (F.col("rank") / old_mass).alias("old_rank")), "id"
    )

    def get_top_movers(direction: str, delta_expr: str) -> DataFrame:
        changed = joined.withColumn("distance", F.expr(delta_expr)).filter(
            "distance > 0"
        )
        top_movers = changed.orderBy(*order_by_score_desc("distance")).limit(k)
        return top_movers.select(
            "id", F.lit(direction).alias("direction"), "old_rank", "rank"
        )

    return get_top_movers("up", "rank - old_rank").union(
        get_top_movers("down", "old_rank - rank")
    )
