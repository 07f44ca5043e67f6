"""Exact Pearson, Spearman and Kendall correlation, without comparing all pairs of rows.

``x`` may have any cardinality. The distinct values of ``y`` must fit in a single task, which holds
for degrees: a graph with M edges has at most sqrt(2 M) + 1 distinct degrees.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero, total
from linkrank.operators.lineage import materialize, materialize_with_metrics
from linkrank.operators.skew import lookup_join


def _exclusive_prefix_sum(value: Column | str, *, within: list[str], by: str) -> Column:
    """Sum ``value`` over the group's preceding rows; the sort key ``by`` is unique per group."""
    window = (
        Window.partitionBy(*within)
        .orderBy(by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(value).over(window))


def _concordance(
    cells: DataFrame, within: list[str], by: str, num_bits: int
) -> DataFrame:
    """Return rows whose ``balance`` sums to concordant minus discordant pairs of each group.

    Two distinct ``y_index`` values have exactly one most significant differing bit. For each bit,
    cells are grouped by their higher bits, and prefix sums in ``by`` order count those pairs.
    """
    bit_counts = (
        cells.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1))))
        .selectExpr(
            "*",
            "shiftright(y_index, bit + 1) AS stem",
            "getbit(y_index, bit) = 1 AS high",
        )
        .groupBy(*within, "bit", "stem", by)
        .agg(
            total("n", F.col("high")).alias("highs"),
            total("n", ~F.col("high")).alias("lows"),
        )
    )
    group_cols = [*within, "bit", "stem"]
    concordant = F.col("highs") * _exclusive_prefix_sum(
        "lows", within=group_cols, by=by
    )
    discordant = F.col("lows") * _exclusive_prefix_sum(
        "highs", within=group_cols, by=by
    )
    return bit_counts.select((concordant - discordant).alias("balance"))


def correlations(observations: DataFrame) -> DataFrame:
    """Return one row for ``(x, y)``: ``count``, ``pearson``, ``spearman`` and ``kendall`` (tau-b).

    Tied values get their average rank. A coefficient is null if either column is constant.

    Observations are aggregated into contingency table cells and range-partitioned by ``x``. No
    value spans partitions, yet partitions stay small, since each ``x`` has at most one cell per
    ``y``. Ranks and pair counts are computed within each partition, and across partitions from
    the partition totals.
    """
    cells, metrics = materialize_with_metrics(
        observations.groupBy("x", "y")
        .agg(F.count("*").cast("double").alias("n"))
        .repartitionByRange("x")
        .withColumn("part", F.spark_partition_id()),
        total("n").alias("count"),
        F.expr("try_divide(sum(n * x), sum(n)) AS x_mean"),
        F.expr("try_divide(sum(n * y), sum(n)) AS y_mean"),
    )
    count = metrics["count"]
    y_values, y_metrics = materialize_with_metrics(
        cells.groupBy("y")
        .agg(F.sum("n").alias("y_ties"))
        .withColumn("y_index", _exclusive_prefix_sum(F.lit(1), within=[], by="y"))
        .withColumn("y_below", _exclusive_prefix_sum("y_ties", within=[], by="y")),
        F.count("*").alias("distinct"),
    )
    offsets = (
        cells.groupBy("part")
        .agg(F.sum("n").alias("n"))
        .select(
            "part", _exclusive_prefix_sum("n", within=[], by="part").alias("offset")
        )
    )
    x_window = Window.partitionBy("part").orderBy("x")
    ranked = materialize(
        lookup_join(cells, y_values, "y")
        .join(offsets, "part")
        .withColumn("x_ties", F.sum("n").over(x_window.rangeBetween(0, 0)))
        .withColumn(
            "x_below", F.col("offset") + F.sum("n").over(x_window) - F.col("x_ties")
        )
    )

    num_bits = max(1, math.ceil(math.log2(max(y_metrics["distinct"], 1))))
    net_concordance = _concordance(
        ranked.repartition("part"), ["part"], "x", num_bits
    ).union(
        _concordance(
            ranked.groupBy("part", "y_index").agg(F.sum("n").alias("n")),
            [],
            "part",
            num_bits,
        )
    )
    n = F.col("n")

    def correlation(left: Column, right: Column) -> Column:
        denominator = F.sqrt(F.sum(n * left * left)) * F.sqrt(F.sum(n * right * right))
        return F.try_divide(F.sum(n * left * right), denominator)

    centered_values = [F.col(axis) - F.lit(metrics[f"{axis}_mean"]) for axis in "xy"]
    centered_ranks = [
        F.col(f"{axis}_below") + (F.col(f"{axis}_ties") - count) / 2 for axis in "xy"
    ]
    untied_x, untied_y = (
        F.sum(n * (count - F.col(f"{axis}_ties"))) / 2 for axis in "xy"
    )
    both_vary = (untied_x > 0) & (untied_y > 0)
    return ranked.unionByName(net_concordance, allowMissingColumns=True).agg(
        F.lit(int(count)).cast("long").alias("count"),
        F.when(both_vary, correlation(*centered_values)).alias("pearson"),
        F.when(both_vary, correlation(*centered_ranks)).alias("spearman"),
        F.try_divide(F.sum("balance"), F.sqrt(untied_x * untied_y)).alias("kendall"),
    )
