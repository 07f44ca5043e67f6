"""Sorting, row numbering and top-k, without shuffling all rows or a whole group to one task."""

from collections.abc import Iterator, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from linkrank.operators.lineage import materialize

SERIAL_COLUMN = "row_serial"
PAGE_ROWS = 256


def order_by_score_desc(score: str = "rank", tie_breaker: str = "id") -> list[Column]:
    """Return sort keys for the unrounded score descending, breaking ties by ascending id."""
    return [F.desc(score), F.asc(tie_breaker)]


def balanced_range_sort(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Sort with one range shuffle, salting by input partition to split skewed keys across tasks."""
    salted = df.withColumn("input_partition", F.spark_partition_id())
    return salted.orderBy(*sort_keys, "input_partition").drop("input_partition")


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """Sort all ``(id, rank)`` rows, highest rank first."""
    return balanced_range_sort(ranks, order_by_score_desc())


def with_positions_from_runs(df: DataFrame, run: Sequence[str]) -> DataFrame:
    """Add a 1-based global ``position`` to rows that are already in sorted runs.

    The ``run`` columns identify and order the runs, and ``SERIAL_COLUMN`` increments within each.
    A run is a partition or a file split, so one row per run is small enough to collect and
    broadcast. The input is materialized because recomputing it could change the run boundaries.
    """
    materialized = materialize(df)
    run_stats = materialized.groupBy(*run).agg(
        F.count("*").alias("size"), F.max(SERIAL_COLUMN).alias("last")
    )
    runs = run_stats.toArrow().sort_by([(name, "ascending") for name in run])
    offsets = pc.subtract(pc.cumulative_sum(runs["size"]), runs["last"])
    offsets_df = df.sparkSession.createDataFrame(
        runs.select(run).append_column("shift", offsets)
    )
    return (
        materialized.join(F.broadcast(offsets_df), list(run))
        .withColumn("position", F.col(SERIAL_COLUMN) + F.col("shift"))
        .drop(*run, SERIAL_COLUMN, "shift")
    )


def with_positions(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, the 1-based global row number in the given sort order."""
    sorted_df = balanced_range_sort(df, sort_keys).withColumns(
        {"run": F.spark_partition_id(), SERIAL_COLUMN: F.monotonically_increasing_id()}
    )
    return with_positions_from_runs(sorted_df, ["run"])


def top_k(ranks: DataFrame, k: int = 10, score: str = "rank") -> DataFrame:
    """Return the top ``k`` rows with their ``position``; each task emits at most ``k`` rows."""
    if k < 0:
        raise ValueError(f"k must not be negative, not {k}")
    sort_keys = order_by_score_desc(score)
    position = F.row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return ranks.orderBy(*sort_keys).limit(k).select(position.alias("position"), "*")


def paginate_rows(df: DataFrame, key: str) -> Iterator[Row]:
    """Yield rows ordered by a unique, non-null key, collecting one page at a time.

    Each page rescans the input, so it should be materialized or cached.
    """
    page = df.orderBy(key).limit(PAGE_ROWS).collect()
    while len(page) == PAGE_ROWS:
        yield from page
        page = (
            df.filter(F.col(key) > page[-1][key])
            .orderBy(key)
            .limit(PAGE_ROWS)
            .collect()
        )
    yield from page


def top_per_group(
    df: DataFrame, group_key: str, sort_keys: Sequence[Column], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows with their ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so a skewed group shuffles at most ``k`` rows per upstream task.
    """
    position = F.row_number().over(Window.partitionBy(group_key).orderBy(*sort_keys))
    return df.withColumn("position", position).filter(F.col("position") <= k)
