"""Salted joins that stay balanced when one join key holds a large share of the rows.

Adaptive execution cannot split a skewed partition when the other side of the join is an
aggregate on the same key, which is the usual case here (edges joined to degrees). So the rows of
a hot key are salted, and its single matching row is replicated for each salt value.
"""

import math
import re
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linkrank.session import get_shuffle_partitions

SALT_COLUMN = "key_slice"
MIN_HOT_ROWS = 100_000
SALTS_PER_TASK = 16
SAMPLED_ROWS_PER_HOT_KEY = 50
ONE_TASK_BYTES = 8 * 2**20


def literal(key: Hashable) -> Column:
    """Convert a collected scalar or struct value to a literal column."""
    if isinstance(key, Row):
        return F.struct(
            *[literal(value).alias(name) for name, value in key.asDict().items()]
        )
    return F.lit(key)


@dataclass(frozen=True)
class HotKeys:
    """The keys to salt, each with its number of salt buckets; falsy if there are none."""

    slices: Mapping[Hashable, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.slices)

    @classmethod
    def among(cls, key_counts: DataFrame, rows_per_task: float) -> "HotKeys":
        """Select from ``(key, rows)`` the keys that reach ``hot_key_threshold(rows_per_task)``.

        There are at most twice as many such keys as tasks, which bounds what is collected.
        """
        rows_per_salt = max(rows_per_task, MIN_HOT_ROWS) / SALTS_PER_TASK
        hot_keys_df = key_counts.toDF("key", "rows").filter(
            F.col("rows") >= hot_key_threshold(rows_per_task)
        )
        return cls(
            {
                key: 2 ** math.ceil(math.log2(n / rows_per_salt))
                for key, n in hot_keys_df.collect()
            }
        )

    def slice_count(self, key: str) -> Column:
        """Return the salt bucket count for each row's key, using one set lookup per power of two."""
        result = F.lit(1)
        for count in sorted(set(self.slices.values())):
            keys = [
                literal(hot_key)
                for hot_key, salt_count in self.slices.items()
                if salt_count == count
            ]
            result = F.when(F.col(key).isin(keys), count).otherwise(result)
        return result

    def join_columns(self, key: str) -> list[str]:
        """Return the join keys for the outputs of ``deal`` and ``copy``."""
        return [key, SALT_COLUMN] if self else [key]

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Assign every row to one of its key's salt buckets.

        The salt must be deterministic across task retries, so it ignores row order and doubles,
        whose low-order bits may depend on row order. It also skips maps, which Spark cannot hash.
        Hashing the input partition id spreads even duplicate rows across buckets.
        """
        if not self:
            return df
        hash_columns = [
            name for name, dtype in df.dtypes if not re.search("double|map<", dtype)
        ]
        row_hash = F.hash(*hash_columns, F.spark_partition_id())
        return df.withColumn(SALT_COLUMN, F.pmod(row_hash, self.slice_count(key)))

    def copy(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate every row once for each of its key's salt buckets."""
        if not self:
            return df
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.slice_count(key) - 1))
        )


def hot_key_threshold(rows_per_task: float) -> float:
    """Return the row count at which a single key skews tasks of the given size."""
    return max(rows_per_task / 2, MIN_HOT_ROWS)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, without executing it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect a column's hot keys by sampling; errors affect performance, never correctness."""
    if estimated_bytes(df) <= ONE_TASK_BYTES:
        return HotKeys()
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / MIN_HOT_ROWS)
    sample = df.select(key).dropna().sample(fraction, seed=0)
    key_counts = (
        sample.groupBy(key).agg((F.count("*") / fraction).alias("rows")).persist()
    )
    try:
        total_rows, max_key_rows = key_counts.agg(F.sum("rows"), F.max("rows")).first()
        num_partitions = get_shuffle_partitions(df.sparkSession)
        if max_key_rows is None or max_key_rows < hot_key_threshold(
            total_rows / num_partitions
        ):
            return HotKeys()
        return HotKeys.among(key_counts, total_rows / num_partitions)
    finally:
        key_counts.unpersist()


def _fits_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame,
    values: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join of ``df`` to ``values`` on ``key``.

    ``values`` is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled, with the hot keys of ``df`` salted.

    Args:
        how: the join type: inner, left, semi or anti.
        keys_like: a DataFrame that has the same hot keys as ``df`` but is cheaper to sample,
            such as its source table.
    """
    if _fits_broadcast(values):
        return df.join(F.broadcast(values), key, how)
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, key)
    return (
        hot_keys.deal(df, key)
        .join(hot_keys.copy(values, key), hot_keys.join_columns(key), how)
        .drop(SALT_COLUMN)
    )


def lookup_endpoint(
    edges: DataFrame,
    vertices: DataFrame,
    endpoint: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join vertex attributes to one ``endpoint`` of each edge as ``<endpoint>_<name>`` columns."""
    names = [
        endpoint if name == "id" else f"{endpoint}_{name}" for name in vertices.columns
    ]
    return lookup_join(edges, vertices.toDF(*names), endpoint, how, keys_like=keys_like)


def lookup_endpoints(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join vertex attributes to both endpoints of each edge."""
    with_source = lookup_endpoint(edges, vertices, "src", how)
    return lookup_endpoint(with_source, vertices, "dst", how, keys_like=edges)
