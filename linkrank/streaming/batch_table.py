"""A Parquet table that a stream updates per micro-batch with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.stored import PartitionedTable

BATCH = "batch"
ROLLUP = "rollup"
SEED_BATCH_ID = -1
BATCHES_PER_ROLLUP = 16

MergeFunction = Callable[[DataFrame], DataFrame]


def format_partition_name(batch_id: int, kind: str = BATCH) -> str:
    """Return a batch's partition name; the seed is number 0, so names sort in batch order."""
    return f"{kind}-{batch_id - SEED_BATCH_ID:012d}"


def _parse_partition_name(name: str) -> tuple[int, str]:
    kind, number = name.split("-")
    return int(number) + SEED_BATCH_ID, kind


def make_sum_merge(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in value_columns]
        )

    return merge


class BatchTable:
    """A merge-on-read table that stores each batch in its own partition.

    Write cost scales with the batch size, not the table size. A replayed batch replaces its
    previous output. Every ``BATCHES_PER_ROLLUP`` batches the merged table is also stored as a
    rollup, which bounds the number of partitions a reader must scan.

    Args:
        merge: reduces rows to one per key, and must accept its own output as part of its input.
    """

    def __init__(self, spark: SparkSession, path: str, merge: MergeFunction) -> None:
        self._parts = PartitionedTable(spark, path)
        self._merge = merge

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial contents, unless a previous run already did."""
        self._parts.part(format_partition_name(SEED_BATCH_ID)).seed(df)

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return the stored rows."""
        stored = self._parts.part(format_partition_name(batch_id)).replace(df)
        if (batch_id + 1) % BATCHES_PER_ROLLUP == 0:
            self._parts.part(format_partition_name(batch_id, ROLLUP)).replace(
                self.read(batch_id)
            )
        return stored

    def unmerged(self, through: int | None = None) -> DataFrame:
        """Return unmerged rows as of a batch: the latest committed rollup and all batches since."""
        partition_names = []
        for batch_id, kind in sorted(
            map(_parse_partition_name, self._parts.names()), reverse=True
        ):
            if through is None or batch_id <= through:
                partition_names.append(format_partition_name(batch_id, kind))
                if kind == ROLLUP and self._parts.part(partition_names[-1]).exists():
                    break
        return self._parts.read(partition_names)

    def read(self, through: int | None = None) -> DataFrame:
        """Return the merged table as of the given batch (inclusive), by default the latest."""
        return self._merge(self.unmerged(through))
