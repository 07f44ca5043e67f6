"""Helpers for document DataFrames that keep data movement bounded."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.chance import uniform_draw

BROADCAST_ROWS = 500_000
HEAT_ROWS = 10_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless the session already configures it.

    Spark's default is 64 MB. An executor and its workers each buffer a few batches off-heap, so
    large batches cost memory without improving speed. A text over the limit is still sent intact.
    The setting is not restored, because Spark only reads it when a DataFrame is evaluated.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def doc_id_as_long(docs: DataFrame) -> Column:
    """Return ``doc_id`` as a long, casting only if necessary.

    A redundant cast would leave an alias that Spark removes from only some copies of a plan, which
    prevents them from reusing the same shuffle exchange.
    """
    col = F.col("doc_id")
    return (
        col
        if docs.select(col).dtypes[0][1] == "bigint"
        else col.cast("long").alias("doc_id")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` from rows with a non-null id; null text becomes an empty string."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        doc_id_as_long(docs), F.coalesce("text", F.lit("")).alias("text")
    )


def join_narrow(
    wide: DataFrame, narrow: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join a few fixed-width columns to rows that are expensive to shuffle, such as full texts.

    This triggers a count of ``narrow``, so it should be cheap to read. If it has at most
    ``BROADCAST_ROWS`` rows, it is broadcast to avoid shuffling ``wide``; otherwise both sides are
    shuffled.
    """
    can_broadcast = narrow.count() <= BROADCAST_ROWS
    return wide.join(F.broadcast(narrow) if can_broadcast else narrow, on, how)


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample ``size`` rows by hashing ``key``, or all rows if there are fewer.

    Rows very unlikely to be selected are filtered map-side to keep the final task's input small.
    """
    draw = uniform_draw(key, F.lit("sample"))
    threshold = (size + 10 * math.sqrt(size) + 20) / max(df.count(), 1)
    return df.filter(draw < threshold).orderBy(draw, key).limit(size)


def compute_partition_count(spark: SparkSession, amount: int, per_part: int) -> int:
    """Return a partition count that caps partitions at about ``per_part`` and uses every core."""
    return max(math.ceil(amount / per_part), spark.sparkContext.defaultParallelism)


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Triggers a count of the input.

    Each round salts the groups into bounded partitions and keeps the top ``k`` rows of each. This
    avoids sending a large group to a single task, even when ``k`` is too large for Spark to push
    the limit below the shuffle.
    """
    max_candidates = df.count()
    while True:
        num_salts = max(math.ceil(max_candidates / max(HEAT_ROWS, 4 * k)), 1)
        window = Window.partitionBy(
            group_col, F.pmod(F.xxhash64("*"), num_salts)
        ).orderBy(*order_by)
        ranked = df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
        if num_salts == 1:
            return ranked
        df = ranked.drop("rank")
        max_candidates = num_salts * k
