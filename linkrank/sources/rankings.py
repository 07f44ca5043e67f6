"""Read and write the final ranking as ``id<TAB>rank`` lines, highest rank first, with no header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordering import (
    SERIAL_COLUMN,
    order_by_score_desc,
    with_positions_from_runs,
    sort_ranks,
)
from linkrank.session import get_shuffle_partitions

# Part file numbers are padded to five digits, so beyond this limit names no longer sort in order.
MAX_FILES = 100_000


def write_ranking(ranks: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``(id, rank)`` rows to a new directory, globally sorted across files in name order.

    ``single_file`` writes every row from one task, so use it only for small rankings.
    """
    num_partitions = get_shuffle_partitions(ranks.sparkSession)
    if single_file or num_partitions > MAX_FILES:
        partitioned = ranks.repartitionByRange(
            1 if single_file else MAX_FILES, *order_by_score_desc()
        )
        sorted_ranks = partitioned.sortWithinPartitions(*order_by_score_desc())
    else:
        sorted_ranks = sort_ranks(ranks)
    lines = sorted_ranks.select(F.concat_ws("\t", "id", "rank"))
    lines.write.option("maxRecordsPerFile", 0).text(path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking as ``(position, id, rank)``, where position is the 1-based line number."""
    lines = spark.read.text(path).select(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias(SERIAL_COLUMN),
    )
    return with_positions_from_runs(lines, ["file_name", "file_block_start"]).select(
        "position",
        F.substring_index("value", "\t", 1).alias("id"),
        F.substring_index("value", "\t", -1).cast("double").alias("rank"),
    )
