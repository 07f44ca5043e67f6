"""Helpers for reading text files as one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from linkrank.operators.lineage import materialize


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a text file, or a directory recursively, as ``(file_name, line)``.

    ``reader`` is ``spark.read`` or ``spark.readStream``. ``file_name`` is the full path.
    """
    lines = reader.option("recursiveFileLookup", "true").text(path)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS line")


def materialize_parsed_lines(
    parsed: DataFrame, raw_columns: Sequence[str], is_valid: Column
) -> DataFrame:
    """Materialize parsed lines, keeping the raw column values only for invalid rows."""
    masked_columns = {name: F.when(~is_valid, F.col(name)) for name in raw_columns}
    return materialize(parsed.withColumns(masked_columns))
