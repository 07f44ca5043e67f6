"""Classify, parse and audit the lines of edge-list text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.edge_text import (
    COMMENT_MARK,
    EDGE,
    LINE_KINDS,
    MALFORMED,
    classify_line,
    tokenize_line,
)
from linkrank.functions.snapshot_text import contains_delimiter
from linkrank.sources.quarantine import validate_rows
from linkrank.sources.text import read_lines, materialize_parsed_lines


def classify_lines(lines: DataFrame, comment: str | None = COMMENT_MARK) -> DataFrame:
    """Add each ``line``'s ``kind``, ``token_count``, and last two tokens as ``src`` and ``dst``."""
    # Exploding a one-element array stops Spark from inlining the regex into downstream filters.
    tokenized = lines.withColumn(
        "tokens", F.explode(F.array(tokenize_line(F.col("line"))))
    )
    tokens = F.col("tokens")
    return tokenized.select(
        *lines.columns,
        classify_line(F.col("line"), tokens, comment).alias("kind"),
        F.size(tokens).alias("token_count"),
        F.try_element_at(tokens, F.lit(-2)).alias("src"),
        F.try_element_at(tokens, F.lit(-1)).alias("dst"),
    )


def parse_edges(
    lines: DataFrame,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
    quarantine: str | None = None,
    parse_once: bool = False,
) -> DataFrame:
    """Parse a ``line`` column into ``(src, dst)`` rows of verbatim strings, keeping duplicates.

    Blank lines and lines that start with ``comment`` are skipped. If a line has several pairs,
    only the last is kept. A line with an odd number of tokens is malformed (see ``validate_rows``).

    Args:
        parse_once: materialize the parsed rows in a scratch table to avoid reparsing on each read.
    """
    kind = F.col("kind")
    classified = classify_lines(lines, comment)
    if parse_once:
        classified = materialize_parsed_lines(
            classified, lines.columns, kind != MALFORMED
        )
    valid_lines = validate_rows(
        classified, kind != MALFORMED, "malformed edge line", strict, quarantine
    )
    return valid_lines.filter(kind == EDGE).select("src", "dst")


def read_edge_list(
    spark: SparkSession,
    path: str,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
    quarantine: str | None = None,
    parse_once: bool = False,
) -> DataFrame:
    """Read edges from a text file or directory; see ``parse_edges`` for the options."""
    lines = read_lines(spark.read, path)
    return parse_edges(
        lines,
        comment=comment,
        strict=strict,
        quarantine=quarantine,
        parse_once=parse_once,
    )


def audit_edge_lines(lines: DataFrame) -> DataFrame:
    """Count ``(file_name, byte_offset, line)`` rows by line kind for each file.

    Also counts edge lines with extra tokens or with ids that contain a text snapshot delimiter,
    and reports the offset of the first malformed line, where a strict run would fail.
    """
    kind = F.col("kind")
    has_delimiter = contains_delimiter(F.col("src")) | contains_delimiter(F.col("dst"))
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *[F.count_if(kind == name).alias(f"{name}_count") for name in LINE_KINDS],
            F.count_if((kind == EDGE) & (F.col("token_count") > 2)).alias(
                "extra_token_count"
            ),
            F.count_if((kind == EDGE) & has_delimiter).alias("delimiter_count"),
            F.min(F.when(kind == MALFORMED, F.col("byte_offset"))).alias(
                "first_malformed_offset"
            ),
        )
    )
