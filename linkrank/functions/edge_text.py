"""The edge-list text format: one ``source target`` pair per line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only delimiters are space, tab, line feed, carriage return and form feed. Vertical tabs and
# non-breaking spaces are part of the id.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
COMMENT_MARK = "#"

COMMENT = "comment"
BLANK = "blank"
MALFORMED = "malformed"
EDGE = "edge"
LINE_KINDS = (COMMENT, BLANK, MALFORMED, EDGE)


def tokenize_line(line: Column) -> Column:
    """Split a line into its tokens."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def classify_line(
    line: Column, tokens: Column, comment: str | None = COMMENT_MARK
) -> Column:
    """Return the first match in ``LINE_KINDS``; ``comment=None`` disables comment detection."""
    is_comment = line.startswith(comment) if comment else F.lit(False)
    return (
        F.when(is_comment, COMMENT)
        .when(F.size(tokens) == 0, BLANK)
        .when(F.size(tokens) % 2 == 1, MALFORMED)
        .otherwise(EDGE)
    )
