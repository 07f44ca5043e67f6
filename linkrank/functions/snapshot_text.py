"""The snapshot text format: one ``id<TAB>rank@link,link,...`` line per vertex."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a complete valid line: an id, a tab or space, an unsigned decimal, "@" and the links.
LINE_PATTERN = r"\A[^\t @]+[\t ][0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?@[^\t @]*\z"
WRITABLE_ID_PATTERN = r"\A[^\t\n\r @]+\z"
WRITABLE_LINK_PATTERN = r"\A[^\t\n\r @,]+\z"
DELIMITER_PATTERN = "[@,]"


def parse_vertex_id(line: Column) -> Column:
    """Extract the vertex id from a valid line."""
    return F.regexp_extract(line, r"\A[^\t ]*", 0)


def parse_rank(line: Column) -> Column:
    """Parse the rank from a line, returning null if it is not numeric."""
    return F.regexp_extract(line, r"\A[^\t ]*[\t ]([^@]*)", 1).try_cast("double")


def extract_link_text(line: Column) -> Column:
    """Extract the raw comma-separated links from a valid line."""
    return F.substring_index(line, "@", -1)


def parse_links(line: Column) -> Column:
    """Parse the links of a valid line, preserving order and dropping empty entries."""
    return F.array_remove(F.split(extract_link_text(line), ","), "")


def is_valid_line(line: Column) -> Column:
    """Return whether a line matches the snapshot format and has a finite rank; never null."""
    is_valid = line.rlike(LINE_PATTERN) & (parse_rank(line) < float("inf"))
    return F.coalesce(is_valid, F.lit(False))


def contains_delimiter(vertex: Column) -> Column:
    """Return whether an id contains a delimiter that would break parsing of a link list."""
    return vertex.rlike(DELIMITER_PATTERN)


def joined_links(links: Column) -> Column:
    """Join an array of ids with commas; an empty array yields an empty string."""
    return F.array_join(links.cast("array<string>"), ",")


def _require_writable(is_writable: Column, text: Column, vertex: Column) -> Column:
    """Return ``text``, or fail the job if the value would not round-trip."""
    message = F.concat_ws(
        " ", F.lit("a text snapshot cannot hold the state of vertex"), vertex
    )
    return F.when(is_writable, text).otherwise(F.raise_error(message))


def format_link(vertex: Column, link: Column) -> Column:
    """Format one link of a vertex, failing if the snapshot format cannot represent it."""
    link = link.cast("string")
    return _require_writable(link.rlike(WRITABLE_LINK_PATTERN), link, vertex)


def format_links(vertex: Column, links: Column) -> Column:
    """Validate and join an array of links, using a single regex match instead of one per link."""
    links = links.cast("array<string>")
    concatenated = F.array_join(links, "", null_replacement=" ")
    are_writable = concatenated.rlike(WRITABLE_LINK_PATTERN) & ~F.array_contains(
        links, ""
    )
    return _require_writable(
        (F.size(links) == 0) | are_writable, joined_links(links), vertex
    )


def format_line(vertex: Column, rank: Column, link_text: Column) -> Column:
    """Format a snapshot line; ``link_text`` must already be validated and joined."""
    vertex = vertex.cast("string")
    line = F.concat(vertex, F.lit("\t"), rank.cast("string"), F.lit("@"), link_text)
    return _require_writable(
        vertex.rlike(WRITABLE_ID_PATTERN) & rank.isNotNull(), line, vertex
    )
