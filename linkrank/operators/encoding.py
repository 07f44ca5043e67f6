"""Dense integer encoding of string ids, which are expensive to shuffle repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.operators.graph import vertices
from linkrank.operators.lineage import materialize, tidy
from linkrank.operators.ordering import with_positions
from linkrank.operators.ranking import rank
from linkrank.operators.skew import lookup_endpoints
from linkrank.settings import DEFAULTS, RankSettings

# Encoding costs as much as several iterations, which outweighs the savings for short ids.
LONG_ID_BYTES = 24


def number_vertices(edges: DataFrame) -> DataFrame:
    """Return ``(id, vertex_no)``, numbering the vertices from 0 in id order."""
    return with_positions(vertices(edges), ["id"]).selectExpr(
        "id", "position - 1 AS vertex_no"
    )


def encode_edges(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their ``vertex_no``."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return lookup_endpoints(edges, numbers).selectExpr(
        "src_vertex_no AS src", "dst_vertex_no AS dst", *other_cols
    )


def encode_ranks(ranks: DataFrame, numbers: DataFrame) -> DataFrame:
    """Replace the ``id`` of each rank with its ``vertex_no``, dropping unmatched ids."""
    return numbers.join(ranks, "id").selectExpr("vertex_no AS id", "rank")


def decode_ranks(ranks: DataFrame, numbers: DataFrame) -> DataFrame:
    """Map encoded ranks back to their original ids, returning ``(id, vertex_no, rank)``."""
    encoded_ranks = ranks.withColumnRenamed("id", "vertex_no")
    return numbers.join(encoded_ranks, "vertex_no").select("id", "vertex_no", "rank")


def has_long_ids(edges: DataFrame) -> bool:
    """Return whether the ids are strings long enough to benefit from encoding, such as URLs."""
    if dict(edges.dtypes)["src"] != "string":
        return False
    avg_id_bytes = F.avg(F.octet_length("src") + F.octet_length("dst")) / 2
    return edges.agg(coalesce_zero(avg_id_bytes)).first()[0] >= LONG_ID_BYTES


@tidy
def rank_numbered(
    edges: DataFrame, settings: RankSettings = DEFAULTS, start: DataFrame | None = None
) -> DataFrame:
    """Run ``rank`` on integer-encoded ids and return ``(id, vertex_no, rank)``."""
    numbers = materialize(number_vertices(edges))
    if start is not None:
        start = encode_ranks(start, numbers)
    return decode_ranks(
        rank(materialize(encode_edges(edges, numbers)), settings, start), numbers
    )


def rank_text_edges(
    edges: DataFrame, settings: RankSettings = DEFAULTS, start: DataFrame | None = None
) -> DataFrame:
    """Run ``rank``, encoding long ids such as URLs as integers for the iterations."""
    if not has_long_ids(edges):
        return rank(edges, settings, start)
    return rank_numbered(edges, settings, start).select("id", "rank")
