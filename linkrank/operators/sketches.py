"""Approximate graph statistics based on mergeable sketches and sampling."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.operators.layout import Layout, LoadDirection, laid_out
from linkrank.operators.lineage import checkpoint, tidy
from linkrank.operators.propagation import with_self_loops
from linkrank.operators.short_sketches import ball_sizes
from linkrank.operators.tiles import MIN_EDGES

# A HyperLogLog sketch with 2**bits registers has a standard error of 1.04 / sqrt(2**bits).
GRAPH_SKETCH_BITS = 14
VERTEX_SKETCH_BITS = 9
TYPICAL_SHORT_SKETCH_BYTES = 96

# Expected sample count for a key at the reporting threshold. At this size, the allowed error is
# twelve standard deviations.
SAMPLED_ROWS_AT_THRESHOLD = 600


def estimate_distinct_counts(edges: DataFrame) -> DataFrame:
    """Count the edges and estimate the distinct vertices, sources and pairs in one scan."""

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), GRAPH_SKETCH_BITS)

    sketches = edges.agg(
        F.count("*").alias("edge_count"),
        build_sketch("src").alias("sources"),
        build_sketch("dst").alias("targets"),
        build_sketch("src", "dst").alias("pairs"),
    )
    return sketches.select(
        "edge_count",
        coalesce_zero(F.hll_sketch_estimate(F.hll_union("sources", "targets"))).alias(
            "vertex_estimate"
        ),
        coalesce_zero(F.hll_sketch_estimate("sources")).alias("source_estimate"),
        coalesce_zero(F.hll_sketch_estimate("pairs")).alias("pair_estimate"),
    )


def rank_quantiles(
    ranks: DataFrame, permilles: Sequence[int], accuracy: int = 20_000
) -> DataFrame:
    """Return ``(permille, threshold)`` quantiles, accurate to ``1 / accuracy`` of the row count."""
    thresholds = F.percentile_approx(
        "rank", [permille / 1000 for permille in permilles], accuracy
    )
    return (
        ranks.agg(thresholds.alias("thresholds"))
        .select(F.posexplode("thresholds").alias("index", "threshold"))
        .select(F.lit(list(permilles))[F.col("index")].alias("permille"), "threshold")
    )


def find_heavy_hitters(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Return ``(role, id, edge_estimate)`` for ids that appear in at least ``share`` of edge rows.

    Candidates are the ids that reach half that share in a fixed-size sample, at most about
    ``4 / share``. Only candidates are counted, so the shuffle size does not grow with the graph.
    """
    edge_count = edges.count()
    threshold = share * edge_count
    fraction = min(1.0, SAMPLED_ROWS_AT_THRESHOLD / max(threshold, 1))

    def unpivot_endpoints(df: DataFrame) -> DataFrame:
        return df.selectExpr("stack(2, 'source', src, 'target', dst) AS (role, id)")

    candidates = (
        unpivot_endpoints(edges.sample(fraction, seed=0))
        .groupBy("role", "id")
        .count()
        .filter(F.col("count") >= threshold * fraction / 2)
    )
    return (
        unpivot_endpoints(edges)
        .join(F.broadcast(candidates), ["role", "id"], "semi")
        .groupBy("role", "id")
        .agg(F.count("*").alias("edge_estimate"))
        .filter(F.col("edge_estimate") >= threshold * (1 - 1e-9))
    )


def _native_ball_sizes(graph: Layout, max_hops: int, bits: int) -> Iterator[DataFrame]:
    """Like ``ball_sizes``, with Spark's built-in sketches, which are larger but need no UDFs."""
    target = F.col("dst").alias("id")
    routes = graph.routes(
        with_self_loops(graph, graph.edges.select("src", "dst")), LoadDirection.FORWARD
    )
    sketches = routes.links.groupBy(target).agg(
        F.hll_sketch_agg("src", bits).alias("ball")
    )
    for hops in range(1, max_hops + 1):
        if hops < max_hops:
            sketches = checkpoint(sketches)
        yield sketches.selectExpr("id", "hll_sketch_estimate(ball) AS size")
        sketches = (
            routes.send(sketches)
            .groupBy(target)
            .agg(F.hll_union_agg("ball").alias("ball"))
        )


@tidy
def supporter_counts(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return ``(id, hops, supporter_estimate)``: how many other vertices reach id within ``hops``.

    The vertices within h hops of a target are those within h - 1 hops of it or of one of its
    in-neighbors. Each vertex stores that set as a small sketch and merges incoming sketches
    (Boldi, Rosa and Vigna, "HyperANF", 2011), so paths are never enumerated. Large graphs use the
    sparse encoding in ``short_sketches``, with the same number of registers.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be positive, not {max_hops}")
    running_max = F.max("others").over(Window.partitionBy("id").orderBy("hops"))
    is_large = edges.count() >= MIN_EDGES
    value_bytes = TYPICAL_SHORT_SKETCH_BYTES if is_large else 2**VERTEX_SKETCH_BITS
    with laid_out(edges, value_bytes=value_bytes) as graph:
        estimate_sizes = ball_sizes if is_large else _native_ball_sizes
        size_dfs = [
            df.selectExpr("id", f"{hops} AS hops", "size - 1 AS others")
            for hops, df in enumerate(
                estimate_sizes(graph, max_hops, VERTEX_SKETCH_BITS), start=1
            )
        ]
        estimate = running_max.alias("supporter_estimate")
        return checkpoint(
            reduce(DataFrame.union, size_dfs).select("id", "hops", estimate)
        )
