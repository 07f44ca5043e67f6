"""Graph-level summary statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero, total
from linkrank.operators.graph import degrees, is_valid_edge, unordered_pairs


def summarize(raw_edges: DataFrame) -> DataFrame:
    """Return a one-row profile of raw ``(src, dst)`` rows, which may contain nulls, in one scan.

    Aggregates by pair, then by vertex, then globally. Rows with a null endpoint are grouped under
    a null pair and a null vertex. Pair-level metrics are attributed to the lower endpoint.
    """
    normalized = raw_edges.withColumns(
        {name: F.when(is_valid_edge(), F.col(name)) for name in ("src", "dst")}
    )
    endpoints = unordered_pairs(normalized).selectExpr(
        "low = high AS is_loop",
        "stack(2, low, upward, downward, true, high, downward, upward, false)"
        " AS (id, leaving, entering, is_low)",
    )
    is_low = F.col("is_low")
    has_outgoing = F.col("leaving") > 0
    has_incoming = F.col("entering") > 0
    per_vertex = endpoints.groupBy("id").agg(
        F.sum("leaving").alias("out_degree"),
        F.sum("entering").alias("in_degree"),
        F.count_if(has_outgoing).alias("targets"),
        total("leaving", F.col("is_loop")).alias("loops"),
        F.count_if(is_low & has_outgoing & has_incoming).alias("mutual"),
    )
    is_vertex = F.col("id").isNotNull()
    return per_vertex.agg(
        total("out_degree").alias("row_count"),
        total("out_degree", ~is_vertex).alias("null_rows"),
        total("out_degree", is_vertex).alias("edge_count"),
        total("targets", is_vertex).alias("distinct_pairs"),
        total("loops").alias("self_loops"),
        F.count("id").alias("vertex_count"),
        F.count_if(F.col("out_degree") == 0).alias("dangling_count"),
        F.count_if(F.col("in_degree") == 0).alias("unlinked_count"),
        total("mutual").alias("mutual_pairs"),
        coalesce_zero(F.max(F.when(is_vertex, F.col("out_degree")))).alias(
            "max_out_degree"
        ),
        coalesce_zero(F.max(F.when(is_vertex, F.col("in_degree")))).alias(
            "max_in_degree"
        ),
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Return ``(direction, degree, vertex_count, share_at_least)`` for every observed degree.

    Each window partition has one row per distinct degree, at most sqrt(2 M) + 1 for M edges.
    """
    histogram = (
        degrees(edges)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("vertex_count"))
    )
    window = Window.partitionBy("direction")
    cumulative = F.sum("vertex_count").over(window.orderBy(F.desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative / F.sum("vertex_count").over(window)
    )
