"""Views of a directed multigraph: vertices, degrees, adjacency lists and the transition matrix."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.snapshot_text import format_link, joined_links
from linkrank.functions.totals import total
from linkrank.operators.skew import find_hot_keys, lookup_endpoint
from linkrank.session import get_shuffle_partitions
from linkrank.sources.snapshots import validate_line_sizes


def is_valid_edge() -> Column:
    """Return a predicate that is true when both ``src`` and ``dst`` are non-null."""
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def with_copies(edges: DataFrame) -> DataFrame:
    """Add the ``copies`` column with a default of 1 if it is missing."""
    return edges if "copies" in edges.columns else edges.selectExpr("*", "1L AS copies")


def explode_edge_copies(edges: DataFrame) -> DataFrame:
    """Return one ``(src, dst)`` row for each copy of an edge."""
    if "copies" in edges.columns:
        return edges.selectExpr("src", "explode(array_repeat(dst, int(copies))) AS dst")
    return edges.select("src", "dst")


def link_counts(edges: DataFrame) -> DataFrame:
    """Aggregate duplicate edges into one ``(src, dst, copies)`` row per pair."""
    return with_copies(edges).groupBy("src", "dst").agg(F.sum("copies").alias("copies"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse every edge by swapping ``src`` and ``dst``."""
    swapped = {"src": "dst", "dst": "src"}
    return edges.toDF(*[swapped.get(name, name) for name in edges.columns])


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint, adding its ``id`` and ``leaves`` (true for the source)."""
    return edges.selectExpr("*", "stack(2, src, true, dst, false) AS (id, leaves)")


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints as ``id``."""
    return explode_endpoints(edges).select("id").distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_degree)`` for every source."""
    by_source = with_copies(edges).groupBy(F.col("src").alias("id"))
    return by_source.agg(F.sum("copies").alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """Return every vertex's ``out_degree`` and ``in_degree``, including duplicate edges.

    ``out_rows`` and ``in_rows`` count rows instead of copies; over ``link_counts`` they are the
    numbers of distinct neighbours.
    """
    is_outgoing = F.col("leaves")
    return (
        explode_endpoints(with_copies(edges))
        .groupBy("id")
        .agg(
            total("copies", is_outgoing).alias("out_degree"),
            total("copies", ~is_outgoing).alias("in_degree"),
            F.count_if(is_outgoing).alias("out_rows"),
            F.count_if(~is_outgoing).alias("in_rows"),
        )
    )


def dead_ends(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_degree)`` for dangling vertices, which have no out-edges and leak rank."""
    return degrees(edges).filter("out_degree = 0").select("id", "in_degree")


def transition_weights(edges: DataFrame) -> DataFrame:
    """Return the sparse column-normalised adjacency matrix as ``(src, dst, weight)``."""
    links = lookup_endpoint(
        link_counts(edges), out_degrees(edges), "src", keys_like=edges
    )
    return links.selectExpr("src", "dst", "copies / src_out_degree AS weight")


def unordered_pairs(edges: DataFrame) -> DataFrame:
    """Return ``(low, high, upward, downward)``: edge counts by direction for each adjacent pair.

    A single aggregation counts both directions, whereas a self-join would shuffle the edges
    twice. Self-loops count as ``upward``.
    """
    is_ascending = F.expr("(src > dst) IS NOT TRUE")
    return (
        with_copies(edges)
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            total("copies", is_ascending).alias("upward"),
            total("copies", ~is_ascending).alias("downward"),
        )
    )


def neighbours(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, forward, backward)`` in both directions, excluding self-loops.

    ``forward`` counts the edges from ``src`` to ``dst`` and ``backward`` the reverse edges; one
    of the two may be 0.
    """
    return unordered_pairs(edges.filter("src != dst")).selectExpr(
        "stack(2, low, high, upward, downward, high, low, downward, upward)"
        " AS (src, dst, forward, backward)"
    )


def _collect_adjacency_lists(
    edges: DataFrame, sorted_targets: Column, concat_runs: Callable[[Column], Column]
) -> DataFrame:
    """Collect ``dst`` values by ``id``. Hot keys are sorted in parallel runs, then concatenated.

    Fails fast if a hot key's adjacency list is too large for a single row.
    """
    sorted_targets = sorted_targets.alias("links")
    hot_keys = find_hot_keys(edges, "id")
    if not hot_keys:
        return edges.groupBy("id").agg(sorted_targets)

    is_hot = hot_keys.slice_count("id") > 1
    validate_line_sizes(edges.filter(is_hot).withColumnRenamed("id", "src"))
    non_hot_lists = edges.filter(~is_hot).groupBy("id").agg(sorted_targets)
    runs = (
        edges.filter(is_hot)
        .withColumn("input_partition", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(edges.sparkSession), "id", "dst", "input_partition"
        )
        .withColumn("run", F.spark_partition_id())
        .groupBy("id", "run")
        .agg(sorted_targets)
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("run", "links")))
    return non_hot_lists.union(
        runs.groupBy("id").agg(concat_runs(sorted_runs["links"]))
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Return ``(id, links)`` per source: its targets in ascending order, including duplicates.

    Only snapshots need this format; ranking works on edge rows.
    """
    edges = explode_edge_copies(edges).selectExpr("src AS id", "dst")
    return _collect_adjacency_lists(
        edges, F.sort_array(F.collect_list("dst")), F.flatten
    )


def link_texts(edges: DataFrame) -> DataFrame:
    """Like ``adjacency``, but validate each edge and concatenate the links for a text snapshot."""
    valid_edges = explode_edge_copies(edges).filter(
        F.length(format_link(F.col("src"), F.col("dst"))) > 0
    )
    links_text = joined_links(F.sort_array(F.collect_list("dst")))
    return _collect_adjacency_lists(
        valid_edges.selectExpr("src AS id", "dst"), links_text, joined_links
    )
