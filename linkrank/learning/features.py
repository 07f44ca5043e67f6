"""Vertex features derived from the links of each vertex and its neighbours."""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import degrees, explode_endpoints, neighbours
from linkrank.operators.lineage import materialize
from linkrank.operators.skew import lookup_endpoint

# Per-vertex aggregates over ``graph.neighbours``. The neighbour is ``src``, so
# ``forward`` counts incoming links and ``backward`` counts outgoing links.
LINK_FEATURES = {
    "sources": "log1p(count_if(forward > 0))",
    "targets": "log1p(count_if(backward > 0))",
    "links_in": "log1p(sum(forward))",
    "links_out": "log1p(sum(backward))",
    "has_links": "double(sum(backward) > 0)",
    "returned_in": "avg(int(backward > 0)) FILTER (WHERE forward > 0)",
    "returned_out": "avg(int(forward > 0)) FILTER (WHERE backward > 0)",
    "source_out_degree": "avg(log1p(src_out_degree)) FILTER (WHERE forward > 0)",
    "source_in_degree": "avg(log1p(src_in_degree)) FILTER (WHERE forward > 0)",
    "target_out_degree": "avg(log1p(src_out_degree)) FILTER (WHERE backward > 0)",
    "target_in_degree": "avg(log1p(src_in_degree)) FILTER (WHERE backward > 0)",
    # 0.25 is the ratio of teleport to link contributions at the usual damping factor of 0.8.
    "inflow": "log(0.25 + sum(forward / greatest(src_out_degree, 1)))",
}


class VertexAttributes(NamedTuple):
    """Known attributes for a subset of vertices, and the neighbour features derived from them.

    Attributes:
        known: ``id`` plus attribute columns, available to feature expressions as ``src_<name>``.
        features: SQL aggregate expressions by feature name, as in ``LINK_FEATURES``.
    """

    known: DataFrame
    features: dict[str, str]


def build_vertex_features(edges: DataFrame, attributes: VertexAttributes) -> DataFrame:
    """Return the ``id``, known attributes and ``features`` vector of every vertex.

    A vertex is not its own neighbour, so its own label never leaks into its features.
    """
    vertices = materialize(degrees(edges).join(attributes.known, "id", "left"))
    features = LINK_FEATURES | attributes.features
    endpoints = explode_endpoints(edges).selectExpr("id AS src")
    aggregated = (
        lookup_endpoint(neighbours(edges), vertices, "src", keys_like=endpoints)
        .groupBy(F.col("dst").alias("id"))
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in features.items()])
    )
    features_sql = ", ".join(f"coalesce({name}, 0D)" for name in features)
    features_df = vertices.join(aggregated, "id", "left").selectExpr(
        *attributes.known.columns, f"array({features_sql}) AS features"
    )
    return materialize(features_df).withColumn(
        "features", array_to_vector(F.col("features"))
    )
