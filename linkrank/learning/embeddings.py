"""Low-dimensional embeddings that place pages in the same graph neighbourhood close together.

This is a randomized spectral embedding (Halko, Martinsson and Tropp, 2011). Random vectors are
averaged over neighbours for a few iterations, leaving mostly the low-frequency components of the
graph, and PCA then keeps the dominant ones. The vectors stay distributed throughout; only a small
covariance matrix is collected to the driver.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.layout import Layout, laid_out
from linkrank.operators.lineage import RollingCheckpoint, tidy
from linkrank.operators.propagation import with_self_loops
from linkrank.operators.tiles import Grid, Inbox, Tiles, PartitionState, optimal_width

OVERSAMPLING_DIMENSIONS = 8


def _compute_vertex_weights(tiles: Tiles) -> DataFrame:
    """Compute and cache each vertex's weight and the total weight of it and its neighbours."""
    grid, graph = tiles.grid, tiles.grid.graph
    weights = graph.vertices.selectExpr("id", "1 / sqrt(out_rows + in_rows)")
    state = grid.pack(weights, lambda weight: PartitionState(weight, weight))
    state_with_sums = tiles.step(
        state,
        lambda inbox, weight: PartitionState(kept=np.vstack([weight, inbox.folded(1)])),
        grid.kept(state),
    )
    return graph.cache(grid.kept(state_with_sums))


def _propagate_random_vectors(
    tiles: Tiles, weights: DataFrame, axes: Sequence[str], steps: int
) -> DataFrame:
    """Return the state after averaging random vectors over neighbours for ``steps`` iterations."""

    def apply_weights(
        vectors: np.ndarray, partition_weights: np.ndarray
    ) -> PartitionState:
        return PartitionState(vectors * partition_weights[0], vectors)

    def average_neighbours(
        inbox: Inbox, partition_weights: np.ndarray
    ) -> PartitionState:
        return apply_weights(
            inbox.folded(len(axes)) / partition_weights[1], partition_weights
        )

    grid, checkpoint = tiles.grid, RollingCheckpoint()
    random_exprs = [f"xxhash64('{axis}', id) / {2.0**63!r}D" for axis in axes]
    state, _ = checkpoint.save(
        grid.pack(
            grid.graph.vertices.selectExpr("id", *random_exprs), apply_weights, weights
        )
    )
    for _ in range(steps):
        state, _ = checkpoint.save(tiles.step(state, average_neighbours, weights))
    return state


@tidy
def _compute_coordinates(graph: Layout, axes: Sequence[str], steps: int) -> DataFrame:
    """Return ``(id, point)``. Axes are independent, so they are batched for large graphs."""
    batch_size = min(len(axes), optimal_width(graph))
    grid = Grid(graph, batch_size, links_per_edge=2)
    undirected_edges = graph.edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    tiles = Tiles(grid, with_self_loops(graph, undirected_edges))
    weights = _compute_vertex_weights(tiles)
    states = [
        _propagate_random_vectors(tiles, weights, batch, steps)
        for batch in batched(axes, batch_size)
    ]
    return grid.unpack(states, axes).select("id", F.array(*axes).alias("point"))


def embed_vertices(edges: DataFrame, dimensions: int = 16, steps: int = 4) -> DataFrame:
    """Return ``(id, embedding)`` with one unit vector per vertex, for dot-product similarity.

    Edges are treated as undirected. High-degree neighbours are down-weighted because sharing a hub
    is a weak similarity signal.
    """
    axes = [f"axis_{index}" for index in range(dimensions + OVERSAMPLING_DIMENSIONS)]
    with laid_out(edges) as graph:
        points = _compute_coordinates(graph, axes, steps)

    if graph.vertex_count < 2:
        default_embedding = F.array_repeat(F.lit(dimensions**-0.5), dimensions)
        return points.select("id", default_embedding.alias("embedding"))
    points = points.withColumn("point", array_to_vector(F.col("point")))
    pca_pipeline = Pipeline(
        stages=[
            Normalizer(inputCol="point", outputCol="direction"),
            PCA(k=dimensions, inputCol="direction", outputCol="projected"),
            StandardScaler(
                withMean=True, withStd=False, inputCol="projected", outputCol="centred"
            ),
            Normalizer(inputCol="centred", outputCol="unit"),
        ]
    )
    reduced = pca_pipeline.fit(points).transform(points)
    return reduced.select("id", vector_to_array(F.col("unit")).alias("embedding"))
