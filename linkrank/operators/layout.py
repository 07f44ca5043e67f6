"""Graph partitioning for iterative jobs: links are cached and only per-vertex values are shuffled.

The links are partitioned by source once and cached. A per-vertex state produced by an aggregation
on ``id`` is then co-partitioned with its links, so sending messages and aggregating them by target
costs a single shuffle of partially aggregated rows. Partial aggregation handles skew on targets;
hot sources are salted across several tasks (see ``skew``).
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from linkrank.errors import BadInputError
from linkrank.operators.graph import degrees
from linkrank.operators.lineage import cached_scan, checkpoint_with_metrics
from linkrank.operators.skew import SALT_COLUMN, HotKeys, hot_key_threshold
from linkrank.session import session_settings, get_shuffle_partitions

MIN_TASK_ROWS = 50_000
TARGET_TASK_ROWS = 4_000_000
MAX_TASKS = 100_000
# Row size assumed by the limits above: a long and a double. Wider rows count as multiple rows.
ROW_BYTES = 16

LOOP_SETTINGS = {
    # Adaptive execution would change the partitioning that the cached links rely on.
    "spark.sql.adaptive.enabled": "false",
    # Size estimates are meaningless after a few iterations, so plans must not depend on them.
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Ids compress poorly, and the links are decoded in every iteration.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Every iteration is replanned; these speed up planning and allow reuse of generated code.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


class LoadDirection(Enum):
    """A link direction, mapped to the SQL for a vertex's load (its link rows in that direction)."""

    FORWARD = "out_rows"
    BACKWARD = "in_rows"
    TWO_WAY = "out_rows + in_rows"


def task_count(spark: SparkSession, rows: int, density: int = 1) -> int:
    """Choose a task count: one per core given enough rows, and full task waves for larger inputs.

    Args:
        density: the number of these rows that fit in the space of one standard row.
    """
    cores = spark.sparkContext.defaultParallelism
    full_wave_tasks = cores * math.ceil(rows / density / TARGET_TASK_ROWS / cores)
    max_tasks = max(MAX_TASKS, get_shuffle_partitions(spark))
    return max(2, min(math.ceil(rows / MIN_TASK_ROWS), full_wave_tasks, max_tasks))


@dataclass(frozen=True)
class Routes:
    """Links that can be joined to per-vertex values on their source."""

    links: DataFrame
    hot: HotKeys

    def send(self, values: DataFrame) -> DataFrame:
        """Inner join the links to ``values``, matching each link's source to ``id``.

        Each task builds a hash table of only its own vertices, so neither side needs sorting.
        """
        source_values = self.hot.copy(values.withColumnRenamed("id", "src"), "src")
        return self.links.join(
            source_values.hint("shuffle_hash"), self.hot.join_columns("src")
        )


@dataclass(frozen=True)
class Layout:
    """A graph and its statistics, for use inside a ``laid_out`` block.

    Attributes:
        vertices: the checkpointed result of ``graph.degrees``.
        heaviest: the maximum vertex load in each direction.
        busiest: the id on the most two-link paths, which likely lies in the graph's core.
    """

    edges: DataFrame
    vertices: DataFrame
    vertex_count: int
    edge_rows: int
    heaviest: dict[LoadDirection, int]
    busiest: object
    value_bytes: int
    tasks: int
    cleanup: ExitStack

    @property
    def id_type(self) -> DataType:
        """The data type of the vertex ids."""
        return self.vertices.schema["id"].dataType

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache rows on the executors until the block exits; Spark recomputes lost partitions."""
        self.cleanup.callback(rows.unpersist)
        return cached_scan(rows)

    def hot_vertices(self, direction: LoadDirection) -> HotKeys:
        """Return the vertices with too many links for one task; usually this runs no Spark job."""
        link_rows = self.edge_rows * (2 if direction is LoadDirection.TWO_WAY else 1)
        rows_per_task = (self.vertex_count + link_rows) / self.tasks
        if self.heaviest[direction] < hot_key_threshold(rows_per_task):
            return HotKeys()
        return HotKeys.among(
            self.vertices.selectExpr("id", direction.value), rows_per_task
        )

    def routes(
        self,
        links: DataFrame,
        direction: LoadDirection,
        *agg_exprs: Column,
        sources: DataFrame | None = None,
        having: str = "true",
    ) -> Routes:
        """Partition links by source and cache them.

        Args:
            agg_exprs: sums that merge the rows of each ``(src, dst)`` pair without another
                shuffle. A hot source may keep one row per pair in each of its salt buckets.
            sources: per-vertex columns of the source that the aggregates may use.
            having: the filter applied to the aggregated pairs.
        """
        hot_keys = self.hot_vertices(direction)
        join_keys = hot_keys.join_columns("src")
        partitioned = hot_keys.deal(links, "src").repartition(*join_keys)
        if sources is not None:
            partitioned = Routes(partitioned, hot_keys).send(sources)
        if agg_exprs:
            partitioned = (
                partitioned.groupBy(*join_keys, "dst").agg(*agg_exprs).filter(having)
            )
        return Routes(self.cache(partitioned), hot_keys)

    def at_target(
        self, links: DataFrame, values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join links to per-vertex ``values`` on their target, adding ``dst_<name>`` columns."""
        hot_keys = self.hot_vertices(LoadDirection.BACKWARD)
        dst_columns = [
            "dst" if name == "id" else f"dst_{name}" for name in values.columns
        ]
        replicated_values = hot_keys.copy(values.toDF(*dst_columns), "dst").hint(
            "shuffle_hash"
        )
        salted_links = hot_keys.deal(links.drop(SALT_COLUMN), "dst")
        return salted_links.join(
            replicated_values, hot_keys.join_columns("dst"), how
        ).drop(SALT_COLUMN)


@contextmanager
def laid_out(
    edges: DataFrame, extra_rows: int = 0, value_bytes: int = 8
) -> Iterator[Layout]:
    """Compute graph statistics and tune the session for iteration until the block exits.

    The edges are read here and again for each set of routes, so materialize expensive ones first.
    Results must be checkpointed inside the block, since its caches are unpersisted on exit.

    Args:
        extra_rows: the row count of a state that has more than one row per vertex.
        value_bytes: the size of the value each vertex stores and sends. Id size is measured.
    """
    has_string_ids = dict(edges.dtypes)["src"] == "string"
    vertices, metrics = checkpoint_with_metrics(
        degrees(edges).filter("out_degree > 0 OR in_degree > 0"),
        F.avg(F.octet_length("id") if has_string_ids else F.lit(8)).alias("id_bytes"),
        F.expr("count(*) AS vertex_count"),
        F.expr("bool_or(id IS NULL) AS has_null"),
        F.expr("coalesce(sum(out_rows), 0) AS edge_rows"),
        F.expr("max_by(id, double(out_rows) * in_rows) AS busiest"),
        *[
            F.expr(f"coalesce(max({direction.value}), 0) AS {direction.name}")
            for direction in LoadDirection
        ],
    )
    if metrics["has_null"]:
        raise BadInputError("an edge has a null end")
    total_rows = metrics["vertex_count"] + metrics["edge_rows"] + extra_rows
    width_factor = max(((metrics["id_bytes"] or 0) + value_bytes) / ROW_BYTES, 1)
    num_tasks = task_count(edges.sparkSession, math.ceil(total_rows * width_factor))
    settings = {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": num_tasks}
    with session_settings(edges.sparkSession, settings), ExitStack() as cleanup:
        yield Layout(
            edges=edges,
            vertices=vertices,
            vertex_count=metrics["vertex_count"],
            edge_rows=metrics["edge_rows"],
            heaviest={
                direction: metrics[direction.name] for direction in LoadDirection
            },
            busiest=metrics["busiest"],
            value_bytes=value_bytes,
            tasks=num_tasks,
            cleanup=cleanup,
        )
