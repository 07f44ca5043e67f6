"""Persist a graph as bucketed tables so that later ranking runs never shuffle its links.

A regular run parses the edges, computes the degrees, and shuffles and aggregates the links before
its first iteration. A store does this work once. The transition matrix is bucketed and sorted by
source, with hot source keys salted across several buckets, and the vertex table uses matching
bucketing. Long ids are dictionary-encoded as integers, with the dictionary stored alongside.

Bucketing metadata lives only in the catalog, so opening a store registers its directories as
external tables. The manifest is written last, so a partially written store cannot be opened.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.edge_text import COMMENT_MARK
from linkrank.operators import encoding
from linkrank.operators.iteration import get_ranks_after, build_transition_routes
from linkrank.operators.layout import (
    LOOP_SETTINGS,
    Layout,
    LoadDirection,
    Routes,
    laid_out,
)
from linkrank.operators.lineage import materialize, transient
from linkrank.operators.ranking import rank_iterations
from linkrank.operators.skew import HotKeys
from linkrank.plans.text_jobs import quarantine_path, ranking_path
from linkrank.session import session_settings
from linkrank.settings import DEFAULTS, RankSettings
from linkrank.sources.edge_list import read_edge_list
from linkrank.sources.files import qualify_path, require_path_absent
from linkrank.sources.rankings import write_ranking
from linkrank.sources.stored import VersionedTable, write_table

LINKS = "links"
VERTICES = "vertices"
DICTIONARY = "dictionary"
MANIFEST = "manifest"


def _table_name(store_id: str, dataset: str) -> str:
    return f"linkrank_{store_id}_{dataset}"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


class StoredGraph:
    """A graph store whose bucketed tables are registered in the catalog.

    Attributes:
        links: ``(src, dst, weight)``, plus a salt column if any source is a hot key. A pair may
            have one row per salt value. A vertex with no inbound links has a zero-weight self-loop.
        vertices: the result of ``graph.degrees``.
        dictionary: ``(id, vertex_no)`` if the ids in both tables are dictionary-encoded, else None.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._manifest = VersionedTable(spark, f"{path}/{MANIFEST}").read().first()
        self._hot = HotKeys(dict(self._manifest.hot_sources))
        self.links = self._open(LINKS, self._hot.join_columns("src"), ["src", "dst"])
        self.vertices = self._open(VERTICES, ["id"], ["id"])
        is_encoded = self._manifest.is_numbered
        self.dictionary = (
            spark.read.parquet(f"{path}/{DICTIONARY}") if is_encoded else None
        )

    def _open(
        self, dataset: str, bucket_by: Sequence[str], sort_by: Sequence[str]
    ) -> DataFrame:
        name = _table_name(self._manifest.store_id, dataset)
        location = f"{self._path}/{dataset}"
        if not self._spark.catalog.tableExists(name):
            schema_ddl = self._manifest[f"{dataset}_columns"]
            self._spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet
                    CLUSTERED BY ({", ".join(bucket_by)}) SORTED BY ({", ".join(sort_by)})
                    INTO {self._manifest.tasks} BUCKETS LOCATION :folder""",
                {"folder": qualify_path(self._spark, location)},
            )
        return self._spark.table(name)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a fully written store exists at ``path``."""
        return VersionedTable(spark, f"{path}/{MANIFEST}").exists()

    @classmethod
    def write(cls, edges: DataFrame, path: str) -> "StoredGraph":
        """Write the edges to a new store, with one bucket per ranking task."""
        spark = edges.sparkSession
        store_id = uuid.uuid4().hex
        require_path_absent(spark, path)

        def save(
            df: DataFrame,
            dataset: str,
            bucket_by: Sequence[str],
            sort_by: Sequence[str],
        ) -> None:
            writer = df.write.bucketBy(graph.tasks, *bucket_by).sortBy(*sort_by)
            location = qualify_path(spark, f"{path}/{dataset}")
            writer.saveAsTable(_table_name(store_id, dataset), "parquet", path=location)

        with transient():
            if is_encoded := encoding.has_long_ids(edges):
                dictionary = write_table(
                    encoding.number_vertices(edges), f"{path}/{DICTIONARY}"
                )
                edges = materialize(encoding.encode_edges(edges, dictionary))
            with laid_out(edges) as graph:
                routes = build_transition_routes(graph)
                # Each partition matches exactly one bucket, so each task writes a single file.
                save(
                    routes.links, LINKS, routes.hot.join_columns("src"), ["src", "dst"]
                )
                save(graph.vertices.repartition("id"), VERTICES, ["id"], ["id"])
                salt_count = routes.hot.slice_count("id")
                manifest = graph.vertices.filter(salt_count > 1).agg(
                    F.collect_list(F.struct("id", salt_count.alias("slices"))).alias(
                        "hot_sources"
                    ),
                    F.lit(store_id).alias("store_id"),
                    F.lit(is_encoded).alias("is_numbered"),
                    F.lit(_schema_ddl(routes.links)).alias(f"{LINKS}_columns"),
                    F.lit(_schema_ddl(graph.vertices)).alias(f"{VERTICES}_columns"),
                    F.lit(graph.tasks).alias("tasks"),
                    F.lit(graph.vertex_count).alias("vertex_count"),
                    F.lit(graph.edge_rows).alias("edge_rows"),
                    F.lit(graph.busiest).cast(graph.id_type).alias("busiest"),
                    *[
                        F.lit(graph.heaviest[direction]).alias(direction.name)
                        for direction in LoadDirection
                    ],
                )
                VersionedTable(spark, f"{path}/{MANIFEST}").replace(manifest)
        return cls(spark, path)

    @contextmanager
    def laid_out(self) -> Iterator[tuple[Layout, Routes]]:
        """Yield the stored layout and routes without running a Spark job.

        These match the results of ``layout.laid_out`` and ``build_transition_routes``.
        """
        manifest = self._manifest
        settings = {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": manifest.tasks}
        with session_settings(self._spark, settings), ExitStack() as cleanup:
            graph = Layout(
                edges=self.links.filter("weight > 0").select("src", "dst"),
                vertices=self.vertices,
                vertex_count=manifest.vertex_count,
                edge_rows=manifest.edge_rows,
                heaviest={
                    direction: manifest[direction.name] for direction in LoadDirection
                },
                busiest=manifest.busiest,
                value_bytes=8,
                tasks=manifest.tasks,
                cleanup=cleanup,
            )
            yield graph, Routes(graph.cache(self.links.select("*")), self._hot)

    def rank(
        self, settings: RankSettings = DEFAULTS, start: DataFrame | None = None
    ) -> DataFrame:
        """Rank the stored edges as ``ranking.rank`` does, returning the original vertex ids."""
        dictionary = self.dictionary
        if dictionary is not None and start is not None:
            start = encoding.encode_ranks(start, dictionary)
        with self.laid_out() as (graph, routes):
            rank_iterator = rank_iterations(graph, settings, start, routes=routes)
            ranks = get_ranks_after(settings.iterations, rank_iterator)
        return (
            ranks
            if dictionary is None
            else encoding.decode_ranks(ranks, dictionary).drop("vertex_no")
        )


def store_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
) -> StoredGraph:
    """Build a store from the edge lists at ``source``, handling bad lines as in ``text_jobs``."""
    require_path_absent(spark, output)
    options = {
        "comment": comment,
        "strict": strict,
        "quarantine": quarantine_path(output),
    }
    with transient():
        return StoredGraph.write(
            read_edge_list(spark, source, parse_once=True, **options), output
        )


def rank_store(
    spark: SparkSession,
    source: str,
    prefix: str,
    settings: RankSettings = DEFAULTS,
    *,
    single_file: bool = False,
) -> str:
    """Rank the graph stored at ``source``, write the ranking and return its path."""
    output = ranking_path(prefix)
    require_path_absent(spark, output)
    with transient():
        write_ranking(
            StoredGraph(spark, source).rank(settings), output, single_file=single_file
        )
    return output
