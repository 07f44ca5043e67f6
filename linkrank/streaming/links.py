"""Streaming jobs that incrementally maintain the graph's edges, degrees and ranking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import changes
from linkrank.operators.convergence import refresh
from linkrank.operators.graph import degrees, link_counts, with_copies
from linkrank.operators.lineage import transient
from linkrank.operators.sizing import small_tasks
from linkrank.sources.edge_list import parse_edges
from linkrank.sources.quarantine import validate_rows
from linkrank.sources.stored import VersionedTable
from linkrank.streaming.batch_table import SEED_BATCH_ID, BatchTable, make_sum_merge
from linkrank.streaming.job import StreamJob

NUM_BUCKETS = 4096


class EdgeFiles(StreamJob):
    """Maintains ``(src, dst, copies)`` counts across all ingested edge-list files."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.edges = BatchTable(spark, f"{output}/edges", link_counts)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        edges = parse_edges(batch, quarantine=self.quarantine_path(batch_id))
        self.edges.add(batch_id, link_counts(edges))

    def read(self) -> DataFrame:
        return self.edges.read()


class LinkUpserts(StreamJob):
    """Upserts the latest report for each ``(src, dst)`` pair in the feed, including removals."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.links = BatchTable(spark, f"{output}/links", changes.latest_states)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        quarantine = self.quarantine_path(batch_id)
        reports = validate_rows(
            batch, changes.is_valid_report(), "not a report", quarantine=quarantine
        )
        self.links.add(batch_id, changes.latest_states(reports))

    def read(self) -> DataFrame:
        return self.links.read()


def hash_bucket(*id_columns: str) -> Column:
    """Return a ``bucket`` column computed by hashing the given id columns."""
    return F.pmod(
        F.hash(*[F.col(name).cast("long") for name in id_columns]), NUM_BUCKETS
    ).alias("bucket")


def filter_to_affected_buckets(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter a table sorted by ``bucket`` to the buckets present in ``updates``."""
    buckets = [
        str(bucket) for (bucket,) in updates.select("bucket").distinct().collect()
    ]
    return stored.filter(f"bucket IN ({','.join(buckets) or 'NULL'})")


def _merge_and_bucket_states(states: DataFrame) -> DataFrame:
    """Merge link states and sort them by a hash ``bucket`` of their source.

    Readers can then use Parquet statistics to skip unneeded buckets. The sort key also includes
    ``dst``, so even a single very large source is split across many files.
    """
    bucketed = changes.latest_states(states).select("*", hash_bucket("src"))
    return bucketed.orderBy("bucket", "src", "dst")


def _bucket_crawl_edges(crawl: DataFrame) -> DataFrame:
    """Like ``_merge_and_bucket_states`` for a crawl, sorting and counting edges in one shuffle."""
    sort_keys = ["bucket", "src", "dst"]
    partitioned = (
        with_copies(crawl)
        .select("*", hash_bucket("src"))
        .repartitionByRange(*sort_keys)
    )
    states = changes.init_link_states(
        partitioned.groupBy(*sort_keys).agg(F.sum("copies").alias("copies"))
    )
    return states.select(*changes.LINK_STATE_COLUMNS, "bucket").sortWithinPartitions(
        *sort_keys
    )


class IncrementalGraphJob(StreamJob):
    """Base class for jobs that apply the change feed to the link states of a full ``crawl``."""

    def __init__(self, spark: SparkSession, output: str, crawl: DataFrame) -> None:
        super().__init__(spark, output)
        self.links = BatchTable(spark, f"{output}/links", _merge_and_bucket_states)
        with small_tasks(crawl):
            self.links.seed(_bucket_crawl_edges(crawl))

    def transform(self, source: DataFrame) -> DataFrame:
        return source.filter(changes.is_valid_report()).withColumn(
            "copies", F.col("copies").cast("long")
        )

    def touched_states(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Read the link states preceding a batch, only for the buckets its stored reports affect."""
        return filter_to_affected_buckets(self.links.unmerged(batch_id - 1), reports)

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's reports and return the edge count deltas as ``(src, dst, copies)``."""
        reports = self.links.add(batch_id, _merge_and_bucket_states(batch))
        prior_states = self.touched_states(reports, batch_id).join(
            reports, ["src", "dst"], "semi"
        )
        return changes.compute_edge_count_deltas(prior_states, reports)


class LiveDegrees(IncrementalGraphJob):
    """Maintains each page's degrees and flags pages that have lost all their crawled links.

    Each batch reads only the affected buckets and writes only its deltas.
    """

    def __init__(self, spark: SparkSession, output: str, crawl: DataFrame) -> None:
        super().__init__(spark, output, crawl)
        self.degrees = BatchTable(spark, f"{output}/degrees", make_sum_merge("id"))
        self.degrees.seed(
            degrees(crawl).selectExpr(
                "id", "out_degree", "in_degree", "out_degree AS crawled"
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        degree_deltas = degrees(self.apply(batch, batch_id))
        self.degrees.add(
            batch_id,
            degree_deltas.selectExpr("id", "out_degree", "in_degree", "0L AS crawled"),
        )

    def read(self) -> DataFrame:
        return self.degrees.read().selectExpr(
            "id",
            "out_degree",
            "in_degree",
            "crawled > 0 AND out_degree = 0 AS lost_all_links",
        )


class LiveRanks(IncrementalGraphJob):
    """Maintains a complete published ranking within ``max_error`` of the exact one.

    Each batch writes only its edge deltas. Ranking sums them in a shuffle it already needs, so the
    graph is not rewritten. It warm-starts from the previous ranking, so a small batch needs few
    iterations, and a batch that changes no edges needs none.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        crawl: DataFrame,
        max_error: float = 1e-3,
    ) -> None:
        super().__init__(spark, output, crawl)
        self.max_error = max_error
        self.edges = BatchTable(spark, f"{output}/edges", link_counts)
        self.edges.seed(changes.live_edges(self.links.unmerged(SEED_BATCH_ID)))
        self.ranks = VersionedTable(spark, f"{output}/ranks")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        edge_deltas = self.edges.add(
            batch_id, self.apply(batch, batch_id).filter("copies != 0")
        )
        prior_ranks = self.ranks.read() if self.ranks.exists() else None
        if prior_ranks is None or not edge_deltas.isEmpty():
            with transient():
                edges = self.edges.unmerged(batch_id)
                self.ranks.replace(
                    refresh(edges, prior_ranks, self.max_error, may_round=True)
                )

    def read(self) -> DataFrame:
        return self.ranks.read()
