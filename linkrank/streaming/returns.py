"""A streaming job that detects reciprocal links, a sign of link exchange schemes.

A stream-stream self-join would enumerate every pair of opposite-direction reports and require a
watermark that drops late data. This job avoids both: the match count is the product of the two
per-direction counts, and the closest match is always between reports adjacent in event time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.utc import SECONDS_PER_HOUR
from linkrank.operators.lineage import ScratchTables
from linkrank.streaming.activity import filter_link_observations
from linkrank.streaming.batch_table import BatchTable
from linkrank.streaming.job import FEED_SCHEMA, StreamJob
from linkrank.streaming.links import hash_bucket, filter_to_affected_buckets

PAIR_KEYS = ["id_a", "id_b"]
MICROS_PER_HOUR = SECONDS_PER_HOUR * 10**6


def _sort_by_bucket(seen: DataFrame) -> DataFrame:
    return seen.orderBy("bucket", *PAIR_KEYS, "micros", "change_id")


def _merge_pair_stats(pairs: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("ups", "downs")]
    minima = [F.min(name).alias(name) for name in ("first_up", "first_down", "gap")]
    return pairs.groupBy(*PAIR_KEYS).agg(*sums, *minima)


def _compute_reciprocal_gaps(seen: DataFrame) -> DataFrame:
    """Return candidate gaps between opposite-direction observations, including each pair's minimum.

    Observations are sorted within each hour, and only the first and last of an hour are compared
    across hours, so no single task receives all observations of a hot pair.
    """
    directions_by_time = seen.groupBy(*PAIR_KEYS, "micros").agg(
        F.bool_or("goes_up").alias("up"), F.bool_or(~F.col("goes_up")).alias("down")
    )

    def with_gaps(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*PAIR_KEYS, *partition_columns).orderBy("micros")
        prev_up, prev_down, prev_micros = (
            F.lag(name).over(window) for name in ("up", "down", "micros")
        )
        direction_changed = (F.col("up") & prev_down) | (F.col("down") & prev_up)
        gap = F.when(F.expr("up AND down"), 0).when(
            direction_changed, F.col("micros") - prev_micros
        )
        is_boundary = prev_micros.isNull() | F.lead("micros").over(window).isNull()
        return df.withColumns({"gap": gap, "is_outermost": is_boundary})

    hourly_gaps = with_gaps(
        directions_by_time.withColumn("hour", F.expr(f"micros DIV {MICROS_PER_HOUR}")),
        "hour",
    )
    return (
        hourly_gaps.union(with_gaps(hourly_gaps.filter("is_outermost")))
        .select(*PAIR_KEYS, "gap")
        .dropna()
    )


class ReciprocalLinks(StreamJob):
    """Maintains one row for each pair of pages observed linking to each other.

    The result is ``(id_a, id_b, match_count, least_gap_micros, within_hour, returned_at)``: the
    number of opposite-direction report pairs, their minimum time gap, whether that gap is at most
    an hour, and when the link was first reciprocated. Removals do not retract earlier reports.

    Observations are stored in a table rather than the executors' state store. Each batch reads only
    the buckets of the affected pairs and writes only its deltas.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.seen = BatchTable(spark, f"{output}/sightings", _sort_by_bucket)
        empty_feed = spark.range(0).selectExpr(
            f"cast(NULL AS struct<{FEED_SCHEMA}>) AS report"
        )
        self.seen.seed(self.transform(empty_feed.select("report.*")))
        self.pairs = BatchTable(spark, f"{output}/pairs", _merge_pair_stats)

    def transform(self, source: DataFrame) -> DataFrame:
        observations = filter_link_observations(source).selectExpr(
            "least(src, dst) AS id_a",
            "greatest(src, dst) AS id_b",
            "change_id",
            "src < dst AS goes_up",
            "unix_micros(seen_at) AS micros",
        )
        return observations.select("*", hash_bucket(*PAIR_KEYS))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchTables() as scratch:
            incoming = scratch.keep(batch.distinct())
            affected = filter_to_affected_buckets(
                self.seen.unmerged(batch_id - 1), incoming
            )
            existing = scratch.keep(
                affected.join(incoming.select(PAIR_KEYS).distinct(), PAIR_KEYS, "semi")
            )
            deduplicated = incoming.join(existing, [*PAIR_KEYS, "change_id"], "anti")
            inserted = self.seen.add(batch_id, _sort_by_bucket(deduplicated))
            pair_stats = inserted.selectExpr(
                *PAIR_KEYS,
                "bigint(goes_up) AS ups",
                "bigint(NOT goes_up) AS downs",
                "if(goes_up, micros, NULL) AS first_up",
                "if(goes_up, NULL, micros) AS first_down",
            )
            gaps = _compute_reciprocal_gaps(existing.unionByName(inserted))
            self.pairs.add(
                batch_id,
                _merge_pair_stats(
                    pair_stats.unionByName(gaps, allowMissingColumns=True)
                ),
            )

    def read(self) -> DataFrame:
        return (
            self.pairs.read()
            .filter("ups > 0 AND downs > 0")
            .selectExpr(
                *PAIR_KEYS,
                "ups * downs AS match_count",
                "gap AS least_gap_micros",
                f"gap <= {MICROS_PER_HOUR} AS within_hour",
                "timestamp_micros(greatest(first_up, first_down)) AS returned_at",
            )
        )
