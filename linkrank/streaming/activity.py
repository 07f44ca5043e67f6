"""Streaming aggregations of the change feed by event time, when the crawler saw each link.

Deduplication state lives in Spark's state store, keyed down to the individual report or source,
so even a page that receives a third of the feed does not cause task skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.utc import utc_day, utc_hour
from linkrank.operators.changes import is_valid_report
from linkrank.operators.ordering import order_by_score_desc, top_per_group
from linkrank.operators.skew import lookup_endpoint
from linkrank.streaming.batch_table import BatchTable, make_sum_merge
from linkrank.streaming.job import StreamJob


def _first_occurrences(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task, while an aggregation combines
    them before the shuffle. In a stream, ``current_timestamp`` is the batch time, even on replay.
    """
    only_in_this_batch = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(only_in_this_batch.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def filter_link_observations(feed: DataFrame) -> DataFrame:
    """Filter the feed to valid reports, excluding removals and self-links."""
    return feed.filter(is_valid_report()).filter("copies > 0 AND src != dst")


class HourlyActivity(StreamJob):
    """Counts reports, removals, distinct sources and late-logged reports per UTC hour."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.hours = BatchTable(spark, f"{output}/hours", make_sum_merge("hour_start"))

    def transform(self, source: DataFrame) -> DataFrame:
        # Emit one row for the report and one for its source, so each is deduplicated separately.
        events = source.filter(is_valid_report()).select(
            utc_hour(F.col("seen_at")).alias("hour_start"),
            F.expr(
                """stack(2, change_id, copies = 0, logged_at > seen_at + INTERVAL 1 HOUR, NULL,
                            NULL, NULL, NULL, src) AS (change_id, is_removal, is_late, src)"""
            ),
        )
        return _first_occurrences(events)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour_start").agg(
            F.count("change_id").alias("report_count"),
            F.count_if("is_removal").alias("removal_count"),
            F.count("src").alias("source_count"),
            F.count_if("is_late").alias("late_count"),
        )
        self.hours.add(batch_id, counts)

    def read(self) -> DataFrame:
        return self.hours.read()


class InlinkBursts(StreamJob):
    """Flags pages that many sources link to within an hour, a sign of rank manipulation.

    The one-hour window slides every 15 minutes. The result is ``(window_start, dst, source_count)``.
    """

    def __init__(self, spark: SparkSession, output: str, min_sources: int = 10) -> None:
        super().__init__(spark, output)
        self.min_sources = min_sources
        self.windows = BatchTable(
            spark, f"{output}/windows", make_sum_merge("window_start", "dst")
        )

    def transform(self, source: DataFrame) -> DataFrame:
        window_start = F.window("seen_at", "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )
        return _first_occurrences(
            filter_link_observations(source).select(window_start, "dst", "src")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_sources = batch.groupBy("window_start", "dst").agg(
            F.count("*").alias("source_count")
        )
        self.windows.add(batch_id, new_sources)

    def read(self) -> DataFrame:
        return self.windows.read().filter(F.col("source_count") >= self.min_sources)


class DailyTopTargets(StreamJob):
    """Lists the top ``k`` pages per UTC day by the total rank of that day's distinct sources."""

    def __init__(
        self, spark: SparkSession, output: str, ranks: DataFrame, k: int = 10
    ) -> None:
        super().__init__(spark, output)
        self.ranks = ranks
        self.k = k
        self.scores = BatchTable(
            spark, f"{output}/scores", make_sum_merge("seen_on", "dst")
        )

    def transform(self, source: DataFrame) -> DataFrame:
        seen_on = utc_day(F.col("seen_at")).alias("seen_on")
        return _first_occurrences(
            filter_link_observations(source).select(seen_on, "dst", "src")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Persist the batch so that hot key detection does not rerun the stateful operator.
        batch.persist()
        try:
            ranked = lookup_endpoint(batch, self.ranks, "src")
            score_deltas = ranked.groupBy("seen_on", "dst").agg(
                F.count("*").alias("source_count"), F.sum("src_rank").alias("score")
            )
            self.scores.add(batch_id, score_deltas)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        top_k = top_per_group(
            self.scores.read(), "seen_on", order_by_score_desc("score", "dst"), self.k
        )
        return top_k.select("seen_on", "position", "dst", "source_count", "score")
