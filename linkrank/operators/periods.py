"""Link history (SCD Type 2): the validity periods in which a pair's edge count was constant.

Each pair's reports are sorted within hourly buckets, and only the hourly summaries are sorted
across buckets. This keeps a hot pair that dominates the feed from being shuffled to a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.functions.utc import utc_hour
from linkrank.operators.graph import link_counts
from linkrank.operators.lineage import materialize

PAIR = ["src", "dst"]
# Sentinel hour that sorts first. The crawl is treated as a report in it, with a null timestamp.
CRAWL_HOUR = -(2**63)


def _build_hourly_events(snapshot: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``(src, dst, hour, seen_at, copies, opens)``: each hour's first state and changes."""
    deduplicated = reports.groupBy(*PAIR, "seen_at").agg(
        F.expr("max_by(copies, change_id) AS copies")
    )
    states = deduplicated.withColumn(
        "hour", F.unix_seconds(utc_hour(F.col("seen_at")))
    ).unionByName(
        snapshot.withColumn("hour", F.lit(CRAWL_HOUR)), allowMissingColumns=True
    )
    prev_copies = F.lag("copies").over(
        Window.partitionBy(*PAIR, "hour").orderBy("seen_at")
    )
    changes = states.withColumn("before", prev_copies).filter("NOT before <=> copies")
    return changes.withColumn("opens", F.isnull("before")).drop("before")


def _summarize_hours(events: DataFrame) -> DataFrame:
    """Return each hour's opening-change flag, prior period count and next change time, per pair."""
    hourly = events.groupBy(*PAIR, "hour").agg(
        F.expr("max(if(opens, copies, NULL)) AS first_copies"),
        F.expr("max_by(copies, coalesce(unix_micros(seen_at), 0)) AS last_copies"),
        F.expr("min(seen_at) AS first_at"),
        F.expr("min(if(opens, NULL, seen_at)) AS second_at"),
        F.expr("count_if(NOT opens AND copies > 0) AS inner_periods"),
    )
    asc_window, desc_window = (
        Window.partitionBy(*PAIR).orderBy(order("hour")) for order in (F.asc, F.desc)
    )
    preceding = (Window.unboundedPreceding, -1)
    opens_with_change = F.col("first_copies") != F.lag("last_copies", 1, 0).over(
        asc_window
    )
    period_count = F.expr("inner_periods + int(opens_with_change AND first_copies > 0)")
    first_change = F.expr("if(opens_with_change, first_at, second_at)")
    return hourly.withColumn("opens_with_change", opens_with_change).select(
        *PAIR,
        "hour",
        "opens_with_change",
        coalesce_zero(
            F.sum(period_count).over(asc_window.rowsBetween(*preceding))
        ).alias("earlier_periods"),
        F.last(first_change, True)
        .over(desc_window.rowsBetween(*preceding))
        .alias("next_change"),
    )


def link_periods(edges: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``(src, dst, period_no, copies, valid_from, valid_to)`` from a crawl and its reports.

    Periods are maximal half-open intervals ``[valid_from, valid_to)``. ``valid_from`` is null if
    the period began with the crawl, and ``valid_to`` is null if it is still current. Intervals
    without an edge have no row. A pair's reports with the same timestamp are deduplicated by
    highest ``change_id``, so redelivery is idempotent.
    """
    reported_pairs = (
        reports.select(*PAIR).distinct().withColumn("is_reported", F.lit(True))
    )
    snapshot = materialize(link_counts(edges).join(reported_pairs, PAIR, "left"))
    events = materialize(
        _build_hourly_events(
            snapshot.filter("is_reported").drop("is_reported"), reports
        )
    )
    hour_window = Window.partitionBy(*PAIR, "hour").orderBy("seen_at")
    changes = events.join(_summarize_hours(events), [*PAIR, "hour"]).filter(
        "opens_with_change OR NOT opens"
    )
    running_period_count = F.count_if(F.col("copies") > 0).over(hour_window)
    periods = changes.select(
        *PAIR,
        (F.col("earlier_periods") + running_period_count).alias("period_no"),
        "copies",
        F.col("seen_at").alias("valid_from"),
        F.coalesce(F.lead("seen_at").over(hour_window), "next_change").alias(
            "valid_to"
        ),
    )
    # Most pairs have no reports, so they bypass the sort.
    unreported = snapshot.filter("is_reported IS NULL").selectExpr(
        *PAIR, "1L AS period_no", "copies"
    )
    return periods.filter("copies > 0").unionByName(
        unreported, allowMissingColumns=True
    )


def links_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the graph as ``(src, dst, copies)``."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_valid = (start.isNull() | (start <= as_of)) & (end.isNull() | (end > as_of))
    return periods.filter(is_valid).select(*PAIR, "copies")
