"""Apply the crawler's change feed to the link graph.

A *link state* is ``(src, dst, copies, seen_at, change_id)``: a pair's edge count and the report it
came from. For a full crawl the last two columns are null, which sorts before every report. Pairs
with 0 copies are kept as tombstones, so a late-arriving older report cannot restore them.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.functions.utc import utc_week
from linkrank.operators.graph import is_valid_edge, link_counts
from linkrank.operators.ordering import paginate_rows

LINK_STATE_COLUMNS = ("src", "dst", "copies", "seen_at", "change_id")


def is_valid_report() -> Column:
    """Check that a feed row has a valid edge, a timestamp and a non-negative count; never null."""
    copies = F.col("copies")
    return (
        is_valid_edge()
        & F.col("seen_at").isNotNull()
        & copies.isNotNull()
        & (copies >= 0)
    )


def _recency_key() -> Column:
    return F.struct("seen_at", "change_id", "copies")


def init_link_states(edge_counts: DataFrame) -> DataFrame:
    """Convert per-pair edge counts to link states with null ``seen_at`` and ``change_id``."""
    return edge_counts.selectExpr(
        "*", "timestamp(NULL) AS seen_at", "bigint(NULL) AS change_id"
    )


def build_crawl_states(edges: DataFrame) -> DataFrame:
    """Return the link states of a full crawl."""
    return init_link_states(link_counts(edges))


def latest_states(states: DataFrame) -> DataFrame:
    """Keep each pair's latest state or report, by ``seen_at`` and then ``change_id``.

    Using max allows partial aggregation before the shuffle and is unaffected by duplicate or
    out-of-order delivery.
    """
    latest = states.groupBy("src", "dst").agg(F.max(_recency_key()).alias("latest"))
    return latest.select("src", "dst", "latest.*").select(*LINK_STATE_COLUMNS)


def apply_reports(states: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert the reports into the link states. The operation is idempotent."""
    return latest_states(states.unionByName(reports.select(*LINK_STATE_COLUMNS)))


def compute_edge_count_deltas(states: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``(src, dst, copies)``: the change in each pair's edge count due to the reports."""
    stored = states.withColumn("is_stored", F.lit(True))
    combined = stored.unionByName(reports, allowMissingColumns=True)
    new_count = F.max(_recency_key())["copies"]
    old_count = F.max(F.when(F.col("is_stored"), _recency_key()))["copies"]
    return combined.groupBy("src", "dst").agg(
        (new_count - coalesce_zero(old_count)).alias("copies")
    )


def live_edges(states: DataFrame) -> DataFrame:
    """Return ``(src, dst, copies)`` for the pairs with at least one edge."""
    return states.filter("copies > 0").select("src", "dst", "copies")


def apply_reports_to_crawl(crawl: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the ``live_edges`` of a crawl after applying the reports, shuffling the crawl once.

    Most pairs have no reports and are excluded from the sort.
    """
    reported = latest_states(reports).selectExpr("src", "dst", "copies AS reported")
    joined = link_counts(crawl).join(
        reported.hint("shuffle_hash"), ["src", "dst"], "full"
    )
    return live_edges(joined.withColumn("copies", F.coalesce("reported", "copies")))


def report_weeks(reports: DataFrame) -> Iterator[date]:
    """Return the Monday of each UTC week that has reports, in order."""
    weeks = reports.select(utc_week(F.col("seen_at")).alias("monday")).distinct()
    return (week.monday for week in paginate_rows(weeks, "monday"))


def week_column(monday: date) -> str:
    """Return the column name that ``count_edges_by_week`` uses for a week."""
    return f"week_{monday:%Y_%m_%d}"


def count_edges_by_week(
    states: DataFrame, reports: DataFrame, mondays: Sequence[date]
) -> DataFrame:
    """Return ``(src, dst)`` with the pair's edge count at the end of each given week.

    Most pairs have no reports and are excluded from the sort.
    """
    has_timestamp = F.col("seen_at").isNotNull()
    week = utc_week(F.col("seen_at"))
    crawled = states.filter(~has_timestamp).select("src", "dst", "copies")
    all_reports = states.filter(has_timestamp).unionByName(
        reports.select(*LINK_STATE_COLUMNS)
    )

    def count_at_week_end(monday: date) -> Column:
        return F.max(F.when(week <= monday, _recency_key()))["copies"].alias(
            week_column(monday)
        )

    reported = all_reports.groupBy("src", "dst").agg(*map(count_at_week_end, mondays))
    joined = crawled.join(reported.hint("shuffle_hash"), ["src", "dst"], "full")
    weekly_counts = [
        coalesce_zero(F.coalesce(name, "copies")).alias(name)
        for name in map(week_column, mondays)
    ]
    return joined.select("src", "dst", *weekly_counts)
