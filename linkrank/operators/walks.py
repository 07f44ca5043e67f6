"""Random walks whose cost scales with the number of walkers, regardless of vertex degree."""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.chance import uniform_draw
from linkrank.functions.totals import total
from linkrank.operators.graph import explode_edge_copies
from linkrank.operators.layout import ROW_BYTES, Layout, laid_out, task_count
from linkrank.operators.lineage import checkpoint_with_metrics, materialize, tidy
from linkrank.operators.ordering import with_positions
from linkrank.operators.skew import HotKeys, hot_key_threshold
from linkrank.session import session_settings, get_shuffle_partitions
from linkrank.settings import DEFAULTS

STEPS_PER_CHECKPOINT = 3
WALKER_BYTES = 40


class EdgeSlots(NamedTuple):
    """Edge rows indexed with a contiguous range per source, so that a join can select one.

    Attributes:
        edges: the edge rows with their ``slot`` index.
        spans: ``(id, first_slot, slot_count)`` for every source.
    """

    edges: DataFrame
    spans: DataFrame


def assign_slots(edges: DataFrame) -> EdgeSlots:
    """Number the edge rows by a range sort, which spreads a hot source over many tasks."""
    numbered = with_positions(edges, ["src", "dst"]).withColumnRenamed(
        "position", "slot"
    )
    spans = numbered.groupBy(F.col("src").alias("id")).agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("slot_count")
    )
    return EdgeSlots(numbered, spans)


def sample_slots(df: DataFrame, sample_size: Column, offset: Column) -> DataFrame:
    """Explode each row's span into ``sample_size`` sampled slots, adding ``picks`` and ``slot``.

    Uses systematic sampling from a random ``offset`` in [0, 1): each slot is equally likely, none
    is selected twice, and a span with at most ``sample_size`` slots is selected in full.
    """
    slot = F.expr(
        "first_slot + (pick * slot_count + floor(offset * slot_count)) DIV picks"
    )
    return (
        df.withColumns(
            {"picks": F.least(sample_size, F.col("slot_count")), "offset": offset}
        )
        .filter("picks > 0 AND slot_count > 0")
        .selectExpr("*", "explode(sequence(0L, picks - 1)) AS pick")
        .withColumn("slot", slot)
    )


def _estimate_hot_slots(
    graph: Layout, spans: DataFrame, origins: int, walkers: int
) -> HotKeys:
    """Estimate from each source's in-degree which slots many origins will use at once."""
    rows_per_task = origins * walkers / graph.tasks
    if origins < hot_key_threshold(rows_per_task):
        return HotKeys()
    expected_walkers = F.col("in_rows") / graph.edge_rows * (origins * walkers)
    hot_slots = (
        graph.vertices.join(spans, "id")
        .withColumn(
            "rows", F.least(F.lit(origins), expected_walkers / F.col("slot_count"))
        )
        .filter(F.col("rows") >= hot_key_threshold(rows_per_task))
        .selectExpr(
            "explode(sequence(first_slot, first_slot + slot_count - 1))", "rows"
        )
    )
    return HotKeys.among(hot_slots, rows_per_task)


class _SlotTargets:
    """A cached lookup table from each slot to its target vertex and that vertex's span."""

    def __init__(self, graph: Layout, slots: EdgeSlots, hot_keys: HotKeys) -> None:
        slot_targets = graph.at_target(slots.edges, slots.spans, "left").selectExpr(
            "slot",
            "dst AS id",
            "dst_first_slot AS first_slot",
            "dst_slot_count AS slot_count",
        )
        self._hot = hot_keys
        self._key = hot_keys.join_columns("slot")
        self._exits = graph.cache(
            hot_keys.copy(slot_targets, "slot").repartition(graph.tasks, *self._key)
        )

    def follow(self, sampled_slots: DataFrame) -> DataFrame:
        """Join on ``slot`` to add the target vertex's ``id`` and span."""
        return self._exits.join(
            self._hot.deal(sampled_slots, "slot").hint("shuffle_hash"), self._key
        )


def _move(walkers: DataFrame, slot_targets: _SlotTargets, damping: float) -> DataFrame:
    """Advance a ``damping`` fraction of the walkers, stochastically rounding counts below 1."""
    outgoing_walkers = F.col("walkers") * damping
    seed_columns = [F.col(name) for name in ("origin", "id", "step")]
    sample_size = F.when(outgoing_walkers >= 1, F.ceil(outgoing_walkers)).otherwise(
        (uniform_draw(*seed_columns) < outgoing_walkers).cast("long")
    )
    sampled_slots = sample_slots(
        walkers, sample_size, uniform_draw(*seed_columns, F.lit("slot"))
    ).select(
        "slot",
        "origin",
        (F.col("step") + 1).alias("step"),
        (F.greatest(outgoing_walkers, F.lit(1.0)) / F.col("picks")).alias("walkers"),
    )
    return (
        slot_targets.follow(sampled_slots)
        .groupBy("origin", "step", "id", "first_slot", "slot_count")
        .agg(F.sum("walkers").alias("walkers"))
    )


def _simulate_walks(
    walkers: DataFrame, slot_targets: _SlotTargets, damping: float
) -> Iterator[DataFrame]:
    """Yield the walker positions after each step, in checkpointed batches, until all walks end.

    Most steps have few active walkers, so the shuffle partition count is scaled down to match.
    """
    spark = walkers.sparkSession
    num_partitions = max_partitions = get_shuffle_partitions(spark)
    for step in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        step_dfs = [
            walkers := _move(walkers, slot_targets, damping)
            for _ in range(STEPS_PER_CHECKPOINT)
        ]
        is_last_step = F.col("step") == step
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            checkpointed, metrics = checkpoint_with_metrics(
                reduce(DataFrame.union, step_dfs),
                total(F.ceil("walkers"), is_last_step).alias("left"),
            )
        yield checkpointed
        if not metrics["left"]:
            return
        walkers = checkpointed.filter(is_last_step)
        num_partitions = min(
            max_partitions,
            task_count(spark, metrics["left"] * WALKER_BYTES // ROW_BYTES),
        )


@tidy
def related_vertices(
    edges: DataFrame,
    origins: DataFrame,
    min_score: float = 0.02,
    *,
    damping: float = DEFAULTS.damping,
    walkers: int = 256,
) -> DataFrame:
    """Estimate personalised PageRank for each origin using random walks with restart.

    Walkers on the same vertex are aggregated into one row and split evenly over its links. Sampling
    is only used where there are fewer walkers than links, which is unbiased and has far lower
    variance than independent walks. An origin never has more than ``2 * walkers`` rows per step.
    The walker count decays geometrically, and the run continues until it reaches zero.

    Returns:
        ``(origin, id, score_estimate)`` for the other vertices that score at least ``min_score``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"walkers die out only with a damping below 1, not {damping}")
    slots = assign_slots(explode_edge_copies(edges))
    slots = EdgeSlots(slots.edges, materialize(slots.spans))
    initial_walkers, metrics = checkpoint_with_metrics(
        slots.spans.join(origins.select("id").distinct(), "id").selectExpr(
            "id AS origin", "0 AS step", "*", f"{walkers}D AS walkers"
        ),
        F.count("*").alias("origins"),
    )
    origin_count = metrics["origins"]
    with laid_out(slots.edges, origin_count * walkers, WALKER_BYTES) as graph:
        slot_targets = _SlotTargets(
            graph, slots, _estimate_hot_slots(graph, slots.spans, origin_count, walkers)
        )
        step_dfs = [
            initial_walkers,
            *_simulate_walks(initial_walkers, slot_targets, damping),
        ]

    visits = (
        reduce(DataFrame.unionByName, step_dfs)
        .repartition("origin")
        .groupBy("origin", "id")
    )
    visit_share = F.expr(
        "walkers / sum(walkers) OVER (PARTITION BY origin) AS score_estimate"
    )
    scores = visits.agg(F.sum("walkers").alias("walkers")).select(
        "origin", "id", visit_share
    )
    return scores.filter(f"id != origin AND score_estimate >= {min_score!r}D")
