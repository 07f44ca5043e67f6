"""Backward residual push for large graphs, without storing or shuffling small residuals.

The error bound depends only on the remaining residuals, so pushes can use any order and amounts.
Each trace is therefore stored as its *pushes* ``(traced, id, amount, is_start)``, about a tenth as
many rows as its residuals. Pushes first propagate along individual paths whose weight exceeds a
threshold. A *residual check* then collects the source lists of a trace's pushes in one task and
sums every residual. If low-weight paths add up to a residual above the threshold, the trace
resumes from that vertex.

The threshold accounts for infinite walks, but residuals never propagate to a dangling vertex. If
only a fraction p of a vertex's edges avoids dangling vertices, its threshold can be multiplied by
``(1 - damping * p) / (1 - damping)``. By induction over the walks, this slack factor (the
``leeway`` column) preserves the error bound.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.operators.graph import with_copies
from linkrank.operators.iteration import build_transition_matrix
from linkrank.operators.layout import LOOP_SETTINGS, Layout, task_count
from linkrank.operators.lineage import (
    RollingCheckpoint,
    checkpoint,
    materialize,
    materialize_with_metrics,
    tidy,
)
from linkrank.operators.skew import lookup_endpoint
from linkrank.operators.tiles import Inbox, PartitionState
from linkrank.session import session_settings

# Follow paths down to these fractions of the residual threshold, so most traces pass the check.
FIRST_DEPTH, LATER_DEPTH = 0.9, 0.5
# Fraction of the error budget reserved for rounding, as weights and intakes are single precision.
ROUNDING_TOLERANCE = 1e-3
LIST_LINKS = 1024
# Slack is stored as a byte, rounded down to a multiple of 1 / SLACK_UNIT.
SLACK_UNIT = 16
PUSHES_PER_GROUP = 20_000
# Size of a push with its source list, measured in (id, value) rows.
ROWS_PER_PUSH = 12
PUSHES_PER_JOB = 50_000_000
INTAKE_STRIDE = 3


def _build_intake_state(intakes: np.ndarray, out_degrees: np.ndarray) -> PartitionState:
    messages = np.where(out_degrees > 0, intakes / np.maximum(out_degrees, 1), 0)
    return PartitionState(messages.astype(np.float32), intakes.astype(np.float32))


@tidy
def tiled_intakes(graph: Layout, damping: float, tolerance: float) -> DataFrame:
    """Return ``(id, intake)``, underestimated with a relative error of at most ``tolerance``.

    If walks of k to 2k - 1 steps add at most a fraction q to any intake, then all longer walks
    add at most q^2 + q^3 + ...
    """
    tiles, out_degrees, *_ = build_transition_matrix(graph)
    grid = tiles.grid
    checkpoints = RollingCheckpoint()
    packed_degrees = graph.cache(
        grid.kept(grid.pack(out_degrees, lambda values: PartitionState(kept=values)))
    )

    def update_intakes(inbox: Inbox, degrees: np.ndarray) -> PartitionState:
        return _build_intake_state(1 + damping * inbox.folded(1), degrees)

    def count_unconverged(intakes: np.ndarray) -> int:
        gain = intakes[1] / intakes[0] - 1
        return np.count_nonzero(gain**2 > tolerance * (1 - gain))

    state = checkpoint(
        grid.pack(
            out_degrees,
            lambda degrees: _build_intake_state(np.ones(degrees.shape), degrees),
        )
    )
    snapshots = {}
    for num_terms in count(2):
        next_state = tiles.step(state, update_intakes, packed_degrees)
        if num_terms % INTAKE_STRIDE:
            state, _ = checkpoints.save(next_state)
            continue
        state = snapshots[num_terms] = checkpoint(next_state)
        if num_terms % 2 == 0 and not grid.total(
            [snapshots[num_terms // 2], state], count_unconverged
        ):
            return grid.unpack([state], ["intake"])


def _compute_slack(graph: Layout, damping: float) -> DataFrame:
    """Return each vertex's slack factor as ``(id, out_degree, leeway)``."""
    dangling_vertices = graph.vertices.filter("out_degree = 0").select("id")
    dangling_edges = lookup_endpoint(
        with_copies(graph.edges), dangling_vertices, "dst", "semi"
    )
    dangling_edges = dangling_edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("copies").alias("lost")
    )
    gain = coalesce_zero(F.try_divide("lost", "out_degree")) * (damping / (1 - damping))
    slack = (
        F.least(F.floor((1 + gain) * SLACK_UNIT), F.lit(127))
        .cast("byte")
        .alias("leeway")
    )
    return graph.vertices.join(dangling_edges, "id", "left").select(
        "id", "out_degree", slack
    )


def _incoming_links(
    graph: Layout, intakes: DataFrame, damping: float, min_push: float
) -> DataFrame:
    """Return ``(id, chunk, src, leeway, weight)``: each vertex's damped in-edges, in chunks.

    A vertex's residual never exceeds ``1 / (1 - damping)`` divided by its intake, so hubs where
    even twice that bound is below ``min_push`` are excluded.
    """
    is_pushable = F.col("intake") * (min_push * (1 - damping)) <= 2
    num_chunks = (
        F.when(is_pushable, F.ceil(F.col("in_rows") / LIST_LINKS))
        .otherwise(0)
        .alias("chunks")
    )
    hubs = graph.vertices.filter(F.col("in_rows") > LIST_LINKS).join(intakes, "id")
    hubs = materialize(hubs.select("id", num_chunks))
    edges = lookup_endpoint(with_copies(graph.edges), hubs, "dst", "left").filter(
        "NOT dst_chunks <=> 0"
    )
    sources = _compute_slack(graph, damping).hint("shuffle_hash")
    return lookup_endpoint(edges, sources, "src", keys_like=graph.edges).selectExpr(
        "dst AS id",
        "int(pmod(xxhash64(src), coalesce(dst_chunks, 1))) AS chunk",
        "src",
        "src_leeway AS leeway",
        f"{damping!r}D * copies / greatest(src_out_degree, 1) AS weight",
    )


def _build_source_lists(links: DataFrame) -> DataFrame:
    """Return ``(id, is_first, sources, leeways, weights)`` per chunk, partitioned by ``id``."""
    pairs = links.repartition("id").groupBy("id", "chunk", "src", "leeway")
    array_columns = {"src": "sources", "leeway": "leeways", "weight": "weights"}
    lists = (
        pairs.agg(F.expr("float(sum(weight)) AS weight"))
        .groupBy("id", "chunk")
        .agg(
            *[
                F.collect_list(column).alias(alias)
                for column, alias in array_columns.items()
            ]
        )
    )
    is_first = "row_number() OVER (PARTITION BY id ORDER BY chunk) = 1 AS is_first"
    return lists.selectExpr("id", is_first, *array_columns.values())


def _propagate_pushes(
    due: DataFrame, lists: DataFrame, min_push: float
) -> tuple[DataFrame, int]:
    """Return the ``due`` pushes plus their downstream pushes above ``min_push``, and the count."""
    levels, total_pushes = [], 0
    while True:
        level, metrics = materialize_with_metrics(due, F.count("*").alias("pushes"))
        levels.append(level)
        total_pushes += metrics["pushes"]
        if not metrics["pushes"]:
            return reduce(DataFrame.union, levels), total_pushes
        due = (
            lists.join(level.hint("shuffle_hash"), "id")
            .selectExpr("*", "posexplode(weights) AS (at, weight)")
            .filter(f"amount * weight > {min_push / SLACK_UNIT!r}D * leeways[at]")
            .selectExpr(
                "traced",
                "sources[at] id",
                "amount * weight AS amount",
                "false is_start",
            )
        )


def _check_residuals(due: float, listed: float, pushes: pa.Table) -> pa.Table:
    """Return shares of at least ``listed`` for converged traces, and next pushes for the rest."""
    traced = pushes["traced"].combine_chunks().dictionary_encode()
    sources, weights = (
        pushes[name].combine_chunks() for name in ("sources", "weights")
    )
    ids = pa.concat_arrays(
        [*pushes["id"].chunks, sources.flatten()]
    ).dictionary_encode()
    row_indices = pc.list_parent_indices(sources).to_numpy()
    trace_indices = traced.indices.to_numpy()
    amounts = pushes["amount"].to_numpy().astype(np.float64)
    propagated = amounts[row_indices] * weights.flatten().to_numpy()
    pushed = amounts * pushes["is_first"].to_numpy()
    initial = pushed * pushes["is_start"].to_numpy()

    pair_keys = (
        np.r_[trace_indices, trace_indices[row_indices]].astype(np.int64) << 32
        | ids.indices.to_numpy()
    )
    pair_keys, pair_indices = np.unique(pair_keys, return_inverse=True)
    shares = np.bincount(pair_indices, np.r_[initial, propagated])
    residuals = shares - np.bincount(
        pair_indices[: len(pushed)], pushed, len(pair_keys)
    )
    thresholds = np.full(len(pair_keys), due)
    unit = due / SLACK_UNIT
    thresholds[pair_indices[len(pushed) :]] = (
        pc.list_flatten(pushes["leeways"]).to_numpy() * unit
    )
    is_open = np.isin(pair_keys >> 32, pair_keys[residuals > thresholds] >> 32)
    selected = np.flatnonzero(
        np.where(is_open, residuals > thresholds * LATER_DEPTH, shares >= listed)
    )
    columns = {
        "traced": traced.dictionary.take(pair_keys[selected] >> 32),
        "id": ids.dictionary.take(pair_keys[selected] & 0xFFFFFFFF),
        "amount": np.where(is_open[selected], residuals[selected], shares[selected]),
        "is_open": is_open[selected],
    }
    return pa.table(columns)


def _audited(
    pushes: DataFrame, size: int, lists: DataFrame, due: float, listed: float
) -> DataFrame:
    """Run ``_check_residuals`` on ``size`` pushes, in groups, tasks and jobs of bounded size."""
    num_jobs, results = size // PUSHES_PER_JOB + 1, []
    num_tasks = task_count(pushes.sparkSession, size * ROWS_PER_PUSH // num_jobs)
    num_groups = num_tasks * (size // (num_jobs * num_tasks * PUSHES_PER_GROUP) + 1)
    schema = pushes.selectExpr("traced", "id", "0D AS amount", "true AS is_open").schema
    for job_index in range(num_jobs):
        grouped = (
            pushes.filter(F.pmod(F.hash("traced"), F.lit(num_jobs)) == job_index)
            .hint("shuffle_hash")
            .join(lists, "id", "left")
            .fillna(True, ["is_first"])
            .withColumn(
                "group", F.pmod(F.xxhash64("traced"), F.lit(num_groups)).cast("int")
            )
            .repartitionById(num_tasks, "group")
            .groupBy("group")
        )
        checked = grouped.applyInArrow(
            lambda group: _check_residuals(due, listed, group), schema
        )
        results.append(materialize(checked))
    return reduce(DataFrame.union, results)


def trace_origin_shares(
    graph: Layout, intakes: DataFrame, damping: float, due: float, listed: float
) -> DataFrame:
    """Return ``(id, origin, share_estimate)`` for shares of at least ``listed``.

    ``due`` is the residual threshold. Call this after the graph's ``laid_out`` block has exited.
    """
    due *= 1 - ROUNDING_TOLERANCE
    min_push = min(due * LATER_DEPTH, listed)
    links = _incoming_links(graph, intakes, damping, min_push)
    initial_pushes = intakes.filter(1 / F.col("intake") >= min_push).selectExpr(
        "id AS traced", "id", "float(1 / intake) AS amount", "true AS is_start"
    )
    settings = {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": graph.tasks}
    with session_settings(intakes.sparkSession, settings):
        lists = checkpoint(_build_source_lists(links))
        converged = []
        pushes, num_pushes = _propagate_pushes(initial_pushes, lists, due * FIRST_DEPTH)
        while True:
            checked = _audited(pushes, num_pushes, lists, due, listed)
            converged.append(checked.filter("NOT is_open").drop("is_open"))
            pending_pushes = checked.filter("is_open").selectExpr(
                "traced", "id", "float(amount) AS amount", "false AS is_start"
            )
            new_pushes, num_pushes = _propagate_pushes(
                pending_pushes, lists, due * LATER_DEPTH
            )
            if not num_pushes:
                return reduce(DataFrame.union, converged).toDF(
                    "id", "origin", "share_estimate"
                )
            unconverged = (
                pending_pushes.select("traced").distinct().hint("shuffle_hash")
            )
            pushes, metrics = materialize_with_metrics(
                pushes.join(unconverged, "traced", "semi").union(new_pushes),
                F.count("*").alias("size"),
            )
            num_pushes = metrics["size"]
