"""Detect faults in conversations and compute the minimum-cost edits to repair them for training.

Spark sorts the rows and detects faults. The solver (see ``lattice``) receives only a one-letter
code per row, never the text. A conversation too long for one task is split into chunks, which are
summarized level by level. The path through the top level then determines each chunk's start and
end states. Chunked and unchunked solving produce the same edits.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.llm.common.frames import limit_arrow_batch_size
from linkrank.llm.conversations.lattice import (
    ASSISTANT,
    DELETE,
    EDITS,
    END,
    INSERT,
    KEEP,
    OTHER_ROLE,
    REROLE,
    START,
    SYSTEM,
    UNUSABLE,
    USER,
    EditCosts,
    LatticeSolver,
)
from linkrank.operators.lineage import materialize, materialize_with_metrics
from linkrank.operators.ordering import with_positions
from linkrank.operators.skew import lookup_join
from linkrank.session import get_shuffle_partitions

DEFAULT_COSTS = EditCosts()
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
VALID_ROLE_PAIRS = (SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER)
ROW_ORDER = ("turn", "role", "text")

COUNTS = ("gaps", *FAULTS, "illegal", "cost")
REPORTS_PER_BATCH = 4096


def _detect_faults(rows: DataFrame) -> DataFrame:
    """Add each row's first matching ``fault`` and its lattice ``code``."""
    last_char, fault = F.col("ending"), F.col("fault")
    first_fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~last_char.isin(*SENTENCE_ENDS), TRUNCATED)
    )
    role_code = F.substring("role", 1, 1)
    role_code = F.when(role_code.isin(SYSTEM, USER, ASSISTANT), role_code).otherwise(
        OTHER_ROLE
    )
    code = F.when(fault.isNull(), role_code).when(
        fault == TRUNCATED, F.upper(role_code)
    )
    return rows.withColumn("fault", first_fault).withColumn(
        "code", code.otherwise(UNUSABLE)
    )


def _solve_unchunked(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Add ``position``, ``fault`` and ``trail`` (edit path) for conversations that fit one task."""

    @F.arrow_udf("string")
    def get_edit_path(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        solver = LatticeSolver(costs)
        for code_sequences, positions in batches:
            pairs = zip(code_sequences.to_pylist(), positions.to_pylist())
            yield pa.array(
                [solver.trails(codes)[pos - 1] for codes, pos in pairs], pa.string()
            )

    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order_window = Window.partitionBy("conv_id").orderBy(*ROW_ORDER, "is_repeat")
    full_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = rows.repartition("conv_id").withColumn(
        "is_repeat", F.row_number().over(dedup_window) > 1
    )
    indexed = _detect_faults(flagged).withColumns(
        {
            "position": F.row_number().over(order_window).cast("long"),
            "shape": F.array_join(F.collect_list("code").over(full_window), ""),
        }
    )
    return indexed.withColumn("trail", get_edit_path("shape", "position"))


def _compute_edit_paths(
    layers: DataFrame, max_position: int, stretch_rows: int, costs: EditCosts
) -> DataFrame:
    """Compute edit paths for ``(conv_id, position, code)`` rows numbered up to ``max_position``."""

    @F.arrow_udf("string")
    def summarize_chunks(chunk_codes: pa.Array) -> pa.Array:
        return pa.array(
            map(LatticeSolver(costs).condensed, chunk_codes.to_pylist()), pa.string()
        )

    @F.arrow_udf("array<string>")
    def solve_chunks(chunk_codes: pa.Array, chunk_paths: pa.Array) -> pa.Array:
        solver = LatticeSolver(costs)
        pairs = zip(chunk_codes.to_pylist(), chunk_paths.to_pylist())
        paths = [
            solver.trails(tuple(codes), path[0], path[-1]) for codes, path in pairs
        ]
        return pa.array(paths, pa.list_(pa.string()))

    chunk_key = ["conv_id", "stretch"]
    # Chunks are small but CPU-heavy, so fix the partition count to stop Spark coalescing by size.
    chunks = (
        layers.selectExpr(
            "conv_id", "position", "code", f"position DIV {stretch_rows} AS stretch"
        )
        .repartition(get_shuffle_partitions(layers.sparkSession), *chunk_key)
        .groupBy(*chunk_key)
        .agg(
            F.min("position").alias("first"),
            F.expr("sort_array(collect_list(struct(position, code))).code AS codes"),
        )
    )
    if max_position < stretch_rows:
        bounded_chunks = chunks.withColumn("trail", F.lit(START + END))
    else:
        summaries = materialize(
            chunks.select(*chunk_key, summarize_chunks("codes").alias("code"))
        )
        summaries = summaries.withColumnRenamed("stretch", "position")
        parent_paths = _compute_edit_paths(
            summaries, max_position // stretch_rows, stretch_rows, costs
        )
        bounded_chunks = chunks.join(parent_paths.toDF(*chunk_key, "trail"), chunk_key)
    row_paths = F.posexplode(solve_chunks("codes", "trail")).alias("offset", "inner")
    return bounded_chunks.select("conv_id", "first", row_paths).selectExpr(
        "conv_id", "first + offset AS position", "inner AS trail"
    )


def _solve_in_chunks(
    rows: DataFrame, row_count: int, stretch_rows: int, costs: EditCosts
) -> DataFrame:
    """Like ``_solve_unchunked``, but distribute each conversation's rows across tasks."""
    indexed = with_positions(rows, ["conv_id", *ROW_ORDER])
    by_content = indexed.groupBy("conv_id", "role", F.sha2("text", 256))
    first_seen = by_content.agg(F.min("position").alias("position")).selectExpr(
        "position", "true AS first"
    )
    flagged = indexed.join(first_seen, "position", "left").withColumn(
        "is_repeat", F.isnull("first")
    )
    faults = materialize(
        _detect_faults(flagged).select("conv_id", "position", "fault", "code")
    )
    paths = _compute_edit_paths(faults, row_count, stretch_rows, costs)
    return indexed.join(faults, ["conv_id", "position"]).join(
        paths, ["conv_id", "position"]
    )


def _extract_edits(solved: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode edit paths into one row per edit; inserts inherit no turn, role, text or fault."""
    transitions = F.regexp_extract_all("trail", F.lit(f"[{EDITS}]."), 0)
    edit = F.substring("move", 1, 1)
    state = F.substring("move", 2, 1)
    turn, role, fault = (
        F.when(edit != INSERT, F.col(name)) for name in ("turn", "role", "fault")
    )
    new_role = F.when(state == USER, "user").otherwise("assistant")
    edit_cost = (
        F.when(edit == REROLE, costs.rerole)
        .when(edit == DELETE, costs.delete)
        .when(edit == INSERT, costs.insert)
        .otherwise(0)
    )
    penalty = F.when(
        (fault == TRUNCATED) & (edit != DELETE), costs.truncated
    ).otherwise(0)
    return solved.select("*", F.posexplode(transitions).alias("step", "move")).select(
        "conv_id",
        "position",
        "step",
        turn.alias("turn"),
        role.alias("role"),
        F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text"),
        fault.alias("fault"),
        edit.alias("edit"),
        F.when(edit == KEEP, role)
        .when(edit != DELETE, new_role)
        .alias("repaired_role"),
        (edit_cost.cast("long") + penalty).alias("cost"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, *, stretch_rows: int = 256
) -> DataFrame:
    """Find minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    A row's fault is the first that applies: *blank* if it is only whitespace, *duplicate* if an
    earlier row has the same role and text, *truncated* if it ends in none of ``.!?``. Each row is
    kept (K), reassigned to the user or assistant (R) or deleted (D). Blank and duplicate rows are
    always deleted. An empty turn may be inserted (I) anywhere. Ties on cost are broken by choosing
    the edit sequence that sorts first in ASCII order.

    Rows are ordered by ``turn`` (nulls first), then role and text, so a repeated row counts as a
    duplicate. A null role or text is treated as empty. Texts are compared in full regardless of
    length. Rows with a null ``conv_id`` are dropped and extra columns are ignored. Empty input
    produces an empty result.

    Args:
        stretch_rows: the chunk size in rows. Longer conversations are split across tasks, which
            does not affect the edits.

    Returns:
        One row per edit, ordered within ``conv_id`` by ``(position, step)``: the source row's
        ``turn``, ``role``, ``text`` and ``fault``, the ``edit`` code, the ``repaired_role`` (null
        if deleted) and the ``cost``.
    """
    if stretch_rows < 2:
        raise ValueError(f"stretch_rows must be at least 2, not {stretch_rows}")
    rows = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    rows = rows.withColumn(
        "ending", F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    )
    long_convs = rows.groupBy("conv_id").count().where(F.col("count") > stretch_rows)
    long_convs, metrics = materialize_with_metrics(
        long_convs, F.sum("count").alias("rows")
    )
    if not metrics["rows"]:
        return _extract_edits(_solve_unchunked(rows, costs), costs)
    short_rows, long_rows = (
        lookup_join(rows, long_convs, "conv_id", how) for how in ("anti", "semi")
    )
    solved_long = _solve_in_chunks(long_rows, metrics["rows"], stretch_rows, costs)
    return _extract_edits(_solve_unchunked(short_rows, costs), costs).union(
        _extract_edits(solved_long, costs)
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Apply the edits and return ``(conv_id, position, step, role, text)`` per remaining turn."""
    retained = edits.where(F.col("edit") != DELETE)
    return retained.selectExpr(
        "conv_id", "position", "step", "repaired_role AS role", "text"
    )


def _build_report(conv_id: object, edits: Iterable[dict]) -> dict:
    counts = dict.fromkeys(COUNTS, 0)
    audit = bytearray()
    digest = hashlib.sha256()
    prev_row, separator = None, ""
    for row in edits:
        audit += row["edit"].encode()
        counts["cost"] += row["cost"]
        if row["edit"] != DELETE:
            digest.update(f"{separator}{row['repaired_role']}:{row['text']}".encode())
            separator = "\n"
        if row["edit"] == INSERT:
            continue
        if row["fault"]:
            counts[row["fault"]] += 1
        if prev_row:
            counts["illegal"] += (
                prev_row["role"][:1] + row["role"][:1] not in VALID_ROLE_PAIRS
            )
        if prev_row and prev_row["turn"] is not None:
            counts["gaps"] += max(row["turn"] - prev_row["turn"] - 1, 0)
        prev_row = row
    if counts["gaps"] >= 2**63:
        counts["gaps"] = None
    audit_fields = {"audit": audit.decode(), "repaired_sha256": digest.hexdigest()}
    return {"conv_id": conv_id, **counts, **audit_fields}


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` into one row per conversation.

    A digest must be computed sequentially, so each conversation is processed by a single task. The
    task streams the texts and buffers only the audit string.

    Returns:
        ``conv_id``; the count of missing turn numbers between the first and last (``gaps``, null if
        it overflows a long); the row count per fault; the count of adjacent rows whose role
        initials are not su, ua or au (``illegal``); the total ``cost``; the concatenated edit codes
        (``audit``); and the SHA-256 of the repaired ``role:text`` lines, joined by newlines
        (``repaired_sha256``).
    """
    ddl_fields = [
        *(f"{name} long" for name in COUNTS),
        "audit string",
        "repaired_sha256 string",
    ]
    schema = StructType(
        [edits.schema["conv_id"], *StructType.fromDDL(", ".join(ddl_fields))]
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            _build_report(*group) for group in groupby(rows, itemgetter("conv_id"))
        )
        for report_batch in batched(reports, REPORTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(report_batch), arrow_schema)

    limit_arrow_batch_size(edits.sparkSession)
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "step"
    )
    return sorted_edits.mapInArrow(summarize_partition, schema)
