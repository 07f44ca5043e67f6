"""Restartable PageRank that resumes from its latest checkpoint after an application restart.

Long ids are dictionary-encoded once. The dictionary and the encoded edges are checkpointed too, so
iterations and their checkpoints use only integer ids and a restart does not re-encode them. Each
attempt deletes its own checkpoints as soon as they are superseded, so the store holds at most two
iterations, plus any left by interrupted attempts.
"""

from collections.abc import Callable
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.edge_text import COMMENT_MARK
from linkrank.operators.encoding import (
    decode_ranks,
    encode_edges,
    has_long_ids,
    number_vertices,
)
from linkrank.operators.graph import with_copies
from linkrank.operators.layout import laid_out
from linkrank.operators.lineage import transient
from linkrank.operators.ranking import rank_iterations
from linkrank.plans.text_jobs import quarantine_path, ranking_path
from linkrank.settings import DEFAULTS, RankSettings
from linkrank.sources import files
from linkrank.sources.edge_list import read_edge_list
from linkrank.sources.rankings import write_ranking
from linkrank.sources.stored import PartitionedTable

PARAMETERS_PART = "parameters"
INPUT_PART = "input"
DICTIONARY_PART = "dictionary"
EDGES_PART = "numbered-edges"
FINAL_PART = "final"
DRAFT_PART = "ranking-draft"


class RunResult(NamedTuple):
    """The final ``(id, rank)`` rows and the number of iterations completed before this attempt."""

    ranks: DataFrame
    resumed_after: int


def iteration_part(iteration: int) -> str:
    """Return the partition name for an iteration's checkpoint."""
    return f"iteration-{iteration:05d}"


class _PartWriter:
    """Writes partitions to a store and tracks the directories it creates for later cleanup."""

    def __init__(self, store: PartitionedTable) -> None:
        self._store = store
        self._made: dict[str, str] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the named partition and return the stored data."""
        partition = self._store.part(name)
        output_dir = (
            partition.next_folder()
            if files.exists(partition.spark, partition.path)
            else partition.path
        )
        stored_df = partition.replace(df)
        self._made[name] = output_dir
        return stored_df

    def read_or_save(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the partition if it exists; otherwise compute and save it."""
        partition = self._store.part(name)
        return partition.read() if partition.exists() else self.save(name, compute())

    def discard(self, *names: str) -> None:
        """Delete only the directories this writer created for the named partitions."""
        for name in self._made.keys() & names:
            files.remove_own_folder(self._store.spark, self._made.pop(name))


def _register_or_validate_run(
    store: PartitionedTable, edges: DataFrame, settings: RankSettings
) -> None:
    """Record the run's settings and edge checksum, or validate them against the stored values."""
    edge_hashes = F.xxhash64("src", "dst").cast("decimal(19)") * F.col("copies").cast(
        "decimal(15)"
    )
    parameters = with_copies(edges).agg(
        F.lit(float(settings.damping)).alias("damping"),
        F.lit(settings.iterations).alias("iterations"),
        F.lit(settings.vertex_count).cast("long").alias("vertex_count"),
        F.sum("copies").alias("edge_count"),
        F.sum(edge_hashes).alias("edge_checksum"),
    )
    store.claim(PARAMETERS_PART, parameters)


def rank_with_checkpoints(
    edges: DataFrame, store: PartitionedTable, settings: RankSettings = DEFAULTS
) -> RunResult:
    """Compute PageRank, checkpointing every iteration to ``store``.

    Incomplete checkpoints are ignored and completed iterations are not recomputed. A store created
    for different edges or settings is rejected. A finished run's result is read without any writes.
    """
    _register_or_validate_run(store, edges, settings)
    final_partition = store.part(FINAL_PART)
    if final_partition.exists():
        return RunResult(final_partition.read(), settings.iterations)

    iterations_desc = range(settings.iterations, 0, -1)
    last_completed = next(
        (n for n in iterations_desc if store.part(iteration_part(n)).exists()), 0
    )
    start_ranks = (
        store.part(iteration_part(last_completed)).read() if last_completed else None
    )
    writer, id_mapping = _PartWriter(store), None
    with transient():
        if store.part(DICTIONARY_PART).exists() or (
            not last_completed and has_long_ids(edges)
        ):
            id_mapping = writer.read_or_save(
                DICTIONARY_PART, partial(number_vertices, edges)
            )
            edges = writer.read_or_save(
                EDGES_PART, partial(encode_edges, edges, id_mapping)
            )
        with laid_out(edges) as graph:
            iterations = rank_iterations(
                graph, settings, start_ranks, done=last_completed
            )
            ranks = next(iterations).ranks
            for iteration in islice(iterations, settings.iterations - last_completed):
                ranks = writer.save(iteration_part(iteration.number), iteration.ranks)
                writer.discard(iteration_part(iteration.number - 1))
        if id_mapping is not None:
            ranks = decode_ranks(ranks, id_mapping).select("id", "rank")
        result = RunResult(final_partition.replace(ranks), last_completed)
    writer.discard(iteration_part(settings.iterations), EDGES_PART, DICTIONARY_PART)
    return result


def get_checkpoint_path(prefix: str) -> str:
    """Return the checkpoint directory for a run on text files."""
    return f"{prefix}saves"


def rank_files_restartably(
    spark: SparkSession,
    source: str,
    prefix: str,
    settings: RankSettings = DEFAULTS,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
    single_file: bool = False,
    open_store: Callable[[SparkSession, str], PartitionedTable] = PartitionedTable,
) -> RunResult:
    """Rank files like ``text_jobs.rank_files``, resuming an interrupted run if there is one.

    Checkpoints from a different source or settings are rejected. The output is staged next to the
    checkpoints and renamed to its final path once complete. Rerunning a finished job is a no-op.

    Args:
        open_store: factory that opens the checkpoint table from a session and a directory path.
    """
    store = open_store(spark, get_checkpoint_path(prefix))
    output = ranking_path(prefix)
    final_partition = store.part(FINAL_PART)
    if not final_partition.exists():
        files.require_path_absent(spark, output)
    arguments = F.lit(repr((source, comment, settings))).alias("arguments")
    store.claim(INPUT_PART, spark.range(1, numPartitions=1).select(arguments))

    if final_partition.exists():
        result = RunResult(final_partition.read(), settings.iterations)
    else:
        options = {
            "comment": comment,
            "strict": strict,
            "quarantine": quarantine_path(output),
        }
        with transient():
            edges = read_edge_list(spark, source, parse_once=True, **options)
            result = rank_with_checkpoints(edges, store, settings)
    if not files.exists(spark, output):
        staging_path = store.part(DRAFT_PART).next_folder()
        write_ranking(result.ranks, staging_path, single_file=single_file)
        files.rename_own_file(spark, staging_path, output)
    return result
