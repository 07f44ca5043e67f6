"""Storage for intermediate results that survives executor loss.

Lineage is truncated in two ways, both writing to the shared folder. A *checkpoint* has low startup
cost and preserves partitioning, which suits the per-vertex state of a loop. A *materialized*
Parquet table is smaller, much faster to scan and gives the optimizer its true size, which suits
edges and anything read several times. Both are deleted when the enclosing ``transient`` block or
``tidy`` function exits. Upstream shuffle files are deleted as soon as the result is written.
"""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from linkrank.session import new_scratch_path, session_settings, shared_folder
from linkrank.sources import files
from linkrank.sources.stored import write_table

ObservedFrame = tuple[DataFrame, dict[str, Any]]

# Spark would otherwise keep a job's shuffle files until the driver runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("leftovers", default=None)


def _get_checkpoint_path(checkpointed: DataFrame) -> str:
    return checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


def _write_scratch(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return write_table(rows, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        # A DataFrame captures the setting when it is created, so derive a new one here.
        checkpointed = rows.select("*").checkpoint()
    if cleanup := _cleanup_stack.get():
        cleanup.callback(
            files.remove_own_folder,
            rows.sparkSession,
            _get_checkpoint_path(checkpointed),
        )
    return checkpointed


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch table, retained at most until the application ends."""
    if cleanup := _cleanup_stack.get():
        return cleanup.enter_context(materialized(rows))
    path = new_scratch_path(rows.sparkSession, "scratch")
    table = _write_scratch(rows, path)
    files.register_dir_cleanup(rows.sparkSession, path)
    return table


@contextmanager
def _cleanup_scope(leftovers: ExitStack) -> Iterator[None]:
    token = _cleanup_stack.set(leftovers)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)


@contextmanager
def transient() -> Iterator[None]:
    """Delete everything checkpointed or materialized inside the block when it exits."""
    with ExitStack() as cleanup, _cleanup_scope(cleanup):
        yield


def tidy[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate data."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as cleanup:
            with _cleanup_scope(cleanup):
                result = job(*args, **kwargs)
            return materialize(result)

    return wrapper


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly write the rows to a scratch table that is deleted when the ``with`` block exits."""
    path = new_scratch_path(rows.sparkSession, "scratch")
    try:
        yield _write_scratch(rows, path)
    finally:
        files.remove_own_folder(rows.sparkSession, path)


def _save_with_metrics(
    keep: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metric_exprs: tuple[Column, ...],
) -> ObservedFrame:
    """Save the rows and observe metrics in the final stage, where a retried task counts once."""
    if not metric_exprs:
        return keep(rows), {}
    observation = Observation()
    return keep(rows.observe(observation, *metric_exprs)), observation.get


def checkpoint_with_metrics(rows: DataFrame, *metric_exprs: Column) -> ObservedFrame:
    """Checkpoint the rows and compute named aggregate metrics in the same pass."""
    return _save_with_metrics(checkpoint, rows, metric_exprs)


def materialize_with_metrics(rows: DataFrame, *metric_exprs: Column) -> ObservedFrame:
    """Materialize the rows and compute named aggregate metrics in the same pass."""
    return _save_with_metrics(materialize, rows, metric_exprs)


class ScratchTables(ExitStack):
    """The intermediate tables of one job, which are deleted when its ``with`` block exits."""

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly write the rows to a scratch table."""
        return self.enter_context(materialized(rows))

    def keep_measured(self, rows: DataFrame, *metric_exprs: Column) -> ObservedFrame:
        """Materialize the rows and compute named aggregate metrics in the same pass."""
        return _save_with_metrics(self.keep, rows, metric_exprs)

    def supersede(self, rows: DataFrame, *metric_exprs: Column) -> ObservedFrame:
        """Save the next loop state with ``keep_measured``, then delete all earlier tables."""
        with self.pop_all():
            return self.keep_measured(rows, *metric_exprs)


def cached_scan(rows: DataFrame) -> DataFrame:
    """Persist the rows and return a DataFrame whose entire plan is a scan of that cache.

    Spark looks up cached data by comparing plans. The lookup can miss for the aliased copies in a
    plan that uses the rows several times, and Spark then silently recomputes them. A direct scan
    cannot miss and is faster to plan. Lost partitions are still recomputed. Unpersist ``rows``
    when done.
    """
    spark = rows.sparkSession
    scan = rows.persist()._jdf.queryExecution().withCachedData()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, scan), spark)


class RollingCheckpoint:
    """Checkpoints the successive states of a loop and deletes the superseded ones.

    Args:
        keep: the number of most recent checkpoints to retain, or None to retain all.
    """

    def __init__(self, keep: int | None = 1) -> None:
        self._keep = keep
        self._saved: deque[DataFrame] = deque()

    def save(self, state: DataFrame, *metric_exprs: Column) -> ObservedFrame:
        """Checkpoint the next state with ``checkpoint_with_metrics``."""
        checkpointed, metrics = checkpoint_with_metrics(state, *metric_exprs)
        self._saved.append(checkpointed)
        if self._keep is not None and len(self._saved) > self._keep:
            self._remove_oldest()
        return checkpointed, metrics

    def clear(self) -> None:
        """Delete all retained checkpoints. Call this only when nothing will read them again."""
        while self._saved:
            self._remove_oldest()

    def _remove_oldest(self) -> None:
        oldest = self._saved.popleft()
        files.remove_own_folder(oldest.sparkSession, _get_checkpoint_path(oldest))
