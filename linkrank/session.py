"""Spark sessions, temporary config overrides, and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from linkrank.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_session(app_name: str = "linkrank") -> SparkSession:
    """Return a session for a command-line run; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_temp_dir(spark: SparkSession) -> str:
    temp_dir = "file://" + tempfile.mkdtemp(prefix="linkrank-")
    files.register_dir_cleanup(spark, temp_dir)
    return temp_dir


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, which all executors can access.

    It is created under ``spark.checkpoint.dir``. That setting is required on a cluster, where a
    node-local directory would be lost if the node failed. In local mode it defaults to a
    temporary directory, which is deleted when the application exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temp_dir(spark))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for a job that was given no output path."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
