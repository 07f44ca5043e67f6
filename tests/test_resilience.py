"""Jobs recover from executor data loss and require shared checkpoint storage on a cluster."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from linkrank import RankSettings, rank
from linkrank.operators.islands import weakly_connected
from linkrank.operators.layout import laid_out
from linkrank.operators.lineage import (
    RollingCheckpoint,
    checkpoint,
    materialize,
    materialized,
    tidy,
    transient,
)
from linkrank.operators.ranking import top_k_per_iteration, trace_convergence
from linkrank.session import CHECKPOINT_DIR_KEY, shared_folder
from linkrank.sources import files
from tests import brute_force
from tests.crawls import EDGE_CASE_EDGES
from tests.support import (
    collect_by_id,
    make_edges_df,
    collect_sorted,
    list_checkpoints_and_scratch_tables,
)


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss by dropping cached blocks and shuffle outputs after each iteration."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.env()
    original_save = RollingCheckpoint.save
    evicted_rdd_ids = []

    def is_cached(rdd_id):
        first_block = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
        return spark_env.blockManager().getStatus(first_block).isDefined()

    def save_and_simulate_loss(self, *args):
        saved = original_save(self, *args)
        evicted_rdd_ids.append(
            list(filter(is_cached, java_context.getPersistentRDDs()))
        )
        for rdd_id in evicted_rdd_ids[-1]:
            spark_env.blockManager().removeRdd(rdd_id)
            assert not is_cached(rdd_id)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return saved

    monkeypatch.setattr(RollingCheckpoint, "save", save_and_simulate_loss)
    return evicted_rdd_ids


def test_ranking_recovers_from_executor_loss(spark, as_if_large, losses):
    ranks = collect_by_id(
        rank(make_edges_df(spark, EDGE_CASE_EDGES), RankSettings(iterations=4))
    )
    assert len(losses) == 4 and all(losses)
    assert ranks == pytest.approx(brute_force.ranks(EDGE_CASE_EDGES, 4), abs=1e-12)


def test_label_propagation_recovers_from_executor_loss(spark, as_if_large, losses):
    edges = EDGE_CASE_EDGES + [(page, page + 1) for page in range(100, 114)]
    actual = collect_sorted(weakly_connected(make_edges_df(spark, edges)))
    assert len(losses) > 1 and all(losses)
    assert actual == brute_force.weak_component_rows(edges)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with materialized(spark.range(3)) as scratch_df:
        path = scratch_df.inputFiles()[0]
        assert spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY) in path
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(cluster_session)


def test_local_session_removes_temp_dir_on_exit(tmp_path):
    script = """
from pyspark.sql import SparkSession
from linkrank.session import shared_folder
spark = SparkSession.builder.master("local").config("spark.ui.enabled", False).getOrCreate()
print(shared_folder(spark))
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)},
        capture_output=True,
        text=True,
        check=True,
    )
    assert f"{tmp_path}/linkrank-" in result.stdout
    assert not list(tmp_path.glob("linkrank-*"))


def test_tidy_retains_only_result_and_transient_cleans_up_everything(spark):
    before = list_checkpoints_and_scratch_tables(spark)
    with transient():
        result_df = tidy(lambda: checkpoint(materialize(spark.range(3))))()
        assert (
            len(list_checkpoints_and_scratch_tables(spark) - before) == 1
            and result_df.count() == 3
        )
    assert list_checkpoints_and_scratch_tables(spark) <= before


def test_iteration_summaries_retain_at_most_two_checkpoints(spark, monkeypatch):
    original_save = RollingCheckpoint.save
    checkpoint_counts = []

    def save_and_count(self, *args):
        saved = original_save(self, *args)
        checkpoint_counts.append(len(self._saved))
        return saved

    monkeypatch.setattr(RollingCheckpoint, "save", save_and_count)
    edges_df = make_edges_df(spark, EDGE_CASE_EDGES)
    settings = RankSettings(iterations=4)
    assert trace_convergence(edges_df, settings).count() == 4
    top_vertices = [
        max(ranks := brute_force.ranks(EDGE_CASE_EDGES, n), key=ranks.get)
        for n in (1, 2, 3, 4)
    ]
    assert [
        row[2] for row in collect_sorted(top_k_per_iteration(edges_df, 1, settings))
    ] == top_vertices
    assert len(checkpoint_counts) == 8 and max(checkpoint_counts) == 2


def test_wide_state_and_long_ids_increase_task_count(spark):
    numeric_ids_df = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    string_ids_df = numeric_ids_df.selectExpr(
        "lpad(src, 200, 'x') AS src", "lpad(dst, 200, 'x') AS dst"
    )
    task_counts = []
    for edges_df, value_bytes in [
        (numeric_ids_df, 8),
        (numeric_ids_df, 512),
        (string_ids_df, 8),
    ]:
        with laid_out(edges_df, value_bytes=value_bytes) as graph:
            task_counts.append(graph.tasks)
    assert task_counts[0] < min(task_counts[1:])
