"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.operators import layout, skew, tiles
from linkrank.session import session_settings, shared_folder
from linkrank.sources import files
from linkrank.sources.stored import VersionedTable
from linkrank.sources.tables import COLUMNS, table_path


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: multiple tasks, no broadcasts, salted hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(skew, "MIN_HOT_ROWS", 4)
        patch.setattr(skew, "ONE_TASK_BYTES", 0)
        patch.setattr(layout, "MIN_TASK_ROWS", 40)
        yield


@contextmanager
def tiled(block_bytes: int = 256) -> Iterator[mock.Mock]:
    """Force tiling of small graphs into multiple blocks and strips, and assert a tiled step runs."""
    overrides = {
        "MIN_EDGES": 0,
        "BLOCK_BYTES": block_bytes,
        "PART_BYTES": block_bytes // 2,
    }
    step_patch = mock.patch.object(
        tiles.Tiles, "step", autospec=True, side_effect=tiles.Tiles.step
    )
    with mock.patch.multiple(tiles, **overrides), step_patch as step_spy:
        yield step_spy
    assert step_spy.called


class ConcurrentJobRunner:
    """Runs jobs concurrently on one crawl, each in its own Spark session.

    Query planning dominates runtime on small data, so this is several times faster than running
    the jobs sequentially.
    """

    def __init__(
        self, spark: SparkSession, jobs: Iterable[Callable], data_dir: str
    ) -> None:
        settings = {
            k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)
        }

        def run_job(job: Callable) -> pa.Table:
            session = spark.newSession()
            with session_settings(session, settings):
                return job(session, data_dir).toArrow()

        self.data_dir = data_dir
        with ThreadPoolExecutor(max_workers=5) as pool:
            self._outcomes = {job: pool.submit(run_job, job) for job in jobs}

    def table(self, job: Callable) -> pa.Table:
        """Return the job's result, or re-raise its exception."""
        return self._outcomes[job].result()

    def rows(self, job: Callable) -> list[tuple]:
        return sorted(
            (tuple(row.values()) for row in self.table(job).to_pylist()), key=_sort_key
        )


def sample_dir(scale: str) -> str:
    """Return the sample crawl directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def list_checkpoints_and_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of all existing checkpoints and scratch tables."""
    return set(files.list_dir(spark, shared_folder(spark)))


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_edges_df(
    spark: SparkSession, edges: Iterable[tuple], id_type: str = "long"
) -> DataFrame:
    return make_df(spark, edges, f"src {id_type}, dst {id_type}")


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_by_id(df: DataFrame, column: str = "rank") -> dict:
    rows = df.select("id", column).collect()
    assert len(rows) == len({row.id for row in rows})
    return dict(rows)


def read_versioned_table(spark: SparkSession, path: Path | str) -> DataFrame:
    return VersionedTable(spark, str(path)).read()


def write_lines(directory: Path, filename: str, lines: Iterable[str]) -> str:
    directory.mkdir(exist_ok=True)
    (directory / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def read_output_lines(directory: Path | str) -> list[str]:
    part_files = sorted(Path(directory).glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in part_files).split("\n")[
        :-1
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in COLUMNS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that rounding errors cannot misalign two results."""
    non_float_key = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = (
        tuple(
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in table.to_pylist()
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _field_signature(field: pa.Field) -> tuple[str, str]:
    return field.name, str(field.type).partition("[")[0].partition("<")[0]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small float errors."""
    assert list(map(_field_signature, actual.schema)) == list(
        map(_field_signature, expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        for a, b in zip(actual_row, expected_row):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
                if both_doubles
                else a == b
            )
            assert is_equal, f"{actual_row} should be {expected_row}"
