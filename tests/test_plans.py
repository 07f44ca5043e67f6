"""Tests for jobs against DuckDB and Python references on sample, edge-case and empty inputs."""

import pyarrow as pa
import pytest

from linkrank.plans import (
    common_sql,
    rankings,
    rankings_sql,
    reports,
    reports_sql,
    stages,
    stages_sql,
    upkeep,
    upkeep_sql,
)
from tests import brute_force, expected
from tests.support import assert_same_rows, run_sql

# Each SQL constant is named after its job, in upper case.
JOBS = {
    getattr(job_module, name.lower()): statement
    for job_module, sql_module in [
        (rankings, rankings_sql),
        (reports, reports_sql),
        (stages, stages_sql),
        (upkeep, upkeep_sql),
    ]
    for name, statement in vars(sql_module).items()
    if name[0].isupper() and not hasattr(common_sql, name)
}


@pytest.mark.parametrize("job", JOBS)
def test_result_matches_sql(runs, job):
    assert_same_rows(runs.table(job), run_sql(runs.data_dir, JOBS[job]))


@pytest.fixture(scope="module")
def crawl(runs):
    return expected.Crawl(runs.data_dir)


@pytest.mark.parametrize(
    "job", [job for job in JOBS if hasattr(expected, job.__name__)]
)
def test_result_matches_python_reference(runs, crawl, job):
    actual = runs.table(job)
    expected_rows = getattr(expected, job.__name__)(crawl)
    expected_records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected_rows
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected_records, actual.schema))


def test_published_rank_error_is_within_bounds(runs, crawl):
    true_ranks = brute_force.ranks(crawl.edges, 200)
    published = crawl.published
    [(*counts, min_error, max_error)] = runs.rows(reports.published_rank_error)
    missing_ids = true_ranks.keys() - published.keys()
    stale_ids = published.keys() - true_ranks.keys()
    assert counts == [len(true_ranks), len(missing_ids), len(stale_ids)]
    assert (
        min_error
        <= brute_force.l1_distance(true_ranks, published)
        <= max_error
        <= min_error + 0.2
    )
