"""Shared Spark session and crawl dataset fixtures."""

from contextlib import nullcontext

import pytest
from pyspark.sql import SparkSession

from tests.crawls import EDGE_CASE_TABLES, write_crawl
from tests.support import ConcurrentJobRunner, large_data_paths, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A large, fractional UTC offset exposes date logic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture(scope="session")
def small_crawl():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_crawl():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_crawl(spark, tmp_path_factory):
    return write_crawl(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_crawl(spark, tmp_path_factory):
    return write_crawl(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["medium_crawl", "odd_crawl", "empty_crawl"])
def runs(request, spark):
    """Run the module's ``JOBS`` on each crawl; ``odd_crawl`` uses the large-data code paths."""
    with large_data_paths(spark) if request.param == "odd_crawl" else nullcontext():
        return ConcurrentJobRunner(
            spark, request.module.JOBS, request.getfixturevalue(request.param)
        )
