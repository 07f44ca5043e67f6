"""Readers for a crawl's Parquet tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from linkrank.errors import BadInputError
from linkrank.operators.graph import is_valid_edge
from linkrank.sources.quarantine import validate_rows

COLUMNS = {
    "link_edges": ("src", "dst"),
    "edge_lines": ("file_name", "byte_offset", "line"),
    "state_lines": ("file_name", "byte_offset", "line"),
    "address_lines": ("file_name", "byte_offset", "line"),
    "state_rows": ("id", "rank_value", "links"),
    "published_ranks": ("id", "rank_value"),
    "link_changes": ("change_id", "src", "dst", "copies", "seen_at", "logged_at"),
    "web_pages": ("id", "site_id", "url"),
    "topic_pages": ("id", "topic", "weight"),
    "spam_verdicts": ("id", "is_spam"),
}


def _read_columns(
    spark: SparkSession, path: str, columns: tuple[str, ...]
) -> DataFrame:
    df = spark.read.parquet(path)
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise BadInputError(f"{path} lacks the columns {missing}")
    return df.select(*columns)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a crawl's directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``COLUMNS``, validating that its required columns exist."""
    return _read_columns(spark, table_path(data_dir, name), COLUMNS[name])


def read_edge_table(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read ``(src, dst)`` rows from Parquet, rejecting null endpoints (see ``validate_rows``).

    Both columns must have the same integer or string type, which is preserved in all results.
    """
    edges = _read_columns(spark, path, COLUMNS["link_edges"])
    src_type, dst_type = (field.dataType for field in edges.schema)
    if src_type != dst_type or not isinstance(src_type, IntegralType | StringType):
        raise BadInputError(
            f"src and dst must share an integer or string type: {edges.dtypes}"
        )
    return validate_rows(
        edges, is_valid_edge(), "edge with a null end", strict, quarantine
    )


def read_crawl_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl's edges: the rows of ``link_edges`` where both endpoints are non-null."""
    return read_edge_table(spark, table_path(data_dir, "link_edges"))


def published_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currently published ranking as ``(id, rank)``."""
    return read_table(spark, data_dir, "published_ranks").withColumnRenamed(
        "rank_value", "rank"
    )


def read_page_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(id, site_id)`` for the pages whose site is known."""
    pages = read_table(spark, data_dir, "web_pages")
    return pages.filter("site_id IS NOT NULL").select("id", "site_id")
