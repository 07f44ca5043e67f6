"""Snapshots of a run: every vertex's ``(id, rank, links)``, as a typed table or as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FractionalType, IntegralType, StringType

from linkrank.errors import BadInputError
from linkrank.functions.snapshot_text import (
    format_links,
    format_line,
    is_valid_line,
    parse_vertex_id,
    extract_link_text,
    parse_links,
    parse_rank,
)
from linkrank.functions.totals import total
from linkrank.operators.skew import lookup_join
from linkrank.sources.quarantine import validate_rows
from linkrank.sources.text import read_lines, materialize_parsed_lines

FORMATS = ("parquet", "text")
STATE_COLUMNS = ("id", "rank", "links")
# Spark rows must stay under 2 GB, and each link adds up to 24 bytes of overhead during processing.
MAX_LINE_BYTES = 2 * 10**9
LINK_OVERHEAD_BYTES = 24
LINKS_PER_ROW = 20_000


def _check_format(form: str) -> None:
    if form not in FORMATS:
        raise ValueError(f"a snapshot's format is one of {FORMATS}, not {form!r}")


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the state columns, which are null for an invalid ``line``."""
    line, is_valid = F.col("line"), F.col("is_valid")
    # Exploding a one-element array stops Spark from re-evaluating the check at every reference.
    flagged = lines.withColumn("is_valid", F.explode(F.array(is_valid_line(line))))
    fields = zip(
        STATE_COLUMNS, (parse_vertex_id(line), parse_rank(line), parse_links(line))
    )
    return flagged.withColumns(
        {name: F.when(is_valid, value) for name, value in fields}
    )


def parse_state(
    lines: DataFrame,
    *,
    strict: bool = False,
    quarantine: str | None = None,
    parse_once: bool = False,
) -> DataFrame:
    """Parse each valid ``line`` into a state row; see ``validate_rows`` for invalid lines.

    Args:
        parse_once: materialize the parsed rows in a scratch table to avoid reparsing on each read.
    """
    is_valid = F.col("is_valid")
    classified = _classify_lines(lines)
    if parse_once:
        classified = materialize_parsed_lines(classified, lines.columns, is_valid)
    valid = validate_rows(
        classified, is_valid, "invalid snapshot line", strict, quarantine
    )
    return valid.select(*STATE_COLUMNS)


def _validate_typed_state(
    df: DataFrame, strict: bool, quarantine: str | None
) -> DataFrame:
    """Validate the schema, reject rows with a null id or an invalid rank, and drop null links."""
    if "rank" not in df.columns:
        df = df.withColumnRenamed("rank_value", "rank")
    types = {field.name: field.dataType for field in df.schema}
    id_type, rank_type, links_type = map(types.get, STATE_COLUMNS)
    if not (
        isinstance(id_type, IntegralType | StringType)
        and isinstance(rank_type, FractionalType)
        and isinstance(links_type, ArrayType)
        and links_type.elementType == id_type
    ):
        raise BadInputError(
            f"a snapshot needs an id, a rank and links like the id: {df.dtypes}"
        )
    is_valid = F.expr("(id IS NOT NULL AND rank >= 0 AND rank < double('inf')) IS TRUE")
    return validate_rows(
        df, is_valid, "invalid snapshot row", strict, quarantine
    ).selectExpr(
        "id", "double(rank) AS rank", "coalesce(array_compact(links), array()) AS links"
    )


def read_state(
    spark: SparkSession,
    path: str,
    form: str = "parquet",
    *,
    strict: bool = False,
    quarantine: str | None = None,
    parse_once: bool = False,
) -> DataFrame:
    """Read a snapshot's valid rows. Text ids are read as strings; Parquet ids keep their type.

    The rank column of a table may also be named ``rank_value``, as in published rankings.
    """
    _check_format(form)
    if form == "parquet":
        return _validate_typed_state(spark.read.parquet(path), strict, quarantine)
    lines = read_lines(spark.read, path)
    return parse_state(
        lines, strict=strict, quarantine=quarantine, parse_once=parse_once
    )


def read_text_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a text snapshot written by ``write_state``, leaving ``links`` unparsed."""
    line = F.col("value")
    fields = (parse_vertex_id(line), parse_rank(line), extract_link_text(line))
    return spark.read.text(path).select(*fields).toDF(*STATE_COLUMNS)


def validate_line_sizes(edges: DataFrame) -> None:
    """Fail fast if any source's links would exceed the maximum size of a snapshot line."""
    size = F.sum(
        F.octet_length(F.col("dst").cast("string")) + LINK_OVERHEAD_BYTES
    ).alias("bytes")
    if (
        oversized := edges.groupBy("src")
        .agg(size)
        .filter(F.col("bytes") > MAX_LINE_BYTES)
        .first()
    ):
        raise BadInputError(
            f"the links of vertex {oversized.src} need {oversized.bytes} bytes, too many for one line;"
            " use a Parquet snapshot, which spreads them over rows"
        )


def write_state(state: DataFrame, path: str, form: str = "parquet") -> None:
    """Write a snapshot to a new directory. Both formats preserve doubles exactly.

    For text, ``links`` may also be a string already validated and joined by ``graph.link_texts``.
    """
    _check_format(form)
    if form == "parquet":
        state.select(*STATE_COLUMNS).write.parquet(path)
        return
    vertex, rank, links = map(F.col, STATE_COLUMNS)
    if isinstance(state.schema["links"].dataType, ArrayType):
        links = format_links(vertex, links)
    state.select(format_line(vertex, rank, links)).write.text(path)


def split_state(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build a state with at most roughly ``LINKS_PER_ROW`` sorted links per row.

    A vertex with more links is split across rows, one with its rank and the rest with rank 0, so
    no single task holds all links of a hot source.
    """
    row_counts = edges.groupBy("src").agg(
        F.ceil(F.count("*") / LINKS_PER_ROW).alias("rows")
    )
    # Duplicate edges are also spread across the rows, round-robin from an offset hashed from dst.
    link_chunks = (
        lookup_join(
            edges.groupBy("src", "dst").count(), row_counts, "src", keys_like=edges
        )
        .selectExpr("*", "explode(sequence(0L, least(count, rows) - 1)) AS turn")
        .selectExpr(
            "src AS id",
            "pmod(hash(dst) + turn, rows) AS row",
            "array_repeat(dst, int((count - turn + rows - 1) DIV rows)) AS links",
        )
    )
    sorted_links = F.expr("sort_array(flatten(collect_list(links))) AS links")
    adjacency = link_chunks.groupBy("id", "row").agg(sorted_links)
    return adjacency.join(
        ranks.selectExpr("*", "0L AS row"), ["id", "row"], "full"
    ).selectExpr("id", "coalesce(rank, 0) AS rank", "coalesce(links, array()) AS links")


def aggregate_vertex_ranks(state: DataFrame) -> DataFrame:
    """Return one ``(id, rank)`` per vertex, summing the rank across its rows."""
    return state.groupBy("id").agg(F.sum("rank").alias("rank"))


def state_checksums_match(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two states have the same ranks and links, compared by checksum.

    The comparison ignores link order, how links are split across rows, and whether ids are stored
    as numbers or strings.
    """

    def hash_state(state: DataFrame, sign: int) -> DataFrame:
        links = state.selectExpr("id", "explode(links) AS link")
        hashes = links.selectExpr("xxhash64(string(id), string(link)) AS hash").union(
            aggregate_vertex_ranks(state).selectExpr("xxhash64(rank, string(id))")
        )
        return hashes.select(F.col("hash").cast("decimal(19)") * sign)

    return (
        not hash_state(left, 1).union(hash_state(right, -1)).groupBy().sum().first()[0]
    )


def audit_state_lines(lines: DataFrame) -> DataFrame:
    """Return one row of data quality metrics showing whether a text snapshot is safe to resume from.

    The lines are scanned once: each is exploded into its vertex id followed by its link targets,
    and grouping by id reveals the ids with duplicate or missing lines.
    """
    id_references = (
        _classify_lines(lines)
        .select(
            "rank",
            F.array_size("links").alias("link_count"),
            F.concat(F.array("id"), "links").alias("ids"),
        )
        .select("rank", "link_count", F.posexplode_outer("ids").alias("place", "id"))
    )

    is_source = F.col("place") == 0
    per_id = id_references.groupBy("id").agg(
        F.count_if(F.col("id").isNull()).alias("invalid_lines"),
        F.count_if(is_source).alias("valid_lines"),
        total("link_count", is_source).alias("link_count"),
        total("rank", is_source).alias("mass"),
        total("rank", is_source & (F.col("link_count") == 0)).alias("dangling_mass"),
    )
    valid_lines = F.col("valid_lines")
    return per_id.agg(
        total(valid_lines + F.col("invalid_lines")).alias("line_count"),
        total("invalid_lines").alias("invalid_count"),
        F.count_if(valid_lines > 0).alias("id_count"),
        F.count_if(valid_lines > 1).alias("repeated_ids"),
        F.count_if((valid_lines == 0) & F.col("id").isNotNull()).alias("missing_ids"),
        *[total(name).alias(name) for name in ("link_count", "mass", "dangling_mass")],
    )
