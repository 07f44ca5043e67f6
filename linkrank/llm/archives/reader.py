"""Reader for ``.warc.zst`` files on any filesystem that Spark supports."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkrank.errors import StoredStateError
from linkrank.llm.archives.format import MAX_RECORD_BYTES, read_records
from linkrank.sources import files
from linkrank.sources.stored import SUCCESS_MARKER

SUFFIX = ".warc.zst"
# Suffix of the part files that Spark commits for ``write_archives``.
COMMITTED_SUFFIX = ".txt"
BATCH_BYTES = 8 * 2**20
HEADER_BYTES = 1024
RECORDS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "error": pa.string(),
    }
)
NAMED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def _require_complete(archives: DataFrame, path: str) -> None:
    """Raise if ``path`` is the partial or empty output of an interrupted ``write_archives``."""
    spark = archives.sparkSession
    if files.exists(spark, f"{path}/{SUCCESS_MARKER}"):
        return
    part_files = archives.where(F.col("path").endswith(COMMITTED_SUFFIX))
    markers = part_files.select(
        F.regexp_replace("path", "[^/]+$", SUCCESS_MARKER)
    ).distinct()
    if archives.isEmpty() or not all(
        files.exists(spark, marker) for (marker,) in markers.collect()
    ):
        raise StoredStateError(f"the archives at {path} were not written completely")


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per WARC record at ``path``, or an empty DataFrame if there are no files.

    Reads all ``.warc.zst`` files and any Spark part files left by ``write_archives``. Validates
    frame checksums, the WARC version, required headers, block length and any digests. Each task
    holds one compressed file in memory (limited to 2 GB by Spark) and decodes its records in
    batches.

    Args:
        strict: fail on a corrupt record instead of returning a row with its ``error``. Also fail
            on a partially written directory.
        max_record_bytes: maximum decompressed record size; larger records are treated as corrupt.
            This prevents a decompression bomb from exhausting task memory.

    Returns:
        A DataFrame with ``archive``, the ``format.Record`` fields and the ``NAMED_HEADERS``.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, content in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            archive_path = file_path.as_py()
            for record in read_records(content.as_buffer(), max_record_bytes):
                if strict and record.error:
                    raise ValueError(
                        f"{archive_path} at byte {record.offset}: {record.error}"
                    )
                rows.append({"archive": archive_path, **record._asdict()})
                buffered_bytes += HEADER_BYTES + len(record.payload or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS)

    glob_pattern = f"{{*{SUFFIX},part-*{COMMITTED_SUFFIX}}}"
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(path)
    )
    if strict:
        _require_complete(archives.select("path"), path)
    records = archives.select("path", "content").mapInArrow(
        decode_batches, from_arrow_schema(RECORDS)
    )
    return records.withColumns(
        {
            column: F.try_element_at("headers", F.lit(name))
            for column, name in NAMED_HEADERS.items()
        }
    )
