"""Write pages to Zstandard-compressed WARC files, deduplicating identical payloads."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.archives.format import (
    DICTIONARY_FRAME_MAGIC,
    MAX_RECORD_BYTES,
    SKIPPABLE_MAGICS,
    serialize_record,
    build_skippable_frame,
)
from linkrank.llm.archives.reader import COMMITTED_SUFFIX, SUFFIX
from linkrank.llm.common.frames import join_narrow
from linkrank.operators.lineage import ScratchTables
from linkrank.operators.skew import lookup_join
from linkrank.sources import files
from linkrank.sources.stored import MARKER_OPTION

DICTIONARY_BYTES = 32 * 2**10
TRAINING_BYTES = 2**20
# Renames are I/O-bound, and a large crawl produces many files.
MAX_CONCURRENT_RENAMES = 32
# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by this module, or null for other formats."""
    return F.regexp_extract(record_id, r"\A<urn:page:(-?[0-9]+):", 1).try_cast("long")


def _serialize_page(page: dict, warc_date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = HTTP_HEAD.format(len(page["payload"])).encode()
    if not is_revisit:
        return serialize_record(headers, http_head + page["payload"])
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = _format_record_id(page["refers_to"], page["digest"])
    return serialize_record(headers, http_head)


def _take_bytes(chunks: Iterator[bytes], remaining_bytes: int) -> list[bytes]:
    batch = []
    while remaining_bytes > 0 and (chunk := next(chunks, None)) is not None:
        batch.append(chunk)
        remaining_bytes -= len(chunk)
    return batch


def _build_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield the contents of each archive file.

    The files share a compression dictionary trained on the first records, if there is enough data.
    """
    samples = _take_bytes(records, TRAINING_BYTES)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
        header = build_skippable_frame(
            DICTIONARY_FRAME_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        dictionary, header = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(compressor.compress, chain(samples, records))
    while archive_frames := _take_bytes(frames, archive_bytes):
        yield b"".join([header, *archive_frames])


def _find_revisits(
    pages: DataFrame, min_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return ``(page_id, digest, refers_to)`` for pages that duplicate a lower id's payload."""
    candidates = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = scratch.keep(candidates.select("page_id", "digest"))
    originals = digests.groupBy("digest").agg(
        F.expr("min(page_id) refers_to"), F.expr("count(*) n")
    )
    duplicates = lookup_join(
        digests, scratch.keep(originals.filter("n > 1").drop("n")), "digest"
    )
    return scratch.keep(duplicates.filter("page_id != refers_to").distinct())


def _write_binary_files(archives: DataFrame, path: str) -> None:
    """Write one binary file per row. Spark's commit protocol prevents duplicates on task retries.

    The text writer copies bytes unchanged but appends a line separator to each row. The separator
    is set to an empty skippable frame, which is valid Zstandard and ignored by decoders.
    """
    line_sep = build_skippable_frame(SKIPPABLE_MAGICS[0]).decode("ascii")
    text_df = archives.select(F.col("content").cast("string"))
    writer = text_df.write.option("maxRecordsPerFile", 1).option(MARKER_OPTION, "true")
    writer.text(path, compression="none", lineSep=line_sep)


def _rename_part_files(spark: SparkSession, path: str) -> None:
    def rename(name: str) -> None:
        final_name = name.removesuffix(COMMITTED_SUFFIX) + SUFFIX
        files.rename_own_file(spark, f"{path}/{name}", f"{path}/{final_name}")

    names = [
        name for name in files.list_dir(spark, path) if name.endswith(COMMITTED_SUFFIX)
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, names))


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 * 2**20,
    max_record_bytes: int = MAX_RECORD_BYTES,
    captured_at: datetime | None = None,
    standard_names: bool = False,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to the new directory ``path``.

    The payload is the full HTML encoded as UTF-8, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets a response record and
    the others get revisit records that refer to it. Pages with a null id are always responses, and
    duplicate input rows are each written. URLs are percent-encoded; a missing URL becomes
    ``about:blank``. Other columns are ignored, and empty input produces a directory with no
    archives. Spark's job commit publishes all files at once.

    Args:
        archive_bytes: target file size. A file is closed after the record that reaches it.
        max_record_bytes: record size limit. A larger record fails the job, since a reader with the
            same limit would reject it.
        captured_at: timestamp for all records. Defaults to the current time.
        standard_names: whether to rename the committed files to ``*.warc.zst``, for tools that rely
            on the extension. This costs one filesystem call per file. ``read_archives`` finds every
            file even if renaming is interrupted.
    """
    files.require_path_absent(pages.sparkSession, path)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))

    def serialize_and_validate(page: dict) -> bytes:
        if len(record := _serialize_page(page, warc_date)) > max_record_bytes:
            raise ValueError(
                f"page {page['page_id']} needs more than {max_record_bytes} bytes"
            )
        return record

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            serialize_and_validate(page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in _build_archives(records, archive_bytes):
            yield pa.record_batch({"content": [archive]})

    with ScratchTables() as scratch:
        revisits = _find_revisits(pages, min_revisit_bytes, scratch)
        annotated_pages = join_narrow(pages, revisits, ["page_id", "digest"], "left")
        _write_binary_files(
            annotated_pages.mapInArrow(encode_partition, "content binary"), path
        )
    if standard_names:
        _rename_part_files(pages.sparkSession, path)
