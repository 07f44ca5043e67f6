"""Tests for WARC archives: round trips, synthetic files and deliberately corrupted files."""

import io

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from linkrank.errors import StoredStateError
from linkrank.llm.archives.format import (
    DICTIONARY_FRAME_MAGIC,
    read_records,
    serialize_record,
    build_skippable_frame,
)
from linkrank.llm.archives.reader import read_archives
from linkrank.llm.archives.writer import parse_page_id, write_archives
from linkrank.sources import files
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01",
}
RECORD = serialize_record(HEADERS, b"hello")
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    responses = [
        *enumerate([*EDGE_CASE_TEXTS, warc_like_html, "a" * 99, "a" * 99]),
        (None, duplicate_html),
    ]
    responses += [(-5, duplicate_html)] * 2
    rows = [(n, "http://a.example/ü\r\nX: y", html) for n, html in responses]
    rows += [(n, None, duplicate_html) for n in range(100, 160)]
    write_archives(make_pages_df(spark, rows), f"{tmp_path}/out")
    records = read_archives(spark, f"{tmp_path}/out", strict=True)
    id_cols = [parse_page_id(F.col(name)) for name in ("record_id", "refers_to")]
    actual = records.select(
        *id_cols, "record_type", "payload", "payload_bytes"
    ).collect()
    payloads = [(n, (html or "").encode()) for n, html in responses]
    expected = [(n, None, "response", payload, len(payload)) for n, payload in payloads]
    expected += [(n, -5, "revisit", None, 100) for n in range(100, 160)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    urls = {row.url for row in records.collect()}
    assert urls == {"http://a.example/%C3%BC%0D%0AX:%20y", "about:blank"}


def test_archives_are_size_limited_and_readable_by_standard_zstd(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", f"<p>{generate_text(n, 200)}</p>")
        for n in range(300)
    ]
    pages = make_pages_df(spark, rows).coalesce(1)
    write_archives(pages, f"{tmp_path}/out", archive_bytes=50_000, standard_names=True)
    archives = [path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")]
    n_records = 0
    for data in archives:
        dict_end = 8 + int.from_bytes(data[4:8], "little")
        assert data[:4] == b"\x5d\x2a\x4d\x18" and len(data) - dict_end < 52_000
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8:dict_end])
        )
        stream = zstandard.ZstdDecompressor(dictionary).stream_reader(io.BytesIO(data))
        n_records += stream.readall().count(b"WARC/1.1\r\n")
        assert all(record.error for record in read_records(data[dict_end:]))
    assert len(archives) > 1 and n_records == 300


def test_empty_input_writes_no_records_and_output_is_not_overwritten(spark, tmp_path):
    write_archives(make_pages_df(spark, []), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), f"{tmp_path}/out")


def test_interrupted_write_is_fully_readable_or_rejected(spark, tmp_path, monkeypatch):
    pages = make_pages_df(
        spark, [(n, None, generate_text(n, 20)) for n in range(40)]
    ).repartition(4)
    renames = iter([files.rename_own_file] * 2)
    monkeypatch.setattr(
        files, "rename_own_file", lambda *paths: next(renames, None)(*paths)
    )
    with pytest.raises(TypeError):
        write_archives(pages, f"{tmp_path}/out", standard_names=True)
    assert len(list(tmp_path.glob("out/*.warc.zst"))) == 2
    assert read_archives(spark, f"{tmp_path}/out", strict=True).count() == 40

    (partial_dir := tmp_path / "half-committed").mkdir()
    for committed in [None, next(tmp_path.glob("out/*.txt"))]:
        if committed:
            (partial_dir / committed.name).write_bytes(committed.read_bytes())
        with pytest.raises(StoredStateError):
            read_archives(spark, str(partial_dir), strict=True)


def test_writer_and_reader_enforce_max_record_bytes(spark, tmp_path):
    pages = make_pages_df(spark, [(7, None, "x" * 5000)])
    with pytest.raises(PythonException, match="page 7 needs more than 5000 bytes"):
        write_archives(pages, f"{tmp_path}/refused", max_record_bytes=5000)
    write_archives(pages, f"{tmp_path}/out", max_record_bytes=6000)
    results = [
        read_archives(spark, f"{tmp_path}/out", max_record_bytes=n)
        for n in (5000, 6000)
    ]
    assert [bool(df.first().error) for df in results] == [True, False]


def test_reads_format_variants():
    dictionary = zstandard.train_dictionary(
        2000, [generate_text(n, 90).encode() for n in range(99)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    extra_headers = {
        "X-Note": "one\r\n two",
        "WARC-Block-Digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
    }
    record = serialize_record(HEADERS | extra_headers, b"hello").replace(
        b"WARC/1.1", b"WARC/1.0"
    )
    dict_frame = build_skippable_frame(DICTIONARY_FRAME_MAGIC, dictionary.as_bytes())
    extension_frame = build_skippable_frame(0x184D2A51, b"x")
    (actual,) = read_records(dict_frame + extension_frame + compressor.compress(record))
    assert (actual.payload, actual.headers["x-note"]) == (b"hello", "one two")


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (RECORD.replace(b"Length: 5", b"Length: 6"), "length"),
        (RECORD.replace(b"Length: 5", b"Length: +5"), "length"),
        (RECORD[:-2], "length"),
        (RECORD * 2, "length"),
        (RECORD.replace(b"WARC-Date", b"WARC-Data"), "missing"),
        (RECORD.replace(b"WARC-Date", b"WARC-Type"), "repeated"),
        (RECORD.replace(b"WARC-Date:", b"WARC-Date"), "malformed"),
        (RECORD.replace(b"resource", b"revisit"), "profile"),
        (
            serialize_record(HEADERS | {"WARC-Payload-Digest": "sha256:00"}, b"hello"),
            "digest",
        ),
    ],
    ids=range(10),
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    before, corrupt, after = read_records(
        ZSTD_FRAME + zstandard.compress(damaged) + ZSTD_FRAME
    )
    assert complaint in corrupt.error and corrupt.offset == len(ZSTD_FRAME)
    assert before.payload == after.payload == b"hello"


def test_truncation_and_byte_flips_never_silently_corrupt_payload():
    for offset in range(1, len(ZSTD_FRAME)):
        assert [
            bool(record.error)
            for record in read_records(ZSTD_FRAME + ZSTD_FRAME[:offset])
        ] == [False, True]
        flipped = (
            ZSTD_FRAME[:offset]
            + bytes([ZSTD_FRAME[offset] ^ 0xFF])
            + ZSTD_FRAME[offset + 1 :]
        )
        assert all(
            record.error or record.payload == b"hello"
            for record in read_records(flipped)
        )


def test_corruption_is_reported_or_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(ZSTD_FRAME + ZSTD_FRAME[:-3])
    assert read_archives(spark, str(tmp_path)).filter("error IS NOT NULL").count() == 1
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        read_archives(spark, str(tmp_path), strict=True).collect()
