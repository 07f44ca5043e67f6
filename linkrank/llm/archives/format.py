"""Binary format of ``.warc.zst`` files (ISO 28500; IIPC "Zstandard Compression for WARC").

A file may start with a skippable frame containing a compression dictionary. Each record is a
separate Zstandard frame, so it can be decoded and checked for corruption independently. Other
skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# Magic numbers for the Zstandard format (RFC 8878) and the WARC dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER_BYTES = 8
RUN_LENGTH_BLOCK = 1

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
HEADER_LINE = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*)", re.DOTALL)
HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE)
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 2**30


class Record(NamedTuple):
    """A parsed WARC record. Corrupt records have only a file ``offset`` and an ``error``.

    Attributes:
        headers: all WARC headers, keyed by lowercase name.
        payload: the content block without any HTTP headers; null for revisit records.
        payload_bytes: the payload length; for revisit records, the HTTP ``Content-Length``.
    """

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    error: str | None = None


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one record, adding its ``Content-Length`` header."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Wrap bytes in a Zstandard skippable frame, which decoders ignore."""
    return struct.pack("<II", magic, len(content)) + content


def _number(data: memoryview, start: int, size: int) -> int:
    if start + size > len(data):
        raise ValueError("the file ends inside a frame")
    return int.from_bytes(data[start : start + size], "little")


def _next_frame(data: memoryview) -> tuple[int, memoryview]:
    """Return the first frame's magic number and bytes, scanning block headers to find its end."""
    magic = _number(data, 0, 4)
    if magic in SKIPPABLE_MAGICS:
        end = SKIPPABLE_HEADER_BYTES + _number(data, 4, 4)
    elif magic == FRAME_MAGIC:
        end = zstandard.frame_header_size(data)
        is_last = False
        while not is_last:
            header = _number(data, end, 3)
            is_last = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            end += 3 + (1 if block_type == RUN_LENGTH_BLOCK else block_size)
        end += 4 * zstandard.get_frame_parameters(data).has_checksum
    else:
        raise ValueError("no Zstandard frame starts here")
    if end > len(data):
        raise ValueError("the file ends inside a frame")
    return magic, data[:end]


def _decompress_frame(
    frame: memoryview, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"the frame claims more than {max_bytes} bytes")
    return decoder.decompress(frame, max_output_size=max_bytes)


def _create_decompressor(content: memoryview) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the dictionary frame's content, which may itself be compressed."""
    if _number(content, 0, 4) == FRAME_MAGIC:
        content = _decompress_frame(
            content, zstandard.ZstdDecompressor(), MAX_RECORD_BYTES
        )
    dictionary = zstandard.ZstdCompressionDict(
        bytes(content), zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dictionary)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = HEADER_FOLD_PATTERN.sub(" ", raw_headers.decode()).split("\r\n")
    if version not in VERSIONS:
        raise ValueError("the record does not start with a WARC version")
    headers = {}
    for line in lines:
        if not (header_match := HEADER_LINE.fullmatch(line)):
            raise ValueError("a header line is malformed")
        name, value = header_match[1].lower(), header_match[2].rstrip(" \t")
        if name in headers and name in REQUIRED_HEADERS:
            raise ValueError(f"the header {name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"the header {missing[0]} is missing")
    return headers


def _check_digest(expected_digest: str, content: bytes) -> None:
    """Verify a hex or Base32 ``algorithm:value`` digest, skipping missing or unknown algorithms."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if value.rstrip("=") not in (digest.hex(), base32_digest):
            raise ValueError("a digest does not match")


def _parse_record(offset: int, data: bytes) -> Record:
    raw_headers, _, body = data.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = body.removesuffix(BLANK_LINE)
    length = headers["content-length"]
    if len(block) == len(body) or not length.isdecimal() or int(length) != len(block):
        raise ValueError("the block does not have the stated length")
    _check_digest(headers.get("warc-block-digest", ""), block)

    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(BLANK_LINE)
    if headers["warc-type"] == "revisit":
        if "warc-profile" not in headers:
            raise ValueError("the header warc-profile is missing")
        length_match = HTTP_LENGTH.search(http_headers)
        return Record(
            offset, headers, None, int(length_match[1]) if length_match else None
        )
    if "warc-truncated" not in headers:
        _check_digest(headers.get("warc-payload-digest", ""), payload)
    return Record(offset, headers, payload, len(payload))


def read_records(
    archive: bytes | memoryview, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield the records in an archive, with an error record for each corrupt frame.

    If corruption makes the next frame impossible to locate, the rest of the file is skipped.
    """
    data = memoryview(archive).cast("B")
    offset = 0
    decoder = zstandard.ZstdDecompressor()
    while offset < len(data):
        frame = data[offset:]
        try:
            magic, frame = _next_frame(frame)
            if magic == FRAME_MAGIC:
                yield _parse_record(
                    offset, _decompress_frame(frame, decoder, max_record_bytes)
                )
            elif magic == DICTIONARY_FRAME_MAGIC:
                decoder = _create_decompressor(frame[SKIPPABLE_HEADER_BYTES:])
        except (ValueError, zstandard.ZstdError) as error:
            yield Record(offset, error=str(error))
        offset += len(frame)
