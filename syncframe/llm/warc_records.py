"""Serialize and parse compressed WARC records (ISO 28500), one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 1 << 15
# Spark cannot store larger values, so a member that decompresses past this is reported, not parsed.
MAX_RECORD_BYTES = 2**31 - 2**20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


@dataclass(frozen=True)
class WarcRecord:
    """A record read from the `length`-byte gzip member at `offset`. Header names are lowercased.

    `fault` is None for a valid record, otherwise ``bad_gzip``, ``too_large``, ``bad_header``,
    ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``.
    """

    offset: int
    length: int
    fault: str | None
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def compute_labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_header_block(start_line: str, headers: dict[str, object]) -> bytes:
    """Serialize the start line and non-null headers, including the terminating blank line."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def build_gzip_member(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize one record as a gzip member, adding the content length and block digest headers."""
    block_headers = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    record = (
        build_header_block("WARC/1.1", headers | block_headers) + block + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Stream records from a file, keeping one record and one chunk in memory at a time.

    After a decompression error, reading resumes at the next valid gzip member.
    """
    offset, corrupt_start, chunk = 0, None, b""
    while chunk := chunk or file.read(CHUNK_BYTES):
        try:
            data, chunk = _decompress_member(file, chunk)
        except zlib.error:
            corrupt_start = offset if corrupt_start is None else corrupt_start
            offset, chunk = _seek_next_member(file, offset + 1), b""
            continue
        if corrupt_start is not None:
            yield WarcRecord(corrupt_start, offset - corrupt_start, "bad_gzip")
        end = file.tell() - len(chunk)
        corrupt_start = None
        if data is None:
            yield WarcRecord(offset, end - offset, "too_large")
        elif data:
            yield _parse_record(offset, end - offset, data)
        offset = end
    if corrupt_start is not None:
        yield WarcRecord(corrupt_start, offset - corrupt_start, "bad_gzip")


def _decompress_member(file: BinaryIO, chunk: bytes) -> tuple[bytes | None, bytes]:
    """Decompress the gzip member starting at `chunk`.

    Return its data (None if too large) and any bytes read past its end.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    size = 0
    while chunk:
        parts.append(decompressor.decompress(chunk))
        size += len(parts[-1])
        if size > MAX_RECORD_BYTES:
            parts.clear()
        if decompressor.eof:
            return b"".join(parts) if parts else None, decompressor.unused_data
        chunk = file.read(CHUNK_BYTES)
    raise zlib.error("the file ends within a member")


def _seek_next_member(file: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic number at or after `offset`, or to EOF if there is none."""
    while True:
        file.seek(offset)
        chunk = file.read(CHUNK_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < CHUNK_BYTES:
            return file.seek(offset + (magic_index if magic_index >= 0 else len(chunk)))
        offset += CHUNK_BYTES - len(_GZIP_MAGIC) + 1


def _parse_record(offset: int, length: int, data: bytes) -> WarcRecord:
    head, separator, body = data.partition(_BLANK_LINE)
    headers = _parse_headers(head)
    content_length = headers.get("content-length", "")
    if not (
        separator
        and head.startswith(b"WARC/")
        and content_length.isdecimal()
        and len(content_length) < 20
    ):
        return WarcRecord(offset, length, "bad_header")
    block = body[: int(content_length)]
    trailer = body[int(content_length) :]
    if trailer != _BLANK_LINE:
        return WarcRecord(offset, length, "bad_length", headers)

    http_head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # Revisit and truncated records declare the digest of a payload they do not contain in full.
    is_partial = headers.get("warc-type") == "revisit" or "warc-truncated" in headers
    fault = None
    if not _digest_matches(headers.get("warc-block-digest"), block):
        fault = "bad_block_digest"
    elif not (
        is_partial or _digest_matches(headers.get("warc-payload-digest"), payload)
    ):
        fault = "bad_payload_digest"
    return WarcRecord(
        offset, length, fault, headers, _parse_headers(http_head), payload
    )


def _parse_headers(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check `data` against a base32 or hex digest. A missing digest counts as a match."""
    if expected is None:
        return True
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    encodings = base64.b32encode(digest).decode().rstrip("="), digest.hex().upper()
    return value.upper().rstrip("=") in encodings
