"""Write web pages to WARC archives, and read archives with every record verified.

Tasks write and stream the files directly, on any file system that PyArrow supports (shared
mounts, HDFS, S3, GCS, Azure). Archives are represented as a DataFrame of paths.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from syncframe.llm.batches import SLICE_BYTES, slice_texts
from syncframe.llm.corpus import materialize_lookup, text_digest, text_or_empty
from syncframe.llm.warc_records import (
    build_header_block,
    compute_labelled_digest,
    build_gzip_member,
    read_records,
)
from syncframe.operators.joins import lookup_join
from syncframe.session import get_shuffle_partitions

MANIFEST = "manifest"
ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = 1 << 28,
    level: int = 6,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row; return the manifest (`ARCHIVE_SCHEMA`).

    Payloads are deduplicated: the page with the lowest id is a response and its duplicates are
    revisits. Null ids sort last, and rows with the same id and payload get the same record type.
    Null html becomes an empty payload, and a null URL is omitted from its record. Payloads are
    stored byte for byte, even if they are not valid UTF-8.

    `output_dir` must be new. The list of archives is committed to `MANIFEST` inside it, so orphan
    files from failed or duplicate task attempts are never read.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
        text_digest("html").alias("digest"),
    )
    digest_stats = rows.groupBy("digest").agg(
        F.min("page_id").alias("first"), count("*").alias("n")
    )
    duplicate_digests = materialize_lookup(digest_stats.where(col("n") > 1).drop("n"))
    refers_to = when(~col("first").eqNullSafe(col("page_id")), col("first"))
    records = lookup_join(rows, duplicate_digests, ["digest"]).select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["payload"])
        )
        members = (
            _build_gzip_member(date, level, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        yield pa.RecordBatch.from_pylist(
            list(_write_members(members, output_dir, archive_bytes)), ARCHIVE_SCHEMA
        )

    records.mapInArrow(
        write_partition, from_arrow_schema(ARCHIVE_SCHEMA)
    ).write.parquet(f"{output_dir}/{MANIFEST}")
    return read_archive_manifest(pages.sparkSession, output_dir)


def read_archive_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of archives that `write_archives` committed to a directory."""
    return spark.read.schema(from_arrow_schema(ARCHIVE_SCHEMA)).parquet(
        f"{archive_dir}/{MANIFEST}"
    )


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively list the `path` of every ``.warc.gz`` file, for archives from other tools."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(archive_dir).select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each `path` into one `RECORD_SCHEMA` row per record; see `warc_records.WarcRecord`.

    Corrupt data yields a row with a `fault` and affects no other record. Null paths are skipped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_record_batches(path)

    paths = archives.select("path").dropna()
    repartitioned = paths.repartition(get_shuffle_partitions(archives.sparkSession))
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def extract_captures(records: DataFrame) -> DataFrame:
    """Extract the fields of response and revisit records. Any `fault` fails the job.

    A revisit has no `payload`; its `payload_bytes` and `payload_digest` are those of the response.
    """

    def get_header(name: str, headers_col: str = "headers") -> Column:
        return try_element_at(headers_col, lit(name))

    error_message = format_string("%s at byte %d of %s", "fault", "offset", "path")
    record_type = when(isnull("fault"), get_header("warc-type")).otherwise(
        raise_error(error_message)
    )
    payload = when(record_type == "response", col("payload"))
    content_length = get_header("content-length", "http_headers").try_cast("long")
    return records.where(record_type.isin("response", "revisit")).select(
        get_header("warc-page-id").try_cast("long").alias("page_id"),
        coalesce(octet_length(payload), content_length).alias("payload_bytes"),
        substring_index(get_header("warc-payload-digest"), ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        get_header("warc-refers-to-page-id").try_cast("long").alias("refers_to"),
        get_header("warc-target-uri").alias("url"),
        payload.alias("payload"),
    )


def _build_gzip_member(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = compute_labelled_digest(payload)
    is_revisit = refers_to is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(refers_to, digest)
        headers["WARC-Refers-To-Page-ID"] = refers_to
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = build_header_block("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    return build_gzip_member(headers, block, level)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _write_members(
    members: Iterable[bytes], output_dir: str, archive_bytes: int
) -> Iterator[dict]:
    """Write gzip members to uniquely named files, rolling over once one reaches `archive_bytes`."""
    members = iter(members)
    while (data := next(members, None)) is not None:
        path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        with filesystem.open_output_stream(
            fs_path, compression=None, buffer_size=SLICE_BYTES
        ) as file:
            record_count, size = 1, file.write(data)
            while size < archive_bytes and (data := next(members, None)) is not None:
                record_count, size = record_count + 1, size + file.write(data)
        yield {"path": path, "records": record_count, "bytes": size}


def _read_record_batches(path: str) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(path)
    rows, size = [], 0
    with filesystem.open_input_file(fs_path) as file:
        for record in read_records(file):
            rows.append({"path": path, **vars(record)})
            size += record.length + len(record.payload or b"")
            if size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path.

    Spark paths are not percent-encoded like URIs, and use the ``s3a`` scheme for S3.
    """
    if not re.match(r"[a-z0-9]+:/", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
