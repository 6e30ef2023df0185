"""Read and write web pages as Zstandard-compressed WARC archives.

Tasks stream the archives through Arrow's file systems, so no archive has to fit in memory.
"""

import base64
import io
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.blocks import blocks, sanitize_text
from quotemill.llm.warc_format import (
    BLANK_LINE,
    build_dictionary_frame,
    format_record,
    read_records,
)
from quotemill.operators.sieve import split_by_bitmap_filter
from quotemill.operators.skew import salted_join
from quotemill.session import get_shuffle_partitions
from quotemill.sources.files import Folder, resolve_arrow_filesystem, unique_name
from quotemill.sources.outputs import write_parquet
from quotemill.sources.scratch import checkpoint_to_parquet

SUFFIX, MANIFEST = ".warc.zst", "manifest"

_RECORD = (
    "path STRING, offset BIGINT, headers MAP<STRING, STRING>, stored_bytes BIGINT, "
    "payload BINARY, error STRING"
)
_DICTIONARY_BYTES = 1 << 15
_BATCH_BYTES, _BATCH_RECORDS = 1 << 22, 2_000


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 27,
) -> DataFrame:
    """Write one WARC record per row, and return each archive's ``path`` and ``n_records``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is stored as a response record
    and the others as revisit records. Duplicate rows each get a record of the same type. Null ids
    sort last, and a null ``url`` is written as ``about:blank``. Empty input produces no archives.

    Each task trains a compression dictionary on its first pages and rolls over to a new archive
    after ``archive_bytes``. The result is also written to the Parquet table ``<path>/manifest``.
    Unlike a directory listing, it excludes files left by failed tasks or earlier writes.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"), "url", sanitize_text("html")
    ).withColumns(
        {
            "n_bytes": octet_length("text").cast("bigint"),
            "sha1": unhex(sha1("text")),
            # Deduplicate on SHA-256: the WARC digest uses SHA-1, which is open to collision attacks.
            "sha256": unhex(sha2("text", 256)),
        }
    )
    page_ref = struct(col("page_id").isNull().alias("is_nameless"), "page_id", "url")
    originals = checkpoint_to_parquet(
        payloads.where(col("n_bytes") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min(page_ref).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    candidates, unmatched = split_by_bitmap_filter(
        payloads, col("sha256"), originals.select("sha256")
    )
    joined = salted_join(candidates, originals, "sha256", "left")
    records = joined.unionByName(unmatched, allowMissingColumns=True).drop("sha256")

    folder = Folder(pages.sparkSession, path).path
    date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_task, folder, date, archive_bytes)
    binary_records = records.withColumn("text", col("text").cast("binary"))
    archives = binary_records.mapInArrow(
        write_partition, "path STRING, n_records BIGINT"
    )
    return write_parquet(archives, f"{folder}/{MANIFEST}")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` of every archive under a directory."""
    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    return reader.format("binaryFile").load(path).select("path")


def read_archives(
    archives: DataFrame, with_payload: bool = True, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read the archive at each distinct, non-null ``path`` and return one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``url``, ``payload_digest``,
    ``payload_bytes``, ``headers``, ``payload`` and ``error``; archives from :func:`write_archives`
    also populate ``page_id`` and ``refers_to``. A revisit record reports the digest and length of
    the original payload. Payloads are validated even if ``with_payload`` is false.

    Checksums, required headers, lengths and SHA-1 digests are validated. A frame that is invalid
    or exceeds ``max_record_bytes`` produces a row with only ``path``, ``offset`` and ``error``,
    and subsequent records are still read.
    """
    paths = archives.select("path").where(col("path").isNotNull())
    partitioned = paths.repartition(
        get_shuffle_partitions(archives.sparkSession), "path"
    ).distinct()
    schema = to_arrow_schema(StructType.fromDDL(_RECORD))
    records = partitioned.mapInArrow(
        partial(_read_archive_batches, schema, with_payload, max_record_bytes), _RECORD
    )

    headers = col("headers")
    revisited_bytes = headers["revisited-length"].try_cast("bigint")
    is_revisit = headers["warc-type"] == "revisit"
    return records.select(
        "path",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["page-id"].try_cast("bigint").alias("page_id"),
        headers["revisited-page-id"].try_cast("bigint").alias("refers_to"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        when(is_revisit, revisited_bytes)
        .otherwise(col("stored_bytes"))
        .alias("payload_bytes"),
        "headers",
        "payload",
        "error",
    )


def _write_task(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    record_blocks = (
        [_build_record(page, date) for page in block.to_pylist()]
        for block in blocks(batches)
    )
    first_records = next(record_blocks, [])
    if not first_records:
        return
    dictionary = _train_dictionary(first_records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    records = itertools.chain(
        first_records, itertools.chain.from_iterable(record_blocks)
    )

    fs, root = resolve_arrow_filesystem(folder)
    fs.create_dir(root)
    for first_in_archive in records:
        name = f"{unique_name()}{SUFFIX}"
        temp_path = f"{root}/.{name}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            size = stream.write(build_dictionary_frame(dictionary.as_bytes()))
            for n_records, record in enumerate(
                itertools.chain([first_in_archive], records), 1
            ):
                size += stream.write(compressor.compress(record))
                if size >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "n_records": [n_records]})


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=512, d=8, f=16)
    except zstandard.ZstdError:
        # Too few records to train on. Fall back to a raw-content dictionary, which can be any bytes.
        return zstandard.ZstdCompressionDict(records[0][:_DICTIONARY_BYTES])


def _build_record(page: dict, date: str) -> bytes:
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Revisited-Page-ID": original["page_id"],
            "Revisited-Length": page["n_bytes"],
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    payload = b"" if is_revisit else page["text"]
    return format_record(headers, http_header % page["n_bytes"] + BLANK_LINE + payload)


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read_archive_batches(
    schema: pa.Schema,
    with_payload: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = resolve_arrow_filesystem(path)
        with io.BufferedReader(fs.open_input_file(fs_path), 1 << 20) as stream:
            for offset, headers, payload, error in read_records(
                stream, max_record_bytes
            ):
                size = None if error else len(payload)
                rows.append(
                    (
                        path,
                        offset,
                        headers,
                        size,
                        payload if with_payload else None,
                        error,
                    )
                )
                n_bytes += size or 0
                if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
