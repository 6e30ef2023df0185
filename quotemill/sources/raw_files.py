"""Read and write raw quote documents, one ``<symbol>_raw.json`` file per symbol.

Files may be nested in subfolders. A symbol too long for one file name is split into chunks, with
the leading chunks stored as folders ending in ``.part~``.
"""

import posixpath
from collections.abc import Iterator
from datetime import date, datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
    xxhash64,
)

from quotemill.session import (
    register_module_by_value,
    get_shuffle_partitions,
    create_small_dataframe,
)
from quotemill.sources.files import Folder, resolve_arrow_filesystem

register_module_by_value(__name__)

_SUFFIX = "_raw.json"
# Spark skips files whose names start with "." or "_", so such names get this prefix.
_ESCAPE_PREFIX = "="
# URL encoding escapes "~", so this marker cannot collide with an encoded symbol.
_CONTINUATION_MARKER = ".part~/"
_MAX_NAME_LENGTH = 200


def write_documents(documents_df: DataFrame, path: str) -> int:
    """Write each row's ``body``, byte for byte, to its ``symbol``'s file; return the file count.

    Spark's text writer can neither name files nor omit the trailing newline, so the tasks write
    through Arrow's file systems. A retried task overwrites the same files.
    """
    folder = Folder(documents_df.sparkSession, path).path
    bucket = pmod(xxhash64("symbol"), get_shuffle_partitions(documents_df.sparkSession))
    relative_path = concat_ws("/", bucket, _encode_file_name(col("symbol")))
    files_df = documents_df.select(relative_path.alias("name"), "body")
    counts_df = files_df.mapInArrow(partial(_write_files, folder), "n_files BIGINT")
    return counts_df.agg(F.sum("n_files")).first()[0] or 0


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a ``symbol`` and ``body`` row, decoding the symbol from the file path."""
    if not Folder(spark, path).exists("."):
        return create_small_dataframe(spark, [], "symbol STRING, body STRING")
    files_df = spark.read.schema("body STRING").text(
        path, wholetext=True, pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    # Spark reports file paths as URIs, so the names are double-encoded.
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    stem = regexp_extract(
        file_path, rf"/((?:[^/]*\Q{_CONTINUATION_MARKER}\E)*[^/]*)\Q{_SUFFIX}\E\z", 1
    )
    encoded_symbol = regexp_replace(
        stem, rf"(?:\A|\Q{_CONTINUATION_MARKER}\E){_ESCAPE_PREFIX}?", ""
    )
    return files_df.select(url_decode(encoded_symbol).alias("symbol"), "body")


def read_as_responses(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read the files as responses for ``run_date``, with the current time as ``fetched_at``.

    Each ``response_id`` is a hash of the symbol and body.
    """
    read_at = f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}"
    return read_documents(spark, path).select(
        xxhash64("symbol", "body").alias("response_id"),
        lit(run_date).alias("run_date"),
        "symbol",
        lit(read_at).cast("timestamp_ntz").alias("fetched_at"),
        lit(200).alias("http_status"),
        "body",
    )


def _encode_file_name(symbol: Column) -> Column:
    chunked_name = regexp_replace(
        url_encode(symbol),
        rf".{{{_MAX_NAME_LENGTH}}}(?=.)",
        f"$0{_CONTINUATION_MARKER}",
    )
    return regexp_replace(
        concat(chunked_name, lit(_SUFFIX)), r"(?<![^/])(?=[._])", _ESCAPE_PREFIX
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_filesystem(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.draft-{TaskContext.get().taskAttemptId()}"
    for batch in batches:
        for name, body in zip(batch["name"], batch["body"]):
            with fs.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            fs.create_dir(posixpath.dirname(f"{root}/{name}"))
            fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"n_files": [batch.num_rows]})
