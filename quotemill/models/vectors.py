"""Encode each symbol's returns as a unit vector, so that dot products are Pearson correlations."""

import hashlib
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from quotemill.operators.series import get_daily_returns
from quotemill.operators.star import collect_trading_dates
from quotemill.session import register_module_by_value
from quotemill.sources.scratch import checkpoint_to_parquet

register_module_by_value(__name__)

# Size limit for any matrix that a task builds or receives: 32 MB of doubles.
MAX_MATRIX_CELLS = 2048 * 2048

_SCHEMA = "symbol STRING, vector ARRAY<DOUBLE>, digest BINARY"

Batches = Iterator[pa.RecordBatch]


class ReturnVectors(NamedTuple):
    """A DataFrame of ``symbol``, ``vector`` and ``digest``, with its row count and dates.

    Each vector has one element per entry in ``dates``. Identical vectors share a ``digest``.
    """

    rows: DataFrame
    count: int
    dates: list[date]


def build_return_vectors(bars: DataFrame, min_days: int = 60) -> ReturnVectors:
    """Build centred unit vectors for symbols with enough returns, filling missing days with 0."""
    dates = collect_trading_dates(bars)
    is_flat = (F.max("pct") == F.min("pct")) & (
        (F.max("pct") == 0) | (F.count("*") == len(dates))
    )
    is_eligible = (
        (F.count("*") >= min_days) & ~is_flat & (F.max(F.abs("pct")) < float("inf"))
    )
    series = (
        get_daily_returns(bars)
        .groupBy("symbol")
        .agg(
            collect_list(struct("date", "pct")).alias("days"),
            is_eligible.alias("qualifies"),
        )
        .filter("qualifies")
    )
    vectorise = partial(_build_unit_vectors, np.array(dates, dtype="datetime64[D]"))
    vectors = checkpoint_to_parquet(series.mapInArrow(vectorise, _SCHEMA))
    return ReturnVectors(vectors, vectors.count(), dates)


def limit_duplicate_vectors(vectors: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` rows for each distinct vector, ordered by symbol."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("symbol"))
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def with_buckets(
    vectors: DataFrame,
    directions: np.ndarray,
    choose: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add ``buckets`` by applying ``choose`` to each vector's projections onto ``directions``."""
    assign = partial(_assign_buckets, directions, choose)
    return checkpoint_to_parquet(
        vectors.mapInArrow(assign, f"{_SCHEMA}, buckets ARRAY<BIGINT>")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists or packed sign bits to a matrix of row vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        packed = np.frombuffer(b"".join(vectors.to_pylist()), np.uint8).reshape(
            len(vectors), -1
        )
        return (2.0 * np.unpackbits(packed, axis=1) - 1) / np.sqrt(8 * packed.shape[1])
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_batch(batch: pa.RecordBatch, cells_per_row: int) -> Batches:
    """Split a batch into chunks that fit in ``MAX_MATRIX_CELLS``, given ``cells_per_row``."""
    chunk_size = max(1, MAX_MATRIX_CELLS // cells_per_row)
    return (
        batch.slice(start, chunk_size) for start in range(0, batch.num_rows, chunk_size)
    )


def _build_unit_vectors(calendar: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in split_batch(batch, len(calendar)):
            days = chunk["days"].flatten()
            row_indices = np.repeat(
                np.arange(chunk.num_rows), chunk["days"].value_lengths()
            )
            col_indices = calendar.searchsorted(
                days.field("date").to_numpy(zero_copy_only=False)
            )
            matrix = np.zeros((chunk.num_rows, len(calendar)))
            matrix[row_indices, col_indices] = days.field("pct").to_numpy()
            matrix /= np.abs(matrix).max(axis=1, keepdims=True)
            matrix -= matrix.mean(axis=1, keepdims=True)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            digests = [hashlib.sha256(vector).digest() for vector in matrix]
            yield pa.record_batch(
                {
                    "symbol": chunk["symbol"],
                    "vector": to_list_array(matrix),
                    "digest": digests,
                }
            )


def _assign_buckets(
    directions: np.ndarray, choose: Callable[[np.ndarray], np.ndarray], batches: Batches
) -> Batches:
    for batch in batches:
        for chunk in split_batch(batch, len(directions)):
            buckets = choose(to_matrix(chunk["vector"]) @ directions.T)
            yield chunk.append_column(
                "buckets", to_list_array(buckets.astype(np.int64))
            )
