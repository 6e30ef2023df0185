"""Helpers for processing whole texts with NumPy in small Arrow blocks to limit memory use."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

BLOCK_BYTES = 1 << 19
# Per-row overhead added to the text size, so blocks of empty strings are also bounded.
_ROW_BYTES = 512


def sanitize_text(col_name: str = "text") -> Column:
    """Return a column as ``text``, with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        "text"
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, cast to the types that tasks expect."""
    return docs_df.select(col("doc_id").cast("bigint"), sanitize_text())


def blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks that exceed ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        block_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in zip(block_starts, [*block_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory so NumPy and later tasks on the worker can use it."""
    pa.default_memory_pool().release_unused()


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block. It must return the columns of ``schema`` in order."""

    def process_batches(batches):
        for block in blocks(batches, max_bytes):
            yield pa.record_batch(func(block))

    return df.mapInArrow(process_batches, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and segment ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
