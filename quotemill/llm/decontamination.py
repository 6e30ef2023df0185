"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of each window of words is its k-gram with the minimum hash (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). Identical windows select the same k-gram, so joining both sides on
fingerprints finds every shared window, even though most k-grams are discarded. Each fingerprint
stores its surrounding words, which are used to extend a match in both directions.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from quotemill.llm.blocks import (
    to_list_array,
    sizes_to_offsets,
    select_id_and_text,
    map_blocks,
    concat_ranges,
    is_run_start,
    sanitize_text,
)
from quotemill.llm.words import PUNCTUATION_FOLD_TABLE, hash_ngrams, hash_words, mix64
from quotemill.operators.sieve import BitmapFilter, split_by_bitmap_filter
from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import checkpoint_to_parquet

_FINGERPRINT_SCHEMA = "fingerprint BIGINT, window BIGINT, position BIGINT, before ARRAY<BIGINT>, after ARRAY<BIGINT>"
# The low bits of a hash are overwritten to encode its window offset, so the rightmost wins ties.
_POSITION_MASK = np.uint64(0xFFFF)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """For each row of ``docs``, find the words that match a window of a benchmark item.

    Text is split on non-alphanumeric ASCII characters, and only A to Z are lowercased. A window
    is ``window`` consecutive words of an item, or the whole item if it is shorter. ``gram``, the
    length of the fingerprinted k-grams, only affects performance. Words are compared by their
    64-bit hashes.

    The result has ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (zero-based ranges of matched
    words, ``end`` exclusive), the sorted ``item_ids`` and ``contaminated``.

    Null text on either side is treated as empty. Each row is evaluated on its own text, even if
    its id is null or duplicated. Duplicate items are listed once, and items with a null id match
    words but are not listed. An empty benchmark produces no matches.
    """
    scanned, matches = _search(docs, benchmark, window, gram)
    return salted_join(scanned.drop("found"), matches, "text_key", "left").select(
        "doc_id",
        "n_words",
        coalesce(array_size("words"), lit(0)).cast("bigint").alias("n_hit"),
        _group_consecutive_positions(coalesce("words", array())).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    contaminated_keys = checkpoint_to_parquet(
        _search(docs, benchmark, window, gram)[1].select("text_key")
    )
    candidates, clean_docs = split_by_bitmap_filter(
        docs, _text_key(), contaminated_keys
    )
    packed = candidates.select(_text_key(), struct("*").alias("row"))
    return clean_docs.union(
        packed.join(contaminated_keys, "text_key", "left_anti").select("row.*")
    )


def _text_key() -> Column:
    """Build a join key that separates texts sharing an id and avoids skew from duplicate texts."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(sanitize_text()).alias("text_hash")).alias(
        "text_key"
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts, and matched ``words`` and ``item_ids`` per contaminated text."""
    if gram < 1 or not 1 <= window <= _POSITION_MASK:
        raise ValueError("windows and k-grams need at least one word")
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    item_fingerprints = checkpoint_to_parquet(
        map_blocks(
            benchmark.select("item_id", sanitize_text()),
            partial(_fingerprint_items, window, gram),
            f"item_id {item_id_type}, found STRUCT<{_FINGERPRINT_SCHEMA}>",
        )
        .select("item_id", "found.*")
        .drop("position")
        .distinct()
    )
    windows = [
        row[0] for row in item_fingerprints.select("window").distinct().collect()
    ] or [window]
    scanned = checkpoint_to_parquet(
        map_blocks(
            select_id_and_text(docs).select("*", _text_key()),
            partial(
                _fingerprint_documents,
                windows,
                gram,
                BitmapFilter(item_fingerprints, "fingerprint"),
            ),
            "doc_id BIGINT, text_key STRUCT<doc_id BIGINT, text_hash BIGINT>, n_words BIGINT, "
            f"found ARRAY<STRUCT<{_FINGERPRINT_SCHEMA}>>",
        )
    )

    item_contexts = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    candidate_pairs = salted_join(
        scanned.select("text_key", inline("found")),
        item_contexts,
        ["fingerprint", "window"],
    )
    start = col("position") - _common_prefix_length("before", "item_before")
    end = (
        col("position")
        + least("window", lit(gram))
        + _common_prefix_length("after", "item_after")
    )
    matched_positions = array_distinct(flatten(collect_set(sequence(start, end - 1))))
    matches = (
        candidate_pairs.filter(end - start >= col("window"))
        .groupBy("text_key")
        .agg(
            sort_array(matched_positions).alias("words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return scanned, matches


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1


def _group_consecutive_positions(positions: Column) -> Column:
    """Collapse sorted positions into half-open ranges of consecutive values."""
    next_positions = transform(positions, lambda position: position + 1)
    starts = array_except(positions, next_positions)
    ends = array_except(next_positions, positions)
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))


def _fingerprint_items(window: int, gram: int, block: pa.RecordBatch) -> dict:
    word_hashes, offsets = hash_words(block["text"], PUNCTUATION_FOLD_TABLE)
    windows = np.clip(np.diff(offsets), 1, window)
    row_indices, fingerprints = _compute_fingerprints(
        word_hashes,
        offsets,
        np.unique(windows).tolist(),
        gram,
        lambda size, rows, _: windows[rows] == size,
    )
    return {"item_id": block["item_id"].take(row_indices), "found": fingerprints}


def _fingerprint_documents(
    windows: Sequence[int], gram: int, sieve: BitmapFilter, block: pa.RecordBatch
) -> dict:
    word_hashes, offsets = hash_words(block["text"], PUNCTUATION_FOLD_TABLE)
    row_indices, candidates = _compute_fingerprints(
        word_hashes,
        offsets,
        windows,
        gram,
        lambda _, __, fingerprints: sieve.passes(fingerprints),
    )
    candidate_offsets = sizes_to_offsets(
        np.bincount(row_indices, minlength=block.num_rows)
    )
    return {
        "doc_id": block["doc_id"],
        "text_key": block["text_key"],
        "n_words": np.diff(offsets),
        "found": to_list_array(
            candidates.take(np.argsort(row_indices, kind="stable")), candidate_offsets
        ),
    }


def _compute_fingerprints(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    windows: Sequence[int],
    gram: int,
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the row indices and fingerprints that satisfy ``predicate``, for each window size."""
    all_row_indices = []
    chunks = []
    signed_hashes = word_hashes.view(np.int64)
    for window in windows:
        k = min(gram, window)
        gram_hashes = hash_ngrams(word_hashes, k)
        positions, row_indices = _winnow(gram_hashes, offsets, window, k)
        fingerprints = mix64(gram_hashes[positions] + np.uint64(window)).view(np.int64)
        mask = predicate(window, row_indices, fingerprints)
        positions = positions[mask]
        row_indices = row_indices[mask]

        n_before = np.minimum(window - k, positions - offsets[row_indices])
        n_after = np.minimum(window - k, offsets[row_indices + 1] - positions - k)
        columns = {
            "fingerprint": fingerprints[mask],
            "window": np.full(len(positions), window),
            "position": positions - offsets[row_indices],
            "before": to_list_array(
                signed_hashes[-concat_ranges(1 - positions, n_before)],
                sizes_to_offsets(n_before),
            ),
            "after": to_list_array(
                signed_hashes[concat_ranges(positions + k, n_after)],
                sizes_to_offsets(n_after),
            ),
        }
        all_row_indices.append(row_indices)
        chunks.append(pa.record_batch(columns).to_struct_array())
    return np.concatenate(all_row_indices), pa.concat_arrays(chunks)


def _winnow(
    hashes: np.ndarray, offsets: np.ndarray, window: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and row index of each k-gram with the minimum hash in some window."""
    n_starts = max(len(hashes) - (window - k), 0)
    sort_keys = hashes | _POSITION_MASK
    minima = sort_keys[:n_starts].copy()
    for shift in range(1, window - k + 1):
        np.minimum(
            minima, sort_keys[shift : shift + n_starts] - np.uint64(shift), out=minima
        )
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    positions = starts + (~minima[starts] & _POSITION_MASK).view(np.int64)
    positions = positions[is_run_start(positions)]
    counts_per_row = np.diff(np.searchsorted(positions, offsets))
    return positions, np.repeat(np.arange(len(counts_per_row)), counts_per_row)
