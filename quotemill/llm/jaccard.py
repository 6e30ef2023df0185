"""Exact Jaccard similarity join of documents on their word shingles, using prefix trees.

1. Convert each text to a shingle set, sorted rarest shingle first, and deduplicate identical sets.
2. Apply a prefix filter: similar sets must share a *step* (a token-to-token transition) in their
   prefixes. Most steps occur in only one set and are dropped after a shuffle of 16 bytes each.
3. Group all sets that share a step under its *host*, the minimum set id among them. Near duplicates
   share many steps but few hosts, so each text is replicated only a few times.
4. Index each host's sets in a prefix tree and probe it. Large hosts are split into *tiles* (pairs
   of partitions) of bounded size. A tile emits only link counts and a spanning forest, never the
   matching pairs.
5. Merge the forests into connected components.

Counting links in a large cluster of near duplicates requires searching all its tiles. Clustering
alone does not: a linear number of tiles connects most members, which need not be compared with
each other again.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from quotemill.llm.blocks import (
    to_list_array,
    blocks,
    select_id_and_text,
    map_blocks,
    is_run_start,
)
from quotemill.llm.prefix_tree import PrefixTree
from quotemill.llm.shingles import ShingleOrder, ShingleSets
from quotemill.operators.components import connected_components
from quotemill.operators.sieve import split_by_bitmap_filter
from quotemill.operators.skew import salted_join
from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import checkpoint_to_parquet

# These limits bound per-task memory and do not affect the results.
STEPS_AT_ONCE = 1_000_000
TILE_SETS = 1_000
TILE_TOKENS = 250_000
# A host with fewer partitions has too few tiles to benefit from a pre-clustering pass.
_SCOUTED_PARTS = 8

_SET = ["set_id", "set_check"]

LinkSearch = Callable[[DataFrame, Column], DataFrame]


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text's set contains its
    distinct sequences of ``width`` consecutive words; a shorter text forms a single shingle. Two
    rows are linked when their Jaccard similarity is at least ``percent`` percent. ``component_id``
    is the minimum ``doc_id`` in the connected component, and ``n_links`` counts the directly linked
    rows. Shingles are compared by hash.

    A text that is null or has no words has an empty set and no links. Duplicate rows are linked to
    each other. A row with a null id gets a shingle count, but no links and a null component.
    Different texts with the same id get one row each, and groups represented by that id are merged.
    """
    return _build_groups(docs, width, percent, _find_all_links)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the minimum ``doc_id``.

    All columns are preserved. Unlinked rows are kept, including all rows with no words or a null id.
    """
    is_representative = col("doc_id") == col("component_id")
    grouped = _build_groups(docs, width, percent, _find_spanning_links).filter(
        ~is_representative | (col("n_links") > 0)
    )
    keep_flags = checkpoint_to_parquet(
        grouped.groupBy("doc_id").agg(bool_or(is_representative).alias("stays"))
    )

    doc_id = col("doc_id").cast("bigint")
    candidates, non_candidates = split_by_bitmap_filter(
        docs, doc_id, keep_flags.select("doc_id")
    )
    packed = candidates.select(doc_id, struct("*").alias("row"))
    flagged = packed.join(keep_flags, "doc_id", "left")
    deduplicated = (
        flagged.filter("stays")
        .dropDuplicates(["doc_id"])
        .union(flagged.filter("stays IS NULL"))
    )
    return non_candidates.union(deduplicated.select("row.*"))


def _build_groups(
    docs: DataFrame, width: int, percent: int, find_links: Callable
) -> DataFrame:
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must lie above 50 percent"
        )
    texts = select_id_and_text(docs)
    order = ShingleOrder(texts, width)
    schema = "doc_id BIGINT, n_shingles BIGINT, set_id BIGINT, set_check BIGINT"
    doc_sets = checkpoint_to_parquet(
        map_blocks(texts, partial(_summarize_shingle_sets, order), schema)
    )

    can_link = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    distinct_sets = checkpoint_to_parquet(
        doc_sets.filter(can_link)
        .groupBy(*_SET, "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    assignments = _assign_sets_to_hosts(
        texts, distinct_sets, order, percent
    ).withColumn("is_settled", lit(False))
    candidates, _ = split_by_bitmap_filter(
        texts, col("doc_id"), assignments.select("doc_id")
    )
    links = find_links(assignments, partial(_search, candidates, order, percent))
    roots = connected_components(links.select("doc_id", "root")).toDF("doc_id", "root")
    link_counts = links.groupBy("doc_id", "set_id").agg(
        F.sum("partners").alias("partners")
    )
    linked_sets = (
        distinct_sets.join(link_counts, ["doc_id", "set_id"], "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
        .join(roots, "doc_id", "left")
        .filter((col("n_links") > 0) | col("root").isNotNull())
        .select(*_SET, coalesce("root", "doc_id").alias("root"), "n_links")
    )
    return salted_join(doc_sets, linked_sets, _SET, "left").select(
        "doc_id",
        "n_shingles",
        coalesce(when(can_link, col("root")), "doc_id").alias("component_id"),
        coalesce(when(can_link, col("n_links")), lit(0)).alias("n_links"),
    )


def _summarize_shingle_sets(order: ShingleOrder, block: pa.RecordBatch) -> dict:
    sets = order.sets(block["text"])
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sets.sizes,
        "set_id": sets.digests(),
        "set_check": sets.digests(seed=1),
    }


def _assign_sets_to_hosts(
    texts: DataFrame, distinct_sets: DataFrame, order: ShingleOrder, percent: int
) -> DataFrame:
    """Return one row per distinct set and ``host``, with the ``steps`` that map to that host."""
    n_steps = order.n_occurrences * 2 * (100 - percent) // 100 + distinct_sets.count()
    n_buckets = max(
        n_steps // STEPS_AT_ONCE + 1, 4 * get_shuffle_partitions(texts.sparkSession)
    )
    bucketed_steps = texts.select("text").mapInArrow(
        partial(_emit_bucketed_steps, order, percent, n_buckets),
        "bucket BIGINT, steps ARRAY<BIGINT>, set_ids ARRAY<BIGINT>",
    )
    shared_steps = checkpoint_to_parquet(
        bucketed_steps.groupBy("bucket").applyInArrow(
            _filter_shared_steps, "step BIGINT, set_id BIGINT"
        )
    )
    hosts = shared_steps.groupBy("step").agg(F.min("set_id").alias("host"))
    steps_with_host = salted_join(shared_steps, hosts, "step")
    assignments = steps_with_host.groupBy("set_id", "host").agg(
        collect_set("step").alias("steps")
    )
    return checkpoint_to_parquet(
        assignments.join(distinct_sets.drop("set_check"), "set_id")
    )


def _emit_bucketed_steps(
    order: ShingleOrder, percent: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for block in blocks(batches):
        sets = order.sets(block["text"])
        steps, _, set_indices = sets.leading_steps(percent)
        buffer.append(np.stack([steps, sets.digests()[set_indices]]))
        n_buffered += len(steps)
        if n_buffered >= STEPS_AT_ONCE:
            yield _pack_steps_by_bucket(*np.hstack(buffer), n_buckets)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _pack_steps_by_bucket(*np.hstack(buffer), n_buckets)


def _pack_steps_by_bucket(
    steps: np.ndarray, set_ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack steps and their set ids into one row per bucket.

    A step's first occurrence is bucketed by the step alone. The rest are already flagged as shared
    and can go to any bucket, so they are salted with the set id. This avoids skew even for very
    large groups of near duplicates.
    """
    steps, set_ids = _deduplicate_and_flag_shared(steps, set_ids)
    buckets = (np.where(is_run_start(steps), steps, steps ^ set_ids) >> 1) % n_buckets
    by_bucket = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = np.flatnonzero(is_run_start(buckets[by_bucket]))
    offsets = np.append(starts, len(steps))
    return pa.record_batch(
        {
            "bucket": buckets[by_bucket[starts]],
            "steps": to_list_array(steps[by_bucket], offsets),
            "set_ids": to_list_array(set_ids[by_bucket], offsets),
        }
    )


def _deduplicate_and_flag_shared(
    steps: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (step, set id) pairs sorted by step. A step's lowest bit flags it as shared."""
    by_step = np.argsort(steps)
    steps, set_ids = steps[by_step], set_ids[by_step]
    is_first = is_run_start(steps >> 1)
    repeated = np.flatnonzero(~(is_first & np.roll(is_first, -1)))

    by_set = repeated[np.lexsort((set_ids[repeated], steps[repeated] >> 1))]
    set_ids[repeated] = set_ids[by_set]
    is_other_set = is_run_start(set_ids) & ~is_first
    run_ids = np.cumsum(is_first[repeated]) - 1
    is_shared = np.bincount(run_ids, is_other_set[repeated] | steps[repeated] & 1) > 0
    steps[repeated] |= is_shared[run_ids]
    return steps[is_first | is_other_set], set_ids[is_first | is_other_set]


def _filter_shared_steps(parcels: pa.Table) -> pa.Table:
    flattened = (
        parcels[name].combine_chunks().flatten().to_numpy()
        for name in ("steps", "set_ids")
    )
    steps, set_ids = _deduplicate_and_flag_shared(*flattened)
    is_shared = steps & 1 == 1
    return pa.table({"step": steps[is_shared] & ~1, "set_id": set_ids[is_shared]})


def _find_all_links(visits: DataFrame, search: LinkSearch) -> DataFrame:
    """Compare all partition pairs of each host, unless both are settled (already connected)."""
    n_to_compare = when(col("is_settled"), col("n_open")).otherwise(col("n_parts"))
    return search(
        _assign_host_partitions(visits).filter(n_to_compare > 0),
        sequence(lit(0), n_to_compare - 1),
    )


def _find_spanning_links(visits: DataFrame, search: LinkSearch) -> DataFrame:
    """Find enough links to produce the same connected components as a full search.

    After a pre-clustering pass, each host's largest known component is marked ``is_settled``, so
    its members are not compared with each other again.
    """
    large_hosts = _assign_host_partitions(visits).filter(
        col("n_parts") >= _SCOUTED_PARTS
    )
    if large_hosts.isEmpty():
        return _find_all_links(visits, search)
    # Pair partitions along the edges of a binary tree.
    part = col("part")
    adjacent_parts = array_distinct(array(shiftright(part, 1), 2 * part, 2 * part + 1))
    initial_links = search(
        large_hosts, F.filter(adjacent_parts, lambda other: other < col("n_parts"))
    )

    components = connected_components(initial_links.select("doc_id", "root")).toDF(
        "doc_id", "group"
    )
    labelled = checkpoint_to_parquet(visits.join(components, "doc_id", "left"))
    component_sizes = labelled.dropna(subset="group").groupBy("host", "group").count()
    largest_components = checkpoint_to_parquet(
        component_sizes.groupBy("host").agg(max_by("group", "count").alias("leader"))
    )
    is_settled = (col("group") == col("leader")).eqNullSafe(True)
    flagged = salted_join(labelled, largest_components, "host", "left").withColumn(
        "is_settled", is_settled
    )
    return initial_links.union(_find_all_links(flagged, search))


def _assign_host_partitions(visits: DataFrame) -> DataFrame:
    """Assign each set to a partition (``part``) out of its host's ``n_parts``.

    The first ``n_open`` partitions hold the sets that are not marked ``is_settled``.
    """

    def count_partitions(condition: Column) -> Column:
        n_sets = count_if(condition)
        n_tokens = F.sum(when(condition, col("n_shingles")))
        return least(ceil(greatest(n_sets / TILE_SETS, n_tokens / TILE_TOKENS)), n_sets)

    is_settled = col("is_settled")
    n_open = col("n_open")
    partition_counts = visits.groupBy("host").agg(
        count_partitions(~is_settled).alias("n_open"),
        count_partitions(is_settled).alias("n_settled"),
    )
    part = when(is_settled, n_open + pmod("set_id", "n_settled"))
    return salted_join(visits, partition_counts, "host").withColumns(
        {
            "part": part.otherwise(pmod("set_id", n_open)),
            "n_parts": n_open + col("n_settled"),
        }
    )


def _search(
    texts: DataFrame,
    order: ShingleOrder,
    percent: int,
    parted: DataFrame,
    parts_met: Column,
) -> DataFrame:
    """Return the local ``root`` and link count (``partners``) for each linked set in each tile."""
    distinct_texts = texts.groupBy("doc_id").agg(
        explode(collect_set("text")).alias("text")
    )
    tiled = (
        parted.join(distinct_texts, "doc_id")
        .withColumn("other", explode(parts_met))
        .withColumns(
            {"stored": least("part", "other"), "probing": greatest("part", "other")}
        )
    )
    links = tiled.groupBy("host", "stored", "probing").applyInArrow(
        lambda tile: _search_tile(tile, order, percent),
        "doc_id BIGINT, set_id BIGINT, root BIGINT, partners BIGINT",
    )
    return checkpoint_to_parquet(links)


def _search_tile(tile: pa.Table, order: ShingleOrder, percent: int) -> pa.Table:
    sets = order.sets(tile["text"].combine_chunks())
    doc_ids = tile["doc_id"].to_numpy()
    set_ids = tile["set_id"].to_numpy()

    # The join on doc_id fans out to every text with that id, so keep one matching row per set.
    rows = np.lexsort((set_ids, doc_ids))
    rows = rows[(sets.digests() == set_ids)[rows]]
    rows = rows[is_run_start(doc_ids[rows]) | is_run_start(set_ids[rows])]
    sets = sets.take(rows)
    doc_ids = doc_ids[rows]
    set_ids = set_ids[rows]
    parts = tile["part"].to_numpy()[rows]
    copies = tile["copies"].to_numpy()[rows]

    tree = PrefixTree(sets, np.flatnonzero(parts == tile["stored"][0].as_py()))
    probes = np.flatnonzero(parts == tile["probing"][0].as_py())
    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    ownership = None
    for leaf, matches in tree.matches(probes, percent):
        merge_mask = np.zeros(len(rows), bool)
        merge_mask[roots[matches]] = merge_mask[roots[leaf]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()

        ownership = ownership or _LinkOwnership(
            sets, percent, tile["steps"].combine_chunks().flatten()
        )
        owned_matches = matches[ownership.holds(leaf, matches)]
        link_counts[leaf] += copies[owned_matches].sum()
        link_counts[owned_matches] += copies[leaf]

    result = {
        "doc_id": doc_ids,
        "set_id": set_ids,
        "root": doc_ids[roots],
        "partners": link_counts,
    }
    is_linked = (link_counts > 0) | (doc_ids[roots] != doc_ids)
    return pa.table({name: column[is_linked] for name, column in result.items()})


class _LinkOwnership:
    """Prevents double counting when two sets are compared at several hosts.

    Only the host of their first shared step counts the link.
    """

    def __init__(self, sets: ShingleSets, percent: int, hosted_steps: pa.Array):
        steps, tokens, set_indices = sets.leading_steps(percent)
        sort_order = np.lexsort((steps, tokens))
        is_new_step = is_run_start(steps[sort_order])
        bit_positions = np.cumsum(is_new_step) - 1
        self._is_hosted = np.isin(
            steps[sort_order][is_new_step], hosted_steps.to_numpy()
        )
        self._bitmaps = np.zeros(
            (len(sets.sizes), bit_positions[-1] // 64 + 1), np.uint64
        )
        word_indices = (
            set_indices[sort_order] * self._bitmaps.shape[1] + bit_positions // 64
        )
        np.add.at(
            self._bitmaps.ravel(),
            word_indices,
            np.uint64(1) << (bit_positions % 64).astype(np.uint64),
        )

    def holds(self, set_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return whether this host owns the link from ``set_index`` to each of ``other_indices``."""
        shared = self._bitmaps[other_indices] & self._bitmaps[set_index]
        word_indices = (shared != 0).argmax(axis=1)
        bits = shared[np.arange(len(other_indices)), word_indices]
        return self._is_hosted[
            64 * word_indices + np.bitwise_count(~bits & (bits - np.uint64(1)))
        ]
