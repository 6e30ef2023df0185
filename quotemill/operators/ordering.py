"""Row numbers and running aggregates over data too large to sort in a single task.

A window function processes each group in one task. These operators instead split large groups
into evenly sized range partitions. Each partition is processed independently, and one summary
row per partition supplies the state carried over from earlier partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import checkpoint

# Groups of up to this many rows are faster to sort in one task than to range-partition.
SMALL_GROUP_ROWS = 50_000

Order = Sequence[Column | str]


def with_global_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers, sorted globally by ``order``."""
    return _number_range_partitions(rows, order).select(
        *rows.columns, col("_number").alias(name)
    )


def with_global_rank(rows: DataFrame, value: str, order: Order, name: str) -> DataFrame:
    """Add column ``name`` with the global rank by ``value``; ties share their lowest row number.

    ``order`` must start with ``value`` and be unique per row, so large ties can span partitions.
    """
    numbered = _number_range_partitions(rows, order).withColumn("_tie", struct(value))
    # Only a partition's last tie can continue into the next, so keep at most one row per partition.
    boundary_ranks = (
        numbered.groupBy("_slice", "_tie")
        .agg(F.min("_number").alias("_first"))
        .groupBy("_slice")
        .agg(max_by("_tie", "_first").alias("_tie"), F.max("_first").alias("_first"))
        .groupBy("_tie")
        .agg(F.min("_first").alias("_first"))
    )
    first_in_partition = F.min("_number").over(Window.partitionBy("_slice", "_tie"))
    return numbered.join(broadcast(boundary_ranks), "_tie", "left").select(
        *rows.columns, least("_first", first_in_partition).alias(name)
    )


def with_period_row_number(rows: DataFrame, period: str, order: Order) -> DataFrame:
    """Add the 1-based row number ``place`` by ``order`` and count ``n_rows`` per ``period`` date.

    Intended for a few large groups, such as all companies in a month.
    """
    numbered = with_global_row_number(rows, [period, *order], "_number")
    period_stats = numbered.groupBy(period).agg(
        F.min("_number").alias("_first"), count("*").alias("n_rows")
    )
    row_number = col("_number") - col("_first") + 1
    return numbered.join(broadcast(period_stats), period).select(
        *rows.columns, row_number.alias("place"), "n_rows"
    )


class SkewAwareWindow:
    """Compute running aggregates over skewed groups, where a few keys may hold most rows.

    Group sizes are measured once, on ``reference_df``. The largest groups, capped at the number
    of shuffle partitions, are range-partitioned. Every other group is either small or below the
    average partition size, and uses a regular window.
    """

    def __init__(self, reference_df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._group = xxhash64(*keys)
        num_partitions = get_shuffle_partitions(reference_df.sparkSession)
        sizes = (
            reference_df.groupBy(self._group)
            .count()
            .filter(col("count") > SMALL_GROUP_ROWS)
        )
        self._large = [
            row[0] for row in sizes.orderBy(desc("count")).take(num_partitions)
        ]

    def scan(
        self,
        rows: DataFrame,
        order: Order,
        totals: Mapping[str, Column] | None = None,
        preceding: Mapping[str, Column] | None = None,
        distinct: bool = False,
    ) -> DataFrame:
        """Add the named running aggregates within each group of ``rows``, sorted by ``order``.

        ``totals`` are cumulative sums of non-null integers, including the current row.
        ``preceding`` gives the last non-null value before the current row. With ``distinct``,
        rows that tie in ``order`` must be exact duplicates, and are deduplicated.
        """
        totals, preceding = totals or {}, preceding or {}
        window = Window.partitionBy(*self._keys).orderBy(*order)
        is_large = self._is_large()
        small_df = rows.filter(~is_large)
        large_df = rows.filter(is_large)
        if distinct:
            small_df = _deduplicate_in_window(small_df, window)
            large_df = large_df.distinct()
        small_result = small_df.withColumns(
            _build_running_columns(window, totals, preceding)
        )
        if not self._large:
            return small_result
        return small_result.unionByName(
            self._scan_slices(large_df, order, totals, preceding)
        )

    def _is_large(self) -> Column:
        return self._group.isin(self._large) if self._large else lit(False)

    def _scan_slices(
        self,
        rows: DataFrame,
        order: Order,
        totals: Mapping[str, Column],
        preceding: Mapping[str, Column],
    ) -> DataFrame:
        # Add a stable tie-breaker so that large runs of duplicates can be split across partitions.
        with_ids = checkpoint(rows.withColumn("_copy", monotonically_increasing_id()))
        partitioned = _slice(with_ids, [*self._keys, *order, "_copy"])
        slice_keys = [*self._keys, "_slice"]

        summaries = partitioned.groupBy(*slice_keys).agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                max_by(value, when(value.isNotNull(), col("_place"))).alias(name)
                for name, value in preceding.items()
            ),
        )
        prior_slices = _preceding_frame(
            Window.partitionBy(*self._keys).orderBy("_slice")
        )
        carry_in = struct(
            *(
                coalesce(F.sum(name).over(prior_slices), lit(0)).alias(name)
                for name in totals
            ),
            *(
                last(name, ignorenulls=True).over(prior_slices).alias(name)
                for name in preceding
            ),
        )
        # Safe to broadcast: at most one row per shuffle partition plus one per large group.
        carry_df = broadcast(
            summaries.select(struct(*slice_keys), carry_in).toDF("_piece", "_in")
        )

        local_columns = _build_running_columns(
            Window.partitionBy(*slice_keys).orderBy("_place"), totals, preceding
        )
        joined = partitioned.withColumns(
            {**local_columns, "_piece": struct(*slice_keys)}
        ).join(carry_df, "_piece")
        return joined.select(
            *rows.columns,
            *((col(name) + col("_in")[name]).alias(name) for name in totals),
            *(coalesce(name, col("_in")[name]).alias(name) for name in preceding),
        )


def _number_range_partitions(rows: DataFrame, order: Order) -> DataFrame:
    partitioned = _slice(rows, order)
    summaries = partitioned.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    offsets = [0] * (1 + max((row[0] for row in summaries), default=0))
    next_number = 1
    for partition_id, first_position, row_count in sorted(summaries):
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    offset = lit(offsets).cast("array<bigint>")[col("_slice")]
    return partitioned.withColumn("_number", col("_place") + offset)


def _slice(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort rows, with consecutive ``_place`` IDs in each partition ``_slice``.

    Spark resamples the range boundaries on every evaluation, so checkpoint to keep them stable.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    positions = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(ordered.withColumns(positions))


def _deduplicate_in_window(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Deduplicate rows using the caller's existing window to avoid an extra shuffle."""
    is_first = rank().over(window) == F.row_number().over(window)
    return rows.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _build_running_columns(
    window: WindowSpec, totals: Mapping[str, Column], preceding: Mapping[str, Column]
) -> dict[str, Column]:
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        name: F.sum(value).over(cumulative_frame) for name, value in totals.items()
    } | {
        name: last(value, ignorenulls=True).over(_preceding_frame(window))
        for name, value in preceding.items()
    }


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
