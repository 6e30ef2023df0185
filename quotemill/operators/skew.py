"""Salted joins for skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quotemill.session import get_shuffle_partitions, create_small_dataframe

# Minimum target size of a salt bucket; smaller buckets are not worth the overhead.
SMALLEST_PIECE_ROWS = 100
# Salt buckets are hash-partitioned, so they must be small to balance the load across tasks.
_PIECES_PER_TASK = 4


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(lookup, on, how)``, salting hot keys to spread them across tasks.

    ``how`` must be an inner join or a left join variant. If ``lookup`` is too large to broadcast,
    key frequencies are computed first from ``rows``, or from ``counted``, an optional cheaper
    source of the same keys. Any key (including null) that exceeds the average partition size is
    split into small salt buckets, and its ``lookup`` rows are replicated for each bucket.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salt_counts = (
        []
        if _can_broadcast(lookup)
        else _get_hot_key_salt_counts(counted or rows, keys)
    )
    if not salt_counts:
        return rows.join(lookup, keys, how)

    # Safe to broadcast: at most one row per shuffle partition.
    hot_keys = broadcast(
        create_small_dataframe(
            rows.sparkSession, salt_counts, "_key BIGINT, _pieces INT"
        )
    )
    n_salts = coalesce("_pieces", lit(1))

    def with_salt(df, salt):
        with_salt_counts = df.withColumn("_key", xxhash64(*keys)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_pieces")

    # Derive the salt from the row's values so that task retries are deterministic.
    row_salt = when(n_salts > 1, pmod(F.hash(rows["*"]), n_salts)).otherwise(0)
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated_lookup = with_salt(cast_lookup, explode(sequence(lit(0), n_salts - 1)))
    return (
        with_salt(rows, row_salt)
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _can_broadcast(df: DataFrame) -> bool:
    """Check the estimated size against the session's auto-broadcast threshold, as Spark does."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _get_hot_key_salt_counts(
    rows: DataFrame, keys: Sequence[str]
) -> list[tuple[int, int]]:
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    counts = rows.select(xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = counts.orderBy(desc("count"), asc_nulls_first("key")).take(
        n_partitions + 1
    )
    if not top_counts:
        return []
    avg_partition_size = top_counts[0]["count"] / n_partitions
    bucket_size = max(avg_partition_size / _PIECES_PER_TASK, SMALLEST_PIECE_ROWS)
    return [
        (key, math.ceil(n / bucket_size))
        for key, n in top_counts[1:]
        if n > max(avg_partition_size, bucket_size)
    ]
