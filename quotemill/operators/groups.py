"""Deduplication and per-group row selection. Map-side reduction avoids skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, struct


def without_repeats(rows: DataFrame) -> DataFrame:
    """Drop exact duplicate rows."""
    return rows.distinct()


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order``, with nulls sorting lowest."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("winner")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "winner.*").select(*rows.columns)
    )


def filter_to_group_max(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows with the maximum non-null ``value_col`` for their key.

    Spark applies a ``rank`` filter both before and after the shuffle. Unlike a semi-join with the
    grouped maxima, this scans the input once and shuffles only each partition's top-ranked rows.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(value_col)))
    ranked = rows.filter(col(value_col).isNotNull()).withColumn("_rank", rank)
    return ranked.filter(col("_rank") == 1).drop("_rank")
