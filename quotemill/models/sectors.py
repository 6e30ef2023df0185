"""Predict a company's sector from the direction of its daily price moves."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    lit,
    min_by,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from quotemill.models.evaluation import EvaluationResult, mean_scores
from quotemill.operators.star import filter_registered
from quotemill.sources.scratch import checkpoint, checkpoint_to_parquet


def infer_sector(
    bars: DataFrame, companies: DataFrame, sectors: DataFrame, min_bars: int = 60
) -> EvaluationResult:
    """Predict each company's sector by matching its moves to the sectors' daily net advances.

    A company is excluded from its own sector's profile before the comparison. This prevents label
    leakage and yields a leave-one-out accuracy. Directions are used instead of returns, which a
    single bad price would dominate.
    """
    moves = bars.filter((col("open") > 0) & (col("close") > 0)).select(
        "symbol", "date", signum(col("close") - col("open")).alias("direction")
    )
    bar_counts = moves.groupBy("symbol").agg(F.count("*").alias("n_bars"))
    eligible = checkpoint_to_parquet(
        filter_registered(bar_counts.filter(col("n_bars") >= min_bars), companies).join(
            sectors.withColumnRenamed("sector", "known_sector"), "symbol", "left"
        )
    )
    labelled = eligible.select("symbol", col("known_sector").alias("sector")).dropna()
    top_sectors = (
        labelled.groupBy("sector").count().orderBy(desc("count"), "sector").take(2)
    )

    predicted = coalesce("closest", _leave_one_out_mode(top_sectors)).alias(
        "predicted_sector"
    )
    nearest = _find_nearest_sectors(
        moves, _build_sector_profiles(moves.join(labelled, "symbol")), eligible
    )
    predictions = checkpoint(
        eligible.join(nearest, "symbol", "left").select(*eligible.columns, predicted)
    )

    label = col("known_sector")
    pred_cols = (
        col("predicted_sector"),
        lit(top_sectors[0].sector if top_sectors else None),
    )
    matches = (label.eqNullSafe(pred_col) for pred_col in pred_cols)
    scores = mean_scores(predictions.filter(label.isNotNull()), "accuracy", *matches)
    return EvaluationResult(predictions, scores)


def _build_sector_profiles(labelled_moves: DataFrame) -> DataFrame:
    """Compute net advances per sector and date, with each series' squared norm as ``energy``."""
    net_advances = labelled_moves.groupBy("sector", "date").agg(
        F.sum("direction").alias("balance")
    )
    squared_norm = F.sum(col("balance") ** 2).over(Window.partitionBy("sector"))
    return checkpoint_to_parquet(net_advances.withColumn("energy", squared_norm))


def _find_nearest_sectors(
    moves: DataFrame, profiles: DataFrame, companies: DataFrame
) -> DataFrame:
    """Find the sector with the highest positive leave-one-out cosine similarity per company."""
    dot_products = (
        moves.join(profiles, "date")
        .groupBy("symbol", "sector")
        .agg(
            F.sum(col("direction") * col("balance")).alias("overlap"),
            F.sum(F.abs("direction")).alias("n_moves"),
            F.max("energy").alias("energy"),
        )
        .join(companies, "symbol")
    )
    is_own_sector = col("sector").eqNullSafe(col("known_sector")).cast("int")
    dot = col("overlap") - is_own_sector * col("n_moves")
    squared_norm = col("energy") - is_own_sector * (2 * col("overlap") - col("n_moves"))
    nearest = min_by("sector", struct(-try_divide(dot, sqrt(squared_norm)), "sector"))
    return dot_products.filter(dot > 0).groupBy("symbol").agg(nearest.alias("closest"))


def _leave_one_out_mode(top_sectors: list[Row]) -> Column:
    """Return the most frequent sector, excluding the company's own label from the counts.

    This is the fallback when no profile matches. Only the top two sectors can be the result.
    """
    if not top_sectors:
        return lit(None).cast("string")
    candidates = []
    for sector, count in top_sectors:
        adjusted_count = count - col("known_sector").eqNullSafe(sector).cast("bigint")
        candidate = struct(
            (-adjusted_count).alias("rarity"), lit(sector).alias("sector")
        )
        candidates.append(when(adjusted_count > 0, candidate))
    return array_min(array(*candidates))["sector"]
