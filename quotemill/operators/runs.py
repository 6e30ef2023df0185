"""Compare and reconcile nightly runs."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from quotemill.functions import documents as json
from quotemill.functions.parsing import parse_date
from quotemill.operators.groups import newest
from quotemill.operators.responses import accepted, document_bars, with_status
from quotemill.operators.star import filter_registered
from quotemill.schemas import BAR_VALUES, RESPONSE_ORDER
from quotemill.sources.scratch import checkpoint


def run_dates(responses: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    return sorted(row[0] for row in responses.select("run_date").distinct().collect())


def get_latest_run_date(responses: DataFrame) -> date | None:
    """Return the latest run date, or ``None`` if there are no runs."""
    return responses.agg(F.max("run_date")).first()[0]


def filter_by_run(responses: DataFrame, run_date: date) -> DataFrame:
    """Return the responses received in the given run."""
    return responses.filter(col("run_date") == run_date)


def find_unloaded_companies(
    run_responses: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return companies with no bars in a run, with the ``reason`` and the response it is based on.

    The reason is 'not_asked' if there is no response, 'no_bars' if the latest document has no
    bars, or otherwise the status of the last attempt.
    """
    is_accepted = col("status") == json.ACCEPTED
    failure = when(~is_accepted, col("status")).when(
        ~json.has_bar(col("body")), "no_bars"
    )
    attempts = with_status(run_responses).select(
        "symbol",
        *RESPONSE_ORDER,
        is_accepted.alias("is_accepted"),
        failure.alias("failure"),
    )
    final_outcomes = newest(attempts, ["symbol"], ["is_accepted", *RESPONSE_ORDER])
    reason = when(col("response_id").isNull(), "not_asked").otherwise(col("failure"))
    return (
        companies.join(final_outcomes, "symbol", "left")
        .select(
            "symbol",
            "company_name",
            reason.alias("reason"),
            "response_id",
            "fetched_at",
        )
        .dropna(subset="reason")
    )


def diff_runs(
    responses: DataFrame, old_run_date: date | None, new_run_date: date | None
) -> DataFrame:
    """Return bars added, dropped or restated between two runs, for symbols with a document in both.

    One shuffle co-locates each symbol's two documents, which are then parsed and compared locally.
    """

    def get_latest_body(run_date: date | None) -> Column:
        return max_by(
            "body", when(col("run_date") == run_date, struct(*RESPONSE_ORDER))
        )

    def pivot_value(side: str, name: str) -> Column:
        return F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")

    documents = (
        accepted(responses.filter(col("run_date").isin(old_run_date, new_run_date)))
        .groupBy("symbol")
        .agg(
            get_latest_body(old_run_date).alias("old"),
            get_latest_body(new_run_date).alias("new"),
        )
        .filter(col("old") != col("new"))
        .select("symbol", expr("stack(2, 'old', old, 'new', new) AS (side, body)"))
    )
    pivot_columns = [
        pivot_value(side, name)
        for name in ("date", *BAR_VALUES)
        for side in ("old", "new")
    ]
    bar_pairs = document_bars(documents).groupBy("symbol", "date").agg(*pivot_columns)
    change_flags = [
        ~col(f"old_{name}").eqNullSafe(col(f"new_{name}")) for name in BAR_VALUES
    ]
    change_type = (
        when(col("old_date").isNull(), "added")
        .when(col("new_date").isNull(), "dropped")
        .when(greatest(*change_flags), "restated")
    )
    output_columns = ("old_close", "new_close", "old_volume", "new_volume")
    compared = bar_pairs.select(
        "symbol", "date", change_type.alias("difference"), *output_columns
    )
    return compared.dropna(subset="difference")


def count_rows_by_stage(responses: DataFrame, companies: DataFrame) -> DataFrame:
    """Count rows per run at each pipeline stage, from the responses to the flat view.

    Each body is reduced to its valid dates on read, so document bodies are never shuffled.
    """
    is_accepted = col("status") == json.ACCEPTED
    keys = json.date_keys(col("body"))
    attempts = (
        with_status(responses)
        .select(
            "run_date",
            "symbol",
            *RESPONSE_ORDER,
            is_accepted.alias("is_accepted"),
            when(is_accepted, array_compact(transform(keys, parse_date))).alias(
                "dates"
            ),
        )
        .distinct()
    )
    attempts = checkpoint(attempts)
    accepted_df = attempts.filter("is_accepted")
    documents = newest(
        filter_registered(accepted_df, companies),
        ["run_date", "symbol"],
        RESPONSE_ORDER,
    )
    bars = documents.select("run_date", "symbol", explode("dates").alias("date"))
    trading_days = bars.select("run_date", "date").distinct()
    joined = bars.join(broadcast(trading_days), ["run_date", "date"]).join(
        companies, "symbol"
    )
    stages = {
        "responses": attempts,
        "accepted": accepted_df,
        "documents": documents,
        "fact_stock_prices": bars,
        "dim_date": trading_days,
        "flat_view": joined,
    }
    counts = (
        _union_stages(stages, "run_date")
        .groupBy("run_date")
        .agg(*(count_if(col("stage") == stage).alias(stage) for stage in stages))
        .withColumn("dim_company", companies.agg(count("*")).scalar())
    )
    return counts.unpivot("run_date", [*stages, "dim_company"], "stage", "n_rows")


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per DataFrame, with its name as ``stage`` and row count as ``n_rows``."""
    counts = [
        df.agg(lit(stage).alias("stage"), count("*").alias("n_rows"))
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _union_stages(stages: Mapping[str, DataFrame], column: str) -> DataFrame:
    labelled = [
        df.select(column, lit(stage).alias("stage")) for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
