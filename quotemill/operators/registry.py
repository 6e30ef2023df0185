"""Company registry history, built from the initial snapshot and subsequent edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_add,
    desc_nulls_last,
    last,
    lit,
    struct,
    when,
)

from quotemill.operators.groups import newest
from quotemill.operators.ordering import SkewAwareWindow
from quotemill.operators.reports import company_partial_aggregates, compute_sector_means
from quotemill.operators.star import sector_or_unknown, with_sector

EDIT_ORDER = ("edited_at", "edit_id")


def build_registry_states(
    companies: DataFrame, sectors: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return each symbol's ``state`` after every edit; initial states have no timestamp or ID."""
    snapshot = with_sector(companies, sectors).withColumn("is_removal", lit(False))
    is_listed = ~col("is_removal")
    state = struct(
        is_listed.alias("listed"),
        when(is_listed, col("company_name")).alias("company_name"),
        when(is_listed, sector_or_unknown()).alias("sector"),
    )
    events = edits.unionByName(snapshot, allowMissingColumns=True)
    return events.select("symbol", *EDIT_ORDER, state.alias("state"))


def build_company_history(
    companies: DataFrame, sectors: DataFrame, edits: DataFrame
) -> DataFrame:
    """Build SCD Type 2 history: one version per continuous period with the same name and sector."""
    by_symbol = SkewAwareWindow(edits, ["symbol"])
    events = build_registry_states(companies, sectors, edits)
    states = newest(events, ["symbol", "edited_at"], ["edit_id"])
    ascending = [asc_nulls_first("edited_at")]
    descending = [desc_nulls_last("edited_at")]

    with_previous = by_symbol.scan(
        states, ascending, preceding={"previous": col("state")}
    )
    changes = with_previous.filter(~col("state").eqNullSafe(col("previous"))).drop(
        "previous"
    )
    version_increment = col("state.listed").cast("int")
    versioned = by_symbol.scan(
        changes, ascending, totals={"version": version_increment}
    )
    periods = by_symbol.scan(
        versioned, descending, preceding={"valid_to": col("edited_at")}
    )
    return periods.filter("state.listed").select(
        "symbol",
        col("version").cast("int"),
        "state.company_name",
        "state.sector",
        col("edited_at").alias("valid_from"),
        "valid_to",
    )


def with_sector_as_of(bars: DataFrame, states: DataFrame) -> DataFrame:
    """Add the ``sector`` in effect at the start of each bar's day, and drop unlisted days.

    This as-of join sorts states and bars into one window partition per symbol. States are first
    reduced to the latest per day, so partition size is bounded by days rather than edit count.
    """
    edit_date = col("edited_at").cast("date")
    is_after_midnight = col("edited_at") > edit_date.cast("timestamp_ntz")
    dated_states = states.withColumn(
        "date", date_add(edit_date, is_after_midnight.cast("int"))
    )
    daily_states = newest(dated_states, ["symbol", "date"], EDIT_ORDER).select(
        "symbol", "date", struct("state.sector").alias("state")
    )
    as_of_window = (
        Window.partitionBy("symbol")
        .orderBy(asc_nulls_first("date"), "is_bar")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bars.unionByName(daily_states, allowMissingColumns=True)
        .withColumn("is_bar", col("state").isNull())
        .withColumn(
            "sector", last("state", ignorenulls=True).over(as_of_window)["sector"]
        )
        .filter(col("is_bar") & col("sector").isNotNull())
        .select(*bars.columns, "sector")
    )


def compute_sector_performance_as_of(bars: DataFrame, states: DataFrame) -> DataFrame:
    """Compute sector means, attributing each bar to the sector in effect on its date."""
    grouped_bars = with_sector_as_of(bars, states).groupBy("symbol", "sector")
    return compute_sector_means(grouped_bars.agg(*company_partial_aggregates()))
