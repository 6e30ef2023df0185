"""Cross-sectional analytics for registered companies, by day, month and sector.

A single day or sector holds a large share of all bars. To avoid skew, these groups are only
aggregated, reduced to the top N before the shuffle, or numbered in slices. Windows over them run on
daily aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    create_map,
    date_format,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    product,
    row_number,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    try_sum,
    var_pop,
    when,
)

from quotemill.functions.dates import is_month_end, weekday_name
from quotemill.functions.means import exact_mean, pooled_mean, tally
from quotemill.operators.ordering import with_period_row_number
from quotemill.operators.reports import compute_monthly_means
from quotemill.operators.series import (
    get_daily_returns,
    history,
    filter_positive_closes,
)
from quotemill.operators.star import filter_registered, with_sector
from quotemill.sources.scratch import checkpoint

# Date format patterns for the month, quarter, year and all-time period labels.
_PERIOD_PATTERNS = ("yyyy-MM", "yyyy-'Q'Q", "yyyy", "'all'")


def join_registered_sectors(
    df: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Filter to registered symbols and add their ``sector``."""
    return with_sector(filter_registered(df, companies), sectors)


def with_market_scope(df: DataFrame) -> DataFrame:
    """Emit each row twice: with ``scope`` 'sector', and with ``scope`` 'market' and sector 'All'."""
    scopes = create_map(lit("sector"), col("sector"), lit("market"), lit("All"))
    other_cols = [name for name in df.columns if name != "sector"]
    return df.select(explode(scopes).alias("scope", "sector"), *other_cols)


def find_best_company_per_month(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each month's top companies by rounded mean return, with the number compared."""
    mean = col("avg_daily_return_pct")
    candidates = filter_registered(compute_monthly_means(bars), companies).filter(
        mean.isNotNull()
    )
    means = checkpoint(candidates.drop("n_bars", "avg_close"))
    monthly_max = means.groupBy("year", "month").agg(
        F.max(mean).alias("avg_daily_return_pct"), count("*").alias("n_companies")
    )
    top_companies = means.join(
        broadcast(monthly_max), ["year", "month", "avg_daily_return_pct"]
    )
    return top_companies.join(companies, "symbol").select(
        *("year", "month", "symbol", "company_name", "avg_daily_return_pct"),
        col("n_returns").alias("n_days"),
        "n_companies",
    )


def build_sector_calendar_rollup(
    bars: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Roll up sector and market totals by month, quarter, year and all time.

    Each company is counted only in its first month of a period, which avoids a distinct count.
    Total volume is null on 64-bit overflow.
    """
    monthly = bars.groupBy("symbol", trunc("date", "month").alias("start")).agg(
        count("*").alias("n_bars"),
        F.sum(col("volume").cast("decimal(19,0)")).alias("volume"),
        tally(col("daily_change_pct")).alias("returns"),
    )
    prev_month = lag("start").over(Window.partitionBy("symbol").orderBy("start"))

    def build_period(pattern: str) -> Column:
        label, prev_label = (
            date_format(month, pattern) for month in ("start", "before")
        )
        return struct(
            label.alias("period"), (~label.eqNullSafe(prev_label)).alias("is_first")
        )

    enriched = join_registered_sectors(
        monthly.withColumn("before", prev_month), companies, sectors
    )
    periods = enriched.select("*", inline(array(*map(build_period, _PERIOD_PATTERNS))))
    return (
        with_market_scope(periods)
        .groupBy("scope", "sector", "period")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            count_if("is_first").alias("num_companies"),
            F.sum("volume").try_cast("bigint").alias("total_volume"),
            pooled_mean(col("returns"), 3).alias("avg_daily_return_pct"),
        )
    )


def compute_calendar_effects(
    bars: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Aggregate each sector's returns by weekday, and by month end versus other days."""
    attributes = {
        "day_of_week": weekday_name(col("date")),
        "is_month_end": is_month_end(col("date")).cast("string"),
    }
    symbol_stats = (
        get_daily_returns(bars)
        .withColumns(attributes)
        .groupBy("symbol", *attributes)
        .agg(count_if(col("pct") > 0).alias("n_up"), tally(col("pct")).alias("returns"))
    )
    return (
        join_registered_sectors(symbol_stats, companies, sectors)
        .unpivot(["sector", "n_up", "returns"], list(attributes), "attribute", "bucket")
        .groupBy("sector", "attribute", "bucket")
        .agg(
            F.sum("returns.n").alias("n_bars"),
            F.sum("n_up").alias("n_up"),
            pooled_mean(col("returns"), 3).alias("avg_daily_return_pct"),
        )
    )


def find_daily_top_movers(
    bars: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by symbol."""
    pct = col("daily_change_pct")
    moves = bars.filter(pct != 0).select(
        "symbol", "date", "close", pct.alias("pct"), (pct > 0).alias("rose")
    )
    rank_window = Window.partitionBy("date", "rose").orderBy(
        F.abs("pct").desc(), "symbol"
    )
    top_movers = (
        filter_registered(moves, companies)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    side = when(col("rose"), "gainer").otherwise("loser").alias("side")
    return top_movers.join(companies, "symbol").select(
        "date", side, "place", "symbol", "company_name", "pct", "close"
    )


def compute_market_breadth(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute daily advancing, declining and unchanged counts, and the advance-decline line.

    Volume totals are null on 64-bit overflow.
    """
    change = col("daily_change")
    volume = greatest("volume", lit(0))
    daily_breadth = (
        filter_registered(bars.filter(change.isNotNull()), companies)
        .groupBy("date")
        .agg(
            count_if(change > 0).alias("n_up"),
            count_if(change < 0).alias("n_down"),
            count_if(change == 0).alias("n_flat"),
            try_sum(when(change > 0, volume).otherwise(0)).alias("up_volume"),
            try_sum(when(change < 0, volume).otherwise(0)).alias("down_volume"),
        )
    )
    advance_decline = F.sum(col("n_up") - col("n_down")).over(Window.orderBy("date"))
    return daily_breadth.withColumn("advance_decline", advance_decline)


def compute_sector_index(
    bars: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compute equal-weighted sector indices by compounding mean close-to-close growth from 100."""
    growth = (col("close") / lag("close").over(history())).alias("growth")
    growths = (
        filter_positive_closes(bars)
        .select("symbol", "date", growth)
        .dropna(subset="growth")
    )
    daily_means = (
        join_registered_sectors(growths, companies, sectors)
        .groupBy("sector", "date")
        .agg(count("*").alias("n_members"), avg("growth").alias("mean_growth"))
    )
    cumulative_growth = product("mean_growth").over(
        Window.partitionBy("sector").orderBy("date")
    )
    return daily_means.withColumn("index_level", 100 * cumulative_growth)


def compute_sector_correlation(
    bars: DataFrame, companies: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compute correlations between the sectors' mean daily returns, with one row per pair.

    The self-join runs on one mean per sector and day rather than on the underlying bars.
    """
    daily_means = (
        join_registered_sectors(get_daily_returns(bars), companies, sectors)
        .groupBy("date", "sector")
        .agg(exact_mean(col("pct")))
    )
    return (
        daily_means.toDF("date", "sector_a", "a")
        .join(daily_means.toDF("date", "sector_b", "b"), "date")
        .filter(col("sector_a") < col("sector_b"))
        .groupBy("sector_a", "sector_b")
        .agg(count("*").alias("n_days"), _safe_corr("a", "b").alias("correlation"))
    )


def compute_market_beta(
    bars: DataFrame, companies: DataFrame, min_days: int = 30
) -> DataFrame:
    """Fit a least-squares regression of each company's returns on the mean market return."""
    returns = get_daily_returns(bars)
    by_date = filter_registered(returns, companies).groupBy("date")
    market_returns = broadcast(by_date.agg(exact_mean(col("pct")).alias("market")))
    beta = when(
        _is_non_constant("market"),
        try_divide(covar_pop("pct", "market"), var_pop("market")),
    )
    regressions = (
        returns.join(market_returns, "date")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            beta.alias("beta"),
            (avg("pct") - beta * avg("market")).alias("alpha"),
            _safe_corr("pct", "market").alias("correlation"),
        )
    )
    return filter_registered(regressions.filter(col("n_days") >= min_days), companies)


def compute_momentum_deciles(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Group companies into deciles by monthly return and compute each decile's next-month return."""
    month_closes = (
        filter_positive_closes(bars)
        .groupBy("symbol", trunc("date", "month").alias("month_start"))
        .agg(max_by("close", "date").alias("close"))
    )

    def close_at_offset(months: int) -> Column:
        window = Window.partitionBy("symbol").orderBy("month_start")
        exists = lead("month_start", months).over(window) == add_months(
            "month_start", months
        )
        return when(exists, lead("close", months).over(window))

    returns = filter_registered(month_closes, companies).select(
        "symbol",
        "month_start",
        (100 * (col("close") / close_at_offset(-1) - 1)).alias("return_pct"),
        (100 * (close_at_offset(1) / col("close") - 1)).alias("next_return_pct"),
    )
    ranked = with_period_row_number(
        returns.dropna(subset="return_pct"), "month_start", ["return_pct", "symbol"]
    )
    decile = expr("10 * (place - 1) DIV n_rows + 1").cast("int").alias("decile")
    return ranked.groupBy("month_start", decile).agg(
        count("*").alias("n_companies"),
        avg("return_pct").alias("avg_return_pct"),
        count("next_return_pct").alias("n_followed"),
        avg("next_return_pct").alias("avg_next_return_pct"),
    )


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)


def _safe_corr(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate; null for a constant column, where ``corr`` fails."""
    scale = stddev_pop(x) * stddev_pop(y)
    return when(
        _is_non_constant(x) & _is_non_constant(y), try_divide(covar_pop(x, y), scale)
    )
