"""Per-symbol time series statistics.

Bars are unique by symbol and date, so each symbol has at most about 25,000 bars per century.
No symbol can be a hot key, and each operator needs one shuffle, by symbol.
"""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    first,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from quotemill.functions.means import TICKS_PER_UNIT, exact_mean, ticks
from quotemill.operators.star import filter_registered, build_trading_calendar

TRADING_DAYS_PER_YEAR = 252


def history() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return Window.partitionBy("symbol").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a window over a symbol's bars up to and including the current row."""
    return history().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def prior_history_window() -> WindowSpec:
    """Return a window over all of a symbol's bars before the current row."""
    return history().rowsBetween(Window.unboundedPreceding, -1)


def rolling_window(size: int) -> WindowSpec:
    """Return a window over a symbol's last ``size`` bars, including the current row."""
    return history().rowsBetween(1 - size, Window.currentRow)


def prior_rolling_window(size: int) -> WindowSpec:
    """Return a window over a symbol's ``size`` bars before the current row."""
    return history().rowsBetween(-size, -1)


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close, which is safe to use as a divisor."""
    return bars.filter(col("close") > 0)


def get_daily_returns(bars: DataFrame) -> DataFrame:
    """Select ``symbol``, ``date`` and the percent change as ``pct``, dropping null returns."""
    returns = bars.select("symbol", "date", col("daily_change_pct").alias("pct"))
    return returns.filter(col("pct").isNotNull())


def resample_bars(
    bars: DataFrame, grains: tuple[str, ...] = ("week", "month", "quarter")
) -> DataFrame:
    """Roll daily bars up into one bar per symbol, grain and calendar period, skipping nulls.

    Total volume is null if it overflows a 64-bit integer.
    """
    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in grains
    ]
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open", when(col("open").isNotNull(), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", when(col("close").isNotNull(), col("date"))).alias("close"),
            F.sum(col("volume").cast("decimal(19,0)"))
            .try_cast("bigint")
            .alias("volume"),
            count("*").alias("n_bars"),
        )
    )


def compute_close_to_close_returns(bars: DataFrame) -> DataFrame:
    """Compute the close-to-close return, the overnight gap and the close rebased to 100."""
    close = col("close")
    previous_close = col("previous_close")
    with_previous = filter_positive_closes(bars).withColumns(
        {
            "previous_date": lag("date").over(history()),
            "previous_close": lag("close").over(history()),
            "first_close": first("close").over(cumulative_window()),
        }
    )
    return with_previous.select(
        "symbol",
        "date",
        "previous_date",
        "previous_close",
        (100 * (close / previous_close - 1)).alias("return_pct"),
        when(col("open") > 0, 100 * (col("open") / previous_close - 1)).alias(
            "gap_pct"
        ),
        (100 * close / col("first_close")).alias("rebased_close"),
    )


def compute_moving_average_signals(
    bars: DataFrame, short: int = 20, long: int = 50
) -> DataFrame:
    """Compute short and long simple moving averages of the close, and flag crossovers.

    The averages are compared as sums of ticks, so rounding errors cannot cause false crossovers.
    """
    closes = filter_positive_closes(bars).select(
        "symbol", "date", ticks(col("close")).alias("ticks")
    )
    row_number = F.row_number().over(history())
    rolling_sums = closes.withColumns(
        {
            f"sum_{n}": when(row_number >= n, F.sum("ticks").over(rolling_window(n)))
            for n in (short, long)
        }
    )
    spread = col(f"sum_{short}") * long - col(f"sum_{long}") * short
    previous_spread = lag(spread).over(history())
    crossover = when((spread > 0) & (previous_spread <= 0), "up").when(
        (spread < 0) & (previous_spread >= 0), "down"
    )
    return rolling_sums.select(
        "symbol",
        "date",
        *(
            (col(f"sum_{n}") / (n * TICKS_PER_UNIT)).alias(f"sma_{n}")
            for n in (short, long)
        ),
        crossover.alias("crossing"),
    )


def compute_rolling_volatility(bars: DataFrame, days: int = 20) -> DataFrame:
    """Compute the mean absolute return and annualised volatility over the last ``days`` returns."""
    rolling_stddev = stddev_samp("pct").over(rolling_window(days))
    rolling_stats = get_daily_returns(bars).select(
        "symbol",
        "date",
        avg(F.abs("pct")).over(rolling_window(days)).alias("avg_abs_change_pct"),
        (rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            "annual_volatility_pct"
        ),
        F.row_number().over(history()).alias("age"),
    )
    return rolling_stats.filter(col("age") >= days).drop("age")


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Each close at the running peak starts a new episode and marks the previous episode's recovery.
    """
    peaks = filter_positive_closes(bars).withColumn(
        "peak", F.max("close").over(cumulative_window())
    )
    peak_date = F.max(when(col("close") == col("peak"), col("date"))).over(
        cumulative_window()
    )
    trough_sort_key = struct((col("close") / col("peak")).alias("kept"), col("date"))
    next_peak_date = lead("peak_date").over(
        Window.partitionBy("symbol").orderBy("peak_date")
    )
    episodes = (
        peaks.withColumn("peak_date", peak_date)
        .groupBy("symbol", "peak_date")
        .agg(F.min(trough_sort_key).alias("trough"))
        .withColumn("recovery_date", next_peak_date)
    )
    max_drawdowns = (
        episodes.groupBy("symbol")
        .agg(F.min(struct("trough", "peak_date", "recovery_date")).alias("worst"))
        .select("symbol", "worst.*", col("worst.trough.date").alias("trough_date"))
    )
    has_drawdown = col("trough.kept") < 1
    return max_drawdowns.select(
        "symbol",
        (100 * (1 - col("trough.kept"))).alias("drawdown_pct"),
        *(
            when(has_drawdown, col(name)).alias(name)
            for name in ("peak_date", "trough_date", "recovery_date")
        ),
    )


def compute_trailing_extremes(bars: DataFrame, days: int = 364) -> DataFrame:
    """Compute the high and low of the prior ``days`` calendar days, and flag new highs and lows.

    Non-positive prices are ignored. A task holds each bar once, in a single four-column sort.
    Spark rescans the frame for every bar, but it has at most ``days`` bars regardless of data size.
    """
    high, low = col("high"), col("low")
    prices = bars.select(
        "symbol",
        unix_date("date").alias("day"),
        when(high > 0, high).alias("high"),
        when(low > 0, low).alias("low"),
    )
    lookback = Window.partitionBy("symbol").orderBy("day").rangeBetween(-days, -1)
    extremes = {
        "prior_high": F.max(high).over(lookback),
        "prior_low": F.min(low).over(lookback),
    }
    return prices.withColumns(extremes).select(
        "symbol",
        date_from_unix_date("day").alias("date"),
        *extremes,
        (high > col("prior_high")).eqNullSafe(True).alias("is_new_high"),
        (low < col("prior_low")).eqNullSafe(True).alias("is_new_low"),
    )


def find_longest_streaks(bars: DataFrame) -> DataFrame:
    """Find each symbol's longest up and down streaks, breaking ties by earliest start date."""
    change = col("daily_change")
    moves = bars.withColumn(
        "direction", when(change > 0, "up").when(change < 0, "down")
    )
    direction_changed = ~col("direction").eqNullSafe(lag("direction").over(history()))
    streaks = (
        moves.withColumn("turn_date", when(direction_changed, col("date")))
        .withColumn("start_date", F.max("turn_date").over(cumulative_window()))
        .filter(col("direction").isNotNull())
        .groupBy("symbol", "direction", "start_date")
        .agg(count("*").alias("n_days"), F.max("date").alias("end_date"))
    )
    longest_streak = min_by(
        struct("n_days", "start_date", "end_date"), struct(-col("n_days"), "start_date")
    )
    return (
        streaks.groupBy("symbol", "direction")
        .agg(longest_streak.alias("longest"), count("*").alias("n_streaks"))
        .select("symbol", "direction", "longest.*", "n_streaks")
    )


def find_volume_spikes(bars: DataFrame, days: int = 20, factor: int = 3) -> DataFrame:
    """Find bars with at least ``factor`` times the median volume of the prior ``days`` bars."""
    prior_volumes = sort_array(collect_list("volume").over(prior_rolling_window(days)))
    lower, upper = (
        get("recent", index).cast("double") for index in ((days - 1) // 2, days // 2)
    )
    median_volume = when(F.size("recent") == days, (lower + upper) / 2)
    return (
        bars.filter(col("volume") > 0)
        .withColumn("recent", prior_volumes)
        .select("symbol", "date", "volume", median_volume.alias("usual_volume"))
        .filter(col("volume") >= factor * col("usual_volume"))
        .withColumn("volume_ratio", col("volume") / col("usual_volume"))
    )


def forward_fill_closes(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Forward-fill each company's close over every trading day since its first close.

    Each close is exploded over the days until the next, avoiding a symbol-by-date cross join.
    """
    trading_days = build_trading_calendar(bars)
    calendar = trading_days.withColumn(
        "last_id", F.max("date_id").over(Window.partitionBy())
    )
    closes = filter_registered(bars.filter(col("close").isNotNull()), companies)
    valid_through = coalesce(lead("date_id").over(history()) - 1, col("last_id"))
    fill_ranges = closes.join(broadcast(calendar), "date").select(
        "symbol",
        "close",
        col("date").alias("source_date"),
        col("date_id").alias("source_id"),
        valid_through.alias("through_id"),
    )
    days_stale = (col("date_id") - col("source_id")).cast("int").alias("days_stale")
    return (
        fill_ranges.withColumn("date_id", explode(sequence("source_id", "through_id")))
        .join(broadcast(trading_days), "date_id")
        .select("symbol", "date", "close", "source_date", days_stale)
    )


def compute_value_at_risk(bars: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute historical VaR and expected shortfall over the worst ``1 / tail_divisor`` of days."""
    by_return = Window.partitionBy("symbol").orderBy("pct")
    full_frame = by_return.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = get_daily_returns(bars).withColumns(
        {"place": F.row_number().over(by_return), "n_days": count("*").over(full_frame)}
    )
    n_days = col("n_days")
    tail_returns = ranked.filter(
        (n_days >= tail_divisor) & (col("place") <= ceil(n_days / tail_divisor))
    )
    return tail_returns.groupBy("symbol", "n_days").agg(
        (0.0 - F.max("pct")).alias("var_pct"),
        (0.0 - exact_mean(col("pct"))).alias("shortfall_pct"),
        F.min("pct").alias("worst_pct"),
    )
