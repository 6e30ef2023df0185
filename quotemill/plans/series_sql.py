"""DuckDB reference queries for the per-symbol time series statistics."""

from quotemill.plans.shared_sql import BARS, ticks

_HISTORY = "history AS (PARTITION BY symbol ORDER BY date)"

PERIOD_BARS = f"""WITH {BARS}
SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
    TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM bars) GROUP BY ALL"""

HOURLY_BARS = """WITH hours AS (
    SELECT symbol, date_trunc('hour', fetched_at) AS hour_start,
        first(close ORDER BY fetched_at, update_id) AS open, max(close) AS high, min(close) AS low,
        last(close ORDER BY fetched_at, update_id) AS close, max(volume) AS total
    FROM bar_updates WHERE fetched_at::DATE = trade_date AND close > 0 GROUP BY ALL
)
SELECT * EXCLUDE (total), greatest(0, total - greatest(0, max(total) OVER earlier)) AS volume
FROM hours WINDOW earlier AS (PARTITION BY symbol, hour_start::DATE ORDER BY hour_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SPLIT_ADJUSTED_BARS = f"""WITH {BARS}, jumps AS (
    SELECT symbol, date, lag(close) OVER history / open AS overnight,
        lag(open) OVER history / close AS around
    FROM bars WHERE open > 0 AND close > 0 WINDOW {_HISTORY}
), splits AS (
    SELECT * FROM (
        SELECT *, unnest([2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10]) AS factor FROM jumps
    ) WHERE abs(overnight / factor - 1) <= 0.05 AND abs(around / factor - 1) <= 0.25
), adjustments AS (
    SELECT b.symbol, b.date, coalesce(product(factor), 1) AS adjustment
    FROM bars b LEFT JOIN splits s ON s.symbol = b.symbol AND s.date > b.date GROUP BY ALL
)
SELECT symbol, date, adjustment, open / adjustment AS open, high / adjustment AS high,
    low / adjustment AS low, close / adjustment AS close, volume * adjustment AS volume
FROM bars JOIN adjustments USING (symbol, date)"""

CLOSE_TO_CLOSE_RETURNS = f"""WITH {BARS}
SELECT symbol, date, lag(date) OVER history AS previous_date,
    lag(close) OVER history AS previous_close, 100 * (close / previous_close - 1) AS return_pct,
    if(open > 0, 100 * (open / previous_close - 1), NULL) AS gap_pct,
    100 * close / first_value(close) OVER history AS rebased_close
FROM bars WHERE close > 0 WINDOW {_HISTORY}"""

MOVING_AVERAGE_SIGNALS = f"""WITH {BARS}, sums AS (
    SELECT symbol, date, row_number() OVER history AS age,
        if(age >= 20, sum({ticks("close")}) OVER (history ROWS 19 PRECEDING), NULL) AS sum_20,
        if(age >= 50, sum({ticks("close")}) OVER (history ROWS 49 PRECEDING), NULL) AS sum_50,
        5 * sum_20 - 2 * sum_50 AS ahead
    FROM bars WHERE close > 0 WINDOW {_HISTORY}
)
SELECT symbol, date, sum_20::DOUBLE / 200000 AS sma_20, sum_50::DOUBLE / 500000 AS sma_50,
    CASE WHEN ahead > 0 AND lag(ahead) OVER history <= 0 THEN 'up'
        WHEN ahead < 0 AND lag(ahead) OVER history >= 0 THEN 'down' END AS crossing
FROM sums WINDOW {_HISTORY}"""

ROLLING_VOLATILITY = f"""WITH {BARS}
SELECT symbol, date, avg(abs(pct)) OVER (history ROWS 19 PRECEDING) AS avg_abs_change_pct,
    stddev_samp(pct) OVER (history ROWS 19 PRECEDING) * sqrt(252) AS annual_volatility_pct
FROM moves WINDOW {_HISTORY} QUALIFY row_number() OVER history >= 20"""

MAX_DRAWDOWN = f"""WITH {BARS}, peaks AS (
    SELECT symbol, date, close, max(close) OVER history AS peak
    FROM bars WHERE close > 0 WINDOW {_HISTORY}
), troughs AS (
    SELECT symbol, peak, close / peak AS kept, if(close < peak, date, NULL) AS trough_date
    FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close / peak, date) = 1
)
SELECT symbol, 100 * (1 - kept) AS drawdown_pct,
    max(date) FILTER (date < trough_date AND close = t.peak) AS peak_date, trough_date,
    min(date) FILTER (date > trough_date AND close >= t.peak) AS recovery_date
FROM troughs t JOIN peaks USING (symbol) GROUP BY ALL"""

YEARLY_HIGHS_LOWS = f"""WITH {BARS}
SELECT symbol, date, max(high) FILTER (high > 0) OVER past_year AS prior_high,
    min(low) FILTER (low > 0) OVER past_year AS prior_low,
    coalesce(high > prior_high, false) AS is_new_high,
    coalesce(low > 0 AND low < prior_low, false) AS is_new_low
FROM bars WINDOW past_year AS (PARTITION BY symbol ORDER BY date
    RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

LONGEST_STREAKS = f"""WITH {BARS}, labelled AS (
    SELECT symbol, date, sign(daily_change) AS heading, row_number() OVER history
        - row_number() OVER (PARTITION BY symbol, sign(daily_change) ORDER BY date) AS streak
    FROM bars WINDOW {_HISTORY}
), streaks AS (
    SELECT symbol, if(heading > 0, 'up', 'down') AS direction, count(*) AS n_days,
        min(date) AS start_date, max(date) AS end_date
    FROM labelled WHERE heading <> 0 GROUP BY symbol, heading, streak
)
SELECT *, count(*) OVER rivals AS n_streaks
FROM streaks WINDOW rivals AS (PARTITION BY symbol, direction)
QUALIFY row_number() OVER (rivals ORDER BY n_days DESC, start_date) = 1"""

VOLUME_SPIKES = f"""WITH {BARS}
SELECT symbol, date, volume,
    median(volume) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual_volume,
    volume / usual_volume AS volume_ratio
FROM bars WHERE volume > 0 WINDOW {_HISTORY}
QUALIFY row_number() OVER history > 20 AND volume >= 3 * usual_volume"""

FILLED_CLOSE_GRID = f"""WITH {BARS}, closes AS (
    SELECT symbol, date, date_id, close
    FROM bars JOIN calendar USING (date) SEMI JOIN companies USING (symbol) WHERE close IS NOT NULL
), grid AS (
    SELECT symbol, date, date_id
    FROM (SELECT symbol, min(date) AS first_date FROM closes GROUP BY ALL)
    JOIN calendar ON date >= first_date
)
SELECT g.symbol, g.date, close, c.date AS source_date, (g.date_id - c.date_id)::INT AS days_stale
FROM grid g ASOF JOIN closes c ON g.symbol = c.symbol AND g.date >= c.date"""

VALUE_AT_RISK = f"""WITH {BARS}, tails AS (
    SELECT symbol, count(*) AS n_days, list(pct ORDER BY pct)[:(count(*) + 19) // 20] AS tail
    FROM moves GROUP BY symbol HAVING count(*) >= 20
)
SELECT symbol, n_days, -tail[-1] AS var_pct, -list_avg(tail) AS shortfall_pct, tail[1] AS worst_pct
FROM tails"""

EMA_MACD = f"""WITH RECURSIVE {BARS}, closes AS (
    SELECT symbol, date, close, row_number() OVER history AS age
    FROM bars WHERE close > 0 WINDOW {_HISTORY}
), walk(symbol, date, age, ema_12, ema_26, macd_signal) AS (
    SELECT symbol, date, age, close, close, 0::DOUBLE FROM closes WHERE age = 1
    UNION ALL
    SELECT c.symbol, c.date, c.age, ema_12 + 2 / 13 * (close - ema_12) AS fast,
        ema_26 + 2 / 27 * (close - ema_26) AS slow,
        macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM walk w JOIN closes c ON c.symbol = w.symbol AND c.age = w.age + 1
)
SELECT symbol, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM walk"""

STRENGTH_AND_TRUE_RANGE = f"""WITH RECURSIVE {BARS}, steps AS (
    SELECT symbol, date, row_number() OVER history AS age, lag(close) OVER history AS p,
        greatest(close - p, 0) AS gain, greatest(p - close, 0) AS loss,
        greatest(high, p) - least(low, p) AS true_range
    FROM bars WHERE close > 0 AND low > 0 AND high >= low WINDOW {_HISTORY}
), walk(symbol, date, age, gains, losses, atr) AS (
    SELECT symbol, max(date), max(age), avg(gain), avg(loss), avg(true_range)
    FROM steps WHERE age BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT s.symbol, s.date, s.age, (13 * gains + gain) / 14, (13 * losses + loss) / 14,
        (13 * atr + true_range) / 14
    FROM walk w JOIN steps s ON s.symbol = w.symbol AND s.age = w.age + 1
)
SELECT symbol, date, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi, atr
FROM walk"""

BACKTEST_TREND_RULES = f"""WITH signals AS (
    SELECT symbol, fast, slow, open, close, row_number() OVER rule AS age,
        age >= slow AND sum({ticks("close")}) OVER (rule ROWS fast - 1 PRECEDING) * slow
            > sum({ticks("close")}) OVER (rule ROWS slow - 1 PRECEDING) * fast AS is_on
    FROM price_bars, (VALUES (5), (10), (20)) f(fast), (VALUES (50), (100), (200)) s(slow)
    WHERE open > 0 AND close > 0
    WINDOW rule AS (PARTITION BY symbol, fast, slow ORDER BY trade_date)
), deals AS (
    SELECT *, lag(is_on, 1, false) OVER rule AS buys FROM signals
    WINDOW rule AS (PARTITION BY symbol, fast, slow ORDER BY age)
    QUALIFY buys <> lag(is_on, 2, false) OVER rule
), trades AS (
    SELECT symbol, fast, slow, open AS bought,
        lead(open) OVER (PARTITION BY symbol, fast, slow ORDER BY age) AS sold
    FROM deals QUALIFY buys
), held AS (
    SELECT symbol, fast, slow, arg_min(open, age) AS first_open, arg_max(close, age) AS last_close
    FROM signals WHERE age > slow GROUP BY ALL
)
SELECT symbol, fast, slow, count(bought) AS n_trades,
    count(*) FILTER (coalesce(sold, last_close) > bought) AS n_wins,
    coalesce(product(coalesce(sold, last_close) / bought), 1) AS strategy_growth,
    last_close / first_open AS hold_growth
FROM held LEFT JOIN trades USING (symbol, fast, slow) GROUP BY ALL"""
