"""DuckDB reference queries for the data quality checks."""

from quotemill.plans.shared_sql import (
    BARS,
    TYPED_COLUMNS,
    VALUE_COLUMNS,
    VERSIONS,
    ticks,
)

STAR_INTEGRITY_AUDIT = """WITH traded AS (
    SELECT symbol, count(*) AS n_bars, max(trade_date) AS last_date FROM price_bars GROUP BY ALL
), issues AS (
    SELECT symbol, 'unregistered' AS issue FROM traded ANTI JOIN companies USING (symbol)
    UNION ALL SELECT symbol, 'stray_sector' FROM sectors ANTI JOIN companies USING (symbol)
    UNION ALL SELECT symbol, 'no_bars' FROM companies ANTI JOIN traded USING (symbol)
    UNION ALL SELECT symbol, 'no_sector' FROM companies LEFT JOIN sectors USING (symbol)
        WHERE sector IS NULL
    UNION ALL SELECT symbol, 'stale' FROM companies JOIN traded USING (symbol)
        WHERE last_date < (SELECT max(trade_date) FROM price_bars)
)
SELECT symbol, issue, coalesce(n_bars, 0) AS n_bars, last_date
FROM issues LEFT JOIN traded USING (symbol)"""

VALIDATE_BARS = f"""WITH {VERSIONS}, checked AS (
    SELECT update_id, symbol, trade_date, list_count([{VALUE_COLUMNS}]) < 5 AS missing_value,
        open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS nonpositive_price,
        volume < 0 AS negative_volume, high < low AS high_below_low,
        high >= low AND (open > high OR close > high OR open < low OR close < low) AS outside_range
    FROM versions
)
SELECT update_id, rule, symbol, trade_date
FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (update_id, symbol, trade_date))))
WHERE broken"""

MISSING_TRADING_DAYS = f"""WITH {BARS}, spans AS (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ALL
), holes AS (
    SELECT symbol, date, date_id - row_number() OVER (PARTITION BY symbol ORDER BY date) AS gap
    FROM spans JOIN calendar ON date BETWEEN first_date AND last_date
    ANTI JOIN bars USING (symbol, date)
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days
FROM holes GROUP BY symbol, gap"""

SUSPECTED_SPLITS = f"""WITH {BARS}, jumps AS (
    SELECT symbol, date, lag(date) OVER history AS previous_date,
        lag(close) OVER history / open AS ratio
    FROM bars WHERE open > 0 AND close > 0 WINDOW history AS (PARTITION BY symbol ORDER BY date)
), candidates AS (
    SELECT *, unnest([2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10]) AS split_factor
    FROM jumps
)
SELECT * FROM candidates WHERE abs(ratio / split_factor - 1) <= 0.05"""

PRICE_OUTLIERS = f"""WITH {BARS}, exact AS (
    SELECT *, {ticks("pct")}::DOUBLE AS ticks FROM moves
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 30
), spreads AS (
    SELECT symbol, median(ticks) AS middle, mad(ticks) AS spread FROM exact GROUP BY ALL
)
SELECT symbol, date, pct, middle / 10000 AS median_pct, spread / 10000 AS mad
FROM exact JOIN spreads USING (symbol) WHERE spread > 0 AND abs(ticks - middle) > 6 * spread"""

RECONCILE_BACKFILL = f"""WITH extracts AS (
    SELECT * RENAME (date AS trade_date)
    FROM (SELECT symbol, entry_id, {TYPED_COLUMNS} FROM text_bars)
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY symbol, date)
)
SELECT symbol, trade_date, entry_id,
    concat_ws(',', if(coalesce(e.open, s.open) IS DISTINCT FROM s.open, 'open', NULL),
        if(coalesce(e.high, s.high) IS DISTINCT FROM s.high, 'high', NULL),
        if(coalesce(e.low, s.low) IS DISTINCT FROM s.low, 'low', NULL),
        if(coalesce(e.close, s.close) IS DISTINCT FROM s.close, 'close', NULL),
        if(coalesce(e.volume, s.volume) IS DISTINCT FROM s.volume, 'volume', NULL)
    ) AS differing_fields, s.close AS stored_close, e.close AS extract_close
FROM extracts e JOIN price_bars s USING (symbol, trade_date) WHERE differing_fields <> ''"""

FEED_LATENCY = """WITH deliveries AS (
    SELECT fetched_at::DATE AS date, date_sub('second', fetched_at, received_at) AS delay,
        row_number() OVER (PARTITION BY update_id) = 1 AS is_first
    FROM bar_updates
)
SELECT date, count(*) FILTER (is_first) AS n_updates, count(*) FILTER (NOT is_first) AS n_repeats,
    count(*) FILTER (is_first AND delay > 60) AS n_late,
    avg(delay) FILTER (is_first) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM deliveries GROUP BY ALL"""

APPROX_HEAVY_SYMBOLS = """WITH counts AS (
    SELECT year(fetched_at)::INT AS year, month(fetched_at)::INT AS month, symbol,
        count(*) AS approx_rows
    FROM bar_updates GROUP BY ALL
)
SELECT *, (sum(approx_rows) OVER (PARTITION BY year, month))::BIGINT AS total_rows
FROM counts QUALIFY 200 * approx_rows >= total_rows"""
