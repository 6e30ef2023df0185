"""DuckDB reference queries for the expected outputs of a refreshed warehouse."""

from quotemill.plans.shared_sql import LISTED, MEASURE_COLUMNS, RUN_BARS, VERSIONS, mean

_SERVED = f"""{RUN_BARS}, {LISTED}, served AS (
    SELECT symbol, sector, date, strftime(date, '%Y-%m') AS month, close, {MEASURE_COLUMNS}
    FROM run_bars JOIN runs USING (run_date) JOIN listed USING (symbol) WHERE recency = 1
)"""

_RETURN = mean("daily_change_pct", 3)
_RANGE = mean("daily_range", 2)
_CLOSE = mean("close", 2)

REPORT_STORED_WAREHOUSE = f"""WITH {_SERVED}
SELECT 'latest_close' AS report, symbol AS subject, date::VARCHAR AS period,
    'latest_close' AS measure, close AS value
FROM served WHERE date = (SELECT max(date) FROM served)
UNION ALL
SELECT 'monthly_returns', symbol, month, unnest(['avg_daily_return_pct', 'avg_close']),
    unnest([{_RETURN}, {_CLOSE}])
FROM served GROUP BY symbol, month
UNION ALL
SELECT 'volatility_ranking', symbol, 'all',
    unnest(['avg_daily_range', 'avg_abs_change_pct', 'max_single_day_range']),
    unnest([{_RANGE}, {mean("abs(daily_change_pct)", 2)}, max(daily_range)])
FROM served GROUP BY symbol
UNION ALL
SELECT 'best_day', symbol, date::VARCHAR, 'pct_gain', daily_change_pct
FROM served QUALIFY daily_change_pct = max(daily_change_pct) OVER (PARTITION BY symbol)
UNION ALL
SELECT 'sector_performance', sector, 'all',
    unnest(['num_companies', 'avg_daily_return_pct', 'avg_close_price']),
    unnest([count(DISTINCT symbol)::DOUBLE, {_RETURN}, {_CLOSE}])
FROM served GROUP BY sector"""

SERVE_DASHBOARD = f"""WITH {_SERVED}
SELECT 'close_series' AS dataset, symbol, date::VARCHAR AS period, close AS value,
    NULL::BIGINT AS range_rank
FROM served
UNION ALL
SELECT 'latest_close_kpi', symbol, date::VARCHAR, close, NULL
FROM served QUALIFY date = max(date) OVER (PARTITION BY symbol)
UNION ALL
SELECT 'return_by_company', symbol, coalesce(month, 'all'), {_RETURN}, NULL
FROM served GROUP BY symbol, ROLLUP (month)
UNION ALL
SELECT 'range_ranking', symbol, 'all', {_RANGE}, rank() OVER (ORDER BY {_RANGE} DESC NULLS LAST)
FROM served GROUP BY symbol"""

SERVE_NAMED_TABLES = f"""WITH {_SERVED}, {VERSIONS}, extended AS (
    SELECT symbol, trade_date, close FROM price_bars
    UNION ALL
    SELECT symbol, trade_date, close FROM newest_versions
    WHERE coalesce(trade_date > (SELECT max(trade_date) FROM price_bars), true)
), phases AS (
    SELECT 'loaded' AS phase, symbol, trade_date AS date, close FROM price_bars
    UNION ALL SELECT 'appended', * FROM extended
    UNION ALL SELECT 'refreshed', symbol, date, close FROM served
    UNION ALL SELECT 'refreshed', * FROM extended WHERE NOT EXISTS (FROM served)
)
SELECT phase, symbol, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
    last(close ORDER BY date) AS last_close
FROM phases SEMI JOIN companies USING (symbol) GROUP BY ALL"""
