"""DuckDB reference queries for the standard reports and dashboard datasets."""

from quotemill.plans.shared_sql import STAR, mean

LATEST_CLOSE = f"""WITH {STAR}
SELECT symbol, company_name, date AS latest_date, close AS latest_close
FROM joined WHERE date = (SELECT max(date) FROM calendar)
ORDER BY latest_close DESC NULLS LAST, symbol"""

MONTHLY_RETURNS = f"""WITH {STAR}
SELECT symbol, year, month, {mean("daily_change_pct", 3)} AS avg_daily_return_pct,
    {mean("close", 2)} AS avg_close
FROM joined GROUP BY ALL
ORDER BY symbol, year, month"""

VOLATILITY_RANKING = f"""WITH {STAR}
SELECT symbol, company_name, {mean("daily_range", 2)} AS avg_daily_range,
    {mean("abs(daily_change_pct)", 2)} AS avg_abs_change_pct,
    max(daily_range) AS max_single_day_range
FROM joined GROUP BY ALL
ORDER BY avg_abs_change_pct DESC NULLS LAST, symbol"""

BEST_DAY = f"""WITH {STAR}
SELECT symbol, date AS best_day, daily_change_pct AS pct_gain
FROM joined QUALIFY daily_change_pct = max(daily_change_pct) OVER (PARTITION BY symbol)
ORDER BY pct_gain DESC, symbol, best_day"""

SECTOR_PERFORMANCE = f"""WITH {STAR}
SELECT sector, count(DISTINCT symbol) AS num_companies,
    {mean("daily_change_pct", 3)} AS avg_daily_return_pct, {mean("close", 2)} AS avg_close_price
FROM joined GROUP BY ALL
ORDER BY avg_daily_return_pct DESC NULLS LAST, sector"""

CLOSE_SERIES = f"""WITH {STAR}
SELECT date, symbol, close FROM joined
ORDER BY date, symbol"""

RETURN_BY_COMPANY = f"""WITH {STAR}, recent AS (
    SELECT DISTINCT year, month FROM calendar ORDER BY year DESC, month DESC LIMIT 3
), selected AS (
    SELECT 'all' AS selection, * FROM joined
    UNION ALL SELECT 'recent', * FROM joined SEMI JOIN recent USING (year, month)
)
SELECT selection, symbol, count(*) AS n_bars, {mean("daily_change_pct", 3)} AS avg_daily_return_pct
FROM selected GROUP BY ALL"""

LATEST_CLOSE_KPI = f"""WITH {STAR}
SELECT symbol, company_name, date AS latest_date, close AS latest_close,
    date < (SELECT max(date) FROM calendar) AS is_stale
FROM joined QUALIFY date = max(date) OVER (PARTITION BY symbol)"""

RANGE_RANKING = f"""WITH {STAR}, means AS (
    SELECT symbol, company_name, {mean("daily_range", 2)} AS avg_daily_range
    FROM joined GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY avg_daily_range DESC NULLS LAST) AS range_rank FROM means"""
