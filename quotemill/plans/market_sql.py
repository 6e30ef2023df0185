"""DuckDB reference queries for the market analytics jobs."""

from quotemill.plans.shared_sql import STAR, correlation, mean, unrounded_mean

BEST_COMPANY_PER_MONTH = f"""WITH {STAR}, means AS (
    SELECT year, month, symbol, company_name,
        {mean("daily_change_pct", 3)} AS avg_daily_return_pct, count(*) AS n_days
    FROM joined WHERE daily_change_pct IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER rivals AS n_companies
FROM means WINDOW rivals AS (PARTITION BY year, month)
QUALIFY avg_daily_return_pct = max(avg_daily_return_pct) OVER rivals"""

SECTOR_CALENDAR_ROLLUP = f"""WITH {STAR}, dated AS (
    SELECT * RENAME (sector AS label),
        unnest(['all', year::VARCHAR, year || '-Q' || quarter, strftime(date, '%Y-%m')]) AS period
    FROM joined
)
SELECT if(label IS NULL, 'market', 'sector') AS scope, coalesce(label, 'All') AS sector, period,
    count(*) AS n_bars, count(DISTINCT symbol) AS num_companies,
    sum(volume)::BIGINT AS total_volume, {mean("daily_change_pct", 3)} AS avg_daily_return_pct
FROM dated GROUP BY GROUPING SETS ((label, period), (period))"""

CALENDAR_EFFECTS = f"""WITH {STAR}, bucketed AS (
    SELECT sector, daily_change_pct AS pct, unnest(['day_of_week', 'is_month_end']) AS attribute,
        unnest([day_of_week, is_month_end::VARCHAR]) AS bucket
    FROM joined WHERE daily_change_pct IS NOT NULL
)
SELECT sector, attribute, bucket, count(*) AS n_bars, count(*) FILTER (pct > 0) AS n_up,
    {mean("pct", 3)} AS avg_daily_return_pct
FROM bucketed GROUP BY ALL"""

DAILY_TOP_MOVERS = f"""WITH {STAR}, sided AS (
    SELECT *, daily_change_pct AS pct, if(daily_change_pct > 0, 'gainer', 'loser') AS side
    FROM joined WHERE daily_change_pct <> 0
)
SELECT date, side,
    (row_number() OVER (PARTITION BY date, side ORDER BY abs(pct) DESC, symbol))::INT AS place,
    symbol, company_name, pct, close
FROM sided QUALIFY place <= 10"""

MARKET_BREADTH = f"""WITH {STAR}, daily AS (
    SELECT date, count(*) FILTER (daily_change > 0) AS n_up,
        count(*) FILTER (daily_change < 0) AS n_down, count(*) FILTER (daily_change = 0) AS n_flat,
        coalesce(sum(volume) FILTER (daily_change > 0 AND volume > 0), 0)::BIGINT AS up_volume,
        coalesce(sum(volume) FILTER (daily_change < 0 AND volume > 0), 0)::BIGINT AS down_volume
    FROM joined WHERE daily_change IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(n_up - n_down) OVER (ORDER BY date))::BIGINT AS advance_decline FROM daily"""

SECTOR_INDEX = f"""WITH {STAR}, growths AS (
    SELECT sector, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) AS growth
    FROM joined WHERE close > 0 QUALIFY growth IS NOT NULL
), daily AS (
    SELECT sector, date, count(*) AS n_members, avg(growth) AS mean_growth
    FROM growths GROUP BY ALL
)
SELECT *, 100 * product(mean_growth) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM daily"""

SECTOR_CORRELATION = f"""WITH {STAR}, daily AS (
    SELECT sector, date, {unrounded_mean("pct")} AS move
    FROM moves JOIN listed USING (symbol) GROUP BY ALL
)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_days,
    {correlation("a.move", "b.move")} AS correlation
FROM daily a JOIN daily b ON a.date = b.date AND a.sector < b.sector GROUP BY ALL"""

MARKET_BETA = f"""WITH {STAR}, counted AS (
    SELECT * FROM moves SEMI JOIN companies USING (symbol)
), daily AS (
    SELECT date, {unrounded_mean("pct")} AS market FROM counted GROUP BY ALL
)
SELECT symbol, count(*) AS n_days,
    if(min(market) < max(market), regr_slope(pct, market), NULL) AS beta,
    if(min(market) < max(market), regr_intercept(pct, market), NULL) AS alpha,
    {correlation("pct", "market")} AS correlation
FROM counted JOIN daily USING (date) GROUP BY symbol HAVING count(*) >= 30"""

MOMENTUM_DECILES = f"""WITH {STAR}, closes AS (
    SELECT symbol, make_date(year, month, 1) AS month_start, arg_max(close, date) AS close
    FROM joined WHERE close > 0 GROUP BY ALL
), gains AS (
    SELECT b.symbol, b.month_start, 100 * (b.close / a.close - 1) AS gain
    FROM closes a JOIN closes b
        ON a.symbol = b.symbol AND a.month_start + INTERVAL 1 MONTH = b.month_start
), tenths AS (
    SELECT *, 10 * (row_number() OVER (rivals ORDER BY gain, symbol) - 1)
        // count(*) OVER rivals + 1 AS decile
    FROM gains WINDOW rivals AS (PARTITION BY month_start)
)
SELECT t.month_start, decile::INT AS decile, count(*) AS n_companies,
    avg(t.gain) AS avg_return_pct, count(n.gain) AS n_followed, avg(n.gain) AS avg_next_return_pct
FROM tenths t LEFT JOIN gains n
    ON n.symbol = t.symbol AND n.month_start = t.month_start + INTERVAL 1 MONTH
GROUP BY ALL"""
