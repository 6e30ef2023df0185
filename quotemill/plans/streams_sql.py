"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from quotemill.plans.shared_sql import (
    ENTRIES,
    LISTED,
    MEASURES,
    LATEST_RESPONSE_ORDER,
    SCREENED,
    VALUE_COLUMNS,
    VERSIONS,
    mean,
)

STREAM_INGEST_RESPONSES = f"""WITH {ENTRIES}
SELECT symbol, date, response_id, {VALUE_COLUMNS}
FROM document_bars QUALIFY rank() OVER (PARTITION BY symbol {LATEST_RESPONSE_ORDER}) = 1"""

STREAM_FETCH_HEALTH = f"""WITH {SCREENED}
SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, status,
    count(DISTINCT response_id) AS n_responses, count(DISTINCT symbol) AS n_symbols
FROM screened GROUP BY ALL"""

STREAM_RETRY_MATCHING = f"""WITH {SCREENED}
SELECT t.response_id, t.symbol, d.response_id AS recovered_by,
    (epoch_us(d.fetched_at) - epoch_us(t.fetched_at)) // 1000000 AS wait_seconds
FROM screened t LEFT JOIN documents d ON d.symbol = t.symbol AND d.run_date = t.run_date
    AND d.fetched_at > t.fetched_at AND d.fetched_at <= t.fetched_at + INTERVAL 600 SECONDS
WHERE t.status = 'throttled'
QUALIFY row_number() OVER (PARTITION BY t.response_id ORDER BY d.fetched_at, d.response_id) = 1"""

STREAM_ENRICH_UPDATES = f"""WITH {VERSIONS}, {LISTED}
SELECT update_id, symbol, trade_date, symbol_id IS NOT NULL AS is_registered, sector, close,
    {MEASURES}
FROM versions LEFT JOIN listed USING (symbol)"""

STREAM_LATEST_CLOSE = """SELECT symbol, company_name, trade_date AS latest_date,
    close AS latest_close, fetched_at, update_id
FROM bar_updates JOIN companies USING (symbol) WHERE close IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY trade_date DESC, fetched_at DESC, update_id DESC) = 1"""

STREAM_MONTHLY_RETURNS = f"""WITH {VERSIONS}
SELECT symbol, year(trade_date)::INT AS year, month(trade_date)::INT AS month, count(*) AS n_days,
    {mean("daily_change_pct", 3)} AS avg_daily_return_pct, {mean("close", 2)} AS avg_close
FROM newest_versions GROUP BY ALL"""

STREAM_MOVE_ALERTS = f"""WITH {VERSIONS}
SELECT symbol, trade_date, v.update_id, v.fetched_at AS alert_at, v.daily_change_pct AS alert_pct,
    n.daily_change_pct AS last_pct
FROM versions v JOIN newest_versions n USING (symbol, trade_date)
WHERE abs(v.daily_change_pct) >= 5
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY v.fetched_at, v.update_id) = 1"""

STREAM_FEED_SESSIONS = """WITH instants AS (
    SELECT symbol, fetched_at, count(DISTINCT update_id) AS n,
        fetched_at - lag(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS silence
    FROM bar_updates GROUP BY symbol, fetched_at
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 60 MINUTES)
        OVER (PARTITION BY symbol ORDER BY fetched_at) AS stretch
    FROM instants
)
SELECT symbol, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
    sum(n)::BIGINT AS n_updates
FROM numbered GROUP BY symbol, stretch"""
