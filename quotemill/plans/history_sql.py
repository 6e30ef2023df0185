"""DuckDB reference queries for the bar and company history jobs."""

from quotemill.plans.shared_sql import (
    BARS,
    ENTRIES,
    LISTED,
    LATEST_RESPONSE_ORDER,
    RUN_BARS,
    TYPED_COLUMNS,
    VALUE_COLUMNS,
    VERSIONS,
    mean,
)

UNION_SERIES = f"""WITH stacked AS (
    SELECT *, 'price_bars' AS source FROM price_bars
    UNION ALL BY NAME SELECT *, 'bar_updates' AS source FROM bar_updates
)
SELECT symbol, row_number() OVER (
        PARTITION BY symbol ORDER BY trade_date, source DESC, fetched_at, update_id) AS seq,
    source, trade_date, update_id, fetched_at, {VALUE_COLUMNS}
FROM stacked"""

BAR_REVISION_LOG = f"""WITH {VERSIONS}, linked AS (
    SELECT *, row_number() OVER bar AS version,
        lag(struct_pack(update_id, {VALUE_COLUMNS})) OVER bar AS previous
    FROM versions WINDOW bar AS (PARTITION BY symbol, trade_date ORDER BY fetched_at, update_id)
)
SELECT update_id, symbol, trade_date, version, previous.update_id AS previous_update_id,
    previous.close AS previous_close, close,
    concat_ws(',', if(open IS DISTINCT FROM previous.open, 'open', NULL),
        if(high IS DISTINCT FROM previous.high, 'high', NULL),
        if(low IS DISTINCT FROM previous.low, 'low', NULL),
        if(close IS DISTINCT FROM previous.close, 'close', NULL),
        if(volume IS DISTINCT FROM previous.volume, 'volume', NULL)) AS changed_fields,
    fetched_at::DATE > trade_date AS is_restatement
FROM linked WHERE version > 1 AND changed_fields <> ''"""

RUN_DIFFERENCES = f"""WITH {RUN_BARS}, last_documents AS (
    SELECT symbol, response_id, recency FROM documents JOIN runs USING (run_date) WHERE recency <= 2
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol {LATEST_RESPONSE_ORDER}) = 1
), compared AS (
    SELECT * FROM last_documents QUALIFY count(*) OVER (PARTITION BY symbol) = 2
), sides AS (
    SELECT symbol, date, recency, struct_pack({VALUE_COLUMNS}) AS bar
    FROM document_bars JOIN compared USING (symbol, response_id)
)
SELECT symbol, date,
    CASE WHEN a.recency IS NULL THEN 'added' WHEN b.recency IS NULL THEN 'dropped'
        ELSE 'restated' END AS difference,
    a.bar.close AS old_close, b.bar.close AS new_close,
    a.bar.volume AS old_volume, b.bar.volume AS new_volume
FROM (FROM sides WHERE recency = 2) a
FULL JOIN (FROM sides WHERE recency = 1) b USING (symbol, date)
WHERE a.bar IS DISTINCT FROM b.bar"""

UPSERT_BAR_UPDATES = f"""WITH {VERSIONS}, originals AS (
    SELECT symbol, trade_date, struct_pack({VALUE_COLUMNS}) AS original FROM price_bars
)
SELECT symbol, trade_date, {VALUE_COLUMNS}, update_id,
    CASE WHEN original IS NULL THEN 'inserted'
        WHEN original IS DISTINCT FROM struct_pack({VALUE_COLUMNS}) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM newest_versions LEFT JOIN originals USING (symbol, trade_date)
UNION ALL
SELECT symbol, trade_date, {VALUE_COLUMNS}, NULL, 'unchanged'
FROM price_bars ANTI JOIN newest_versions USING (symbol, trade_date)"""

BACKFILL_MISSING_BARS = f"""WITH typed AS (
    SELECT * RENAME (date AS trade_date)
    FROM (SELECT symbol, entry_id, {TYPED_COLUMNS} FROM text_bars) WHERE date IS NOT NULL
)
SELECT symbol, trade_date, entry_id, {VALUE_COLUMNS}
FROM typed ANTI JOIN price_bars USING (symbol, trade_date)
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY symbol, trade_date)"""

ACCUMULATE_RUN_HISTORY = f"""WITH {ENTRIES}
SELECT symbol, date, {VALUE_COLUMNS}, min(run_date) OVER bar AS first_run_date,
    max(run_date) OVER bar AS last_run_date
FROM document_bars WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY row_number() OVER (bar ORDER BY run_date DESC, fetched_at DESC, response_id DESC) = 1"""

TRIM_TO_COMPACT_WINDOW = f"""SELECT symbol, trade_date,
    (row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC))::INT AS recency, {VALUE_COLUMNS}
FROM price_bars QUALIFY recency <= 100"""

UPSERT_DIM_COMPANY = f"""WITH {LISTED}, descriptions AS (
    SELECT symbol, company_name, coalesce(sector, 'Unknown') AS sector,
        min(edit_id) OVER (PARTITION BY symbol) AS first_id
    FROM registry_edits WHERE NOT is_removal
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY edited_at DESC, edit_id DESC) = 1
), statuses AS (
    SELECT symbol, NOT last(is_removal ORDER BY edited_at, edit_id) AS is_active
    FROM registry_edits GROUP BY ALL
), merged AS (
    SELECT * FROM listed ANTI JOIN descriptions USING (symbol)
    UNION ALL SELECT symbol_id, symbol, d.company_name, d.sector
        FROM listed JOIN descriptions d USING (symbol)
    UNION ALL SELECT (SELECT count(*) FROM listed) + row_number() OVER (ORDER BY first_id),
            symbol, company_name, sector
        FROM descriptions ANTI JOIN listed USING (symbol)
)
SELECT merged.*, coalesce(is_active, true) AS is_active
FROM merged LEFT JOIN statuses USING (symbol)"""

COMPANY_HISTORY = f"""WITH {LISTED}, states AS (
    SELECT symbol, NULL::TIMESTAMP AS valid_from, [company_name, sector] AS state FROM listed
    UNION ALL
    SELECT symbol, edited_at, if(is_removal, NULL, [company_name, coalesce(sector, 'Unknown')])
    FROM registry_edits
    QUALIFY row_number() OVER (PARTITION BY symbol, edited_at ORDER BY edit_id DESC) = 1
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY symbol ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM changes
)
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY valid_from NULLS FIRST))::INT AS version,
    state[1] AS company_name, state[2] AS sector, valid_from, valid_to
FROM periods WHERE state IS NOT NULL"""

SECTOR_PERFORMANCE_AS_OF = f"""WITH {BARS}, {LISTED}, placed AS (
    SELECT b.*, CASE WHEN edit_id IS NULL THEN l.sector
        WHEN NOT is_removal THEN coalesce(e.sector, 'Unknown') END AS sector
    FROM bars b LEFT JOIN listed l ON l.symbol = b.symbol
    LEFT JOIN registry_edits e ON e.symbol = b.symbol AND edited_at <= b.date::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY b.symbol, b.date ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT sector, count(DISTINCT symbol) AS num_companies, count(*) AS n_bars,
    {mean("daily_change_pct", 3)} AS avg_daily_return_pct, {mean("close", 2)} AS avg_close_price
FROM placed WHERE sector IS NOT NULL GROUP BY ALL"""
