"""DuckDB reference queries for response validation, archiving and parsing."""

from quotemill.plans.shared_sql import (
    ENTRIES,
    MEASURE_COLUMNS,
    LATEST_RESPONSE_ORDER,
    RUN_BARS,
    SCREENED,
    SERIES_PATH,
    TYPED_COLUMNS,
    VALUE_COLUMNS,
)

CLASSIFY_RESPONSES = f"""WITH {SCREENED}
SELECT response_id, run_date, symbol, status,
    status = 'accepted' AND coalesce(len(json_keys(doc, {SERIES_PATH})), 0) > 0 AS has_series
FROM screened"""

REFETCH_WORKLIST = f"""WITH {SCREENED}, last_answers AS (
    SELECT *, count(*) FILTER (status = 'throttled') OVER asked AS n_throttled
    FROM screened WINDOW asked AS (PARTITION BY run_date, symbol)
    QUALIFY row_number() OVER (asked {LATEST_RESPONSE_ORDER}) = 1
)
SELECT run_date, symbol, n_throttled, fetched_at + INTERVAL 60 SECONDS AS retry_at,
    row_number() OVER (PARTITION BY run_date ORDER BY list_position) AS queue_position
FROM last_answers JOIN companies USING (symbol) WHERE status = 'throttled'"""

UNLOADED_COMPANIES = f"""WITH {RUN_BARS}, loaded AS (
    SELECT symbol FROM run_bars JOIN runs USING (run_date) WHERE recency = 1
), deciding AS (
    SELECT * FROM screened JOIN runs USING (run_date) WHERE recency = 1
    QUALIFY row_number() OVER (PARTITION BY symbol
        ORDER BY status = 'accepted' DESC, fetched_at DESC, response_id DESC) = 1
)
SELECT symbol, company_name,
    coalesce(replace(status, 'accepted', 'no_bars'), 'not_asked') AS reason, response_id, fetched_at
FROM companies ANTI JOIN loaded USING (symbol) LEFT JOIN deciding USING (symbol)"""

PAYLOAD_METADATA_AUDIT = f"""WITH {ENTRIES}, claims AS (
    SELECT response_id, symbol, doc ->> '$."Meta Data"."2. Symbol"' AS meta_symbol,
        doc ->> '$."Meta Data"."3. Last Refreshed"' AS last_refreshed
    FROM documents
)
SELECT response_id, symbol, meta_symbol, last_refreshed,
    coalesce(meta_symbol = symbol, false) AS symbol_matches, count(date_text) AS n_entries,
    count(date_text) - count(date) AS n_bad_dates, max(date) AS newest_date,
    coalesce(starts_with(last_refreshed, max(date)::VARCHAR), false) AS date_matches
FROM claims LEFT JOIN entries USING (response_id, symbol)
GROUP BY response_id, symbol, meta_symbol, last_refreshed"""

DAILY_BARS = f"""WITH {ENTRIES}
SELECT response_id, date, {VALUE_COLUMNS}, symbol, {MEASURE_COLUMNS} FROM document_bars"""

PARSE_TEXT_BARS = f"""WITH typed AS (SELECT entry_id, symbol, {TYPED_COLUMNS} FROM text_bars)
SELECT *, (5 - list_count([{VALUE_COLUMNS}]))::INT AS n_null_values, date IS NULL AS rejected FROM typed"""

ARCHIVE_PAYLOADS = f"""WITH {SCREENED}
SELECT symbol, response_id, run_date, strlen(body) AS n_bytes, sha256(body) AS body_sha256
FROM documents QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY run_date DESC, fetched_at DESC, response_id DESC) = 1"""

REPLAY_ARCHIVE_FILES = f"""WITH {ENTRIES}, landed AS (
    SELECT response_id FROM documents
    QUALIFY row_number() OVER (PARTITION BY symbol {LATEST_RESPONSE_ORDER}) = 1
)
SELECT symbol, date, {VALUE_COLUMNS} FROM document_bars SEMI JOIN landed USING (response_id)"""


def _json_members_sql(parents: str) -> str:
    """Build SQL that unnests the JSON objects in ``parents``, keeping each key's last value."""
    return f"""SELECT * FROM (
        SELECT run_date, response_id, name AS parent, unnest(json_keys(value)) AS key,
            unnest(json_extract(value, '$.*')) AS member,
            generate_subscripts(json_keys(value), 1) AS place
        FROM (SELECT run_date, response_id, key AS name, member AS value FROM {parents})
        WHERE json_type(value) = 'OBJECT'
    ) QUALIFY place = max(place) OVER (PARTITION BY response_id, parent, key)"""


PAYLOAD_SCHEMA_DRIFT = f"""WITH {SCREENED}, bodies AS (
    SELECT *, '' AS key, doc AS member FROM screened WHERE status <> 'http_error'
), tops AS ({_json_members_sql("bodies")}
), days AS ({_json_members_sql("tops WHERE key = 'Time Series (Daily)'")}
), levels AS (
    SELECT 'top' AS level, * FROM tops
    UNION ALL SELECT 'meta', * FROM ({_json_members_sql("tops WHERE key = 'Meta Data'")})
    UNION ALL SELECT 'entry', * REPLACE ('*' AS key) FROM days
    UNION ALL SELECT 'field', * FROM ({_json_members_sql("days")})
), kinds AS (
    SELECT *, CASE coalesce(json_type(member), 'NULL') WHEN 'VARCHAR' THEN 'string'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM levels
)
SELECT run_date, level, key AS name, kind, count(*) AS n_members,
    count(DISTINCT response_id) AS n_responses,
    min(run_date) OVER (PARTITION BY level, key, kind) AS first_run_date
FROM kinds GROUP BY run_date, level, key, kind"""
