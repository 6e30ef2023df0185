"""DuckDB SQL equivalents of the individual refresh steps."""

from quotemill.plans.shared_sql import (
    BARS,
    ENTRIES,
    LISTED,
    MEASURES,
    LATEST_RESPONSE_ORDER,
    RUN_BARS,
    STAR,
    TYPED_COLUMNS,
    VALUE_COLUMNS,
    round_to_cents,
    mean,
)
from quotemill.plans.warehouse_sql import FACT_STOCK_PRICES

_TYPED = f"(SELECT *, {TYPED_COLUMNS} FROM text_bars)"

SCAN_PAYLOADS = f"""WITH {ENTRIES}
SELECT symbol, response_id, run_date,
    (SELECT count(*) FROM entries WHERE response_id = d.response_id) AS n_entries
FROM documents d QUALIFY row_number() OVER (PARTITION BY symbol {LATEST_RESPONSE_ORDER}) = 1"""

DROP_EMPTY_SERIES = f"""WITH {ENTRIES}
SELECT symbol, response_id, run_date, count(*) AS n_entries FROM entries GROUP BY ALL"""

UNNEST_SERIES = f"WITH {ENTRIES} SELECT response_id, date_text FROM entries"

RENAME_FIELDS = (
    f"WITH {ENTRIES} SELECT * EXCLUDE (run_date, symbol, fetched_at) FROM texts"
)

TAG_SYMBOL = f"""WITH {ENTRIES}, claims AS (
    SELECT response_id, doc ->> '$."Meta Data"."2. Symbol"' AS meta_symbol FROM documents
)
SELECT response_id, date, symbol, meta_symbol FROM document_bars JOIN claims USING (response_id)"""

PARSE_PRICE = f"""SELECT entry_id, open_text, high_text, low_text, close_text,
    open, high, low, close
FROM {_TYPED}"""

PARSE_VOLUME = f"SELECT entry_id, volume_text, volume FROM {_TYPED}"

PARSE_DATE = f"SELECT entry_id, date_text, date FROM {_TYPED}"

DAILY_CHANGE = f"WITH {BARS} SELECT symbol, date, open, close, daily_change FROM bars"

DAILY_CHANGE_PCT = f"""WITH {BARS}
SELECT symbol, date, open, daily_change, daily_change_pct FROM bars"""

DAILY_RANGE = f"WITH {BARS} SELECT symbol, date, high, low, daily_range FROM bars"

ABS_CHANGE = f"WITH {BARS} SELECT symbol, date, abs(daily_change_pct) AS abs_change_pct FROM bars"

ROUND_MEASURE = f"WITH {BARS} SELECT symbol, date, close, {round_to_cents('close')} AS rounded FROM bars"

ROUND_REPORT = f"""WITH {BARS}
SELECT symbol, date, close, round(close::DECIMAL(38, 4), 2)::DOUBLE AS rounded FROM bars"""

DISTINCT_DATES = "SELECT DISTINCT trade_date AS date FROM price_bars"

DATE_KEYS = f"WITH {BARS} SELECT date_id, date FROM calendar"

DATE_PARTS = f"WITH {BARS} SELECT date AS full_date, year, month, day FROM calendar"

DATE_QUARTER = f"WITH {BARS} SELECT date AS full_date, quarter FROM calendar"

WEEKDAY_NAME = f"WITH {BARS} SELECT date AS full_date, day_of_week FROM calendar"

IS_MONTH_END = f"WITH {BARS} SELECT date AS full_date, is_month_end FROM calendar"

FORMAT_EXPORT_DATE = f"""WITH {BARS}
SELECT date AS full_date, strftime(date, '%Y-%m-%d %H:%M:%S') AS exported FROM calendar"""

COMPANY_REGISTRY = """SELECT symbol, list_position, company_name,
    coalesce(sector, 'Unknown') AS sector
FROM companies LEFT JOIN sectors USING (symbol)
ORDER BY list_position"""

LOOKUP_SECTOR = f"WITH {LISTED} SELECT symbol, sector FROM listed"

COMPANY_KEYS = f"""WITH {LISTED}
SELECT list_position, symbol, symbol_id FROM companies JOIN listed USING (symbol)"""

LOOKUP_SYMBOL_ID = f"""WITH {STAR}
SELECT symbol, date, symbol_id FROM bars LEFT JOIN listed USING (symbol)"""

LOOKUP_DATE_ID = (
    f"WITH {BARS} SELECT symbol, date, date_id FROM bars JOIN calendar USING (date)"
)

PROJECT_FACT = FACT_STOCK_PRICES

SORT_SERIES = f"""{FACT_STOCK_PRICES}
ORDER BY symbol_id NULLS LAST, date_id"""

REQUIRE_ROWS = f"""WITH {RUN_BARS}
SELECT run_date, count(date) AS n_bars, count(date) > 0 AS is_loadable
FROM runs LEFT JOIN run_bars USING (run_date) GROUP BY ALL"""

ROW_COUNTS = f"""WITH {STAR}
SELECT 'dim_company' AS stage, count(*) AS n_rows FROM listed
UNION ALL SELECT 'dim_date', count(*) FROM calendar
UNION ALL SELECT 'fact_stock_prices', count(*) FROM bars
UNION ALL SELECT 'flat_view', count(*) FROM joined"""

JOIN_COMPANY = f"""WITH {STAR}
SELECT symbol_id, date_id, {VALUE_COLUMNS}, {MEASURES}, symbol, company_name, sector FROM joined"""

JOIN_STAR = f"""WITH {STAR}
SELECT date_id, symbol_id, date, symbol, sector, {VALUE_COLUMNS}, {MEASURES} FROM joined"""

MAX_DATE = "SELECT max(trade_date) AS date FROM price_bars"

FILTER_LATEST_DATE = (
    f"WITH {BARS} SELECT * FROM bars WHERE date = (SELECT max(date) FROM calendar)"
)

SEMI_JOIN_GROUP_MAX = f"""WITH {BARS}, maxima AS (
    SELECT symbol, max(daily_change_pct) AS daily_change_pct FROM bars GROUP BY symbol
)
SELECT * FROM bars SEMI JOIN maxima USING (symbol, daily_change_pct)"""

GROUPED_AVG = f"""WITH {BARS}
SELECT symbol, year, month, count(*) AS n_bars, count(daily_change_pct) AS n_returns,
    {mean("daily_change_pct", 3)} AS avg_daily_return_pct, {mean("close", 2)} AS avg_close
FROM bars JOIN calendar USING (date) GROUP BY ALL"""

GROUPED_MAX = f"""WITH {BARS}
SELECT symbol, max(daily_range) AS max_single_day_range FROM bars GROUP BY symbol"""

GROUPED_COUNT_DISTINCT = f"""WITH {STAR}
SELECT sector, count(DISTINCT symbol) AS num_companies, count(*) AS n_bars
FROM joined GROUP BY sector"""

SORT_BY_MEASURE = f"""WITH {BARS}
SELECT symbol, date, daily_change_pct FROM bars
ORDER BY daily_change_pct DESC NULLS LAST, symbol, date"""

SORT_BY_KEYS = f"""WITH {BARS}
SELECT * FROM bars
ORDER BY date, symbol"""
