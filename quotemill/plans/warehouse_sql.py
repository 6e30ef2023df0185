"""DuckDB SQL for the star schema and the expected output of its loads and exports."""

from quotemill.plans.shared_sql import (
    BARS,
    LISTED,
    MEASURE_COLUMNS,
    MEASURES,
    RUN_BARS,
    STAR,
    VALUE_COLUMNS,
    VERSIONS,
)

DIM_COMPANY = f"WITH {LISTED} SELECT * FROM listed"

DIM_DATE = f"WITH {BARS} SELECT * RENAME (date AS full_date) FROM calendar"

FACT_STOCK_PRICES = f"""WITH {STAR}
SELECT date_id, symbol_id, {VALUE_COLUMNS}, {MEASURES}
FROM bars JOIN calendar USING (date) LEFT JOIN listed USING (symbol)"""

SCAN_WAREHOUSE = FACT_STOCK_PRICES

FLAT_VIEW = f"""WITH {STAR}
SELECT date, symbol, company_name, sector, year, month, quarter, day_of_week, {VALUE_COLUMNS}, {MEASURES}
FROM joined
ORDER BY date, symbol"""

REFRESH_WAREHOUSE = f"""WITH {RUN_BARS}, {LISTED}
SELECT dense_rank() OVER (ORDER BY date) AS date_id, symbol_id, {VALUE_COLUMNS}, {MEASURE_COLUMNS}
FROM run_bars JOIN runs USING (run_date) JOIN listed USING (symbol) WHERE recency = 1"""

REFRESH_EMPTY_GUARD = f"""WITH {RUN_BARS}, sizes AS (
    SELECT run_date, count(DISTINCT symbol) AS n_symbols, count(date) AS n_bars,
        count(date) > 0 AS published
    FROM runs LEFT JOIN run_bars USING (run_date) GROUP BY ALL
)
SELECT *, max(run_date) FILTER (published) OVER (ORDER BY run_date) AS served_run_date,
    arg_max(n_bars, run_date) FILTER (published) OVER (ORDER BY run_date) AS served_bars
FROM sizes"""

REFRESH_RESTART = f"""WITH {RUN_BARS}, recent AS (
    SELECT * FROM run_bars JOIN runs USING (run_date) WHERE recency <= 2
), phases AS (
    SELECT 'stopped' AS phase, 2 AS recency UNION ALL SELECT 'restarted', min(recency) FROM recent
)
SELECT phase, symbol, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date
FROM recent JOIN phases USING (recency) GROUP BY ALL"""

REFRESH_ROW_COUNTS = f"""WITH {RUN_BARS}, counts AS (
    SELECT run_date,
        (SELECT count(*) FROM screened WHERE run_date = r.run_date) AS responses,
        (SELECT count(*) FROM documents WHERE run_date = r.run_date) AS accepted,
        (SELECT count(*) FROM taken WHERE run_date = r.run_date) AS documents,
        (SELECT count(*) FROM run_bars WHERE run_date = r.run_date) AS fact_stock_prices,
        (SELECT count(DISTINCT date) FROM run_bars WHERE run_date = r.run_date) AS dim_date,
        (SELECT count(*) FROM companies) AS dim_company,
        (SELECT count(*) FROM run_bars WHERE run_date = r.run_date) AS flat_view
    FROM runs r
)
SELECT * FROM counts UNPIVOT (n_rows FOR stage IN (COLUMNS(* EXCLUDE run_date)))"""

LOAD_WAREHOUSE = f"""WITH {STAR}
SELECT 'dim_company' AS table_name, 'symbol_id,symbol,company_name,sector' AS column_names,
    count(*) AS n_rows, 0::BIGINT AS n_null_ids
FROM listed
UNION ALL
SELECT 'dim_date', 'date_id,full_date,year,month,day,quarter,day_of_week,is_month_end', count(*), 0
FROM calendar
UNION ALL
SELECT 'fact_stock_prices', replace('date_id, symbol_id, {VALUE_COLUMNS}, {MEASURES}', ' ', ''),
    count(*), count(*) - count(symbol_id)
FROM bars LEFT JOIN listed USING (symbol)"""

APPEND_NEW_DATES = f"""WITH {STAR}, {VERSIONS}
SELECT (SELECT count(*) FROM calendar) + dense_rank() OVER (ORDER BY trade_date) AS date_id,
    symbol_id, trade_date AS full_date, {VALUE_COLUMNS}, {MEASURES}
FROM newest_versions JOIN listed USING (symbol)
WHERE coalesce(trade_date > (SELECT max(date) FROM calendar), true)"""

EXPORT_TABLES_CSV = f"""WITH {STAR}
SELECT date_id, symbol_id, date AS full_date, year, month, day, quarter, day_of_week, is_month_end,
    nullif(listed.symbol, '') AS symbol, nullif(company_name, '') AS company_name,
    nullif(sector, '') AS sector, {VALUE_COLUMNS}, {MEASURES}
FROM bars JOIN calendar USING (date) LEFT JOIN listed ON bars.symbol = listed.symbol"""

EXPORT_FLAT_CSV = f"""SELECT * REPLACE (
    nullif(symbol, '') AS symbol, nullif(company_name, '') AS company_name,
    nullif(sector, '') AS sector)
FROM ({FLAT_VIEW}
)"""
