"""SQL expressions and CTEs shared by the DuckDB reference queries."""

VALUE_COLUMNS = "open, high, low, close, volume"
MEASURES = "daily_change, daily_change_pct, daily_range"
LATEST_RESPONSE_ORDER = "ORDER BY fetched_at DESC, response_id DESC"
SERIES_PATH = """'$."Time Series (Daily)"'"""

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def round_to_cents(expr: str) -> str:
    """Return SQL that rounds a daily measure to two decimals using half-even rounding."""
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


def ticks(expr: str) -> str:
    """Return SQL that converts a value to a fixed-point integer in units of 0.0001."""
    return f"round(({expr}) * 10000)::HUGEINT"


def mean(expr: str, decimals: int) -> str:
    """Return SQL for a mean computed in integer arithmetic, rounded half away from zero."""
    total = f"sum({ticks(expr)})"
    divisor = f"nullif(count({expr}), 0) * {10 ** (4 - decimals)}"
    scaled_mean = f"sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor}))"
    return f"({scaled_mean})::DOUBLE / {10**decimals}"


def unrounded_mean(expr: str) -> str:
    """Return SQL for an unrounded mean computed from an exact fixed-point sum."""
    return f"sum({ticks(expr)})::DOUBLE / (count({expr}) * 10000)"


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _parse_price_sql(column: str) -> str:
    price = f"TRY_CAST({column}_text AS DOUBLE)"
    is_valid = (
        f"regexp_full_match({column}_text, {_NUMBER_PATTERN}) AND isfinite({price})"
    )
    return f"CASE WHEN {is_valid} THEN {price} END AS {column}"


MEASURE_COLUMNS = f"""
    {round_to_cents("close - open")} AS daily_change,
    {round_to_cents(round_to_cents("close - open") + " / nullif(open, 0) * 100")} AS daily_change_pct,
    {round_to_cents("high - low")} AS daily_range"""

TYPED_COLUMNS = f"""
    CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND date_text >= '0001' THEN TRY_CAST(date_text AS DATE) END AS date,
    {_parse_price_sql("open")}, {_parse_price_sql("high")}, {_parse_price_sql("low")}, {_parse_price_sql("close")},
    CASE WHEN regexp_full_match(volume_text, {_NUMBER_PATTERN})
        AND TRY_CAST(volume_text AS DECIMAL(38, 18)) % 1 = 0
        THEN TRY_CAST(TRY_CAST(volume_text AS DECIMAL(38, 18)) AS BIGINT) END AS volume"""

BARS = f"""bars AS (
    SELECT symbol, trade_date AS date, {VALUE_COLUMNS}, {MEASURE_COLUMNS} FROM price_bars
), moves AS (
    SELECT symbol, date, daily_change_pct AS pct FROM bars WHERE daily_change_pct IS NOT NULL
), calendar AS (
    SELECT row_number() OVER (ORDER BY date) AS date_id, date, year(date)::INT AS year,
        month(date)::INT AS month, day(date)::INT AS day, quarter(date)::INT AS quarter,
        dayname(date) AS day_of_week, (date = last_day(date))::INT AS is_month_end
    FROM (SELECT DISTINCT date FROM bars)
)"""

LISTED = """listed AS (
    SELECT row_number() OVER (ORDER BY list_position) AS symbol_id, symbol, company_name,
        coalesce(sector, 'Unknown') AS sector
    FROM companies LEFT JOIN sectors USING (symbol)
)"""

STAR = f"""{BARS}, {LISTED}, joined AS (
    SELECT * FROM bars JOIN listed USING (symbol) JOIN calendar USING (date)
)"""

SCREENED = """decoded AS (
    SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM responses
), screened AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN list_contains(json_keys(doc), 'Error Message') THEN 'api_error'
        WHEN list_contains(json_keys(doc), 'Note') THEN 'throttled'
        ELSE 'accepted' END AS status
    FROM decoded
), documents AS (
    SELECT * FROM screened WHERE status = 'accepted'
)"""

ENTRIES = f"""{SCREENED}, members AS (
    SELECT response_id, run_date, symbol, fetched_at, unnest(json_keys(series)) AS date_text,
        unnest(json_extract(series, '$.*')) AS entry,
        generate_subscripts(json_keys(series), 1) AS place
    FROM (SELECT *, json_extract(doc, {SERIES_PATH}) AS series FROM documents)
    WHERE json_type(series) = 'OBJECT'
), texts AS (
    SELECT response_id, run_date, symbol, fetched_at, date_text,
        entry ->> '$."1. open"' AS open_text, entry ->> '$."2. high"' AS high_text,
        entry ->> '$."3. low"' AS low_text, entry ->> '$."4. close"' AS close_text,
        entry ->> '$."5. volume"' AS volume_text
    FROM members QUALIFY place = max(place) OVER (PARTITION BY response_id, date_text)
), entries AS (
    SELECT *, {TYPED_COLUMNS} FROM texts
), document_bars AS (
    SELECT response_id, run_date, symbol, fetched_at, date, {VALUE_COLUMNS}
    FROM entries WHERE date IS NOT NULL
)"""

RUN_BARS = f"""{ENTRIES}, runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS recency
    FROM (SELECT DISTINCT run_date FROM responses)
), taken AS (
    SELECT run_date, response_id FROM documents SEMI JOIN companies USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol {LATEST_RESPONSE_ORDER}) = 1
), run_bars AS (
    SELECT * FROM document_bars SEMI JOIN taken USING (response_id)
)"""

VERSIONS = f"""versions AS (
    SELECT DISTINCT *, {MEASURE_COLUMNS} FROM bar_updates
), newest_versions AS (
    SELECT * FROM versions QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, update_id DESC) = 1
)"""
