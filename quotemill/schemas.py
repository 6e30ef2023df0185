"""Schema definitions for the input tables and the star schema."""

PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")
MEASURES = ("daily_change", "daily_change_pct", "daily_range")

# Chronological sort keys for responses and updates; the ID is the tiebreaker.
RESPONSE_ORDER = ("fetched_at", "response_id")
UPDATE_ORDER = ("fetched_at", "update_id")

BAR_VALUES_DDL = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
MEASURES_DDL = "daily_change DOUBLE, daily_change_pct DOUBLE, daily_range DOUBLE"

INPUT_TABLES = {
    "companies": "list_position BIGINT, symbol STRING, company_name STRING",
    "sectors": "symbol STRING, sector STRING",
    "registry_edits": (
        "edit_id BIGINT, symbol STRING, edited_at TIMESTAMP_NTZ, is_removal BOOLEAN, "
        "company_name STRING, sector STRING"
    ),
    "responses": (
        "response_id BIGINT, run_date DATE, symbol STRING, fetched_at TIMESTAMP_NTZ, "
        "http_status INT, body STRING"
    ),
    "text_bars": (
        "entry_id BIGINT, symbol STRING, date_text STRING, open_text STRING, high_text STRING, "
        "low_text STRING, close_text STRING, volume_text STRING"
    ),
    "price_bars": f"symbol STRING, trade_date DATE, {BAR_VALUES_DDL}",
    "bar_updates": (
        "update_id BIGINT, symbol STRING, trade_date DATE, fetched_at TIMESTAMP_NTZ, "
        f"received_at TIMESTAMP_NTZ, {BAR_VALUES_DDL}"
    ),
}

STAR_TABLES = {
    "dim_company": "symbol_id BIGINT, symbol STRING, company_name STRING, sector STRING",
    "dim_date": (
        "date_id BIGINT, full_date DATE, year INT, month INT, day INT, quarter INT, "
        "day_of_week STRING, is_month_end INT"
    ),
    "fact_stock_prices": f"date_id BIGINT, symbol_id BIGINT, {BAR_VALUES_DDL}, {MEASURES_DDL}",
}

EXPORTS = {
    **STAR_TABLES,
    "flat_view": (
        "date DATE, symbol STRING, company_name STRING, sector STRING, year INT, month INT, "
        f"quarter INT, day_of_week STRING, {BAR_VALUES_DDL}, {MEASURES_DDL}"
    ),
}
