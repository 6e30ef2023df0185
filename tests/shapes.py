"""Expected output schemas and keys for jobs whose results cannot be reproduced in SQL."""

from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Job name -> (key columns, non-key columns).
OUTPUT_SCHEMAS = {
    "approx_feed_coverage": (
        "period STRING",
        "n_rows BIGINT, approx_symbols BIGINT, approx_bars BIGINT",
    ),
    "approx_return_quantiles": (
        "sector STRING, year INT, month INT",
        "n_bars BIGINT, p05 DOUBLE, p25 DOUBLE, p50 DOUBLE, p75 DOUBLE, p95 DOUBLE",
    ),
    "cluster_risk_profiles": (
        "symbol STRING",
        "avg_move DOUBLE, avg_range DOUBLE, avg_log_volume DOUBLE, cluster INT",
    ),
    "fit_volatility_models": (
        "symbol STRING",
        "n_days BIGINT, omega DOUBLE, alpha DOUBLE, beta DOUBLE, log_likelihood DOUBLE, "
        "next_variance DOUBLE",
    ),
    "forecast_next_range": (
        "symbol STRING, date DATE",
        "range_pct DOUBLE, baseline_pct DOUBLE, predicted_pct DOUBLE",
    ),
    "infer_sector": (
        "symbol STRING",
        "n_bars BIGINT, known_sector STRING, predicted_sector STRING",
    ),
    "market_regimes": (
        "scope STRING, sector STRING, date DATE",
        "n_companies BIGINT, typical_move_pct DOUBLE, stress_probability DOUBLE, regime STRING, "
        "spell_start DATE",
    ),
    "predict_big_move": (
        "symbol STRING, date DATE",
        "big_move BOOLEAN, baseline DOUBLE, probability DOUBLE",
    ),
    "return_factors": (
        "factor INT, date DATE",
        "loading DOUBLE, explained_share DOUBLE",
    ),
    "sample_dashboard_extract": (
        "symbol STRING, date DATE",
        "sector STRING, close DOUBLE, volume BIGINT, weight DOUBLE",
    ),
    "similar_stocks": ("symbol STRING, place INT", "peer STRING, correlation DOUBLE"),
}


def assert_schema_and_unique_keys(table, job_name):
    """Assert that an Arrow table has the job's expected schema and no duplicate keys."""
    key_schema, value_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in OUTPUT_SCHEMAS[job_name]
    )
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in [*key_schema, *value_schema]
    ]
    assert table.group_by(key_schema.names).aggregate([]).num_rows == table.num_rows
