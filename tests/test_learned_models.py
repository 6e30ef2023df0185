"""Evaluate trained models on held-out rows and on synthetic series with known parameters."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemill.cli import jobs
from quotemill.models import forecasts, garch, regimes, risk_profiles, sectors
from quotemill.plans import models
from quotemill.sources.tables import read_bars
from tests.shapes import assert_schema_and_unique_keys
from tests.support import (
    make_bars_df,
    make_bars_with_returns,
    day,
    run_sql,
    get_reference_sql,
    table,
    collect_tuples,
    collect_sorted,
)


def make_registry_tables(spark, labels):
    companies = table(
        spark, "companies", [(n, symbol, None) for n, symbol in enumerate(labels)]
    )
    return companies, table(spark, "sectors", labels.items())


def run_reference_garch(returns, omega, alpha, beta):
    variance, total = np.mean(np.square(returns)), 0.0
    for value in returns:
        total += math.log(variance) + value * value / variance
        variance = omega + alpha * value * value + beta * variance
    return -total / 2, variance


def simulate_garch_returns(rng, n_days, omega=0.2, alpha=0.12, beta=0.8):
    returns, variance = [], omega / (1 - alpha - beta)
    for shock in rng.normal(size=n_days).tolist():
        returns.append(round(shock * math.sqrt(variance), 2))
        variance = omega + alpha * returns[-1] ** 2 + beta * variance
    return returns


@pytest.mark.parametrize(
    "name", [name for name, job in jobs().items() if not get_reference_sql(job)]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    result = jobs()[name](spark, empty_dir).toArrow()
    assert result.num_rows == 0
    assert_schema_and_unique_keys(result, name)


@pytest.mark.parametrize(
    ("job", "greatest_ratio"),
    [(models.forecast_next_range, 0.9), (models.predict_big_move, 0.99)],
)
def test_forecasts_outperform_baselines(
    spark, sample_dir, tmp_path, job, greatest_ratio
):
    predictions = job(spark, sample_dir, str(tmp_path))
    scores = spark.read.parquet(f"{tmp_path}/scores/{job.__name__}").first()
    assert scores.n_rows == predictions.count() > 1_000
    assert scores.model < greatest_ratio * scores.baseline


def test_forecasts_cover_expected_test_rows_on_edge_case_data(spark, awkward_dir):
    bars = read_bars(spark, awkward_dir)
    history = bars.toPandas().sort_values(["symbol", "date"])
    dates = sorted(set(history.date))

    def select_test_rows(pdf):
        in_test_period = pdf.date >= dates[-math.ceil(len(dates) / 5)]
        return pdf[in_test_period & (pdf.groupby("symbol").cumcount() >= 20)]

    ranges = history.query("open > 0 and low > 0 and high >= low").copy()
    ranges["actual"] = 100 * (ranges.high - ranges.low) / ranges.open
    ranges["baseline"] = ranges.groupby("symbol").actual.shift()
    moves = history.dropna(subset="daily_change_pct").copy()
    moves["actual"] = (moves.daily_change_pct.abs() >= 2) * 1.0
    by_symbol = moves.groupby("symbol").actual
    moves["baseline"] = by_symbol.transform(lambda x: x.shift().rolling(20).mean())

    cases = [
        (forecasts.forecast_next_range, ranges, 1e3),
        (forecasts.predict_big_move, moves, 1),
    ]
    for forecast, pdf, upper_bound in cases:
        predictions, expected = collect_sorted(
            forecast(bars).predictions
        ), select_test_rows(pdf)
        assert (
            [row[:2] for row in predictions]
            == list(zip(expected.symbol, expected.date))
            != []
        )
        assert np.allclose(
            [row[2:4] for row in predictions], expected[["actual", "baseline"]]
        )
        assert all(0 <= row[4] <= upper_bound for row in predictions)


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_next_range, forecasts.predict_big_move]
)
def test_forecast_has_no_lookahead_bias(spark, forecast):
    rng = np.random.default_rng(9)
    returns = {f"S{n}": simulate_garch_returns(rng, 100) for n in range(20)}
    perturbed_returns = {
        symbol: series[:80] + [30.0] * 20 for symbol, series in returns.items()
    }
    is_first_test_day = col("date") == day(80)
    before, after = (
        collect_sorted(
            forecast(make_bars_with_returns(spark, dataset)).predictions.where(
                is_first_test_day
            )
        )
        for dataset in (returns, perturbed_returns)
    )
    assert len(before) == 20
    assert [row[4] for row in after] == pytest.approx([row[4] for row in before])


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_next_range, forecasts.predict_big_move]
)
@pytest.mark.parametrize("n_days", [22, 50], ids=["nothing to fit", "nothing moves"])
def test_forecasts_are_zero_for_constant_prices(spark, forecast, n_days):
    rows = collect_tuples(
        forecast(make_bars_with_returns(spark, {"A": [0.0] * n_days})).predictions
    )
    assert rows and [row[4] for row in rows] == pytest.approx(
        [0.0] * len(rows), abs=1e-6
    )


def test_sector_accuracy_exceeds_baseline(spark, large_sample_dir, tmp_path):
    labelled = collect_tuples(
        models.infer_sector(spark, large_sample_dir, str(tmp_path)).dropna()
    )
    scores = spark.read.parquet(f"{tmp_path}/scores/infer_sector").first()
    assert scores.model == pytest.approx(
        np.mean([row[2] == row[3] for row in labelled])
    )
    assert scores.model > 0.85 > 0.3 > scores.baseline


def test_sector_prediction_has_no_label_leakage(spark):
    rng = np.random.default_rng(10)
    factors = rng.normal(size=(3, 80))
    returns = {
        f"S{n}": (factors[n % 3] + rng.normal(size=80) / 2).tolist() for n in range(12)
    }
    bars = make_bars_with_returns(
        spark, returns | {"noise": rng.normal(size=80).tolist()}
    )
    labels = {f"S{n}": f"sector {n % 3}" for n in range(12)}

    def predict_sector(symbol, own_label):
        result = sectors.infer_sector(
            bars, *make_registry_tables(spark, labels | {symbol: own_label})
        )
        return dict(collect_tuples(result.predictions, "symbol", "predicted_sector"))[
            symbol
        ]

    assert predict_sector("S4", "sector 0") == "sector 1"
    assert (
        len({predict_sector("noise", label) for label in (None, "sector 0", "its own")})
        == 1
    )


def test_sector_falls_back_to_most_frequent_other_label_without_price_signal(spark):
    bars = make_bars_with_returns(
        spark, {"A": [0.0] * 60, "B": [0.0] * 60, "short": [1.0] * 59}
    )
    result = sectors.infer_sector(
        bars, *make_registry_tables(spark, {"A": "", "B": None, "short": "Tech"})
    )
    assert collect_sorted(result.predictions) == [
        ("A", 60, "", None),
        ("B", 60, None, ""),
    ]


@pytest.mark.parametrize("market", ["awkward_dir", "large_sample_dir"])
def test_risk_clusters_converge_and_outperform_quantile_baseline(
    spark, request, market
):
    data_dir = request.getfixturevalue(market)
    expected = run_sql(
        """SELECT symbol, avg(abs(close - open) / open), avg((high - low) / open), avg(ln(volume))
        FROM price_bars WHERE open > 0 AND close > 0 AND low > 0 AND volume > 0 AND high >= low
        GROUP BY symbol HAVING count(*) >= 30 ORDER BY symbol""",
        data_dir,
    ).to_pandas()
    symbols, *features, clusters = zip(
        *collect_sorted(models.cluster_risk_profiles(spark, data_dir))
    )
    features, clusters = np.array(features).T, np.array(clusters)
    assert list(symbols) == list(expected.symbol) and set(clusters) <= set(range(5))
    assert features == pytest.approx(expected.drop(columns="symbol").to_numpy())

    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.unique(clusters)
    groups = [points[clusters == label] for label in labels]
    distances = [((points - group.mean(axis=0)) ** 2).sum(axis=1) for group in groups]
    assert np.mean(labels[np.argmin(distances, axis=0)] == clusters) >= 0.98
    quintiles = np.array_split(points[points[:, 0].argsort()], 5)
    inertia, baseline_inertia = (
        sum(len(g) * g.var(axis=0).sum() for g in grouping)
        for grouping in (groups, quintiles)
    )
    assert inertia <= baseline_inertia


def test_symbols_with_identical_features_share_risk_cluster(spark):
    rows = [
        (symbol, day(n), 10.0, 11.0, 9.0, 10.1, 7)
        for symbol in "ABC"
        for n in range(30)
    ]
    clusters = collect_tuples(
        risk_profiles.cluster_risk_profiles(make_bars_df(spark, rows)), "cluster"
    )
    assert clusters == [(0,)] * 3


def test_garch_recovers_true_parameters_and_handles_degenerate_series(spark):
    rng = np.random.default_rng(11)
    returns = {
        "long": simulate_garch_returns(rng, 4_000),
        "steady": [1.5] * 100,
        "one spike": [0.0] * 60 + [900.0] + [0.0] * 60,
        "dying": [5.0, -4.0] * 10 + [0.0] * 200,
        "exploding": [round(1.05**n, 2) for n in range(150)],
        **{f"S{n}": simulate_garch_returns(rng, 100 + 20 * n) for n in range(12)},
    }
    ineligible = {"short": [1.0] * 99, "still": [0.0] * 200}
    fitted = garch.fit_volatility_models(
        make_bars_with_returns(spark, returns | ineligible)
    ).collect()
    assert sorted(row.symbol for row in fitted) == sorted(returns)
    for symbol, n_days, omega, alpha, beta, *fit_stats in fitted:
        series = returns[symbol]
        assert (
            n_days == len(series)
            and omega > 0
            and min(alpha, beta) >= 0
            and alpha + beta < 1
        )
        assert fit_stats == pytest.approx(
            run_reference_garch(series, omega, alpha, beta), rel=1e-9
        )
        variance = np.mean(np.square(series))
        for baseline_params in (
            (variance, 0, 0),
            (0.05 * variance, 0.05, 0.9),
            (0.2, 0.12, 0.8),
        ):
            assert (
                fit_stats[0] >= run_reference_garch(series, *baseline_params)[0] - 1e-6
            ), symbol
        if symbol == "long":
            assert (alpha, beta) == pytest.approx((0.12, 0.8), abs=0.04)


def test_regimes_detect_injected_stress_periods_per_sector(spark):
    rng = np.random.default_rng(12)
    stress_periods = {"Banks": range(40, 70), "Mines": range(100, 150)}
    labels = {f"{sector} {n}": sector for sector in stress_periods for n in range(15)}
    returns = {
        symbol: [
            rng.normal() * (2.5 if n in stress_periods[sector] else 1)
            for n in range(200)
        ]
        for symbol, sector in labels.items()
    }
    bars = make_bars_with_returns(
        spark, returns | {"steady": [1.0] * 200, "once": [9.0]}
    )
    registry = make_registry_tables(spark, labels | {"steady": "Steady", "once": None})
    by_sector = (
        regimes.market_regimes(bars, *registry)
        .toPandas()
        .sort_values("date")
        .groupby("sector")
    )

    expected_counts = {
        "All": 200,
        "Banks": 200,
        "Mines": 200,
        "Steady": 200,
        "Unknown": 1,
    }
    assert by_sector.size().to_dict() == expected_counts
    for sector, period in stress_periods.items():
        detected = by_sector.get_group(sector)
        assert (
            np.mean(
                (detected.regime == "stressed") == [n in period for n in range(200)]
            )
            >= 0.98
        )
        assert abs((detected.spell_start.iloc[period[15]] - day(period[0])).days) <= 1
    assert {
        *by_sector.get_group("Steady").regime,
        *by_sector.get_group("Unknown").regime,
    } == {"calm"}
