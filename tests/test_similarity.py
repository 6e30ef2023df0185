"""Tests for comovement groups, peers and factors against a full NumPy correlation matrix."""

import math
from collections import Counter
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from quotemill.models import comovement, factors, peers, tiles
from quotemill.models.vectors import build_return_vectors, to_list_array
from quotemill.operators.components import connected_components
from quotemill.session import create_small_dataframe
from quotemill.sources.tables import read_bars
from tests.support import make_bars_with_returns, collect_tuples, collect_sorted

N_DAYS = 120


@pytest.fixture(scope="module")
def returns():
    """Generate eligible and ineligible return series.

    The eligible series include six sectors, a correlation chain, and large clusters of exact
    and near duplicates.
    """
    rng = np.random.default_rng(8)
    market = rng.normal(size=N_DAYS)
    sectors = rng.normal(size=(6, N_DAYS))
    series = {
        f"S{n}": market / 2 + sectors[n % 6] + rng.normal(size=N_DAYS)
        for n in range(400)
    }
    chain_returns = rng.normal(size=N_DAYS)
    for n in rng.permutation(30):
        series[f"chain {n}"] = chain_returns = 0.95 * chain_returns + 0.28 * rng.normal(
            size=N_DAYS
        )
    series |= {f"copy {n}": series["S1"] for n in range(150)}
    index_returns = rng.normal(size=N_DAYS)
    series |= {
        f"tracker {n}": index_returns + 0.05 * rng.normal(size=N_DAYS)
        for n in range(130)
    }
    series |= {
        f"follower {n}": index_returns + 0.47 * rng.normal(size=N_DAYS)
        for n in range(20)
    }
    series = {symbol: values.round(2).tolist() for symbol, values in series.items()}
    series["steady with gaps"] = [1.0] * 60 + [None] * 60
    return series, {
        "short": series["S2"][:59],
        "steady": [1.0] * N_DAYS,
        "still": [0.0] * 70,
    }


@pytest.fixture(scope="module")
def bars(spark, returns):
    return make_bars_with_returns(spark, returns[0] | returns[1]).checkpoint()


def unit_vectors(series):
    """Return the sorted symbols and their mean-centred unit vectors."""
    symbols = sorted(series)
    matrix = np.array([[pct or 0.0 for pct in series[symbol]] for symbol in symbols])
    matrix -= matrix.mean(axis=1, keepdims=True)
    return symbols, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def truth(returns):
    return unit_vectors(returns[0])


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "MAX_MATRIX_CELLS", 60 * N_DAYS)


def test_groups_match_connected_components_of_exact_correlation_graph(
    bars, truth, small_tiles
):
    symbols, vectors = truth
    reachable = vectors @ vectors.T >= 0.9
    for _ in range(6):
        reachable = reachable.astype(float) @ reachable > 0
    expected = [
        (s, symbols[row.argmax()], row.sum()) for s, row in zip(symbols, reachable)
    ]
    assert {1, 30, 151} <= {size for *_, size in expected}
    assert collect_sorted(comovement.comovement_groups(bars)) == expected


@pytest.mark.parametrize("n_symbols", [0, 10**3, 10**6, 10**8])
def test_lsh_params_meet_false_negative_bound(n_symbols):
    p_mismatch = Fraction(math.acos(0.9) / math.pi)
    n_bits = comovement.SIGNATURE_BITS
    bits_per_band, n_bands, max_hamming = comovement.choose_lsh_params(
        n_symbols, 0.9, 1e-9
    )
    hamming_pmf = (
        math.comb(n_bits, n) * p_mismatch**n * (1 - p_mismatch) ** (n_bits - n)
        for n in range(999)
    )
    p_tail = sum(map(float, islice(hamming_pmf, max_hamming + 1, max_hamming + 60)))
    assert (
        bits_per_band > 0
        and (1 - float(1 - p_mismatch) ** bits_per_band) ** n_bands + p_tail <= 1e-9
    )


def test_lsh_comparisons_scale_subquadratically():
    def count_comparisons(n_symbols):
        rng = np.random.default_rng(0)
        matrix = rng.normal(size=N_DAYS) / 2 + rng.normal(size=(n_symbols, N_DAYS))
        batch = pa.record_batch(
            {"symbol": np.arange(n_symbols), "vector": to_list_array(matrix)}
        )
        hashed_batches = comovement._compute_signatures(
            comovement.choose_lsh_params(n_symbols, 0.9, 1e-9), N_DAYS, 0, [batch]
        )
        buckets = np.concatenate(
            [hashed_batch["buckets"].flatten() for hashed_batch in hashed_batches]
        )
        return (np.bincount(buckets) ** 2).sum()

    assert math.log(count_comparisons(64_000) / count_comparisons(4_000), 16) < 1.5


def test_skewed_bucket_is_split_into_bounded_tiles(spark):
    rows = [(0, str(n), [1.0]) for n in range(1_000)]
    members_df = create_small_dataframe(
        spark, rows, "bucket INT, symbol STRING, vector ARRAY<DOUBLE>"
    )

    def count_rows(tile: pa.Table) -> pa.Table:
        return pa.table({"size": [tile.num_rows]})

    sizes = collect_sorted(
        tiles.build_self_join_tiles(members_df, 100).applyInArrow(
            count_rows, "size BIGINT"
        )
    )
    assert len(sizes) == 55 and sizes[-1][0] < 260


def test_large_group_avoids_all_pairs_comparison(spark):
    n_members, comparison_counts = 2_000, []
    hashed_df = spark.range(n_members + 10).select(
        col("id").cast("string").alias("symbol"),
        array(when(col("id") < n_members, 1.0).otherwise(0.0)).alias("vector"),
        lit(list(range(20))).alias("buckets"),
    )

    def find_links_spy(grouped):
        cells_df = grouped.agg(
            (count_if("is_left") * count_if("is_right")).alias("cells")
        )
        comparison_counts.append(cells_df.agg(F.sum("cells")).first()[0])
        return comovement._find_group_links(grouped, 0.9)

    components_df = connected_components(
        comovement._find_bucket_links(hashed_df, 50, find_links_spy)
    )
    assert collect_tuples(components_df.groupBy("root").count()) == [
        ("0", n_members - 1)
    ]
    assert sum(comparison_counts) < n_members**2 / 4


def assert_good_peers(peer_rows, symbols, vectors):
    correlations = vectors @ vectors.T - 9 * np.eye(len(symbols))
    symbol_idx, peer_idx = (
        [symbols.index(row[column]) for row in peer_rows] for column in (0, 2)
    )
    assert Counter(symbol_idx) == dict.fromkeys(range(len(symbols)), 5)
    assert len(set(zip(symbol_idx, peer_idx))) == len(peer_rows)
    assert [row[3] for row in peer_rows] == pytest.approx(
        correlations[symbol_idx, peer_idx], abs=1e-9
    )
    assert (
        np.mean(
            correlations[symbol_idx, peer_idx]
            >= np.sort(correlations)[symbol_idx, -5] - 1e-9
        )
        >= 0.93
    )


def test_peer_recall_on_sectors_chains_and_duplicate_clusters(bars, truth, small_tiles):
    assert_good_peers(collect_tuples(peers.similar_stocks(bars)), *truth)


def test_peer_recall_on_realistic_market_data(spark, large_sample_dir):
    bars_df = read_bars(spark, large_sample_dir)
    symbols, vectors = zip(
        *collect_sorted(build_return_vectors(bars_df).rows, "symbol", "vector")
    )
    assert_good_peers(
        collect_tuples(peers.similar_stocks(bars_df)), symbols, np.array(vectors)
    )


def test_peer_search_stops_early_for_tight_clusters_and_continues_for_outliers(
    spark, caplog
):
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.normal(size=(60, N_DAYS)), 8, axis=0)
    daily_returns = (
        np.vstack([centroids, np.zeros((100, N_DAYS))])
        + rng.normal(size=(580, N_DAYS)) / 5
    )
    series = {
        f"S{n}": values.round(2).tolist() for n, values in enumerate(daily_returns)
    }
    with caplog.at_level("INFO", peers.log.name):
        peer_rows = collect_tuples(
            peers.similar_stocks(make_bars_with_returns(spark, series))
        )
    assert_good_peers(peer_rows, *unit_vectors(series))
    assert 50 < caplog.records[-1].args[0] <= 100


def test_two_symbols_yield_one_peer_each_and_no_factors(spark, returns):
    bars_df = make_bars_with_returns(
        spark, {symbol: returns[0][symbol] for symbol in ("S1", "S2")}
    )
    peer_rows = collect_sorted(peers.similar_stocks(bars_df), "symbol", "place", "peer")
    assert peer_rows == [("S1", 1, "S2"), ("S2", 1, "S1")]
    assert factors.return_factors(bars_df).count() == 0


def test_factors_match_leading_eigenvectors(bars, truth):
    _, vectors = truth
    actual = np.array([row[2:] for row in collect_sorted(factors.return_factors(bars))])
    loadings = actual[:, 0].reshape(3, N_DAYS)
    explained_shares = actual[::N_DAYS, 1]
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-8)
    assert explained_shares == pytest.approx(((vectors @ loadings.T) ** 2).mean(axis=0))
    assert explained_shares == pytest.approx(
        np.linalg.eigvalsh(vectors.T @ vectors)[:-4:-1] / len(vectors)
    )


def test_weak_factors_stay_accurate_with_dominant_factor(spark):
    rng = np.random.default_rng(5)
    daily_returns = 20 * rng.normal(size=250) + 0.05 * rng.normal(size=(300, 250))
    series = {
        f"S{n}": values.round(2).tolist() for n, values in enumerate(daily_returns)
    }
    factors_df = factors.return_factors(make_bars_with_returns(spark, series))
    explained_shares = [
        share
        for _, share in collect_sorted(
            factors_df.select("factor", "explained_share").distinct()
        )
    ]
    singular_values = np.linalg.svd(unit_vectors(series)[1], compute_uv=False)
    assert explained_shares == pytest.approx(singular_values[:3] ** 2 / 300, rel=1e-5)
