"""Worked examples of split adjustment and update feed aggregations."""

from quotemill.operators import splits, versions
from tests.support import make_timestamp, make_bars_df, day, table, collect_sorted


def make_update(update_id, offset_seconds, close, volume, delay=0, traded=0):
    timestamps = make_timestamp(offset_seconds), make_timestamp(offset_seconds + delay)
    return (update_id, "A", day(traded), *timestamps, 10.0, 20.0, 5.0, close, volume)


def test_adjusts_for_splits_but_not_for_erroneous_close(spark):
    prices = [
        (60.0, 60.0),
        (None, None),
        (30.0, 30.0),
        (30.0, 300.0),
        (30.0, 30.0),
        (10.0, 11.0),
    ]
    rows = [("A", day(n), o, c, o, c, 100) for n, (o, c) in enumerate(prices)]
    adjusted = splits.adjust_for_splits(make_bars_df(spark, rows))
    assert collect_sorted(adjusted, "date", "adjustment", "close", "volume") == [
        (day(0), 6, 10, 600),
        (day(1), 6, None, 600),
        (day(2), 3, 10, 300),
        (day(3), 3, 100, 300),
        (day(4), 3, 10, 300),
        (day(5), 1, 11, 100),
    ]


def test_hourly_bars_use_polled_prices_and_ignore_late_corrections(spark):
    updates = [
        make_update(1, 0, 10.0, 100),
        make_update(2, 60, 12.0, 150),
        make_update(3, 3599, 11.0, None),
        make_update(4, 7200, 9.0, 400),
        make_update(5, 7300, 99.0, 999, traded=-1),
    ]
    assert collect_sorted(
        versions.build_hourly_bars(table(spark, "bar_updates", updates * 2))
    ) == [
        ("A", make_timestamp(0), 10.0, 12.0, 10.0, 11.0, 150),
        ("A", make_timestamp(7200), 9.0, 9.0, 9.0, 9.0, 250),
    ]


def test_feed_latency_deduplicates_updates(spark):
    updates = [
        make_update(1, 0, 1.0, 1, delay=60),
        *[make_update(2, 5, 1.0, 1, delay=100)] * 3,
    ]
    latency = versions.compute_feed_latency(table(spark, "bar_updates", updates))
    assert collect_sorted(latency) == [(day(0), 2, 2, 1, 80.0, 100)]
