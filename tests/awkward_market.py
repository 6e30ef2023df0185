"""Generate a small market dataset with a high rate of edge cases.

All data is synthetic, including the deliberately malformed strings and documents.
Values are sampled from short lists, so ties and exact boundary values occur frequently.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import make_quote_document, entry

REGISTERED_SYMBOLS = [
    "ZED",
    "ACE",
    "ace",
    " ACE",
    "BRK.B",
    "X-P",
    "Ünø",
    "a/b%20+c",
    "_U",
    ".D",
    "007",
    "",
]
SPECIAL_SYMBOLS = ["FLAT", "TWIN", "STALE", "NOOPEN", "SINK"]
COMPANY_NAMES = [
    *(None, "", " padded ", 'A "quoted", name', "back\\slash\\"),
    *("two\nlines", "c\rr\r\nlf", "株式"),
]
SECTORS = [None, "", "All", "Unknown", "Tech", "Tech", "Tech ", "tech", "Café, Bar"]
NUMBER_TEXTS = [
    *(
        "12.5",
        "12.5000",
        "13.005",
        "7",
        "007",
        "0",
        "-3.25",
        "+4.",
        ".5",
        " 8 ",
        "1e3",
        "2.50E1",
    ),
    *(
        "1200e-2",
        "9007199254740993",
        "99999999999999999999",
        "1e999",
        "NaN",
        "inf",
        "0x1A",
    ),
    *("12.5d", "12,5", "1_000", "$3", ".", "-", "", "n/a", "٣", "5\n", None),
]
BAD_DATE_TEXTS = [
    *(
        "2023-02-29",
        "2024-4-3",
        "20240403",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "",
    ),
    *("2024-01-05 00:00:00", "2024-13-01"),
]
OTHER_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "<html>",
        "{}",
        "{} trailing",
        "{'Note': 1}",
        '{"Note"',
    ),
    *(
        '{"Note": null}',
        '{"Note": "wait"}',
        '{"Note": "wait"}',
        '{"No\\u0074e": 0}',
        '{"note": 1}',
    ),
    *(
        '{"Error Message": null}',
        '{"Note": 1, "Error Message": 2}',
        '{"x": {"Note": 1}}',
    ),
    *('{"Time Series (Daily)": {}}', '{"Time Series (Daily)": [1], "Meta Data": 3}'),
]
# Midnight on the day DST began in New York, when clocks jumped from 02:00 to 03:00.
DST_TRANSITION = datetime(2024, 3, 10)


def tables(seed=7):
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    listed = [*REGISTERED_SYMBOLS, *SPECIAL_SYMBOLS, "GONE"]
    traded = [*REGISTERED_SYMBOLS, "STRAY"]
    positions = rng.sample(range(-50, 10**12), len(listed))
    return {
        "companies": [
            (pos, symbol, rng.choice(COMPANY_NAMES))
            for pos, symbol in zip(positions, listed)
        ],
        "sectors": [
            (symbol, rng.choice(SECTORS)) for symbol in [*listed[2:], "STRAY", "zed"]
        ],
        "registry_edits": _add_duplicates(
            rng, _generate_edits(rng, [*traded[5:], "NEW", "NEWER", "NEVER"])
        ),
        "responses": _add_duplicates(rng, _generate_responses(rng, traded)),
        "text_bars": _generate_text_bars(rng, traded),
        "price_bars": _generate_price_bars(rng, traded),
        "bar_updates": _add_duplicates(rng, _updates(rng, traded)),
    }


def _add_duplicates(rng, rows):
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_ohlcv(rng):
    def maybe_corrupt(value):
        return value if rng.random() < 0.92 else rng.choice([None, 0 * value, -value])

    open_price = rng.choice([10.0, 10.0, 10.0, 10.005, 10.1, 20.0, 5.0])
    close = round(
        open_price + rng.choice([0, 0.005, 0.015, 0.1, -0.1, 0.2, -0.2, 0.5, -0.5, 4]),
        4,
    )
    high = rng.choice([close, open_price + 5])
    low = rng.choice([open_price, open_price - 1])
    return tuple(
        map(
            maybe_corrupt,
            (open_price, high, low, close, rng.choice([100, 100, 101, 300, 2**33])),
        )
    )


def _generate_price_bars(rng, symbols):
    days = [
        date(2023, 11, 1) + timedelta(days=n) for n in range(125) if rng.random() < 0.8
    ]
    days += [date(2022, 11, 2) + timedelta(days=n) for n in range(6)]
    rows = [
        (s, day, *_generate_ohlcv(rng))
        for s in symbols
        for day in days
        if rng.random() < 0.9
    ]
    rows += [("TWIN", *row[1:]) for row in rows if row[0] == "ZED"]
    rows += [("FLAT", day, 10.0, 10.1, 10.0, 10.1, 100) for day in days]
    rows += [("STALE", day, *_generate_ohlcv(rng)) for day in days[:20]]
    rows += [("NOOPEN", day, None, None, None, None, None) for day in days[::9]]
    rows += [
        ("SINK", day, 50.0, 50.0, 1.0, 40.0 - n, 5)
        for n, day in enumerate(days[:100:30])
    ]
    rows.append(("STRAY", date(2024, 3, 8), *_generate_ohlcv(rng)))
    rng.shuffle(rows)
    return rows


def _updates(rng, symbols):
    shared_ohlcv = [_generate_ohlcv(rng) for _ in range(3)]
    rows = []
    for update_id in rng.sample(range(-100, 10**6), 500):
        fetched_at = DST_TRANSITION + timedelta(
            minutes=30 * rng.randrange(-40, 40), microseconds=rng.choice([0, 0, 0, 1])
        )
        trade_date = date(2024, 3, 10) + timedelta(
            days=rng.choice([-400, -30, -9, -2, -1, 0, 0, 1])
        )
        ohlcv = rng.choice([*shared_ohlcv, _generate_ohlcv(rng), _generate_ohlcv(rng)])
        received_at = fetched_at + timedelta(hours=rng.choice([0, 0, 1, 100]))
        rows.append(
            (
                update_id,
                rng.choice(symbols),
                trade_date,
                fetched_at,
                received_at,
                *ohlcv,
            )
        )
    return rows


def _generate_edits(rng, symbols):
    rows = []
    for edit_id in rng.sample(range(1000), 90):
        symbol = rng.choice(symbols)
        edited_at = datetime(2023, 11, 1) + timedelta(
            days=15 * rng.randrange(9), microseconds=rng.choice([0, 0, 1])
        )
        is_removal = symbol == "NEVER" or rng.random() < 0.3
        attributes = (rng.choice([None, "Same"]), rng.choice([None, "Unknown", "Tech"]))
        rows.append((edit_id, symbol, edited_at, is_removal, *attributes))
    return rows


def _generate_date_text(rng):
    if rng.random() < 0.2:
        return rng.choice(BAD_DATE_TEXTS)
    return str(date(2024, 2, 25) + timedelta(days=rng.randrange(12)))


def _generate_ohlcv_texts(rng):
    return (
        rng.choices(NUMBER_TEXTS, k=5)
        if rng.random() < 0.6
        else ["1", "3", "1", "2", "10"]
    )


def _generate_text_bars(rng, symbols):
    rows = [
        (n, rng.choice(symbols), _generate_date_text(rng), *_generate_ohlcv_texts(rng))
        for n in range(300)
    ]
    return [*rows, (300, "ZED", *[None] * 6)]


def _generate_document(rng, symbol):
    def generate_entry():
        fields = entry(*_generate_ohlcv_texts(rng))
        edge_cases = [
            None,
            {},
            "halted",
            7,
            [fields],
            entry("1", "2"),
            {**fields, "6. extra": "x"},
        ]
        return fields if rng.random() < 0.85 else rng.choice(edge_cases)

    metadata = {
        "2. Symbol": rng.choice([symbol, "OTHER", None]),
        "3. Last Refreshed": rng.choice(
            ["2024-03-07", "2024-03-07 16:00:01", "2024-03-06"]
        ),
        "Note": "not a throttle notice",
    }
    entries = [
        (_generate_date_text(rng), generate_entry())
        for _ in range(rng.choice([1, 1, 6, 14]))
    ]
    body = make_quote_document(
        entries, rng.choice([metadata, metadata, {}, None]), rng.choice([None, 2])
    )
    return body + rng.choice(["", "", "\r\n", " "])


def _generate_responses(rng, symbols):
    rows = []
    for response_id in rng.sample(range(10**6), 400):
        run = rng.randrange(4)
        symbol = rng.choice(symbols)
        fetched_at = DST_TRANSITION + timedelta(
            days=rng.choice([run, run, run, 0]),
            hours=2,
            seconds=300 * rng.randrange(5),
            microseconds=rng.choice([0, 0, 1, 700_000]),
        )
        has_series = run != 1 and rng.random() < 0.45
        body = (
            _generate_document(rng, symbol) if has_series else rng.choice(OTHER_BODIES)
        )
        status = rng.choice([*[200] * 10, 399, 600, 400, 599, None])
        rows.append(
            (response_id, date(2024, 3, 9 + run), symbol, fetched_at, status, body)
        )
    return rows
