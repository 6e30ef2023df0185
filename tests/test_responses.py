"""Screening responses and flattening documents. All bodies are made up for the tests."""

from quotemill.operators import responses
from tests.support import (
    make_timestamp,
    make_closes_document,
    day,
    make_quote_document,
    entry,
    table,
    collect_tuples,
    collect_sorted,
)

VALID_BODY = make_closes_document(11)
THROTTLE_BODY = '{"Note": "slow down"}'

SCREENING_CASES = [
    (200, VALID_BODY, "accepted", True),
    (399, f" {VALID_BODY}\r\n", "accepted", True),
    (
        200,
        make_quote_document([("no date", None)], {"Note": "nested"}),
        "accepted",
        True,
    ),
    (200, "{}", "accepted", False),
    (200, '{"note": 1, "x": "Error Message"}', "accepted", False),
    (200, '{"Time Series (Daily)": "{\\"2024-01-01\\": {}}"}', "accepted", False),
    (None, VALID_BODY, "http_error", False),
    (400, VALID_BODY, "http_error", False),
    (599, None, "http_error", False),
    (200, '{"Error Message": null}', "api_error", False),
    (200, '{"Note": 1, "Error Message": 2}', "api_error", False),
    (200, '{"Note": null}', "throttled", False),
    (200, VALID_BODY[:-1] + ', "Note": {}}', "throttled", False),
    (200, '{"Note": {"twice": 1, "twice": 2}}', "throttled", False),
    *[
        (200, body, "malformed", False)
        for body in (
            *(
                None,
                "",
                "null",
                "[]",
                "[{}]",
                '"{}"',
                "<html>",
                VALID_BODY[:-1],
                VALID_BODY[:40],
                VALID_BODY + "}",
            ),
            *(
                "{} {}",
                "{},{}",
                '{},"a":1',
                "{'a': 1}",
                '{"a": NaN}',
                '{"a": 1,}',
                '{"a": "\t"}',
            ),
            *("{}]}", '{}],"x":[{}', '{"Note": tru}', '{"Note": [1}', '{"a": {"b": [1'),
        )
    ],
]


def make_responses_df(spark, *bodies):
    rows = [
        (n, day(0), "A", make_timestamp(n), 200, body) for n, body in enumerate(bodies)
    ]
    return table(spark, "responses", rows)


def test_classify_assigns_status_and_deduplicates_responses(spark):
    rows = [
        (n, day(0), "A", make_timestamp(0), status, body)
        for n, (status, body, *_) in enumerate(SCREENING_CASES)
    ]
    classified_df = responses.classify(table(spark, "responses", rows * 2)).orderBy(
        "response_id"
    )
    assert collect_tuples(classified_df, "status", "has_series") == [
        case[2:] for case in SCREENING_CASES
    ]


def test_parse_bars_tolerates_malformed_entries_and_drops_invalid_dates(spark):
    body = make_quote_document(
        [
            ("2024-01-01", entry("1", "2", "3", "4", "5")),
            ("2024-01-02", None),
            ("2024-02-30", entry("1")),
            ("2024-01-03", "halted"),
            ("2024-01-01", entry("9", "n/a")),
            (
                "2024-01-04",
                {**entry(" 1.5 ", 2.5, None, "1e1", "1e3"), "6. extra": "x"},
            ),
        ],
        metadata={"2. Symbol": "OTHER"},
    )
    entries_df = responses.explode_entries(
        make_responses_df(spark, body).select("symbol", "body")
    )
    assert collect_sorted(responses.parse_bars(entries_df)) == [
        ("A", day(0), 9.0, None, None, None, None),
        ("A", day(1), None, None, None, None, None),
        ("A", day(2), None, None, None, None, None),
        ("A", day(3), 1.5, 2.5, None, 10.0, 1000),
    ]
    assert collect_tuples(responses.undated(entries_df), "date_text", "open_text") == [
        ("2024-02-30", "1")
    ]


def test_parsing_preserves_json_types_and_numeric_precision(spark):
    series_key = '"Time Series (Daily)"'
    bodies = [
        make_quote_document(
            [("2024-01-01", '{"1. open": "5"}'), ("2024-01-02", entry("6"))]
        ),
        '{%s: {"2024-01-03": {"1. open": -1.5e0, "5. volume": 9007199254740993.0}}}'
        % series_key,
        '{%s: {"2024-01-04": {"x\\": 1.": ":\\"", "5. volume": 9.007199254740993e15}}}'
        % series_key,
        *(
            f"{VALID_BODY[:-1]}, {series_key}: {last_value}}}"
            for last_value in ("7", "null", '"{}"', "[]")
        ),
        f' \n{{{series_key}: 7, {make_quote_document([("2024-01-05", entry("7"))])[1:]}',
    ]
    bars_df = responses.document_bars(make_responses_df(spark, *bodies))
    assert collect_sorted(bars_df, "date", "open", "volume") == [
        (day(0), None, None),
        (day(1), 6.0, None),
        (day(2), -1.5, 2**53 + 1),
        (day(3), None, 2**53 + 1),
        (day(4), 7.0, None),
    ]


def test_invalid_date_keys_are_deduplicated(spark):
    body = make_quote_document([("soon", None), ("2024-01-01", None), ("soon", None)])
    responses_df = make_responses_df(
        spark, body, f'{body[:-1]}, "Note": 1}}', VALID_BODY
    )
    assert collect_tuples(
        responses.find_invalid_date_keys(responses_df.union(responses_df))
    ) == [(0, "A", "soon")]


def test_schema_drift_profile_counts_fields_by_level_name_and_type(spark):
    entries = [
        ("a", {"p": "1"}),
        ("a", {"p": 1e3, "q": [{}]}),
        ("b", {"p": 2}),
        ("c", '{"p": 1}'),
    ]
    body = make_quote_document(entries, metadata={"é": True, "n": None})
    rows = [(1, day(1), "A", make_timestamp(0), 200, body)] * 2 + [
        (2, day(1), "A", make_timestamp(0), 500, body)
    ]
    rows += [
        (3 + n, day(n), "A", make_timestamp(0), 200, '{"Note": 1e999, "Note": ""}')
        for n in range(2)
    ]
    assert collect_sorted(
        responses.profile_schema_drift(table(spark, "responses", rows))
    ) == [
        (day(0), "top", "Note", "string", 1, 1, day(0)),
        (day(1), "entry", "*", "object", 2, 1, day(1)),
        (day(1), "entry", "*", "string", 1, 1, day(1)),
        (day(1), "field", "p", "number", 2, 1, day(1)),
        (day(1), "field", "q", "array", 1, 1, day(1)),
        (day(1), "meta", "n", "null", 1, 1, day(1)),
        (day(1), "meta", "é", "boolean", 1, 1, day(1)),
        (day(1), "top", "Meta Data", "object", 1, 1, day(1)),
        (day(1), "top", "Note", "string", 1, 1, day(0)),
        (day(1), "top", "Time Series (Daily)", "object", 1, 1, day(1)),
    ]


def test_large_document_is_fully_parsed_and_keeps_last_entry_per_date(spark):
    body = make_quote_document(
        (str(day(n % 20_000)), entry(str(n))) for n in range(40_000)
    )
    bars_df = responses.document_bars(make_responses_df(spark, body))
    assert collect_sorted(bars_df, "date", "open") == [
        (day(n), 20_000 + n) for n in range(20_000)
    ]


def test_get_latest_documents_ignores_later_failed_responses(spark):
    latest_df = responses.get_latest_documents(
        make_responses_df(spark, VALID_BODY, "{}", THROTTLE_BODY, "<html>")
    )
    assert collect_tuples(latest_df, "response_id") == [(1,)]


def test_refetch_worklist_includes_only_companies_still_throttled(spark):
    rows = [
        (1, day(0), "TWICE", make_timestamp(0), 200, THROTTLE_BODY),
        (2, day(0), "TWICE", make_timestamp(70), 200, THROTTLE_BODY),
        (3, day(0), "RECOVERED", make_timestamp(0), 200, THROTTLE_BODY),
        (4, day(0), "RECOVERED", make_timestamp(0), 200, VALID_BODY),
        (6, day(0), "FAILED", make_timestamp(0), 200, THROTTLE_BODY),
        (5, day(0), "FAILED", make_timestamp(9), 429, THROTTLE_BODY),
        (7, day(0), "UNLISTED", make_timestamp(0), 200, THROTTLE_BODY),
        (8, day(0), "URGENT", make_timestamp(500), 200, THROTTLE_BODY),
    ]
    registered_symbols = ["URGENT", "FAILED", "RECOVERED", "TWICE"]
    companies_df = table(
        spark,
        "companies",
        [(n, symbol, None) for n, symbol in enumerate(registered_symbols)],
    )
    worklist_df = responses.build_refetch_worklist(
        table(spark, "responses", rows * 2), companies_df
    )
    assert collect_sorted(worklist_df) == [
        (day(0), "TWICE", 2, make_timestamp(130), 2),
        (day(0), "URGENT", 1, make_timestamp(560), 1),
    ]
