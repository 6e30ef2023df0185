"""Parse quote service responses into typed bars.

A *document* is an accepted response, an *entry* is one date key of its series with five raw
string values, and a *bar* is a parsed entry with a valid date. Converting documents to bars uses
only narrow transformations, so it needs no shuffle.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from quotemill.functions import documents as json
from quotemill.functions.binding import let
from quotemill.functions.dates import seconds
from quotemill.functions.parsing import parse_date, parse_price, parse_volume
from quotemill.operators.groups import newest
from quotemill.operators.ordering import SkewAwareWindow, with_period_row_number
from quotemill.operators.sieve import split_by_bitmap_filter
from quotemill.schemas import BAR_VALUES, PRICES, RESPONSE_ORDER

VALUE_TEXT_COLUMNS = tuple(f"{name}_text" for name in BAR_VALUES)
RETRY_AFTER_SECONDS = 60


def with_status(responses: DataFrame) -> DataFrame:
    """Add each response's ``status``."""
    return responses.withColumn("status", _status())


def accepted(responses: DataFrame) -> DataFrame:
    """Return the responses that contain a document, with or without a series."""
    classified = with_status(responses)
    return classified.filter(col("status") == json.ACCEPTED).drop(
        "status", "http_status"
    )


def get_distinct_documents(responses: DataFrame) -> DataFrame:
    """Return the documents, deduplicated by response ID."""
    return accepted(_deduplicate_responses(responses))


def get_latest_documents(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched document for each symbol."""
    return newest(accepted(responses), ["symbol"], RESPONSE_ORDER)


def classify(responses: DataFrame) -> DataFrame:
    """Return one row per response with its status and whether it is accepted and has entries."""
    has_entries = size(json.date_keys(col("body"))) > 0
    has_series = ((col("status") == json.ACCEPTED) & has_entries).alias("has_series")
    classified = with_status(responses)
    return classified.select(
        "response_id", "run_date", "symbol", "status", has_series
    ).distinct()


def explode_entries(documents: DataFrame) -> DataFrame:
    """Explode to one row per entry, replacing ``body`` with ``date_text`` and five raw values."""
    other_columns = [name for name in documents.columns if name != "body"]
    series, entries, text_columns = _build_unnest_expressions()
    return (
        documents.select(*other_columns, series)
        .select(*other_columns, entries)
        .select(*other_columns, *text_columns)
    )


def with_typed_values(entries: DataFrame) -> DataFrame:
    """Add the parsed ``date`` and five value columns, each null where parsing fails."""
    return entries.withColumns(_parse_values())


def parse_bars(entries: DataFrame) -> DataFrame:
    """Return the entries with a valid date, replacing raw strings with typed values."""
    parsed = with_typed_values(entries)
    return parsed.filter(col("date").isNotNull()).drop("date_text", *VALUE_TEXT_COLUMNS)


def undated(entries: DataFrame) -> DataFrame:
    """Return the raw entries that :func:`parse_bars` drops for having an invalid date."""
    return entries.filter(parse_date(col("date_text")).isNull())


def document_bars(documents: DataFrame) -> DataFrame:
    """Parse each document into bars, labelled with the requested symbol."""
    return parse_bars(explode_entries(documents))


def find_invalid_date_keys(responses: DataFrame) -> DataFrame:
    """Return series keys that are not valid dates as ``date_text``, without parsing any values."""
    invalid_keys = F.filter(
        json.date_keys(col("body")), lambda key: parse_date(key).isNull()
    )
    flagged = responses.withColumn("keys", _prevent_inlining(invalid_keys)).filter(
        size("keys") > 0
    )
    date_text = explode("keys").alias("date_text")
    return accepted(flagged).select("response_id", "symbol", date_text).distinct()


def profile_schema_drift(responses: DataFrame) -> DataFrame:
    """Count the members of all JSON responses by run, level, name and JSON type.

    The levels are 'top', 'meta', 'entry' (all named '*') and 'field'. Duplicate keys use their
    last value. Each response is reduced to its few distinct members before any shuffle.
    """
    classified = with_status(_deduplicate_responses(responses))
    member_keys = ["level", "name", "kind"]
    return (
        classified.filter(~col("status").isin("http_error", "malformed"))
        .select("run_date", "response_id", inline(_extract_json_members()))
        .groupBy("run_date", *member_keys)
        .agg(
            count("*").alias("n_members"),
            count_distinct("response_id").alias("n_responses"),
        )
        .withColumn(
            "first_run_date", F.min("run_date").over(Window.partitionBy(*member_keys))
        )
    )


def audit_metadata(responses: DataFrame) -> DataFrame:
    """Check each document's symbol and latest date against its metadata."""
    with_metadata = accepted(responses).withColumn(
        "claims", json.parse_metadata(col("body"))
    )
    with_dates = with_metadata.select(
        "response_id",
        "symbol",
        *(
            col("claims")[json_key].alias(name)
            for name, json_key in json.METADATA_FIELDS.items()
        ),
        transform(json.date_keys(col("body")), parse_date).alias("dates"),
    )
    newest_date = array_max("dates")
    date_matches = col("last_refreshed").startswith(newest_date.cast("string"))
    audit_columns = {
        "symbol_matches": col("meta_symbol").eqNullSafe(col("symbol")),
        "n_entries": size("dates").cast("bigint"),
        "n_bad_dates": size(F.filter("dates", lambda date: date.isNull())).cast(
            "bigint"
        ),
        "newest_date": newest_date,
        "date_matches": date_matches.eqNullSafe(True),
    }
    return with_dates.withColumns(audit_columns).drop("dates").distinct()


def build_refetch_worklist(responses: DataFrame, companies: DataFrame) -> DataFrame:
    """List the companies whose last response in each run was throttled, in registry order."""
    is_throttled = (col("status") == json.THROTTLED).alias("is_throttled")
    attempts = with_status(responses).select(
        "run_date", "symbol", *RESPONSE_ORDER, is_throttled
    )
    pending_retries = (
        attempts.distinct()
        .groupBy("run_date", "symbol")
        .agg(
            count_if("is_throttled").alias("n_throttled"),
            (F.max("fetched_at") + seconds(RETRY_AFTER_SECONDS)).alias("retry_at"),
            max_by("is_throttled", struct(*RESPONSE_ORDER)).alias("ended_throttled"),
        )
        .filter("ended_throttled")
        .join(companies.select("symbol", "list_position"), "symbol")
    )
    return with_period_row_number(
        pending_retries, "run_date", ["list_position"]
    ).select(
        "run_date",
        "symbol",
        "n_throttled",
        "retry_at",
        col("place").alias("queue_position"),
    )


def retry_matches(outcomes: DataFrame, max_wait_seconds: int) -> DataFrame:
    """Match each throttled response to the next success, as ``recovered_by`` and ``wait_seconds``.

    ``outcomes`` must hold each accepted or throttled response once. To avoid a self-join, each run
    and symbol is scanned in reverse time order, propagating the nearest success. Throttled
    responses sort first on timestamp ties, so a simultaneous success is not a match.
    """
    is_success = col("status") == json.ACCEPTED
    with_next_success = SkewAwareWindow(outcomes, ["run_date", "symbol"]).scan(
        outcomes,
        [desc("fetched_at"), is_success, desc("response_id")],
        preceding={"success": when(is_success, struct(*RESPONSE_ORDER))},
    )
    wait_time = col("success.fetched_at") - col("fetched_at")
    is_within_limit = wait_time <= seconds(max_wait_seconds)
    return with_next_success.filter(~is_success).select(
        "run_date",
        "response_id",
        "symbol",
        when(is_within_limit, col("success.response_id")).alias("recovered_by"),
        when(is_within_limit, wait_time.cast("bigint")).alias("wait_seconds"),
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by response ID, shuffling only the bodies of candidate duplicates."""
    duplicate_ids = (
        responses.groupBy("response_id").count().filter(col("count") > 1).drop("count")
    )
    candidates, unique = split_by_bitmap_filter(
        responses, col("response_id"), duplicate_ids
    )
    return unique.union(candidates.dropDuplicates(["response_id"]))


def _extract_json_members() -> Column:
    """Return the level, name and JSON type of every member in the response body."""

    def parse_entries(value: Column) -> Column:
        return coalesce(let(json.parse_members(value), json.distinct_entries), array())

    def get_value(pairs: Column, key: str) -> Column:
        return get(F.filter(pairs, lambda pair: pair["key"] == key), 0)["value"]

    def describe_members(level: str, pairs: Column) -> Column:
        return transform(
            pairs,
            lambda pair: struct(
                lit(level).alias("level"),
                (lit("*") if level == "entry" else pair["key"]).alias("name"),
                json.get_json_type(pair["value"]).alias("kind"),
            ),
        )

    def describe_series(entries: Column) -> Column:
        fields = flatten(
            transform(entries, lambda entry: parse_entries(entry["value"]))
        )
        return concat(
            describe_members("entry", entries), describe_members("field", fields)
        )

    def describe_body(top_level: Column) -> Column:
        return concat(
            describe_members("top", top_level),
            describe_members(
                "meta", parse_entries(get_value(top_level, json.METADATA_KEY))
            ),
            let(parse_entries(get_value(top_level, json.SERIES_KEY)), describe_series),
        )

    return let(parse_entries(json.mark_string_values(col("body"))), describe_body)


# Cache these expressions: they are slow to build from Python and needed for every micro-batch.


@cache
def _status() -> Column:
    return _prevent_inlining(json.response_status(col("http_status"), col("body")))


@cache
def _build_unnest_expressions() -> tuple[Column, Column, list[Column]]:
    series = _prevent_inlining(json.series(col("body"))).alias("series")
    entries = inline(json.distinct_entries(col("series")))
    text_columns = [
        col("value")[json_key].alias(f"{name}_text")
        for name, json_key in json.BAR_FIELDS.items()
    ]
    return series, entries, [col("key").alias("date_text"), *text_columns]


@cache
def _parse_values() -> dict[str, Column]:
    return {
        "date": parse_date(col("date_text")),
        **{name: parse_price(col(f"{name}_text")) for name in PRICES},
        "volume": parse_volume(col("volume_text")),
    }


def _prevent_inlining(value: Column) -> Column:
    """Stop the optimizer from inlining an expensive expression into every filter on its result."""
    return explode(array(value))
