"""Column expressions for parsing the quote service's JSON documents."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    create_map,
    exists,
    from_json,
    json_object_keys,
    left,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from quotemill.functions.binding import let
from quotemill.functions.parsing import parse_date

# JSON keys in the quote service's documents.
ERROR_KEY = "Error Message"
THROTTLE_KEY = "Note"
METADATA_KEY = "Meta Data"
SERIES_KEY = "Time Series (Daily)"
METADATA_FIELDS = {"meta_symbol": "2. Symbol", "last_refreshed": "3. Last Refreshed"}
BAR_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

ACCEPTED = "accepted"
THROTTLED = "throttled"

# Random, so a response body cannot contain this key and spoof the validation wrapper.
_SENTINEL_KEY = uuid4().hex

# These patterns resume at the end of the previous match, so they keep track of string boundaries.
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE = (
    rf'\G((?:[^":]++|"{_REST_OF_STRING}|:\s*+(?!"))*+:\s*+")({_REST_OF_STRING})'
)
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"{_REST_OF_STRING})*+)([0-9-][0-9.eE+-]*+)'
_UNQUOTED_FRACTION = r":\s*+-?[0-9]++[.eE]"

_JSON_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    " ": "string",
    "t": "boolean",
    "f": "boolean",
}


def response_status(http_status: Column, body: Column) -> Column:
    """Classify a response as http_error, malformed, api_error, throttled or accepted.

    Statuses take precedence in that order. Error and throttle keys count only at the top level,
    regardless of their value. Accepted documents make up nearly all of the data, so the body is
    checked for that case first, in a single parse.
    """
    return (
        when(http_status.isNull() | http_status.between(400, 599), "http_error")
        .when(is_json_object(body, without=(ERROR_KEY, THROTTLE_KEY)), ACCEPTED)
        .when(~is_json_object(body), "malformed")
        .when(array_contains(json_object_keys(body), ERROR_KEY), "api_error")
        .otherwise(THROTTLED)
    )


def is_json_object(text: Column, without: Sequence[str] = ()) -> Column:
    """Check that ``text`` is exactly one valid JSON object with none of the keys in ``without``.

    Spark's JSON functions ignore anything after the first value. Embedding the text in a wrapper
    object forces a full parse: only valid input round-trips to the wrapper around ``{}``.
    Forbidden keys are parsed as variants, so they are detected even when their value is null.
    """
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":true}}]}}'
    fields = ", ".join(
        [f"`{_SENTINEL_KEY}`: BOOLEAN", *(f"`{key}`: VARIANT" for key in without)]
    )
    wrapped = from_json(
        concat(lit(prefix), text, lit(suffix)),
        f"`{_SENTINEL_KEY}` ARRAY<STRUCT<{fields}>>, unreadable STRING",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "unreadable",
        },
    )
    return to_json(wrapped, {"ignoreNullFields": "true"}).eqNullSafe(
        prefix + "{}" + suffix
    )


def parse_metadata(body: Column) -> Column:
    """Parse a document's reported symbol and refresh date into a struct with raw field names."""
    return _parse_member(body, METADATA_KEY, _build_string_schema(METADATA_FIELDS))


def series(body: Column) -> Column:
    """Parse the series into a map of date string to OHLCV strings; null without a series object."""
    # Spark would parse an unquoted decimal as a double, losing precision on large volumes.
    quoted_body = regexp_replace(body, _NEXT_NUMBER, '$1"$2"')
    lossless_body = when(body.rlike(_UNQUOTED_FRACTION), quoted_body).otherwise(body)
    return _parse_series(lossless_body, _build_string_schema(BAR_FIELDS))


def date_keys(body: Column) -> Column:
    """Return the distinct series keys. Skipping the values is much cheaper than a full parse."""
    return array_distinct(
        coalesce(map_keys(_parse_series(body, StructType())), array())
    )


def has_bar(body: Column) -> Column:
    """Check whether a document's series has at least one valid date."""
    return exists(date_keys(body), lambda key: parse_date(key).isNotNull())


def distinct_entries(parsed: Column) -> Column:
    """Return a parsed JSON object's entries deduplicated by key, keeping the last occurrence."""
    keys = map_keys(parsed)
    values = map_values(parsed)
    sorted_keys = sort_array(
        transform(
            keys, lambda key, index: struct(key.alias("key"), index.alias("place"))
        )
    )
    last_per_key = zip_with(
        sorted_keys,
        F.slice(sorted_keys, 2, size(keys)),
        lambda entry, next_entry: when(
            ~entry["key"].eqNullSafe(next_entry["key"]), entry
        ),
    )
    deduplicated = transform(
        array_compact(last_per_key),
        lambda entry: struct(
            entry["key"].alias("key"), values[entry["place"]].alias("value")
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, deduplicated).otherwise(map_entries(parsed))


def mark_string_values(body: Column) -> Column:
    """Prefix the value of every string-valued JSON member with a marker space.

    Spark returns both strings and objects as text, so the marker is needed to tell them apart.
    """
    return regexp_replace(btrim(body, lit(" \t\r\n")), _NEXT_STRING_VALUE, "$1 $2")


def parse_members(marked: Column) -> Column:
    """Parse JSON with marked string values into a map of strings; null if it is not an object."""
    return when(
        marked.startswith("{"), from_json(marked, MapType(StringType(), StringType()))
    )


def get_json_type(marked: Column) -> Column:
    """Return the JSON type of a value from :func:`parse_members`."""
    type_map = create_map(
        *(lit(text) for pair in _JSON_TYPES_BY_FIRST_CHAR.items() for text in pair)
    )
    json_type = coalesce(type_map[left(marked, lit(1))], lit("number"))
    return when(marked.isNull(), "null").otherwise(json_type)


def _parse_series(body: Column, bar_schema: StructType) -> Column:
    """Parse the series in one pass, or level by level if it or any entry is not an object."""
    schema = (
        StructType()
        .add(SERIES_KEY, MapType(StringType(), bar_schema))
        .add(_SENTINEL_KEY, "string")
    )
    fast_path = let(
        from_json(body, schema, {"columnNameOfCorruptRecord": _SENTINEL_KEY}),
        lambda parsed: when(parsed[_SENTINEL_KEY].isNull(), parsed[SERIES_KEY]),
    )
    members = map_entries(parse_members(mark_string_values(body)))
    last_series = try_element_at(
        F.filter(members, lambda kv: kv["key"] == SERIES_KEY), lit(-1)
    )

    def parse_bar(_: Column, marked: Column) -> Column:
        # Spark re-serialized the object without adding whitespace, so this strips only the markers.
        unmarked = replace(marked, lit('":" '), lit('":"'))
        return when(marked.startswith("{"), from_json(unmarked, bar_schema))

    return coalesce(
        fast_path, transform_values(parse_members(last_series["value"]), parse_bar)
    )


def _parse_member(body: Column, key: str, data_type: DataType) -> Column:
    return from_json(body, StructType([StructField(key, data_type)]))[key]


def _build_string_schema(fields: dict[str, str]) -> StructType:
    return StructType(
        [StructField(raw_name, StringType()) for raw_name in fields.values()]
    )
