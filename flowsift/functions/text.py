"""Strict parsers for CSV fields, numbers and timestamps that never raise on malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    expr,
    format_string,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    timestamp_add,
    transform,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'\G("{_QUOTED_BODY}"[^,]*+|".*(?=,\z)|[^,]*+),'
_QUOTED_FIELD = rf'^"({_QUOTED_BODY})"?'

_DECIMAL = r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_INFINITY = r"(?i)^ *[+-]?inf(?:inity)? *\z"
_MISSING_VALUE = r"(?i)^ *(?:nan)? *\z"

VALUE_TYPES = ("bigint", "double", "string")

_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?\z"
_MONTH_FIRST_TIME = r"^(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d)\z"


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields.

    Unlike ``from_csv``, this preserves the field count, which is needed to detect malformed lines. An unterminated
    quote extends to the end of the line.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",", -1)
    )


def csv_field_count(line: Column) -> Column:
    """Count the fields that ``csv_fields`` would return, without building the array."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    quote_aware_count = regexp_count(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_replace(field, _QUOTED_FIELD, "")),
    ).otherwise(field)


def normalize_header_names(header_fields: Column) -> Column:
    """Trim header names and replace empty ones with 'Unnamed: i', where i is the zero-based position."""
    return transform(
        header_fields,
        lambda field, index: coalesce(
            null_if_empty(trim(field)), format_string("Unnamed: %d", index)
        ),
    )


def deduplicate_names(names: Column) -> Column:
    """Disambiguate duplicate names by appending '.n' to the n-th duplicate."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = index - size(array_remove(F.slice(names, 1, index), name))
        return when(
            prior_count > 0, format_string("%s.%d", name, prior_count)
        ).otherwise(name)

    return transform(names, add_suffix)


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, or return null. A plain cast would also accept '12d' or '0x1p3'."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse an integral value such as '12', '12.0' or '4e1' as a bigint, or return null."""
    return when(
        parse_decimal(text) % 1 == 0, text.try_cast("decimal(38, 0)").try_cast("bigint")
    )


def measurement(text: Column) -> Column:
    """Parse a numeric CSV field, allowing infinity. Return null if missing (empty, null, 'NaN') and NaN if invalid."""
    # Fast path: nearly half of a flow's fields are a literal zero, which needs no regex match.
    return (
        when(text == "0", 0.0)
        .when(text.rlike(_DECIMAL), text.try_cast("double"))
        .when(
            text.rlike(_INFINITY),
            when(text.contains("-"), float("-inf")).otherwise(float("inf")),
        )
        .when(~text.rlike(_MISSING_VALUE), float("nan"))
    )


def stated_value(text: Column) -> Column:
    """Trim a field, or return null if its value is missing (empty, null, 'NaN')."""
    return when(~text.rlike(_MISSING_VALUE), trim(text))


def narrowest_type(value: Column) -> Column:
    """Return the ``VALUE_TYPES`` index of the narrowest type that fits a ``stated_value``, or null for null input."""
    is_integer = value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull()
    return (
        when(is_integer, 0)
        .when(value.rlike(_DECIMAL) | value.rlike(_INFINITY), 1)
        .when(value.isNotNull(), 2)
    )


def normalize_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """A time in one of these Spark patterns, such as 'd/M/yyyy H:mm', rewritten for ``flow_start``. Others stay."""
    # Parse as UTC so the session time zone and its DST transitions do not affect the result.
    utc_text = concat(trim(text), lit(" Z"))
    timestamps = (
        try_to_timestamp(utc_text, lit(f"{pattern} X")) for pattern in formats
    )
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    formatted = (
        timestamp_add("MICROSECOND", unix_micros(ts), epoch).cast("string")
        for ts in timestamps
    )
    return coalesce(*formatted, text)


def flow_start(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'MM/dd/yyyy HH:mm' as ``timestamp_ntz``, or return null.

    The first format also accepts a 'T' separator and fractional seconds.
    """
    trimmed = trim(text)
    reordered = regexp_replace(trimmed, _MONTH_FIRST_TIME, "$3-$1-$2 $4:00")
    iso = when(trimmed.rlike(_ISO_TIME), trimmed).when(
        trimmed.rlike(_MONTH_FIRST_TIME), reordered
    )
    return iso.try_cast("timestamp_ntz")
