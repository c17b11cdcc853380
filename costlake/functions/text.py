"""Strict parsers for numbers, dates and JSON objects that return null on malformed input."""

import secrets
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    nullif,
    regexp_replace,
    size,
    translate,
    when,
)
from pyspark.sql.types import DataType

from costlake.schema import DATE, DOUBLE, LONG

_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T(?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}(?:\.[0-9]{1,6})?\z"
)
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_SURROUNDING_WHITESPACE = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter, which repeats an
    expensive parse many times. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and line breaks."""
    return regexp_replace(text, _SURROUNDING_WHITESPACE, "")


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal (optional sign and exponent); ``NaN``, ``12,5``, `` 5`` give null."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number that fits a bigint, in integer, decimal or scientific notation."""
    number = parse_number(text)
    return when(is_integer(text), text.try_cast("bigint")).when(
        number % 1 == 0, number.try_cast("bigint")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss, with up to six fractional digits and no time zone, as UTC."""
    return when(text.rlike(_ISO_TIME), concat(text, lit("Z")).try_cast("timestamp"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null for invalid values."""
    parsers = {DOUBLE: parse_number, LONG: parse_whole_number, DATE: parse_date}
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )


def parse_json(text: Column, fields: str | None = None) -> Column:
    """Parse exactly one complete, valid JSON object; return null for anything else.

    The result is a struct with the given ``fields``, or a string map if none are given. On its own,
    ``from_json`` returns partial results for malformed JSON and ignores content after the first
    value. To detect both, the text is wrapped as the first element of a two-element array, with a
    random sentinel that the input cannot predict as the array's key and second element.
    """
    schema = (
        f"struct<{fields},{_END_SENTINEL}:string>" if fields else "map<string,string>"
    )
    framed = concat(
        lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    parsed = from_json(
        framed, f"{_END_SENTINEL} array<{schema}>, broken string", _STRICT_JSON
    )

    def is_well_formed(document: Column) -> Column:
        entries = document[_END_SENTINEL]
        has_sentinel = (size(entries) == 2) & get(entries, 1)[_END_SENTINEL].isNotNull()
        return document["broken"].isNull() & has_sentinel

    return get(get(F.filter(array(parsed), is_well_formed), 0)[_END_SENTINEL], 0)
