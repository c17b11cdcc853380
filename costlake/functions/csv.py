"""Parse and format CSV text stored in a column.

Spark's CSV reader applies one schema to all files by position and reports neither a record's
number nor its field count. Each export has its own header, so exports are parsed here instead.
The dialect is RFC 4180: doubled quotes, line breaks inside quotes, and no backslash escapes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    substr,
    transform,
    when,
)

# RFC 4180 options for Spark's CSV reader and writer, which escape with a backslash by default.
RFC_4180 = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _strip_bom(content: Column) -> Column:
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)


def split_records(content: Column) -> Column:
    """Split file content into raw records, including the header and skipping empty lines."""
    return regexp_extract_all(_strip_bom(content), lit(_RECORD), 0)


def count_records(content: Column) -> Column:
    """Count the records, excluding the header."""
    return greatest(size(split_records(content)) - 1, lit(0))


def _unquote(field: Column) -> Column:
    inner_text = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return (
        when(field.isin("", '""'), None)
        .when(is_quoted, replace(inner_text, lit('""'), lit('"')))
        .otherwise(field)
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields; empty fields become null."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return transform(fields, _unquote)


def parse_header(content: Column) -> Column:
    """Return the column names from a file's header, or null if the file has no lines."""
    names = split_fields(regexp_substr(_strip_bom(content), lit(_RECORD)))
    return transform(names, lambda name: coalesce(name, lit("")))


def join_fields(fields: Column) -> Column:
    """Serialize an array of fields as a CSV record, quoting values and leaving nulls empty."""
    quote = lit('"')
    quoted_fields = transform(
        fields, lambda field: concat(quote, replace(field, quote, lit('""')), quote)
    )
    return array_join(quoted_fields, ",", "")
