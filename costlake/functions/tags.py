"""Parse resource tags, which arrive as JSON strings that may be empty or truncated."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    map_entries,
    struct,
    transform,
)

from costlake.functions.text import ascii_lower, parse_json


def parse_tags(tags: Column) -> Column:
    """Parse a JSON object into a map; return null for any other input."""
    return parse_json(tags)


def tag_pairs(tags: Column) -> Column:
    """Return distinct ``(tag_key, tag_value)`` pairs with lowercase keys, or null if malformed."""
    return array_distinct(
        transform(
            map_entries(parse_tags(tags)),
            lambda entry: struct(
                ascii_lower(entry["key"]).alias("tag_key"),
                entry["value"].alias("tag_value"),
            ),
        )
    )


def tag_value(pairs: Column, key: str) -> Column:
    """Look up a lowercase key in ``tag_pairs`` output and return its smallest non-empty value."""
    matches = F.filter(
        pairs, lambda pair: (pair["tag_key"] == key) & (pair["tag_value"] != "")
    )
    return array_min(matches["tag_value"])
