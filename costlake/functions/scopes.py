"""Billing scopes: paths that identify a subscription, a resource group or a management group."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    instr,
    lit,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from costlake.functions.dates import window_label
from costlake.functions.text import empty_as_null, strip_space

# A setting with this prefix is an unedited placeholder from the sample configuration.
PLACEHOLDER_PREFIX = "your-"


def scope_list(setting: Column) -> Column:
    """Split a comma-separated setting into trimmed entries, keeping order and dropping blanks."""
    text = when(~setting.startswith(PLACEHOLDER_PREFIX), setting).otherwise("")
    return array_remove(transform(split(text, ","), strip_space), "")


def scope_name(scope_id: Column) -> Column:
    """Return a scope's short display name. It is not unique, so it is never used as a key.

    Subscriptions and their resource groups become ``subscription-`` plus the first eight characters
    of the id, and management groups ``mg-`` plus their name. Any other path uses its last segment
    or, if that is empty, its first twenty characters.
    """
    path = concat(lit("/"), scope_id)

    def get_segment_after(segment: str) -> Column:
        marker = f"/{segment}/"
        pos = instr(path, marker)
        return when(pos > 0, substring_index(substr(path, pos + len(marker)), "/", 1))

    return coalesce(
        concat(lit("subscription-"), get_segment_after("subscriptions").substr(1, 8)),
        concat(lit("mg-"), get_segment_after("managementGroups")),
        empty_as_null(substring_index(scope_id, "/", -1)),
        scope_id.substr(1, 20),
    )


def report_name(start: Column, end: Column, short_name: Column) -> Column:
    """Build the CSV report file name from a date window and a scope's short name."""
    return concat(
        lit("cost_data_"),
        window_label(start, end),
        lit("_"),
        translate(short_name, "/\\", "__"),
        lit(".csv"),
    )
