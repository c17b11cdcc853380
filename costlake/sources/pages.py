"""Resolve pagination and decode the cost service's responses.

A report's *page chain* runs from page 1 to the first page that is missing, failed, unreadable or
has no next-page link. Pages outside the chain are ignored. Rows are arrays of values, matched by
position to the column names on page 1.

Each body is parsed once, in the task that reads it. No step collects a whole report in one task.
Report-level values are computed from partial aggregates, then joined back to the report's pages
with the page number in the join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    from_json,
    get,
    isnull,
    lit,
    map_from_arrays,
    schema_of_variant,
    sequence,
    size,
    struct,
    transform,
    try_add,
    when,
)

from costlake.functions.dates import number_to_date, single_day_window_date
from costlake.functions.text import (
    evaluate_once,
    parse_json,
    parse_number,
    parse_whole_number,
)
from costlake.schema import DAILY_FIELDS, EXTRAS, LINEAGE_FIELDS, PAGE_KEY, REPORT_KEY

_LINK_FIELDS = "nextLink:string,columns:array<struct<name:string>>"
_ALL_FIELDS = f"{_LINK_FIELDS},rows:array<array<string>>"
_VARIANT_ROWS_SCHEMA = "properties struct<rows:array<array<variant>>>"
_AMBIGUOUS_VALUE_PATTERN = r"\A(?:[-0-9\"\[{]|true\z|false\z)"
_AMBIGUOUS_JSON_STRING_PATTERN = r'[\[,]\s*+"(?:[-0-9\[{]|[a-z]*+\\|true"|false")'

READABLE_OUTCOMES = ("more", "last")


def with_outcome(pages: DataFrame, *, parse_rows: bool = False) -> DataFrame:
    """Add each page's parsed ``properties``, its ``outcome`` and, on page 1, its column ``names``.

    The outcome is ``error`` (the fetch failed), ``unreadable`` (not the expected JSON), ``more``
    (it has a next-page link) or ``last``.
    """
    fields = _ALL_FIELDS if parse_rows else _LINK_FIELDS
    body = parse_json(col("body"), f"properties:struct<{fields}>")
    properties = col("properties")
    is_first = col("page_no") == 1
    outcome = (
        when(col("fetch_error").isNotNull(), "error")
        .when(
            properties.isNull() | (is_first & properties["columns"].isNull()),
            "unreadable",
        )
        .when(properties["nextLink"] != "", "more")
        .otherwise("last")
    )
    return pages.withColumn(
        "properties", evaluate_once(body["properties"])
    ).withColumns(
        {"outcome": outcome, "names": when(is_first, properties["columns"]["name"])}
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's outcome and replace its body with ``entries``, its rows as string arrays.

    The number 840 is not a valid currency, but as text it is indistinguishable from the string
    "840". Preserving JSON types is much slower, so only the rare pages with ambiguous strings are
    parsed again to populate ``are_strings``.
    """
    variant_rows = from_json("body", _VARIANT_ROWS_SCHEMA).properties.rows
    string_flags = transform(
        variant_rows,
        lambda row: transform(row, lambda value: schema_of_variant(value) == "STRING"),
    )
    is_readable = col("outcome").isin(*READABLE_OUTCOMES)
    is_ambiguous = is_readable & col("body").rlike(_AMBIGUOUS_JSON_STRING_PATTERN)
    return with_outcome(pages, parse_rows=True).select(
        *pages.drop("body").columns,
        "outcome",
        "names",
        when(is_readable, col("properties.rows")).alias("entries"),
        when(is_ambiguous, string_flags).alias("are_strings"),
    )


def _find_chain_ends(pages_with_outcome: DataFrame) -> DataFrame:
    """Return each report's ``last_page``, ``last_outcome`` and column ``names`` from page 1.

    Each page emits its own number and the numbers it implies: page 1 and, if it has a link, the
    next page. The chain ends at the lowest present or implied page without a next-page link.
    """
    page_no = col("page_no")
    outcome = col("outcome")
    expected_pages = array(
        page_no, lit(1), when(outcome == "more", try_add(page_no, lit(1)))
    )
    terminal_page = when(~outcome.eqNullSafe("more"), struct("step", "outcome"))
    return (
        pages_with_outcome.withColumn("step", explode(array_distinct(expected_pages)))
        .filter("step >= 1")
        .groupBy(*REPORT_KEY, "step")
        .agg(
            F.max(when(col("step") == page_no, outcome)).alias("outcome"),
            F.max("names").alias("names"),
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.min(terminal_page)["step"].alias("last_page"),
            coalesce(F.min(terminal_page)["outcome"], lit("missing")).alias(
                "last_outcome"
            ),
            F.max("names").alias("names"),
        )
    )


def explode_page_numbers(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per ``page_no``, from 1 to ``last_page``."""
    return reports.withColumn("page_no", explode(sequence(lit(1), "last_page")))


def _join_chain_pages(chain_ends: DataFrame, pages: DataFrame) -> DataFrame:
    has_next_page = col("page_no") < col("last_page")
    outcome = when(has_next_page, "more").otherwise(col("last_outcome"))
    chains = explode_page_numbers(chain_ends).withColumn("outcome", outcome)
    return chains.join(pages.dropDuplicates(list(PAGE_KEY)), list(PAGE_KEY), "left")


def resolve_page_chains(pages: DataFrame, work_items: DataFrame) -> DataFrame:
    """Return the deduplicated pages in each work item's chain, with their ``outcome``.

    An expected page that was never fetched has only its key and the outcome ``missing``.
    """
    chain_ends = _find_chain_ends(with_outcome(pages))
    requested = work_items.select(*REPORT_KEY).join(
        chain_ends, list(REPORT_KEY), "left"
    )
    return _join_chain_pages(
        requested.fillna({"last_page": 1, "last_outcome": "missing"}), pages
    )


def _get_entry_value(entry: Column, name: str) -> Column:
    return get(entry, col(f"{name}_at"))


def _decode_daily_row(entry: Column, position: Column) -> Column:
    """Decode an entry into the daily columns. Numbers may be quoted; invalid values become null."""
    currency = _get_entry_value(entry, "Currency")
    is_string = coalesce(
        _get_entry_value(get("are_strings", position), "Currency"),
        ~currency.rlike(_AMBIGUOUS_VALUE_PATTERN),
    )
    return struct(
        parse_number(_get_entry_value(entry, "PreTaxCost")).alias("PreTaxCost"),
        parse_whole_number(_get_entry_value(entry, "UsageDate")).alias("UsageDate"),
        when(is_string, currency).alias("Currency"),
    )


def _decode_row_with_extras(entry: Column, position: Column) -> Column:
    names = array_except(array_compact("names"), lit([*DAILY_FIELDS, *LINEAGE_FIELDS]))
    values = transform(
        names, lambda n: get(entry, array_position("names", n).cast("int") - 1)
    )
    return _decode_daily_row(entry, position).withField(
        EXTRAS, map_from_arrays(names, values)
    )


def _cost_date(row: Column) -> Column:
    window_date = single_day_window_date(col("window_start"), col("window_end"))
    return coalesce(number_to_date(row["UsageDate"]), window_date)


def decode_chains(parsed_pages: DataFrame, *, extra_columns: bool = False) -> DataFrame:
    """Return each chain's pages with typed ``rows`` and the metrics used to validate a report.

    ``parsed_pages`` comes from ``parse_pages`` and is read twice. ``cost_dates`` holds each row's
    usage date if valid, else the date of a single-day window, else null. With ``extra_columns``,
    each row also has a map of the other columns listed on page 1. Rows stay nested in their page,
    so page-level and report-level expressions are evaluated once per page rather than per row.
    """
    positions = {
        f"{name}_at": array_position("names", name).cast("int") - 1
        for name in DAILY_FIELDS
    }
    chain_ends = _find_chain_ends(parsed_pages).withColumns(positions)
    decode_row = _decode_row_with_extras if extra_columns else _decode_daily_row
    return (
        _join_chain_pages(chain_ends, parsed_pages.drop("outcome", "names"))
        .withColumn("rows", transform(coalesce("entries", array()), decode_row))
        .withColumn("cost_dates", transform("rows", _cost_date))
        .select(
            *PAGE_KEY,
            "outcome",
            "fetched_at",
            "http_status",
            "fetch_error",
            "rows",
            "cost_dates",
            size("rows").alias("row_count"),
            size(F.filter("cost_dates", isnull)).alias("undated_rows"),
            array_max("cost_dates").alias("last_cost_date"),
        )
    )
