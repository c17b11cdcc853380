"""Validate reports and extract their daily cost rows.

A report is *complete* if every page in its chain is readable, and *valid* if every row also has a
cost date. Loading a partial report would store a plausible but incorrect total, so an invalid
report produces no rows. It never blocks other reports from loading.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    floor,
    format_string,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from costlake.operators.keys import keep_last
from costlake.operators.lineage import add_lineage, as_readings
from costlake.operators.skew import (
    SLICE,
    prepare_for_skew_join,
    with_exclusive_running_sum,
)
from costlake.schema import (
    ARRIVAL,
    COST_DATE,
    DAILY_COSTS,
    EXTRAS,
    LINEAGE_FIELDS,
    PAGE_KEY,
    REPORT_KEY,
)
from costlake.sources.pages import (
    READABLE_OUTCOMES,
    decode_chains,
    explode_page_numbers,
    parse_pages,
)
from costlake.storage import cached, materialize

DAY_KEY = ("scope_id", "cost_date", "currency")

_PAGES_PER_BUCKET = 4096

# Maps the HTTP status of a failed fetch to its cause.
_FAILURE_CAUSE_BY_STATUS = {
    400: "bad_request",
    401: "credentials",
    403: "permission",
    429: "throttled",
}


def is_loadable() -> Column:
    """Return whether the ``status`` of a validation result or log entry allows loading."""
    return col("status").isin("ok", "empty")


def validate_reports(pages: DataFrame) -> DataFrame:
    """Materialize report validation results in scratch space, without writing decoded rows."""
    with cached(parse_pages(pages)) as parsed_pages:
        return materialize(Reports(decode_chains(parsed_pages)).verdicts(), "verdicts")


def _failure_cause() -> Column:
    """Return the cause of a page's failure, or null if the page is readable."""
    outcome = col("outcome")
    status = col("http_status")
    http_cause = when(status >= 500, "server")
    for code, cause in _FAILURE_CAUSE_BY_STATUS.items():
        http_cause = http_cause.when(status == code, cause)
    return (
        when(outcome == "missing", "missing_page")
        .when(outcome == "error", http_cause.otherwise("other"))
        .when(outcome == "unreadable", "unreadable")
    )


@dataclass(frozen=True)
class Reports:
    """Views over the output of ``decode_chains``. All but ``verdicts`` read it more than once."""

    pages: DataFrame

    @classmethod
    def decode(
        cls,
        pages: DataFrame,
        report_keys: DataFrame | None = None,
        *,
        extra_columns: bool = False
    ) -> "Reports":
        """Decode pages and materialize them in scratch space, so views do not reparse the JSON.

        ``report_keys`` has some or all report key columns and limits decoding to matching reports.
        """
        parsed_pages = parse_pages(pages)
        if report_keys is not None:
            # Avoid a semi join: Spark would push it below the parsing and shuffle the raw bodies.
            parsed_pages = parsed_pages.join(
                prepare_for_skew_join(report_keys.distinct()), report_keys.columns
            )
        with cached(parsed_pages):
            return cls(
                materialize(
                    decode_chains(parsed_pages, extra_columns=extra_columns), "decoded"
                )
            )

    def verdicts(self) -> DataFrame:
        """Return one row per report with ``status`` ``failed``, ``undated``, ``empty`` or ``ok``.

        ``rows_written`` counts the rows to load and ``last_cost_date`` is their latest cost date.
        A failed report has a ``failed_page``, and ``waiting`` is true if that page is missing.
        For an invalid report, ``cause`` is the reason code and ``message`` is the explanation.
        """
        outcome = col("outcome")
        report_stats = self.pages.groupBy(*REPORT_KEY).agg(
            F.max("page_no").alias("last_page"),
            bool_or(~outcome.isin(*READABLE_OUTCOMES)).alias("failed"),
            bool_or(outcome == "missing").alias("waiting"),
            F.max("fetch_error").alias("fetch_error"),
            F.max("fetched_at").alias("fetched_at"),
            F.max(_failure_cause()).alias("cause"),
            F.sum("row_count").alias("row_count"),
            F.sum("undated_rows").alias("undated_rows"),
            F.max("last_cost_date").alias("last_cost_date"),
        )
        is_failed = col("failed")
        has_undated_rows = col("undated_rows") > 0
        status = (
            when(is_failed, "failed")
            .when(has_undated_rows, "undated")
            .when(col("row_count") == 0, "empty")
            .otherwise("ok")
        )
        failure_detail = (
            when(col("waiting"), "is missing")
            .when(col("fetch_error").isNull(), "is not a readable answer")
            .otherwise(format_string("could not be fetched: %s", "fetch_error"))
        )
        message = when(
            is_failed, format_string("page %s %s", "last_page", failure_detail)
        ).when(
            has_undated_rows,
            format_string("%s of %s rows have no date", "undated_rows", "row_count"),
        )
        return report_stats.select(
            *REPORT_KEY,
            "last_page",
            status.alias("status"),
            when(status == "ok", col("row_count")).otherwise(0).alias("rows_written"),
            when(status == "ok", col("last_cost_date")).alias("last_cost_date"),
            when(is_failed, col("last_page")).alias("failed_page"),
            (col("row_count") > 0).alias("has_rows"),
            "waiting",
            "fetched_at",
            "fetch_error",
            coalesce("cause", when(has_undated_rows, "undated")).alias("cause"),
            message.alias("message"),
        )

    def doubtful(self) -> "Reports":
        """Exclude the trivially valid majority: readable one-page reports with no undated rows."""
        return Reports(
            self.pages.filter("page_no > 1 OR outcome != 'last' OR undated_rows > 0")
        )

    def _pages_except(self, is_rejected: Column) -> DataFrame:
        rejected_pages = explode_page_numbers(
            self.doubtful().verdicts().filter(is_rejected & col("has_rows"))
        )
        return self.pages.filter("row_count > 0").join(
            rejected_pages, list(PAGE_KEY), "left_anti"
        )

    def numbered_rows(self) -> DataFrame:
        """Return the rows of complete reports, with a 1-based ``row_no`` within each report."""
        page_row_counts = self.pages.filter("page_no > 1 OR outcome = 'more'").select(
            *PAGE_KEY,
            "row_count",
            floor(col("page_no") / _PAGES_PER_BUCKET).alias(SLICE),
        )
        offsets = with_exclusive_running_sum(
            page_row_counts, REPORT_KEY, "page_no", col("row_count")
        )
        row_no = zeroifnull("total_before") + col("position") + 1
        return (
            self._pages_except(col("status") == "failed")
            .join(offsets.select(*PAGE_KEY, "total_before"), list(PAGE_KEY), "left")
            .select("*", posexplode("rows").alias("position", "row"))
            .select(*REPORT_KEY, row_no.alias("row_no"), "page_no", "row.*")
        )

    def daily_costs(self) -> DataFrame:
        """Return the rows of valid reports with lineage columns, in the daily cost table schema."""
        dated_rows = posexplode(arrays_zip("rows", "cost_dates")).alias(
            "position", "dated"
        )
        # Compute all lineage columns except the cost date once per page.
        valid_pages = self._pages_except(~is_loadable())
        pages = add_lineage(valid_pages, col("scope_id"), lit(None), col("fetched_at"))
        rows = pages.select(*PAGE_KEY, *LINEAGE_FIELDS, dated_rows).select(
            "*", "dated.rows.*"
        )
        arrival_order = struct(
            "run_id", "window_start", "window_end", "page_no", "position"
        )
        return (
            rows.withColumn(COST_DATE, col("dated.cost_dates"))
            .withColumn(ARRIVAL, arrival_order)
            .select(*DAILY_COSTS.columns, *{EXTRAS}.intersection(rows.columns))
        )

    def readings(self) -> DataFrame:
        """Return every ``cost`` in valid reports, with its scope, day and currency."""
        return as_readings(self.daily_costs())

    def latest_readings(self) -> DataFrame:
        """Return the latest reading per scope, day and currency, matching the daily cost table."""
        return keep_last(self.readings(), DAY_KEY, ARRIVAL)
