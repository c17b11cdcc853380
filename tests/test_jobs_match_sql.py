"""Tests that jobs with an exact SQL equivalent match their reference query."""

from collections import Counter

import pytest

from costlake.plans import daily_loads, reports, runs
from costlake.plans.sql import load_statement
from tests.helpers import assert_same_table, run_sql, running_jobs


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with running_jobs(request, spark, data_dir) as futures:
        yield futures


def test_load_log_matches_sql_and_has_message_for_every_failure(spark, data_dir):
    log = runs.load_log(spark, data_dir).toArrow()
    expected = run_sql(data_dir, load_statement("load_log_without_messages"))
    assert_same_table(log.drop_columns("message"), expected)
    for row in log.to_pylist():
        assert bool(row["message"]) == (row["status"] not in ("ok", "empty"))


def test_report_stats_match_csv_load_row_counts(spark, awkward_dir):
    counts = Counter(
        run_sql(awkward_dir, load_statement("load_csv_store"))[
            "report_name"
        ].to_pylist()
    )
    expected = {(name, 1, count) for name, count in counts.items()}
    actual = daily_loads.report_stats(spark, awkward_dir).collect()
    assert {row[:3] for row in actual} == expected | {
        (None, len(counts), counts.total())
    }
