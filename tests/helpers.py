"""Test helpers for building input rows and comparing results."""

import json
import math
import os
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from costlake import schema
from costlake.session import create_local_df

TABLES = {
    "cost_lines": schema.COST_LINES,
    "load_runs": schema.LOAD_RUNS,
    "response_pages": schema.RESPONSE_PAGES,
    "export_files": schema.EXPORT_FILES,
    "cloud_subscriptions": schema.SUBSCRIPTIONS,
    "management_groups": schema.MANAGEMENT_GROUPS,
    "meter_catalog": schema.METER_CATALOG,
    "report_files": schema.REPORT_FILES,
    "scope_budgets": schema.SCOPE_BUDGETS,
}
SCOPE = "subscriptions/aaaaaaaa-1"
NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)


def march(day):
    return date(2025, 3, day)


def make_line(line_id, cost=1.0, day=march(1), **values):
    return {
        "line_id": line_id,
        "scope_id": SCOPE,
        "delivered_at": NOON,
        "usage_date": day,
        "resource_id": "r",
        "meter_id": "m",
        "subscription_id": "s",
        "charge_type": "Usage",
        "billing_currency_code": "USD",
        "cost_in_billing_currency": cost,
        **values,
    }


def body(rows=None, link=None, columns=tuple(schema.DAILY_FIELDS)):
    properties = {"nextLink": link, "rows": rows}
    if columns is not None:
        properties["columns"] = [{"name": name} for name in columns]
    return json.dumps({"properties": properties})


def page(text, page_no=1, run_id=1, start=march(1), end=None, **values):
    return {
        "run_id": run_id,
        "scope_id": SCOPE,
        "window_start": start,
        "window_end": end or start,
        "page_no": page_no,
        "fetched_at": NOON,
        "http_status": 200,
        "body": text,
        **values,
    }


def make_export(file_id, content, start=march(1), end=None, **values):
    return {
        "file_id": file_id,
        "file_name": f"export_{file_id}.csv",
        "scope_id": SCOPE,
        "window_start": start,
        "window_end": end or start,
        "landed_at": NOON,
        "content": content,
        **values,
    }


def frame(spark, table, rows):
    return create_local_df(spark, rows, TABLES[table])


def write_parquet(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_dataset(folder, **rows_by_table):
    """Write all source tables to a folder; omitted tables are written empty."""
    for table in TABLES:
        write_parquet(f"{folder}/{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


@contextmanager
def running_jobs(request, spark, data_dir):
    """Submit the ``job`` of each selected test in a module to a thread pool and yield the futures.

    Small jobs spend most of their time in single-threaded query planning, so running them
    concurrently is much faster. It also verifies that jobs can share a session.
    """
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            job: pool.submit(lambda job_fn: job_fn(spark, data_dir).toArrow(), job)
            for job in dict.fromkeys(selected_jobs)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def values(df, *columns):
    """Collect the given columns of a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)


def list_data_files(path):
    return sorted(str(file.relative_to(path)) for file in Path(path).rglob("part-*"))


def count_scratch_entries(spark):
    """Count the intermediate results in scratch space by label."""
    names = os.listdir(spark.conf.get("spark.checkpoint.dir"))
    return Counter(
        name.rpartition("-")[0] for name in names if not name.startswith("package")
    )


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).collect()
    baseline_id = list_executions().last().executionId()
    yield plans
    reversed_executions = list_executions().reverseIterator()
    while (execution := reversed_executions.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())


def shuffled_columns(plans):
    """Return the set of output column names for each shuffle stage in the given plans."""
    stages = re.findall(
        r"\) ShuffleQueryStage\nOutput \[\d+\]: \[(.*)\]", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in stages]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _normalize_type(data_type):
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _sorted_rows(table):
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: table.field(i).type == pa.float64()
    )
    return sorted(
        zip(*columns), key=lambda row: _sort_key(row[i] for i in sort_indices)
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_equal(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert actual.num_rows == expected.num_rows
