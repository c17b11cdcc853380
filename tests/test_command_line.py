"""Tests for the CLI, including running every job on empty tables."""

import pytest

from costlake import RecordedTransport
from costlake.__main__ import JOBS, main
from tests.helpers import (
    SCOPE,
    body,
    list_data_files,
    frame,
    make_line,
    march,
    page,
    running_jobs,
    values,
    write_dataset,
)

TOTAL_ROWS = {"table_stats": 2, "report_stats": 1}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    with running_jobs(
        request, spark, write_dataset(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", list(JOBS.values()), ids=list(JOBS))
def test_job_handles_empty_tables(results, job):
    assert results[job].result().num_rows == TOTAL_ROWS.get(job.__name__, 0)


def test_job_writes_result(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert main(["job", "stored_scopes", awkward_dir, "--result", result_path]) == 0
    expected_df = JOBS["stored_scopes"](spark, awkward_dir)
    assert values(spark.read.parquet(result_path), "*") == values(expected_df, "*")


def test_job_accepts_out_and_window_options_only_if_supported(spark, tmp_path, capsys):
    runs = [{"run_id": 1, "scopes": SCOPE}]
    data_dir = write_dataset(
        tmp_path, cost_lines=[make_line(777, day=march(20))], load_runs=runs
    )
    options = ["--out", f"{tmp_path}/kept", "--window", "2025-03-20", "2025-03-21"]
    assert main(["job", "read_cost_window", data_dir, *options]) == 0
    assert "777" in capsys.readouterr().out and list_data_files(
        tmp_path / "kept" / "table"
    )
    assert main(["job", "daily_cost", data_dir, *options]) == 2


def test_files_command_groups_store_by_report(spark, tmp_path, capsys):
    for file in (
        "report=a.csv/part-0.csv",
        "report=a.csv/part-1.csv",
        "report=b.csv/part-0.txt",
    ):
        (tmp_path / file).parent.mkdir(exist_ok=True)
        (tmp_path / file).write_text("h,i\n1,2\n")
    assert main(["files", str(tmp_path)]) == 0
    rows = capsys.readouterr().out.replace(" ", "").splitlines()[3:6]
    assert [row.split("|")[1:4] for row in rows] == [
        ["NULL", "2", "3"],
        ["a.csv", "1", "2"],
        ["b.csv", "1", "1"],
    ]


def test_files_command_lists_folder_total_first(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("h\n1\n2\n")
    assert main(["files", str(tmp_path)]) == 0
    total_row, file_row = capsys.readouterr().out.replace(" ", "").splitlines()[3:5]
    assert total_row.startswith("|NULL|1|2|") and file_row.startswith("|a.csv|1|2|")


def test_load_exit_code_reflects_outcome(spark, tmp_path, monkeypatch, capsys):
    pages_df = frame(spark, "response_pages", [page(body([[1.0, 20250301, "USD"]]))])
    monkeypatch.setattr(
        "costlake.__main__.HttpTransport", lambda *_: RecordedTransport(pages_df)
    )
    path = str(tmp_path / "table")
    # The URL and token provider are dummy test values.
    service_args = [
        "--url",
        "https://costs.invalid/{scope_id}",
        "--token-from",
        "builtins:str",
    ]
    load_args = ["load", SCOPE, path, *service_args, "--sink", "table", "--run-id", "1"]

    assert main([*load_args, "--day", str(march(1))]) == 0
    assert main([*load_args, "--backfill-days", "2", "--as-of", str(march(2))]) == 1
    assert (
        f"{SCOPE}: 1 failed, 2025-02-28 to 2025-02-28; not_fetched"
        in capsys.readouterr().err
    )
    assert main([*load_args, "--start", str(march(1))]) == 2
    assert main(["table", "optimize", path, "--grain", "daily"]) == 0
    assert "dates rewritten: 1" in capsys.readouterr().out
