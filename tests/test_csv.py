"""Tests for stored CSV reports and for loading CSV exports."""

import csv
from pathlib import Path

import pytest
from costlake.operators.stats import compute_file_stats
from costlake.schema import LONG, STRING, struct
from costlake.session import create_local_df, overriding
from costlake.sources.csv_files import read_cost_csv, read_csv_folder
from tests.helpers import list_data_files, values

ROW_SCHEMA = struct(report_name=STRING, id=LONG, text=STRING, seq=LONG)


def make_df(spark, *rows):
    return create_local_df(
        spark, [dict(zip(ROW_SCHEMA.fieldNames(), row)) for row in rows], ROW_SCHEMA
    )


def read_with_python(folder):
    """Return one list of records per data file, parsed with the standard library CSV reader."""
    records_per_file = []
    for name in list_data_files(folder):
        with Path(folder, name).open(newline="", encoding="utf-8") as file:
            records_per_file.append(list(csv.reader(file, strict=True)))
    return records_per_file


def test_file_stats_count_records_in_csv_files_only(spark, tmp_path):
    assert values(compute_file_stats(read_csv_folder(spark, str(tmp_path))), "*") == [
        (None, 0, 0, 0.0)
    ]
    contents = {
        "a b%+.csv": 'h\n"1\n2"\n\né',
        "empty.csv": "",
        "head.csv": "h\n",
        "x.CSV": "h\n1",
    }
    contents |= {"_b.csv": "h\n1", ".c:é.csv": "h\n1", "sub.csv/deeper.csv": "h\n1"}
    (tmp_path / "sub.csv").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    assert values(compute_file_stats(read_csv_folder(spark, str(tmp_path))), "*") == [
        (None, 5, 4, 19 / 1024),
        (".c:é.csv", 1, 1, 3 / 1024),
        ("_b.csv", 1, 1, 3 / 1024),
        ("a b%+.csv", 1, 2, 11 / 1024),
        ("empty.csv", 1, 0, 0.0),
        ("head.csv", 1, 0, 2 / 1024),
    ]


def test_reads_csv_with_explicit_or_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('CostCenter,Tags\n007,"say ""hi""\nagain"\n')
    explicit_schema_df = read_cost_csv(
        spark, str(tmp_path), struct(CostCenter=STRING, Tags=STRING)
    )
    assert values(explicit_schema_df, "*") == [("007", 'say "hi"\nagain')]
    assert values(read_cost_csv(spark, str(tmp_path)), "*") == [(7, 'say "hi"\nagain')]
