"""Edge case tests for column expressions."""

import csv
import io
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, lit, transform
from pyspark.sql.types import ArrayType

from costlake.functions import dates, scopes, tags, text
from costlake.functions.csv import (
    count_records,
    join_fields,
    split_fields,
    split_records,
)
from costlake.functions.money import total
from costlake.schema import DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct
from costlake.session import create_local_df, overriding


def evaluate_expression(spark, expression, inputs, data_type=STRING):
    df = create_local_df(spark, [{"x": value} for value in inputs], struct(x=data_type))
    return df.select(expression(col("x"))).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, cases, data_type=STRING):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_scope_name(spark):
    cases = {
        "subscriptions/12345678-1234-1234": "subscription-12345678",
        "/subscriptions/12345678-1234/resourceGroups/rg-a": "subscription-12345678",
        "subscriptions/sub-1": "subscription-sub-1",
        "subscriptions/" + "😀" * 9: "subscription-" + "😀" * 8,
        "subscriptions/subscriptions/x": "subscription-subscrip",
        "providers/P/managementGroups/org": "mg-org",
        "providers/P/managementGroups/my-subscriptions": "mg-my-subscriptions",
        "managementGroups/g/subscriptions": "mg-g",
        "subscriptions": "subscriptions",
        "subscriptions/": "subscription-",
        "Subscriptions/ABCDEFGHIJ": "ABCDEFGHIJ",
        "providers/Cloud.Billing/billingAccounts/42": "42",
        "providers/Cloud.Billing/billingAccounts/42/": "providers/Cloud.Bill",
        "": "",
        None: None,
    }
    assert_maps(spark, scopes.scope_name, cases)


def test_scope_list_trims_whitespace_and_preserves_order_and_duplicates(spark):
    cases = {
        " a, ,b,a,": ["a", "b", "a"],
        "\ta b\n,\N{NO-BREAK SPACE}c\N{LINE SEPARATOR}": ["a b", "c"],
        " , ": [],
        "your-scope,a": [],
        "a,your-scope": ["a", "your-scope"],
        None: [],
    }
    assert_maps(spark, scopes.scope_list, cases)


def test_report_name(spark):
    start = lit(date(2024, 1, 8))
    cases = {
        date(2024, 1, 8): "cost_data_2024-01-08_a_b_c.csv",
        date(2024, 1, 14): "cost_data_2024-01-08_to_2024-01-14_a_b_c.csv",
    }
    assert_maps(
        spark, lambda end: scopes.report_name(start, end, lit("a\\b/c")), cases, DATE
    )


def test_lifetime_start_is_clamped_to_month_end(spark):
    cases = {
        date(2025, 3, 31): date(2024, 2, 29),
        date(2025, 1, 15): date(2023, 12, 15),
    }
    assert_maps(spark, dates.lifetime_start, cases, DATE)


def test_number_to_date_accepts_only_valid_yyyymmdd(spark):
    invalid = [
        20250229,
        20251301,
        20250001,
        20250100,
        2025031,
        120250301,
        -20250301,
        2**62,
        None,
    ]
    cases = {20240229: date(2024, 2, 29), 99991231: date.max, **dict.fromkeys(invalid)}
    assert_maps(spark, dates.number_to_date, cases, LONG)


def test_utc_day_truncates_timestamp_to_utc_date(spark):
    cases = {
        datetime(2025, 3, 1, tzinfo=timezone.utc): date(2025, 3, 1),
        datetime(2025, 2, 28, 23, 59, 59, 999999, timezone.utc): date(2025, 2, 28),
        datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc): date(1969, 12, 31),
    }
    assert_maps(spark, dates.utc_day, cases, TIMESTAMP)


def test_numbers_and_dates_are_parsed_strictly(spark):
    invalid = [
        "",
        ".",
        " 5",
        "5\n",
        "12,5",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x10",
        "٥",
        None,
    ]
    number_cases = {
        "5": 5.0,
        "5.": 5.0,
        "-.5": -0.5,
        "+1e-3": 0.001,
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, text.parse_number, number_cases)
    integer_cases = {
        "007": 7,
        "2.0e1": 20,
        "9007199254740993": 2**53 + 1,
        "1.5": None,
        "1e30": None,
    }
    assert_maps(spark, text.parse_whole_number, integer_cases)
    invalid = [
        "2024-11-31",
        "2024-1-5",
        "0000-01-01",
        "2024-11-05 ",
        "2024-11-05T00",
        "11/05/2024",
    ]
    assert_maps(
        spark,
        text.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_tag_pairs_requires_valid_json_object(spark):
    # Deliberately invalid tag JSON (synthetic test data).
    invalid = [
        "",
        "[]",
        "1",
        '"a"',
        '{"a":"b"',
        '{"a":"b",}',
        '{"a":"b"}x',
        "{},{}",
        "{'a':'b'}",
    ]
    pair = {"tag_key": "team", "tag_value": "é"}
    cases = {
        '{"Team":"\\u00e9", "team":"é"}': [pair],
        "{}": [],
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, tags.tag_pairs, cases)


def test_totals_are_exact(spark):
    amounts = [{"x": value} for value in (0.1, 0.2, 1e15, 1e-10, -1e15, None)]
    df = create_local_df(spark, amounts, struct(x=DOUBLE))
    assert str(df.agg(total("x")).first()[0]) == "0.3000000001"


def test_count_records(spark):
    cases = {
        "": 0,
        "\n\r\n": 0,
        "a,b": 0,
        "\na\n\n1\r\n\r\n2": 2,
        'a\n"1\n\n2"\n""\n \n': 3,
    }
    assert_maps(spark, count_records, cases)


def parse_csv(content):
    return transform(split_records(content), lambda record: split_fields(record))


records = st.lists(
    st.lists(st.text('a,"\\\r\n é\0😀', max_size=5), min_size=2, max_size=4)
)


@settings(max_examples=40, deadline=None)
@given(records, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_csv_round_trips_with_standard_library(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    expected = [[field or None for field in row] for row in rows]
    assert evaluate_expression(spark, parse_csv, [buffer.getvalue()]) == [expected]
    lines = evaluate_expression(spark, join_fields, expected, ArrayType(STRING))
    assert list(csv.reader(io.StringIO("\n".join(lines), newline=""))) == rows


def test_large_csv_field_is_not_truncated(spark):
    field = 'x"\n,' * 300_000
    content = 'a,"' + field.replace('"', '""') + '"'
    assert evaluate_expression(spark, parse_csv, [content]) == [[["a", field]]]


def test_parse_tags_rejects_json_injection(spark):
    # Synthetic malformed tags that try to close the enclosing JSON wrapper.
    payloads = [
        '{"a":"b"},null]}',
        '{"a":"b"},{}]}',
        '{"a":"b"},null],"more":[0',
        '0],"entries":[{}',
    ]
    df = create_local_df(
        spark, [{"tags": payload} for payload in payloads], struct(tags=STRING)
    )
    assert df.select(count(tags.parse_tags(col("tags")))).first()[0] == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_raises_on_decimal_overflow(spark, ansi):
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="20 digits"):
            spark.range(1, 2).select(total(col("id") * 1e20)).collect()
