"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the truncated JSON and the malformed CSV values. Values are drawn
from short lists, so keys collide often and every combination of nulls and duplicates occurs.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from costlake.schema import DATE, DOUBLE, ITEM_COLUMNS
from tests.helpers import write_dataset

SCOPES = [
    "subscriptions/s1",
    "/subscriptions/s1/",
    "subscriptions/s1/resourceGroups/rg",
    "subscriptions/12345678-a",
    "subscriptions/12345678-b",
    "subscriptions/",
    "Subscriptions/S1",
    "providers/P/managementGroups/leaf",
    "providers/Q/managementGroups/leaf",
    "providers/P/managementGroups/root",
    "providers/P/managementGroups/ring-a",
    "providers/P/managementGroups/ring-b",
    "providers/P/managementGroups/a\\b 100%+é:*",
    "providers/P/billingAccounts/😀😀😀/",
]
TEXTS = [
    None,
    "",
    " ",
    "007",
    "NULL",
    "a,b",
    'say "hi"',
    '""',
    "x\ny",
    "x\r\ny",
    "\\",
    " é😀 ",
]
TAGS = [
    None,
    "",
    "{}",
    "[]",
    '"project"',
    '{"project":"a","environment":"dev","team":"x"}',
    '{"Project":"a","PROJECT":"a","project":"","Team":"\\u00e9"}',
    '{"project":"b","ÉTAT":"é"," team":"x"}',
    ' {\n "project": "b" } ',
    '{"project":"a"',
    '{"project":"a"} trailing',
    '{"project":"a"},{"team":"x"}',
    "{'project':'a'}",
    '"project":"a"',
]
AMOUNTS = [None, 0.0, 0.1, 0.2, 1.0, 2.5, -1.25, 1e-10, 123456.789012, 40.0]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "<html>",
    '{"properties": []}',
    '{"properties": {"columns": [], "rows": [[1',
    '{"properties": {"columns": []}} trailing',
    '[{"properties": {"columns": []}}]',
]
CELLS = {
    "PreTaxCost": [
        1.5,
        1.5,
        2,
        -0.25,
        1e-7,
        "3.5",
        "-.5e1",
        " 4",
        "n/a",
        "NaN",
        True,
        None,
    ],
    "Currency": ["USD", "USD", "USD", "usd", "EUR", "", ' a,"b" ', 840, None],
    "Extra": ["x", 7],
}
START = datetime(2025, 2, 26, 22, 30, 0, 123456, tzinfo=timezone.utc)


def _day(rng, num_days=8):
    return date(2025, 2, 24) + timedelta(rng.randrange(num_days))


def _random_timestamp(rng):
    return START + timedelta(
        hours=rng.choice([0, 1, 2, 49, 50, 73, 74, 300, 790, 1500])
    )


def _random_lines(rng):
    values_by_column = {
        "resource_id": [None, "", "/r/a", "/R/A", "/r/É", "/r/é", "/r/\uffff", "/r/😀"],
        "meter_id": [None, "m1", "m2", "unlisted"],
        "subscription_id": [None, "s1", "s2", "s3", "unlisted"],
        "resource_group": [None, "rg", "RG"],
        "service_name": [None, "", "Models", "Storage"],
        "cost_center": [None, "", "007", "7", "ops"],
        "unit_of_measure": [
            None,
            "1K Tokens",
            "1M Tokens",
            "100 Tokens",
            "1k Tokens",
            "1 Hour",
        ],
        "billing_currency_code": [None, "USD", "USD", "EUR"],
        "pricing_model": [None, "OnDemand", "Reservation", "Spot", "spot"],
        "charge_type": [None, "Usage", "Usage", "Usage", "Purchase", "Refund", "Tax"],
        "frequency": [None, "UsageBased", "Weekly"],
        "publisher_type": [None, "Marketplace", "FirstParty"],
        "tags": TAGS,
    }

    def random_value(name, data_type):
        if data_type == DATE:
            return rng.choice(
                [None, date(2024, 12, 31), *(_day(rng) for _ in range(5))]
            )
        return rng.choice(
            AMOUNTS if data_type == DOUBLE else values_by_column.get(name, TEXTS)
        )

    rows = []
    for _ in range(900):
        row = {
            name: random_value(name, data_type) for _, name, data_type in ITEM_COLUMNS
        }
        row |= {"scope_id": rng.choice(SCOPES), "delivered_at": _random_timestamp(rng)}
        if rows and rng.random() < 0.6:
            restated_columns = rng.sample(
                [
                    "scope_id",
                    "delivered_at",
                    "cost_in_billing_currency",
                    "billing_currency_code",
                ],
                rng.randrange(3),
            )
            row = rng.choice(rows) | {name: row[name] for name in restated_columns}
        rows.append(row)
    base_row = rows[0] | {
        "charge_type": "Usage",
        "subscription_id": "s2",
        "resource_id": "/steady",
    }
    for offset in rng.sample(range(70), 60):
        cost = rng.choice([0.1, 0.1, 0.2, 0.3, 0.45, 0.6, 5.0])
        day = date(2025, 1, 1) + timedelta(offset)
        rows.append(base_row | {"usage_date": day, "cost_in_billing_currency": cost})
    line_ids = rng.sample(range(-50, 5000), len(rows))
    return [row | {"line_id": line_id} for line_id, row in zip(line_ids, rows)]


def _random_run(rng, run_id):
    padding = ["", " ", "\t", "\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
    entries = rng.choices([*SCOPES, ""], k=rng.randint(1, 5))
    scopes = ",".join(
        rng.choice(padding) + entry + rng.choice(padding) for entry in entries
    )
    date_range = rng.choice([(None, None)] * 4 + [(_day(rng), _day(rng))] * 2)
    return {
        "run_id": run_id,
        "started_at": _random_timestamp(rng),
        "scopes": rng.choice(
            [None, "your-scope,a", " , ", " your-scope", *[scopes] * 16]
        ),
        "storage_mode": rng.choice([None, "csv", "delta", "delta", "DELTA", " delta"]),
        "arg_lifetime": rng.choice([True, *[None, False] * 4]),
        "arg_start": date_range[0],
        "arg_end": rng.choice([date_range[1]] * 7 + [None, _day(rng)]),
        "arg_days": rng.choice([None, None, None, None, -1, 0, 1, 3, 3]),
        "arg_date": rng.choice([None, _day(rng), _day(rng)]),
        "no_merge": rng.choice([None, False, True]),
    }, set(entries) - {""}


def _candidate_windows(run):
    """Return windows for every date mode, so the run gets both requested and unrequested reports."""
    today = run["started_at"].date()
    lookback_month_end = date(today.year - 1, today.month, 1) - timedelta(1)
    days = {today - timedelta(days_ago) for days_ago in (1, 2)} | {
        run["arg_date"] or today
    }
    windows = {(day, day) for day in days}
    if run["arg_lifetime"]:
        windows.add(
            (
                lookback_month_end.replace(day=min(today.day, lookback_month_end.day)),
                today,
            )
        )
    if run["arg_start"] and run["arg_end"]:
        windows.add((run["arg_start"], run["arg_end"]))
    return sorted(windows)


def _random_report_pages(rng):
    columns = rng.sample([*CELLS, "UsageDate"], rng.choice([2, 3, 4, 4, 4, 4]))

    def random_cell(name):
        if name != "UsageDate":
            return rng.choice(CELLS[name])
        date_int = int(f"{_day(rng):%Y%m%d}")
        edge_cases = [
            str(date_int),
            float(date_int),
            date_int + 0.5,
            20250230,
            0,
            -date_int,
            "soon",
            None,
        ]
        return date_int if rng.random() < 0.85 else rng.choice(edge_cases)

    page_count = rng.choice([1, 1, 2, 3])
    for page_no in range(
        rng.choice([0, 1, 1, 1]), page_count + rng.choice([1, 1, 2, 3])
    ):
        rows = [
            [random_cell(name) for name in columns][: rng.choice([1, 9, 9, 9, 9])]
            for _ in range(2)
        ]
        properties = {
            "nextLink": "next" if page_no != page_count else rng.choice([None, ""]),
            "columns": [
                {"name": name} for name in (columns if page_no == 1 else columns[::-1])
            ],
            "rows": rng.choice([None, [], rows[:1], rows, rows]),
        }
        properties = {
            name: value for name, value in properties.items() if rng.random() > 0.04
        }
        payload = json.dumps({"properties": properties})
        response = {
            "page_no": page_no,
            "fetched_at": _random_timestamp(rng),
            "http_status": rng.choice([200, 200, None, 401, 403, 429, 500]),
            "fetch_error": rng.choice(["", "failed"]) if rng.random() < 0.05 else None,
            "body": rng.choice(MALFORMED_BODIES) if rng.random() < 0.05 else payload,
        }
        yield from [response] * rng.choices([0, 1, 2], [1, 20, 3])[0]


def _random_export(rng, file_id):
    column_types = {column.header: column.kind for column in ITEM_COLUMNS}
    header = rng.sample(
        [*column_types, "Extra", "resourceid", "a,b"], rng.choice([1, 3, 6, 44])
    )
    header = list(
        dict.fromkeys(header + rng.sample(["Date", "ResourceId", "Quantity"], 2))
    )
    valid_values = {
        DATE: ["2025-02-24", "2025-03-01", ""],
        DOUBLE: ["5", "5.", "-.5", "1e-3", "+007", ""],
    }
    invalid_values = [
        "2024-11-31",
        "2024-1-5",
        "0000-01-01",
        " 5",
        "12,5",
        "NaN",
        "1e999",
        "5d",
        "٥",
        "5\n",
    ]

    def random_field(name):
        if column_types.get(name) in valid_values:
            return rng.choice(
                invalid_values
                if rng.random() < 0.06
                else valid_values[column_types[name]]
            )
        return rng.choice(["/r/a", ""] if name == "ResourceId" else TEXTS) or ""

    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    buffer.write(rng.choice(["", "", "\N{BYTE ORDER MARK}", line_ending]))
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 4, 9])):
        fields = [random_field(name) for name in header]
        writer.writerow(
            rng.choices([fields, fields[:-1], [*fields, ""], []], [16, 1, 1, 1])[0]
        )
    content = rng.choice(
        [buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)]
    )
    start = _day(rng, 2)
    return {
        "file_id": file_id,
        "file_name": rng.choice(["a", "b (1)", "_c", ".d", "é 100%+:", f"n{file_id}"])
        + rng.choice([".csv"] * 6 + [".CSV", ".csv.tmp"]),
        "scope_id": rng.choice(SCOPES[:3] + SCOPES[-2:]),
        "window_start": start,
        "window_end": rng.choice([start, start, date(2025, 3, 1)]),
        "landed_at": _random_timestamp(rng),
        "content": content if rng.random() < 0.93 else rng.choice(["", line_ending]),
    }


def _budget(rng, budget_id):
    return {
        "budget_id": budget_id,
        "scope_id": rng.choice([*SCOPES, "unknown"]),
        "budget_month": rng.choice(
            [None, date(2025, 1, 1), date(2025, 6, 30), _day(rng)]
        ),
        "currency": rng.choice([None, "USD", "USD", "usd", ""]),
        "amount": rng.choice(AMOUNTS),
        "set_at": _random_timestamp(rng),
    }


def write_edge_case_dataset(folder, seed=1):
    rng = Random(seed)
    runs = [_random_run(rng, run_id) for run_id in rng.sample(range(1000), 120)]
    pages = [
        dict(
            page,
            run_id=run["run_id"],
            scope_id=scope,
            window_start=start,
            window_end=end,
        )
        for run, scopes in runs
        for scope in sorted(scopes)
        for start, end in _candidate_windows(run)
        for page in _random_report_pages(rng)
    ]
    rng.shuffle(pages)
    hierarchy = ["leaf", *(f"level-{level}" for level in range(9)), "root", "unlisted"]
    parent_by_group = dict(zip(hierarchy, hierarchy[1:]))
    parent_by_group |= {
        "ring-a": "ring-b",
        "ring-b": "ring-c",
        "ring-c": "ring-a",
        "self": "self",
    }
    group_by_subscription = {
        "s1": "leaf",
        "s2": "ring-b",
        "s3": None,
        "12345678-a": "ring-c",
        "12345678-b": "self",
    }
    return write_dataset(
        folder,
        cost_lines=_random_lines(rng),
        load_runs=[run for run, _ in runs],
        response_pages=pages,
        export_files=[
            _random_export(rng, file_id) for file_id in rng.sample(range(1000), 90)
        ],
        cloud_subscriptions=[
            {"subscription_id": s, "group_id": g}
            for s, g in group_by_subscription.items()
        ],
        management_groups=[
            {"group_id": g, "parent_group_id": p} for g, p in parent_by_group.items()
        ],
        scope_budgets=[
            _budget(rng, budget_id) for budget_id in rng.sample(range(999), 400)
        ],
        meter_catalog=[
            {
                "meter_id": "m1",
                "meter_name": "Prompt",
                "unit_of_measure": "100K Tokens",
            },
            {"meter_id": "m2", "meter_sub_category": "Small model"},
        ],
    )
