"""Small synthetic extracts covering ties, duplicates, nulls, boundary dates and malformed CSV."""

import random
from datetime import timedelta

from lapsewise.sources import tables
from tests.building import (
    ORDER_HEADER,
    PAYMENT_HEADER,
    add_extract_file,
    day,
    make_landing_file,
    make_landing_event,
    order,
    make_payment,
    provider,
)

TABLES = (
    tables.LANDING_FILES,
    tables.LANDING_EVENTS,
    *tables.STAGING_TABLES,
    *tables.STAR_TABLES,
)

# IDs that differ only in case, padding or Unicode normalization, or sort differently in UTF-16.
_EDGE_CASE_IDS = [
    "",
    " ",
    "p1",
    "P1 ",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "null",
    "x" * 300,
]
_PROVIDERS = _EDGE_CASE_IDS + [f"P{n}" for n in range(90)]

# Snapshot dates, their window start dates, and order dates whose churn window ends on a snapshot.
_BOUNDARY_DATES = (
    "2021-12-31 2023-11-30 2024-08-31 2024-10-02 2024-12-31 2025-01-02 2025-03-31 2025-04-03 "
    "2025-06-30 2025-07-02 2025-09-01 2025-09-30 2026-01-02"
)
_DAYS = [
    str(day(boundary) + timedelta(offset))
    for boundary in _BOUNDARY_DATES.split()
    for offset in (-1, 0, 1)
]
_LOAD_TIMESTAMPS = [
    "2025-06-01",
    "2025-09-30 23:59:59.999999",
    "2025-10-01",
    "2025-11-01 12:00",
]
_AMOUNTS = [
    None,
    None,
    "0",
    "0.01",
    "-0.01",
    "1",
    "-1",
    "2.50",
    "33.33",
    "9999999999999.99",
]
_ORDER_TYPES = [
    None,
    "",
    "plan_3m",
    "PLAN_6M",
    "plan_13m",
    "vial_3ml",
    "1236m 9m",
    "plan_3m ",
    "\u0663m",
]

_PAYMENT_LINES = [
    "L1,P1,2025-09-30,1.005,-1.005,243.79000000000002,1e2,-.5E-2",
    '"L,2","say ""hi""","2025-07-03","",,+7.,0.004999,"12"',
    " L3 ,P1 ,2024-02-29,,,,,",
    "p1,New,2025-07-02,1,2,3,4,-1",
]
_BAD_PAYMENT_LINES = [
    "L4,P1,2025-01-01,1,2,3,4",
    "L4,P1,2025-01-01,1,2,3,4,5,",
    'L"4,P1,2025-01-01,1,2,3,4,5',
    '"L4"x,P1,2025-01-01,1,2,3,4,5',
    '"",P1,2025-02-30,n/a,2,3,4,5',
    "L4,P1,2025-02-30,n/a,2,3,4,5",
    "L4,P1,2025-1-01,1,2,3,4,5",
    'L4,P1,2025-01-01,"418,60",2,3,4,5',
    "L4,P1,2025-01-01,1,2,3,4, 5",
    "L4,P1,2025-01-01,1,2,9999999999999999.995,4,5",
]
_ORDER_LINES = [
    "P1,M1,2025-04-02,plan_13m",
    'New,M2,2024-08-31,"9m, or 6m"',
    "New,M2,2024-08-31,PLAN_3M",
    "Newer,p1,2025-07-02,",
]


def _generate_payments(choice, ids, count):
    rows = [
        make_payment(
            choice(ids),
            choice([*_PROVIDERS[5:], *["P1"] * 40, *_EDGE_CASE_IDS]),
            choice(_DAYS),
            loaded=choice(_LOAD_TIMESTAMPS),
            **{
                name: choice(_AMOUNTS)
                for name in ("copay", "insurance", "total", "cost", "profit")
            },
        )
        for _ in range(count)
    ]
    null_copay_rows = [{**row, "copay_amount": None} for row in rows[::7]]
    return rows + rows[::9] + null_copay_rows


def _generate_orders(choice, ids, count, cycles):
    field_values = (ids, _PROVIDERS[:90], _DAYS, cycles, _LOAD_TIMESTAMPS, _ORDER_TYPES)
    rows = [order(*map(choice, field_values)) for _ in range(count)]
    same_day_orders = [
        {
            **row,
            "order_id": choice([row["order_id"], *ids[:10]]),
            "subscription_cycle_months": cycle,
        }
        for row in rows[::6]
        for cycle in (choice(cycles), choice(cycles))
    ]
    daily_orders = [
        order(f"daily {date}", "P1", date, choice([0, 3])) for date in _DAYS
    ]
    renewal_orders = [
        order(f"renewed {date}", "P88", date, 0)
        for date in ("2024-08-31", "2024-09-01")
    ]
    return rows + rows[::9] + same_day_orders + daily_orders + renewal_orders


def _files():
    reversed_header = ",".join(reversed(ORDER_HEADER.split(",")))
    lines_by_file = {
        "payments.csv": [PAYMENT_HEADER, *_PAYMENT_LINES],
        "copy/PAYMENTS.csv": [PAYMENT_HEADER, *_PAYMENT_LINES],
        "orders_payments.csv": [
            "\ufeff\r",
            " \t\r",
            "a;b\r",
            "\r",
            _PAYMENT_LINES[0] + "\r",
            "",
        ],
        "bad payments.csv": [PAYMENT_HEADER, *_PAYMENT_LINES, "", *_BAD_PAYMENT_LINES],
        "payments/orders.csv": [ORDER_HEADER, *_ORDER_LINES],
        "Orders/a.csv": [
            "\ufeff" + ORDER_HEADER.upper(),
            *_ORDER_LINES,
            *_ORDER_LINES,
            "",
        ],
        "orders headerless.csv": _ORDER_LINES,
        "orders swapped.csv": ['"' + reversed_header.replace(",", '", "') + '"'],
        "orders empty.csv": [],
        "payments empty.csv": [],
        "orders blank.csv": ["\ufeff ", "\t"],
        "orders cut.csv": [
            ORDER_HEADER,
            _ORDER_LINES[0],
            'P1,M3,2025-01-01,"plan',
            'P1,,,"',
        ],
        "payment.csv": [PAYMENT_HEADER, *_PAYMENT_LINES],
    }
    return [
        make_landing_file(5 - n, name, *lines)
        for n, (name, lines) in enumerate(lines_by_file.items())
    ]


def _generate_landing_events(files):
    file_events = [
        make_landing_event(n, file["object_name"])
        for n, file in enumerate(files)
        if n != 6
    ]
    edge_case_events = [
        make_landing_event(100, None),
        make_landing_event(101, ""),
        make_landing_event(102, "payments.csv", bucket=None),
        make_landing_event(103, "payments.csv", bucket=""),
        make_landing_event(104, "payments.csv", bucket="elsewhere"),
        make_landing_event(105, "Payments.csv"),
        make_landing_event(106, "payments.csv"),
    ]
    return (
        file_events
        + edge_case_events
        + file_events[2:5]
        + edge_case_events[:2]
        + [file_events[0]] * 150
    )


def write_edge_case_extracts(data_dir, seed=1):
    choice = random.Random(seed).choice
    ids = _EDGE_CASE_IDS + [f"N{n}" for n in range(600)]
    payments = _generate_payments(choice, ids[:400], 500)
    orders = _generate_orders(choice, ids[:300], 220, [0, 3, 6, 9])
    late_payments = [
        {**row, "provider_id": "Late"} for row in _generate_payments(choice, ids, 3)
    ]
    mistyped_dates = ["0202-05-17", "0202-05-18", "2925-01-31"]
    payments += [make_payment(date, "P2", date) for date in mistyped_dates[::2]]
    orders += [order("mistyped", "P2", date) for date in mistyped_dates]
    late_payments += [
        make_payment(date, "P2", date, "7", loaded=_LOAD_TIMESTAMPS[-1])
        for date in mistyped_dates
    ]
    files = _files()
    rows_by_table = {
        tables.LANDING_FILES: files,
        tables.LANDING_EVENTS: _generate_landing_events(files),
        tables.STG_PAYMENTS: _generate_payments(choice, ids, 200)
        + payments[::5]
        + late_payments,
        tables.STG_ORDERS: _generate_orders(choice, ids[:450], 120, [None, 0, 3, 6, 9])
        + orders[::5],
        tables.DIM_PROVIDERS: [
            provider(p) for p in [*_PROVIDERS, "Idle"] if not p.endswith("7")
        ],
        tables.FACT_PAYMENTS: payments,
        tables.FACT_ORDERS: orders,
    }
    for table, rows in rows_by_table.items():
        add_extract_file(data_dir, table, rows[0::2])
        add_extract_file(data_dir, table, rows[1::2])


def write_empty_extracts(data_dir):
    for table in TABLES:
        add_extract_file(data_dir, table, [])
