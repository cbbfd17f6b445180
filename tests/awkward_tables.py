"""Generate small random tables that cover the edge cases allowed in the source data.

All names, addresses, numbers and malformed payloads are synthetic. Values are drawn from small
pools to produce duplicate keys, ties and timestamps that fall exactly on boundaries.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from reelhouse.schema import DATABASES, TABLES, TableSpec

_BASE_TIMESTAMPS = [
    datetime(2025, 2, 28, 23),
    datetime(2025, 3, 1, 23),
    datetime(2025, 3, 7, 23),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 6, 30, 23),
    datetime(2025, 9, 30, 23),
    datetime(2025, 11, 2, 0, 30),
    datetime(2025, 11, 30, 23),
]
_EVENT_TIMES = [
    day + timedelta(minutes=minutes, microseconds=micros)
    for day in _BASE_TIMESTAMPS
    for minutes in (0, 10, 30, 60, 90)
    for micros in (0, 1)
]
_DELAYS = [
    timedelta(seconds=s) for s in (-5, 0, 30, 60, 600, 600.000001, 3600, 40 * 86400)
]
_EXTRACTION_TIMES = [
    datetime(2025, 10, 1),
    datetime(2025, 10, 1, 0, 0, 0, 1),
    datetime(2025, 10, 1, 0, 30),
]
_NAMES = [
    "",
    " ",
    "Ana",
    "ana",
    "Ana ",
    "Zoë",
    "Zoe\u0308",
    "\uff5a",
    "😀",
    'a,"b"\\',
    "x" * 256,
]
_EMAILS = [
    *(f"box{number}@mail.test" for number in range(12)),
    *(
        " BOX1@Mail.test ",
        "box2+tag+x@mail.test",
        "box3@mail+x.test",
        "\tbox4@mail.test",
    ),
    *(
        "É@mail.test",
        "é@mail.test",
        "+tag@mail.test",
        "box@",
        "a@b@mail.test",
        "none",
        "",
    ),
]
_PHONES = [
    *(f"555010{number}" for number in range(10)),
    *(
        "(555) 010-1",
        "0000000",
        "555010",
        "٥٥٥٠١٠١",
        "+１ 555 0102 ext. 1234567890",
        "n/a",
        "",
    ),
]
_STATUSES = ["PAID"] * 6 + ["PENDING"] * 3 + ["CANCELLED", "paid", "PAID ", ""]


def _ids(count: int) -> list[int]:
    return [-3, 0, *range(1, count), 2**40]


_VALUE_POOLS = {
    "id": _ids(30),
    "film_id": _ids(12),
    "category_id": _ids(25),
    "actor_id": _ids(9),
    "customer_id": _ids(28),
    "cinema_id": _ids(2),
    "showtime_id": _ids(30),
    "order_id": _ids(400),
    **dict.fromkeys(["first_name", "last_name", "actor_name", "full_name"], _NAMES),
    **dict.fromkeys(["name", "location", "category_name"], _NAMES),
    "title": [*_NAMES, "Velmorra Rising", "Velmorra Rising", "velmorra rising"],
    "email": _EMAILS,
    "phone_number": _PHONES,
    "date_of_birth": [
        date(1980, 2, 29),
        date(2007, 3, 1),
        date(1914, 7, 1),
        date(2030, 1, 1),
    ],
    "release_date": [date(2025, 2, 20), date(1999, 1, 1)],
    "price": [Decimal(text) for text in ("0.00", "9.99", "12.50", "999.99")],
    "rating": ["G", "R", "r", ""],
    "user_rating": [Decimal(n) / 10 for n in (9, 10, 29, 30, 39, 40, 44, 45, 50, 51)],
    "number_of_tickets": [-2, 0, 1, 1, 2, 3, 2**31 - 1],
    "total_price": [
        Decimal(text) for text in ("-9.99", "0.00", "9.99", "25.00", "99999.99")
    ],
    "payment_status": _STATUSES,
    **dict.fromkeys(["show_time", "order_time", "created_at"], _EVENT_TIMES),
}
_NON_NULL_COLUMNS = {"show_time", "number_of_tickets", "total_price"}
_ROW_COUNTS = {
    "ticket_orders": 900,
    "film_actors": 70,
    "cinemas": 5,
    "films": 25,
    "actors": 16,
}

_RAW_INPUT_POOLS = {
    "full_name": [
        *_NAMES,
        "é" * 100,
        "é" * 101,
        "two\nlines",
        "cr\r\nlf\r",
        "NULL",
        '""',
        "\tx\t",
    ],
    "email": [*_EMAILS, "x" * 101],
    "phone_number": _PHONES,
    "number_of_tickets": ["1", "2"] * 9
    + [
        " 3 ",
        "+2",
        "-1",
        "04",
        "20000",
        "2147483648",
        "2.0",
        "２",
        "2\n",
        "\t2",
        "two",
        "",
    ],
    "total_price": [None, "9.99"] * 7
    + [
        "12.345",
        "-8.495",
        " 18 ",
        "99999.994",
        "99999.995",
        ".5",
        "5.",
        "1e2",
        "NaN",
        "NULL",
        "",
    ],
    "order_time": [None, "2025-03-09 02:30:00"] * 7
    + [
        "2024-02-29T23:59:59.123456",
        " NULL ",
        "null",
        "2025-02-29 10:00:00",
        "2025-03-09",
        "",
    ]
    + ["2025-03-09 24:00:00", "2025-03-09 10:00:00.1234567", "2025-03-09 10:00:00Z"],
    "payment_status": [*_STATUSES, "P" * 21],
}


def _choice_or_null(random: Random, pool: list):
    return None if random.random() < 0.08 else random.choice(pool)


def _row(random: Random, spec: TableSpec) -> dict:
    required = {*spec.key, *_NON_NULL_COLUMNS}
    return {
        name: (
            random.choice(_VALUE_POOLS[name])
            if name in required
            else _choice_or_null(random, _VALUE_POOLS[name])
        )
        for name in spec.columns
    }


def _add_duplicates(
    random: Random, rows: list[dict], key_columns: list[str]
) -> list[dict]:
    """Make rows that match on `key_columns` identical, then add random duplicates and shuffle."""
    first_by_key: dict[tuple, dict] = {}
    result = [
        first_by_key.setdefault(tuple(row[name] for name in key_columns), row)
        for row in rows
    ]
    result += random.choices(result, k=len(result) // 8 + 1)
    random.shuffle(result)
    return result


def _generate_snapshot(random: Random, spec: TableSpec) -> list[dict]:
    rows = [
        {**_row(random, spec), "extracted_at": random.choice(_EXTRACTION_TIMES)}
        for _ in range(_ROW_COUNTS.get(spec.name, 50))
    ]
    return _add_duplicates(random, rows, [*spec.key, "extracted_at"])


def _to_json_value(value: Decimal | date) -> float | str:
    return float(value) if isinstance(value, Decimal) else value.isoformat()


def _generate_payload(random: Random, row: dict) -> str | None:
    fields = dict(row)
    if random.random() < 0.15:
        fields[random.choice(list(row))] = random.choice(
            ["7", 45.5, True, [1], {"order_id": 1}]
        )
    if random.random() < 0.05:
        del fields[random.choice(list(row))]
    if random.random() < 0.3:
        extra_field = random.choice(
            ["sales_channel", "sales_channel", "Email", "extracted_at", "a.b"]
        )
        fields[extra_field] = random.choice(["web", None, {"payment_status": "PAID"}])
    text = json.dumps(fields, default=_to_json_value)
    malformed = [
        None,
        "",
        "null",
        "7",
        text[:-1],
        text[: len(text) // 2],
        f"[{text}]",
        text + text,
    ]
    return random.choice(malformed) if random.random() < 0.08 else text


def _generate_change_feed(random: Random) -> list[dict]:
    hot_tables = ["ticket_orders"] * 12 + ["customers"] * 4 + ["showtimes", "films"]
    rows = []
    for _ in range(1200):
        spec = TABLES[random.choice([*TABLES, *hot_tables])]
        row = _row(random, spec)
        if "order_id" in row:
            row["order_id"] = random.choice(_ids(120))
        op = random.choice(["insert"] * 3 + ["update"] * 3 + ["delete"])
        payload_fields = (
            {name: row[name] for name in spec.key} if op == "delete" else row
        )
        changed_at = random.choice(_EVENT_TIMES)
        change = {
            "lsn": random.randrange(-5, 5000) * 2**30,
            "source_db": random.choice([spec.database] * 30 + list(DATABASES)),
            "table_name": random.choice(
                [spec.name] * 30 + ["film_heartbeat", spec.name.upper()]
            ),
            "op": op,
            "row_key": ":".join(str(row[name]) for name in spec.key),
            "changed_at": changed_at,
            "extracted_at": changed_at + random.choice(_DELAYS),
            "payload": _generate_payload(random, payload_fields),
        }
        rows.append(change)
        if random.random() < 0.1:
            redelivery_fields = {"extracted_at": changed_at + random.choice(_DELAYS)}
            rows.append(
                {
                    **change,
                    **redelivery_fields,
                    **random.choice([{}, {}, {"payload": None}]),
                }
            )
        if random.random() < 0.1:
            rows.append({**change, "lsn": change["lsn"] + 1})
    # Add LSN collisions: the same `lsn` is delivered for another row, extracted earlier or later.
    sorted_rows = sorted(rows, key=lambda row: row["table_name"])
    rows += [
        {**row, "lsn": other["lsn"]}
        for row, other in zip(sorted_rows[::10], sorted_rows[5::10])
    ]
    return _add_duplicates(random, rows, ["table_name", "lsn", "extracted_at"])


def _generate_order_uploads(random: Random) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "batch_id": line_id // 50,
            "received_at": random.choice(_EVENT_TIMES),
            "customer_id": _choice_or_null(random, _VALUE_POOLS["customer_id"]),
            "showtime_id": _choice_or_null(random, _VALUE_POOLS["showtime_id"]),
            **{
                name: _choice_or_null(random, pool)
                for name, pool in _RAW_INPUT_POOLS.items()
            },
        }
        for line_id in random.sample(_ids(600), 400)
    ]


def _generate_sync_runs(random: Random) -> list[dict]:
    runs = [
        {"deployment_id": deployment, "job_id": job, "run_time": time}
        for deployment in (1, 2, 2**40)
        for job in ("hourly_refresh", "minutely_incremental", "Hourly_Refresh")
        for time in random.sample(_EVENT_TIMES, random.choice([0, 3, 40, 60]))
    ]
    states = ["success", "success", "failed", "failed", "running", "queued", "Success"]
    return [
        {**run, "run_id": n, "state": _choice_or_null(random, states)}
        for n, run in enumerate(runs)
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        **{name: _generate_snapshot(random, spec) for name, spec in TABLES.items()},
        "change_feed": _generate_change_feed(random),
        "order_uploads": _generate_order_uploads(random),
        "sync_runs": _generate_sync_runs(random),
    }
