"""Small synthetic input tables with frequent nulls, ties, duplicates and boundary values.

Values are sampled from short lists, so that they collide far more often than in real data.
"""

import json
import random
from datetime import timedelta

from farehouse.functions.times import EPOCH, MICROSECOND
from farehouse.sources.schemas import (
    DROPOFF_COLUMN,
    LICENSED_TRIP_VALUE_COLUMNS,
    PICKUP_COLUMN,
    TRIP_SCHEMA,
)
from tests.support import parse_timestamp, trip, write_inputs

ZONES = [
    (1, "Aldermoor", "Quay", "Street Hail"),
    (2, "Aldermoor", "Quay", "Street Hail"),
    (3, "aldermoor", "Quay ", None),
    (4, "Dunmarrow", None, "Outer Ring"),
    (5, None, "Ørvik, Upper", "N/A"),
    (6, "N/A", "N/A", "N/A"),
    (7, "Empty Acre", "Unvisited", "N/A"),
    (132, "Corvenna", "Airfield", "Airfield"),
]
ZONE_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 132, 132, 999, None]
ROLES = ["ANALYST", "analyst", "DESK", "DATA_ENGINEER", None]

# Year boundaries, the hours that daylight saving time skips and repeats, and fractional seconds.
PICKUPS = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00",
    "2024-02-29 23:45",
    "2024-03-10 01:59:30",
    "2024-03-10 02:30",
    "2024-05-01 00:00",
    "2024-05-31 23:59:59.9",
    "2024-06-01 00:00:00.000001",
    "2024-11-03 01:30",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00",
    "1969-12-31 23:59:59.5",
]
DELIVERIES = [
    ("a", "2024-03-01"),
    ("a", "2024-06-30 23:59:59"),
    ("A", "2024-07-01"),
    ("b/c d=%", "2024-05-01"),
]
DELIVERIES += [("b/c d=%", "2025-01-09")]

# Corrupted on purpose for these tests.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    '{"extra": 1',
    "{} {}",
    "{},{}",
    "{'extra': 1}",
]
NON_NUMERIC_VALUES = ["", "two", "12,50", "NaN", "1d", True, [1], {"id": 1}]
EDGE_CASE_VALUES = [
    *NON_NUMERIC_VALUES,
    2**63,
    -(2**63),
    1e19,
    "1e2",
    "-2.5",
    1.5,
    0.49,
    None,
]


def write_edge_case_inputs(folder, seed):
    """Write all input tables to a directory."""
    rng = random.Random(seed)
    return write_inputs(
        folder,
        raw_trips=_trips(rng, 900),
        staged_trips=[_to_staged_row(rng, row) for row in _trips(rng, 150)],
        staged_records=_random_json_records(rng),
        zone_lookup=ZONES,
        role_borough_map=[(rng.choice(ROLES), rng.choice(ZONES)[1]) for _ in range(16)],
        licensed_trips=[
            {"trip_id": key} | _random_licensed_values(rng)
            for key in [*range(-3, 40), 37083436, 2**40]
        ],
        trip_changes=_random_changes(rng),
        warehouse_metering=_random_metering_rows(
            rng, ["BI_WH", "bi_wh", "LOAD_WH", None]
        ),
        service_metering=_random_metering_rows(rng, ["COMPUTE", "STORAGE", None]),
        query_history=[_random_statement(rng, query_id) for query_id in range(400)],
    )


def _trips(rng, count):
    rows = []
    for _ in range(count):
        file, staged_at = rng.choice(DELIVERIES)
        random_pickup = parse_timestamp("2024-01-01") + timedelta(
            seconds=rng.randrange(366 * 86400)
        )
        row = trip(
            rng.choice([*PICKUPS, None, *[random_pickup] * 6]),
            rng.choice([-1, 0, 0.002, 0.02, 7.3, 15, 15, 45, 61, 3000]),
            vendorid=rng.choice([1, 2, 6, None]),
            passenger_count=rng.choice([0, 1, 4, None]),
            trip_distance=rng.choice(
                [0.0, None, 0.01, 1.0, 1.01, 2.5, 7.77, 12.0, 90000.0]
            ),
            ratecodeid=rng.choice([1, 2, 99, 7, None]),
            store_and_fwd_flag=rng.choice(["Y", "n ", "", None]),
            pulocationid=rng.choice(ZONE_IDS),
            dolocationid=rng.choice(ZONE_IDS),
            payment_type=rng.choice([0, 1, 1, 2, 6, 7, None]),
            fare_amount=rng.choice(
                [-8.0, 0.0, None, 8.01, 32.0, *[8.0] * 12, float(3 ** rng.randrange(9))]
            ),
            extra=rng.choice([0.0, -0.0, 0.1, None]),
            tip_amount=rng.choice([None, 0.0, 1.0, 2.01, -2.01]),
            total_amount=rng.choice(
                [None, -10.01, 0.0, 9.0, 10.01, 10.01, 10.11, 33.1]
            ),
            source_file=file,
            staged_at=parse_timestamp(staged_at),
        )
        rows.append(row)
    redelivery = {"source_file": "again", "staged_at": parse_timestamp("2025-02-01")}
    duplicates = [row | redelivery for row in rng.choices(rows, k=count // 10)]
    refunds = [
        row | {"total_amount": -row["total_amount"]}
        for row in rows[:: count // 30]
        if row["total_amount"]
    ]
    return rows + duplicates + refunds + [trip()] * (count // 2)


def _to_staged_row(rng, row):
    unit = rng.choice([1, 1, 1, 1, 1000, 1_000_000]) * MICROSECOND
    epoch_times = {
        name: row[name] and (row[name] - EPOCH) // unit
        for name in (PICKUP_COLUMN, DROPOFF_COLUMN)
    }
    float_fields = {
        name: rng.choice([0.5, 1.0, 1.5, 2.5, -2.5, None])
        for name in ("passenger_count", "ratecodeid")
    }
    return row | epoch_times | float_fields | {"file_name": row["source_file"]}


def _random_json_records(rng):
    def build_payload(row, num_edge_cases):
        fields = {
            name: _to_staged_row(rng, row).get(name)
            for name in rng.sample(TRIP_SCHEMA.names, rng.choice([0, 12, 19, 19]))
        }
        for name in rng.sample(
            [name for name in TRIP_SCHEMA.names if name != "store_and_fwd_flag"],
            num_edge_cases,
        ):
            fields[name] = rng.choice(EDGE_CASE_VALUES)
        convert_case = rng.choice([str, str.upper, str.title])
        extra_fields = rng.choice(
            [{}, {"Note": {"fare_amount": "x"}}, {"note": "ä", "NOTE": None, "a.b": 1}]
        )
        return json.dumps(
            {convert_case(name): value for name, value in fields.items()} | extra_fields
        )

    files = {
        "good": [build_payload(row, 0) for row in _trips(rng, 30)],
        "whole": [json.dumps({"VendorID": "1", "extra": None})] * 3,
        "mixed": [build_payload(row, rng.randrange(3)) for row in _trips(rng, 150)]
        + MALFORMED_PAYLOADS,
        "broken": MALFORMED_PAYLOADS,
    }
    return [
        (file, row_number, payload)
        for file, payloads in files.items()
        for row_number, payload in enumerate(payloads, 1)
    ]


def _random_licensed_values(rng):
    # The licence numbers are synthetic.
    rows = [
        (1, 1, 5.0, 6.0, "DL-0000001"),
        (None,) * 5,
        (1, 1, 5.0, 6.0, "dl-0000001"),
        (132, 4, 5.0, None, "MASKED"),
    ]
    rows.append(
        (
            rng.choice(ZONE_IDS),
            rng.choice([3, 4, None]),
            1.5,
            2.5,
            rng.choice(["", None, "DL-0000002"]),
        )
    )
    return dict(
        zip(LICENSED_TRIP_VALUE_COLUMNS, rng.choice(rows + rows[-1:]), strict=True)
    )


def _random_commit_time(rng):
    return parse_timestamp("2024-07-01") + timedelta(
        minutes=rng.choice([7, 60, 90_000]) * rng.randrange(-12, 12)
    )


def _random_changes(rng):
    changes = []
    for change_id in rng.sample(range(10_000), 600):
        op = rng.choice("UUUDDI")
        change = {
            "change_id": change_id,
            "trip_id": rng.choice([7, rng.randrange(10), rng.randrange(120)]),
            "committed_at": _random_commit_time(rng),
            "branch_name": rng.choice(["main", "main", "main", "sandbox", "Main"]),
            "op": op,
        }
        changes.append(
            change
            | (_random_licensed_values(rng) if op != "D" or rng.random() < 0.2 else {})
        )
    return changes + rng.choices(changes, k=100)


def _random_usage_time(rng):
    return parse_timestamp(
        rng.choice(
            ["2024-11-03 02:00", "2024-12-01", "2024-12-18", "2024-12-25", "2025-01-01"]
        )
    )


def _random_metered_hour(rng):
    return _random_usage_time(rng) + timedelta(hours=rng.randrange(-3, 3))


def _random_metering_rows(rng, names):
    credits = [None, 0.0, -20.0, 0.1, 0.2, 0.0005, 0.000000001, 9.7, 10.0, 25.0, 25.0]
    return [
        (
            rng.randrange(3),
            rng.choice(names),
            _random_metered_hour(rng),
            rng.choice(credits),
        )
        for _ in range(300)
    ]


def _random_statement(rng, query_id):
    tokens = [
        "SELECT",
        "É",
        "😀" * 35,
        "t1",
        "'",
        "''",
        "'a 1'",
        "1.5",
        "?",
        ",",
        " ",
        "\t\r\n",
        " ",
        "(",
        ".",
    ]
    return (
        query_id,
        rng.randrange(3),
        rng.choice([None, *["".join(rng.choices(tokens, k=rng.randrange(8)))] * 9]),
        rng.choice(["BI_WH", "BI_WH", "bi_wh", "LOAD_WH", "TRANSFORM_WH", None]),
        rng.choice(["ANALYST", "DATA_ENGINEER", "ACCOUNTADMIN", "ANALYST ", None]),
        _random_usage_time(rng)
        + timedelta(
            seconds=30 * rng.randrange(-8, 8), microseconds=rng.choice([0, 0, 1])
        ),
        rng.choice(
            [None, -5, 0, 0, 50, 1250, 30_000, 30_000, 60_000, 3_600_000, 7_200_050]
        ),
        rng.choice([None, 0, 2**18, 2**40]),
    )
