"""Generate a small dataset that is dense with edge cases.

All rows are synthetic, and many values are deliberately corrupted. Low cardinality produces
frequent ties, duplicates and null groups.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import (
    arrow,
    make_correction_line,
    make_csv_lines,
    csv_lines,
    make_delivery_line,
    make_line,
    utc,
)
from tillhouse.schema import COLUMN_TYPES, REQUIRED_HEADERS, SOURCE_HEADERS

_INFINITY, _NAN = float("inf"), float("nan")

# The last two product names sort in opposite orders by code point and by UTF-16 code unit.
_TYPICAL_VALUES = {
    "customer_name": [f"Customer {letter}" for letter in "ABCDEFGHIJKL"]
    + ["Walk-in Customer"] * 6,
    "customer_segment": ["Household", "Trade"],
    "product_name": [
        "Kettle",
        "Crème",
        'Pan 12"',
        "Oil, 2-Pack",
        "Rope",
        "Tent",
        "ｚ",
        "📦",
    ],
    "product_category": ["Home", "Garden"],
    "product_sub_category": ["Cookware", "Patio", "Oils, Sauces"],
    "region": ["North", "South"],
    "state": ["Uppland", "Lowland"],
    "city": [f"Town {number}" for number in range(24)],
    "order_quantity": ["1", "1", "2", "3"],
    "sales": ["10.00", "10.00", "19.99", "0.01", "42.10", "7.35"],
    "profit": ["0", "1.10", "2.25", "3.30"],
    "discount": ["0", "0.10", "0.15", "0.3", "0.5"],
}
_EDGE_CASE_VALUES = {
    "order_id": [None, " 7", "07"],
    "order_date": [
        None,
        "2024",
        "2024-3",
        "2024-2-30",
        " 2023-12-31 ",
        "2024-01-31T23:30:00",
    ]
    + [
        "1/5/2024",
        "13/1/2024",
        " 5.1.2024 ",
        "31.02.2024",
        "0001-01-01",
        "9999-12-31",
        "soon",
    ],
    "ship_date": [None, "pending", "2020-01-01", " "],
    "customer_name": [None, " ", "customer a", "Customer  A "],
    "customer_age": [None, "unknown", "NaN", "999"],
    "customer_segment": [None, "TRADE"],
    "product_name": [None, "Crème", "KETTLE", "Rare " + "x" * 300],
    "product_category": [None, "home"],
    "product_sub_category": [None],
    "product_base_margin": [None, "n/d", "NaN"],
    "region": [None, "North "],
    "state": [None],
    "city": [None],
    "number_of_records": [None, "one"],
    "order_quantity": [
        None,
        "0",
        "-1",
        "+4",
        " 5\t",
        "2.5",
        "1e3",
        "2147483647",
        "2147483648",
    ],
    "sales": [
        None,
        "0",
        "-3.50",
        "nan",
        "$5.00",
        "5,00",
        " 1e2 ",
        "950.00",
        "12000.50",
    ],
    "profit": [None, "-4.75", "-0.01", "n/a", "NaN", "-Infinity"],
    "discount": [None, "0.51", "-0.01", "10%", "5.0E-2", "NaN"],
    "shipping_cost": [None, "-1", "free", "NaN", "0"],
    "unit_price": [None, "0", "NaN", "Infinity"],
    "notes": ['say "hi", twice', "long " * 2500],
}


def _generate_lines(
    rng: random.Random, count: int, start_date: date, days: int
) -> list[dict]:
    def generate_line() -> dict:
        order_date = start_date + timedelta(rng.randrange(days))
        typical = {
            name: rng.choice(values) for name, values in _TYPICAL_VALUES.items()
        } | {
            "order_id": str(rng.randrange(count // 4)),
            "order_date": str(order_date),
            "ship_date": str(order_date + timedelta(rng.randrange(9))),
        }
        edge_cases = {
            n: rng.choice(values)
            for n, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.1
        }
        return make_line(**typical | edge_cases)

    return [generate_line() for _ in range(count)]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> pa.Table:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    return arrow(rng.sample(rows, len(rows)))


def _generate_exports(rng: random.Random) -> pa.Table:
    def generate_csv(headers=SOURCE_HEADERS) -> list[str]:
        return make_csv_lines(_generate_lines(rng, 30, date(2023, 11, 1), 120), headers)

    lines = generate_csv()
    files = [
        [
            "",
            "   ",
            *lines,
            lines[0],
            "",
            lines[0],
            "7,2024-01-01",
            ",",
            lines[1] + ",,more",
        ],
        generate_csv([header.upper() for header in reversed(SOURCE_HEADERS)]),
        generate_csv(REQUIRED_HEADERS),
        generate_csv([*SOURCE_HEADERS, "Order, Priority"]),
        generate_csv(
            [header for header in SOURCE_HEADERS if header not in ("Order ID", "Sales")]
        ),
        make_csv_lines(
            [
                make_line(order_id=str(2**40), order_date="2024-03-05 10:00:00"),
                make_line(sales="NaN"),
            ]
        ),
        make_csv_lines([]),
        ["", " "],
        ["not an export"],
    ]
    table = csv_lines(dict(enumerate(files, start=-1)))
    return table.take(rng.sample(range(len(table)), len(table)))


def _generate_typed_lines(rng: random.Random) -> pa.Table:
    count = 120
    amounts = [None, _NAN, -1.0, 0.0, 0.5, 0.5, 0.25, 0.25, 0.25, 0.1, 0.1, 0.1]
    choices = {
        name: amounts for name, dtype in COLUMN_TYPES.items() if dtype == "double"
    } | {
        "order_id": [None, 1, 2**40],
        "order_date": [
            None,
            utc(2024, 12, 31, 23, 59),
            utc(2025, 1, 1),
            utc(1969, 12, 31, 12),
        ],
        "ship_date": [None, date(2025, 1, 3)],
        "order_quantity": [
            None,
            _NAN,
            _INFINITY,
            3e9,
            0.4,
            3.7,
            1.0,
            2.0,
            2.0,
            5.0,
            6.0,
        ],
        "sales": [None, _NAN, _INFINITY, 9.5, 9.5, 20.0, 20.0],
    }
    typed_columns = {
        name: rng.choices(values, k=count) for name, values in choices.items()
    }
    raw = arrow([make_line()] * count)
    record_counts = {"number_of_records": pa.array([1] * count, pa.int32())}
    return pa.table(
        dict(zip(raw.column_names, raw.columns)) | typed_columns | record_counts
    )


def _generate_snapshots(rng: random.Random) -> pa.Table:
    initial = _generate_lines(rng, 120, date(2025, 8, 1), 120)
    row_to_update = make_line(order_id="moved", ship_mode="Parcel", notes=None)
    retained = [
        row
        for row in initial[10:]
        if not (row["order_date"] or "").startswith("2025-10")
    ]
    snapshots = {
        date(2025, 12, 20): [*initial, row_to_update],
        date(2026, 1, 1): [
            *retained,
            *retained[:3],
            row_to_update | {"ship_mode": None, "notes": "Parcel"},
            make_line(order_id="new", order_date="2025-12-24"),
        ],
    }
    return arrow(
        [
            {"snapshot_date": day} | row
            for day, rows in snapshots.items()
            for row in rows
        ]
    )


def tables() -> dict[str, pa.Table]:
    """Generate the seven input tables, keyed by name."""
    rng = random.Random(7)
    deliveries = [
        make_delivery_line(
            n % 20, n, utc(2026, 2, 13) + timedelta(hours=6 * (n % 20)), **row
        )
        for n, row in enumerate(_generate_lines(rng, 200, date(2026, 1, 25), 30))
    ]
    corrections = [
        make_correction_line(
            rng.randrange(4), n, utc(2026, rng.randint(1, 3), 1), **row
        )
        for n, row in enumerate(_generate_lines(rng, 160, date(2024, 1, 1), 90))
    ]
    return {
        "bronze_lines": _add_duplicates(
            rng, _generate_lines(rng, 1000, date(2023, 10, 1), 480)
        ),
        "csv_lines": _generate_exports(rng),
        "typed_lines": _generate_typed_lines(rng),
        "snapshot_lines": _generate_snapshots(rng),
        "delivery_lines": _add_duplicates(rng, deliveries),
        "correction_lines": _add_duplicates(rng, corrections),
        "regional_lines": _add_duplicates(
            rng, _generate_lines(rng, 900, date(2025, 12, 1), 40)
        ),
    }


def write_tables(data_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write each table to ``data_dir`` as a Parquet file and return the directory path."""
    for name, table in tables_by_name.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
