"""Builders for small order line tables. All names and figures are synthetic."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa

from tillhouse.operators.cleaning import clean_lines
from tillhouse.schema import SOURCE_COLUMNS, SOURCE_HEADERS, column_name

_VALID_LINE = {
    "order_id": "1",
    "order_date": "2024-03-05",
    "ship_date": "2024-03-07",
    "customer_name": "Ada Example",
    "customer_age": "40",
    "customer_segment": "Household",
    "product_name": "Kettle",
    "product_category": "Home",
    "product_sub_category": "Cookware",
    "product_base_margin": "0.3",
    "region": "North",
    "state": "Uppland",
    "city": "Milltown",
    "number_of_records": "1",
    "order_quantity": "2",
    "sales": "20.00",
    "profit": "5.00",
    "discount": "0",
    "shipping_cost": "1.50",
    "unit_price": "10.00",
    "ship_mode": "Parcel",
    "notes": None,
}

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_EXTRA_TYPES = {"received_at": _TIMESTAMP_TYPE, "issued_at": _TIMESTAMP_TYPE}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_line(**overrides) -> dict:
    """Build a raw order line from valid defaults and the given overrides."""
    return _VALID_LINE | overrides


def make_delivery_line(
    delivery_id: int, line_no: int, received_at=utc(2024, 3, 6), **overrides
) -> dict:
    keys = {"delivery_id": delivery_id, "line_no": line_no, "received_at": received_at}
    return keys | make_line(**overrides)


def make_correction_line(
    correction_id: int, line_no: int, issued_at: datetime, **overrides
) -> dict:
    keys = {"correction_id": correction_id, "line_no": line_no, "issued_at": issued_at}
    return keys | make_line(**overrides)


def arrow(rows: list[dict]) -> pa.Table:
    """Convert raw order lines to an Arrow table with string-typed source columns."""
    types = dict.fromkeys(SOURCE_COLUMNS, pa.string()) | _EXTRA_TYPES
    names = rows[0] if rows else SOURCE_COLUMNS
    return pa.table(
        {n: pa.array([row[n] for row in rows], types.get(n)) for n in names}
    )


def make_raw_df(spark, rows: list[dict]):
    return spark.createDataFrame(arrow(rows))


def silver(spark, rows: list[dict]):
    return clean_lines(make_raw_df(spark, rows))


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def csv_record(cells) -> str:
    def format_field(cell: str | None) -> str:
        if cell is not None and ("," in cell or '"' in cell):
            return '"' + cell.replace('"', '\\"') + '"'
        return cell or ""

    return ",".join(map(format_field, cells))


def make_csv_lines(rows: list[dict], headers=SOURCE_HEADERS) -> list[str]:
    """Format rows as the lines of a CSV export with the given headers."""
    records = ([row.get(column_name(header)) for header in headers] for row in rows)
    return [csv_record(headers), *map(csv_record, records)]


def write_bronze_export(lake, rows: list[dict]) -> None:
    """Write rows as the lake's single bronze CSV export, overwriting the previous one."""
    bronze_dir = Path(lake.bronze_folder)
    bronze_dir.mkdir(parents=True, exist_ok=True)
    (bronze_dir / "sales.csv").write_text("\n".join(make_csv_lines(rows)))


def csv_lines(files: dict[int, list[str]]) -> pa.Table:
    """Convert CSV exports to an Arrow table with one row per line."""
    return pa.Table.from_pylist(
        [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ]
    )


def collect_column(df, name: str) -> list:
    """Collect one column's values into a list, preserving row order."""
    return [row[name] for row in df.collect()]


def list_data_files(table, subdir: str = "") -> set[Path]:
    """List the Parquet files of a stored table, optionally limited to one subdirectory."""
    return set(Path(table.path, subdir).rglob("part-*"))
