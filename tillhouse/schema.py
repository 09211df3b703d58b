"""Order line column names, headers and data types.

Code uses snake_case names (``order_id``). CSV exports and stored tables use the headers that
report users know (``Order ID``). This module converts between the two.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

# CSV export headers, in standard column order.
REQUIRED_HEADERS = (
    "Order ID",
    "Order Date",
    "Ship Date",
    "Customer Name",
    "Customer Age",
    "Customer Segment",
    "Product Name",
    "Product Category",
    "Product Sub-Category",
    "Product Base Margin",
    "Region",
    "State",
    "City",
    "Number of Records",
    "Order Quantity",
    "Sales",
    "Profit",
    "Discount",
    "Shipping Cost",
    "Unit Price",
)
OPTIONAL_HEADERS = ("Ship Mode", "Notes")
SOURCE_HEADERS = REQUIRED_HEADERS + OPTIONAL_HEADERS

# Stored headers of the columns derived in the silver and gold layers.
DERIVED_HEADERS = (
    "Year",
    "Month",
    "Quarter",
    "Total Sales",
    "Total Profit",
    "Total Quantity",
    "Quantity",
    "Cantidad Vendida",
    "Ranking",
    "Orders",
    "Average Ticket",
    "Units Sold",
    "Customers",
)


def column_name(header: str) -> str:
    """Convert a header to snake_case, e.g. ``Product Sub-Category`` to ``product_sub_category``."""
    return re.sub(r"[ -]", "_", header.lower())


REQUIRED_COLUMNS = tuple(map(column_name, REQUIRED_HEADERS))
SOURCE_COLUMNS = tuple(map(column_name, SOURCE_HEADERS))
COLUMN_TO_HEADER = {
    column_name(header): header for header in SOURCE_HEADERS + DERIVED_HEADERS
}
HEADER_TO_COLUMN = {header: name for name, header in COLUMN_TO_HEADER.items()}

# Silver-layer data types of all non-string columns.
COLUMN_TYPES = {
    "order_date": "date",
    "ship_date": "date",
    "number_of_records": "int",
    "order_quantity": "int",
    "customer_age": "double",
    "discount": "double",
    "product_base_margin": "double",
    "profit": "double",
    "sales": "double",
    "shipping_cost": "double",
    "unit_price": "double",
}

MONTH_KEY = ("year", "month")

# Deduplication keys: uploads may be redelivered, so rows that share a key are the same line.
DELIVERY_LINE_KEY = ("delivery_id", "line_no")
CORRECTION_LINE_KEY = ("correction_id", "line_no")

_SOURCE_FIELDS = ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
DELIVERY_SCHEMA = (
    f"delivery_id bigint, line_no bigint, received_at timestamp, {_SOURCE_FIELDS}"
)
CORRECTION_SCHEMA = (
    f"correction_id bigint, line_no bigint, issued_at timestamp, {_SOURCE_FIELDS}"
)


class MissingColumnsError(ValueError):
    """Raised when a table of order lines is missing required columns."""


def require_source_columns(columns: Iterable[str]) -> None:
    """Raise a single ``MissingColumnsError`` listing any missing required columns."""
    present = {name.lower() for name in columns}
    missing = [name for name in REQUIRED_COLUMNS if name not in present]
    if missing:
        raise MissingColumnsError(
            f"The order lines lack required columns: {', '.join(missing)}"
        )


def header(name: str) -> str:
    """Return the stored header for a column, or the name itself if it has no mapping."""
    return COLUMN_TO_HEADER.get(name, name)


def to_headers(df: DataFrame) -> DataFrame:
    """Rename known columns to their headers, leaving other columns unchanged."""
    return df.toDF(*map(header, df.columns))


def from_headers(df: DataFrame) -> DataFrame:
    """Rename known headers to their snake_case names, leaving other columns unchanged."""
    return df.toDF(*(HEADER_TO_COLUMN.get(name, name) for name in df.columns))
