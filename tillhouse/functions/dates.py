"""Date expressions that are independent of the session time zone and date parser settings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, regexp_replace, when

from tillhouse.functions.text import text_array

# SQL template that converts a timestamp to its UTC date.
UTC_DAY = "date_from_unix_date(int(floor(unix_seconds({}) / 86400)))"

# Month names displayed on the dashboard, January to December.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


@dataclass(frozen=True)
class DateStyle:
    """A named date format.

    ``pattern`` is a Java regular expression with the named groups year, month and day. If it is
    omitted, Spark's built-in ``yyyy-M-d`` cast is used.
    """

    name: str
    pattern: str | None = None

    def read(self, text: Column) -> Column:
        """The day that the text names in this style; null if it does not fit or does not exist."""
        if self.pattern is None:
            return text.try_cast("date")
        anchored_pattern = rf"^\s*(?:{self.pattern})\s*$"
        iso_text = regexp_replace(text, anchored_pattern, "${year}-${month}-${day}")
        return when(text.rlike(anchored_pattern), iso_text.try_cast("date"))


ISO = DateStyle("iso")
US = DateStyle("us", r"(?<month>\d{1,2})/(?<day>\d{1,2})/(?<year>\d{4})")
DOTTED = DateStyle("dotted", r"(?<day>\d{1,2})\.(?<month>\d{1,2})\.(?<year>\d{4})")


def parse_date(text: Column, styles: Sequence[DateStyle]) -> Column:
    """Parse a date using the first matching format."""
    return coalesce(*(style.read(text) for style in styles))


def date_style(text: Column, styles: Sequence[DateStyle]) -> Column:
    """Return the name of the first format that parses the text."""
    return coalesce(
        *(when(style.read(text).isNotNull(), style.name) for style in styles)
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(UTC_DAY.format(timestamp_col))


def month_index() -> Column:
    """Combine the year and month columns into a consecutive month index."""
    return expr("year * 12 + month - 1")


def month_start() -> Column:
    """Return the first day of the month given by the year and month columns."""
    return expr("make_date(year, month, 1)")


def month_name(month_col: str) -> Column:
    """Return the dashboard display name for a month number from 1 to 12."""
    return expr(f"element_at({text_array(MONTH_NAMES)}, {month_col})")
