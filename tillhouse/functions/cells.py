"""Safe casting and type inference for raw values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, coalesce, lit, when
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from tillhouse.functions.dates import UTC_DAY

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
_NUMBER_PATTERN = r"^(?i)\s*([+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|infinity)|nan)\s*$"
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d$"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"

# One bit per inferable column type, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def try_cast_sql(expr: str, source_type: DataType, target_type: str) -> str:
    """Build SQL that casts ``expr`` to ``date``, ``int`` or ``double``, or null if invalid."""
    if target_type == "date" and isinstance(source_type, TimestampType):
        return UTC_DAY.format(expr)
    if target_type == "date" and isinstance(source_type, NumericType):
        return f"try_cast(string({expr}) AS date)"
    if target_type == "int" and isinstance(source_type, StringType):
        # A failed integer cast throws internally, which costs about 100x this regex check.
        return f"if({expr} RLIKE r'{_INTEGER_PATTERN}', try_cast({expr} AS int), NULL)"
    return f"try_cast({expr} AS {target_type})"


def expand_struct_once(struct_sql: str) -> Column:
    """Expand a SQL struct expression into columns that are evaluated once per row.

    Catalyst inlines a projected expression into every predicate that references it, so a value is
    reparsed for each predicate. It does not inline through a generator.
    """
    return F.expr(f"inline(array({struct_sql}))")


def _bits(*type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in type_names)


def possible_types(text: Column) -> Column:
    """Return a bitmask of the types a string value can be parsed as, or null for null input."""

    def is_parseable(pattern: str, target_type: str) -> Column:
        return text.rlike(pattern) & text.try_cast(target_type).isNotNull()

    integer_bits = (
        when(
            text.try_cast("double").between(-(2**31), 2**31 - 1), _bits("int", "bigint")
        )
        .when(text.try_cast("bigint").isNotNull(), _bits("bigint"))
        .otherwise(0)
    )
    # Run the cheap checks first, so most values need at most one regex evaluation.
    is_word = (text >= "A") & ~text.substr(1, 1).isin(*"IiNn")
    return (
        when(is_word, 0)
        .when(
            ~text.contains(".") & text.rlike(_INTEGER_PATTERN),
            integer_bits + _bits("double"),
        )
        .when(text.rlike(_NUMBER_PATTERN), _bits("double"))
        .when(is_parseable(_DATE_PATTERN, "date"), _bits("date", "timestamp"))
        .when(is_parseable(_TIMESTAMP_PATTERN, "date"), _bits("timestamp"))
        .when(text.isNotNull(), 0)
    )


def infer_type(text: Column) -> Column:
    """Aggregate a column to the narrowest type valid for all non-null values, else ``string``."""
    type_mask = bit_and(possible_types(text))
    candidates = (
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))
