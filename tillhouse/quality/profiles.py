"""Profile a new dataset: file structure, raw column statistics and type cast results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tillhouse.functions.cells import try_cast_sql
from tillhouse.functions.csv_text import is_blank
from tillhouse.operators.cleaning import validate_lines
from tillhouse.schema import COLUMN_TYPES, require_source_columns
from tillhouse.sources.headers import find_headers, parse_records
from tillhouse.sources.inputs import read_bronze, read_input


def audit_files(lines: DataFrame) -> DataFrame:
    """Report the expected load result for each file in a table of CSV lines.

    Returns each file's missing required columns and counts of its records, those with fewer or
    more fields than the header and, for accepted files, those that would reach silver.
    """
    headers = find_headers(lines)
    layouts = headers.layouts().select(
        "file_id", "indexes", array_size("names").alias("width")
    )
    non_blank_lines = headers.attach(lines.where(~is_blank("line_text")), layouts)

    # These rows include the header line, but it never counts as short, long or clean.
    counts = (
        validate_lines(
            parse_records(non_blank_lines, keep=["file_id", "field_count", "width"])
        )
        .groupBy("file_id")
        .agg(
            expr("count(*) - 1 AS records"),
            expr("count_if(field_count < width) AS short_records"),
            expr("count_if(field_count > width) AS long_records"),
            expr("count_if(is_clean) AS clean_lines"),
        )
    )
    return headers.files.join(counts, "file_id", "left").select(
        "file_id",
        "accepted",
        "missing_columns",
        *(
            zeroifnull(name).alias(name)
            for name in ("records", "short_records", "long_records")
        ),
        when(col("accepted"), col("clean_lines")).alias("clean_lines"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count, length range and most frequent value.

    All columns are cast to string and profiled in one scan. Values are counted map-side, so a
    heavily skewed value is shuffled only once per task.
    """
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    values = expr(f"array({', '.join(f'string({name})' for name in renamed.columns)})")
    column_indexes = df.sparkSession.range(len(df.columns), numPartitions=1)
    return (
        renamed.select(posexplode(values).alias("index", "value"))
        .groupBy("index", "value")
        .agg(count("*").alias("cells"))
        .union(column_indexes.selectExpr("int(id)", "NULL", "0"))
        .groupBy("index")
        .agg(
            expr("sum(if(value IS NULL, cells, 0)) AS null_cells"),
            expr("count(value) AS distinct_values"),
            expr("min(length(value)) AS min_length"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(if(value IS NULL, NULL, struct(-cells, value))).value AS top_value"
            ),
            expr("max(if(value IS NULL, 0, cells)) AS top_count"),
        )
        .select(get(lit(df.columns), "index").alias("column_name"), "*")
        .drop("index")
    )


def profile_casts(bronze: DataFrame) -> DataFrame:
    """Count the null, unparseable, NaN and successfully cast values in each typed column."""
    require_source_columns(bronze.columns)
    raw = bronze.select(*COLUMN_TYPES).toDF(*COLUMN_TYPES)
    cast_exprs = {
        f"read_{name}": expr(try_cast_sql(name, raw.schema[name].dataType, target_type))
        for name, target_type in COLUMN_TYPES.items()
    }

    def count_cast_results(name: str, target_type: str) -> Column:
        nan_count_sql = (
            f"count_if(isnan(read_{name}))" if target_type == "double" else "0L"
        )
        return expr(f"""struct(
                '{name}' AS column_name,
                '{target_type}' AS target_type,
                count(*) - count({name}) AS null_cells,
                count({name}) - count(read_{name}) AS unreadable_cells,
                {nan_count_sql} AS nan_cells,
                count(read_{name}) - {nan_count_sql} AS readable_cells
            )""")

    stats = array(*(count_cast_results(*column) for column in COLUMN_TYPES.items()))
    return (
        raw.withColumns(cast_exprs)
        .agg(stats.alias("columns"))
        .select(inline("columns"))
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every CSV export before loading: missing columns, malformed records, clean lines."""
    return audit_files(read_input(spark, data_dir, "csv_lines"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, distinct values, lengths and the most frequent value."""
    return profile_columns(read_bronze(spark, data_dir))


def cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each typed column that casting silently converts to null."""
    return profile_casts(read_bronze(spark, data_dir))
