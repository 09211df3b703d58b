"""Sigma clipping: iteratively remove each group's outliers until convergence.

Skewed distributions take dozens of iterations to converge, so one scan per iteration would be
expensive. An iteration only needs the moments of the remaining values, which always form an
interval. Each pass therefore splits a group's interval into a fixed number of bins, and a single
task iterates on the bin moments. This is exact until a clipping bound splits the values of a bin;
only then is another pass run, over the narrower interval.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tillhouse.operators.joins import lookup
from tillhouse.sources.workspace import materialize

BINS = 2**17

# Bounds are inclusive. This relative tolerance stops rounding error from clipping boundary values.
_FLOAT_TOLERANCE = 1e-13

_RESULT_SCHEMA = "low double, high double, steps int, settled boolean, kept_count long, kept_mean double"


def clip_outliers(
    df: DataFrame, group_col: str, value_col: str, sigmas: float = 3.0, bins: int = BINS
) -> DataFrame:
    """Sigma-clip each group of finite values and return statistics from before and after.

    Each iteration removes values more than ``sigmas`` (at least 1) population standard deviations
    from the mean of the remaining values. ``count`` and ``mean`` describe the input, ``steps``
    counts the iterations that removed values, and ``kept_count``, ``kept_mean`` and ``kept_max``
    describe the retained values.
    """
    # Wrap the key in a struct to make the joins null-safe.
    key = struct(group_col).alias("key")
    values = materialize(
        df.groupBy(key, col(value_col).alias("x")).agg(count("*").alias("n"))
    )
    pending = values.groupBy("key").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), lit(0).alias("steps")
    )
    output_schema = (
        f"key {values.schema['key'].dataType.simpleString()}, {_RESULT_SCHEMA}"
    )
    results = None
    while True:
        binned = _compute_bin_moments(values, pending, bins).groupBy("key")
        clipped = materialize(
            binned.applyInArrow(_make_clipping_task(sigmas), output_schema)
        )
        converged = clipped.where("settled")
        pending = clipped.where("NOT settled")
        results = converged if results is None else results.union(converged)
        if pending.isEmpty():
            break
    input_stats = values.groupBy("key").agg(
        expr("sum(n) AS count"), expr("sum(n * x) / sum(n) AS mean")
    )
    return input_stats.join(results, "key").selectExpr(
        "key.*", "count", "mean", "steps", "kept_count", "kept_mean", "high AS kept_max"
    )


def _compute_bin_moments(
    values: DataFrame, intervals: DataFrame, bins: int
) -> DataFrame:
    """Compute the count, range and moments of each bin in each group's interval.

    Moments are taken about the bin's lower edge to avoid catastrophic cancellation, and scaled by
    the bin width so that their squares do not overflow.
    """
    return (
        lookup(values, intervals.select("key", "low", "high", "steps"), ["key"])
        .where("x BETWEEN low AND high")
        .withColumn("width", (col("high") - col("low")) / bins)
        .withColumn(
            "edge", expr("low + width * zeroifnull(floor(try_divide(x - low, width)))")
        )
        .withColumn("offset", expr("zeroifnull(try_divide(x - edge, width))"))
        .groupBy("key", "steps", "width", "edge")
        .agg(
            expr("sum(n) AS n"),
            expr("min(x) AS least"),
            expr("max(x) AS greatest"),
            expr("sum(n * offset) AS offsets"),
            expr("sum(n * offset * offset) AS squares"),
        )
    )


def _make_clipping_task(sigmas: float):
    """Build the Arrow UDF that clips one group's bins. As a closure, it is serialised by value."""

    def clip_bins(table):
        columns = ("n", "edge", "least", "greatest", "offsets", "squares")
        table = table.sort_by("edge")
        remaining = np.array([table[name].to_numpy() for name in columns], dtype=float)
        steps = table["steps"][0].as_py()
        width = table["width"][0].as_py() or 1.0
        while True:
            n, edge, bin_min, bin_max, offsets, squares = remaining
            mean = (
                edge[0]
                + (n * ((edge - edge[0]) / width) + offsets).sum() / n.sum() * width
            )
            shift = (edge - mean) / width
            variance = (squares + 2 * shift * offsets + n * shift**2).sum() / n.sum()
            threshold = sigmas * np.sqrt(max(variance, 0.0)) * width
            threshold += (threshold + abs(mean)) * _FLOAT_TOLERANCE
            low = max(bin_min[0], mean - threshold)
            high = min(bin_max[-1], mean + threshold)
            in_bounds = (bin_min >= low) & (bin_max <= high)
            converged = bool(in_bounds.all())
            steps += not converged
            if converged or not (in_bounds | (bin_max < low) | (bin_min > high)).all():
                break
            if in_bounds.sum() == 1:
                # Re-bin: the bin may be so much wider than its values that their squares underflow.
                low = bin_min[in_bounds][0]
                high = bin_max[in_bounds][0]
                break
            remaining = remaining[:, in_bounds]
        return pa.table(
            {
                "key": table["key"][:1],
                "low": [low],
                "high": [high],
                "steps": pa.array([steps], pa.int32()),
                "settled": [converged],
                "kept_count": [int(n.sum())],
                "kept_mean": [mean],
            }
        )

    return clip_bins
