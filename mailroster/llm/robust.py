"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

Follows the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), with one deterministic start and
the regularised covariance of Boudt et al. (2020). Each step is one aggregation over all rows. It sums their
moments in narrow distance bins, so no group is ever sorted or collected, regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, least, lit, log, median, rint

from mailroster.operators.joins import lookup
from mailroster.session import materialize

# Squared distances within one bin differ by about 3%.
_BINS_PER_LOG_UNIT = 32
_MEDIAN_STEPS_PER_SPREAD = 8
_LOG_DETERMINANT_TOLERANCE = 0.02


def fit_mcd(
    points_df: DataFrame,
    min_stddevs: Sequence[float],
    support: float,
    max_steps: int = 20,
) -> DataFrame:
    """Fit an MCD estimate per ``group`` on the most concentrated ``support`` fraction of its vectors ``x``.

    Returns ``group``, ``centre``, ``precision`` (the inverse covariance, row-major) and ``log_determinant``. The
    squares of ``min_stddevs`` are added to the variances, so that a value shared by most rows, such as 0,
    does not give all other values an infinite distance. Stops early once every group's determinant has converged.
    """
    estimates_df = materialize(_initial_median_estimate(points_df, min_stddevs))
    for step in range(max_steps):
        previous_df = estimates_df
        estimates_df = materialize(
            _run_concentration_step(
                lookup(points_df, previous_df, "group", "inner"), min_stddevs, support
            )
        )
        if (
            step
            and estimates_df.filter(col("gain") > _LOG_DETERMINANT_TOLERANCE).isEmpty()
        ):
            break
    return estimates_df.drop("gain")


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half = value / 2
    powers = (dof / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _initial_median_estimate(
    points_df: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Start from the medians and a diagonal covariance. Values are rounded to keep each median's histogram small."""
    bin_widths = [stddev / _MEDIAN_STEPS_PER_SPREAD for stddev in min_stddevs]
    medians = [
        median(rint(col("x")[i] / width)) * width for i, width in enumerate(bin_widths)
    ]
    dims = range(len(min_stddevs))
    precision = lit([(i == j) / min_stddevs[i] ** 2 for i, j in product(dims, dims)])
    centres_df = points_df.groupBy("group").agg(array(*medians).alias("centre"))
    return centres_df.withColumns(
        {"precision": precision, "log_determinant": lit(math.inf)}
    )


def _run_concentration_step(
    joined_df: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Refit the estimates on the nearest rows. The distance bin at the cutoff gets a fractional weight."""
    n_dims = len(min_stddevs)
    dims = range(n_dims)
    moments = {"n": "1", **{f"m{i}": f"x[{i}]" for i in dims}}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(dims, 2)
    }
    distance_bin = floor(
        log(squared_distance(n_dims) + 1e-3) * _BINS_PER_LOG_UNIT
    ).alias("shell")
    bins_df = joined_df.groupBy(
        "group", col("log_determinant").alias("earlier"), distance_bin
    ).agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()))
    group_window = Window.partitionBy("group")
    n_remaining = (
        support * F.sum("n").over(group_window)
        - F.sum("n").over(group_window.orderBy("shell"))
        + col("n")
    )
    nearest_df = bins_df.withColumn(
        "weight", least(lit(1.0), n_remaining / col("n"))
    ).filter("weight > 0")
    sums_df = nearest_df.groupBy("group", "earlier").agg(
        *(F.expr(f"sum(weight * {name}) AS {name}") for name in moments)
    )

    # Correct for truncation: the nearest rows of a normal distribution underestimate its variance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    covariance = ", ".join(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} / n - m{i} * m{j} / n / n) + {(i == j) * min_stddevs[i] ** 2}D"
        for i, j in product(dims, dims)
    )
    centre = f"array({', '.join(f'm{i} / n' for i in dims)}) AS centre"
    swept_df = sums_df.selectExpr(
        "group", "earlier", centre, f"{_sweep(f'array({covariance})', n_dims)} AS swept"
    )
    return swept_df.selectExpr(
        "group",
        "centre",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_determinant",
        "earlier - swept.log_determinant AS gain",
    )


def _sweep(matrix: str, size: int) -> str:
    """Build SQL for a positive definite matrix's negated inverse and log determinant, using the sweep operator."""
    row = f"int(n div {size})"
    column = f"n % {size}"
    pivot = f"state.cells[k * {size + 1}]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', {matrix}, 'log_determinant', 0D),
        (state, k) -> named_struct(
            'cells', transform(state.cells, (cell, n) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / cell
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - state.cells[{row} * {size} + k] * state.cells[k * {size} + {column}] / {pivot} END),
            'log_determinant', state.log_determinant + ln({pivot})))"""
