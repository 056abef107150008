"""Numeric helpers: passenger rounding, exact variance and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, rint, sqrt, try_divide, when

_ZERO_TOLERANCE = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero floating-point noise, such as the result of ``sin(pi)``, with 0."""
    return when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)


def round_passengers(estimate_col: str) -> Column:
    """Round to the nearest integer, with ties to even."""
    return rint(estimate_col).cast("long")


def truncate_passengers(estimate_col: str) -> Column:
    """Truncate toward zero to an integer."""
    return col(estimate_col).cast("long")


def null_safe_sum(count_col: str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(count_col), lit(0))


def exact_square(value: Column) -> Column:
    """Square an integer as a decimal, so that sums of squares lose no precision."""
    decimal_value = value.cast("decimal(19, 0)")
    return decimal_value * decimal_value


def scaled_variance(total: Column, sum_squares: Column, count: Column) -> Column:
    """Return the exact population variance of ``count`` integers, scaled by ``count`` squared."""
    return sum_squares * count - exact_square(total)


def population_std(total: Column, sum_squares: Column, count: Column) -> Column:
    """Compute the standard deviation of ``count`` integers from their sum and sum of squares.

    Zeros affect neither sum, so a sparse series does not need to be zero-filled.
    """
    return try_divide(sqrt(scaled_variance(total, sum_squares, count)), count)


def mean_absolute_error(prediction_col: str) -> Column:
    """Return an aggregate expression for the MAE against the ``ridership`` column."""
    return avg(F.abs(col(prediction_col) - col("ridership")))


def root_mean_squared_error(prediction_col: str) -> Column:
    """Return an aggregate expression for the RMSE against the ``ridership`` column."""
    return sqrt(avg(F.pow(col(prediction_col) - col("ridership"), 2)))
