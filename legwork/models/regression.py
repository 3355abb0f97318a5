"""Two-feature least squares as a single-pass aggregate, so that any number of groups can be fitted at once."""

from pyspark.sql import Column, Row
from pyspark.sql.functions import avg, col, count, covar_pop, lit, try_divide, var_pop

from legwork.functions.columns import ColumnOrName, named_struct

# Keeps the normal equations solvable when a feature is constant.
_JITTER = 1e-9


def fit_linear_regression(
    target: ColumnOrName, x1: ColumnOrName, x2: ColumnOrName, *, stiffness: float = 0.0
) -> Column:
    """Return an aggregate that regresses ``target`` on two non-null features. Its fields are null for empty input.

    ``stiffness`` is a ridge penalty on the slopes, in squared feature units. It doesn't scale with
    the row count, so it only shrinks the slopes of groups whose features have little variance.
    """
    penalty = try_divide(lit(stiffness), count(target)) + _JITTER
    var_x1, var_x2 = (
        var_pop(feature) * (1 + _JITTER) + penalty for feature in (x1, x2)
    )
    cov_x1_x2 = covar_pop(x1, x2)
    cov_target_x1 = covar_pop(target, x1)
    cov_target_x2 = covar_pop(target, x2)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    first_slope = (cov_target_x1 * var_x2 - cov_target_x2 * cov_x1_x2) / determinant
    second_slope = (cov_target_x2 * var_x1 - cov_target_x1 * cov_x1_x2) / determinant
    intercept = avg(target) - first_slope * avg(x1) - second_slope * avg(x2)
    return named_struct(
        level=intercept, first_slope=first_slope, second_slope=second_slope
    )


def predict_linear(coefficients: Column | Row, x1: str, x2: str) -> Column:
    """Predict using coefficients from :func:`fit_linear_regression`, given as a column or as a collected row."""
    return (
        col(x1) * coefficients["first_slope"]
        + col(x2) * coefficients["second_slope"]
        + coefficients["level"]
    )
