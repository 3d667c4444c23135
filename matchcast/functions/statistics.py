"""Aggregate expressions for error metrics and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the per-row squared error."""
    error = predicted.cast("double") - actual
    return error * error


def mse(actual: Column, predicted: Column) -> Column:
    """Return the unweighted mean squared error."""
    return F.avg(squared_error(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the unweighted mean absolute error."""
    return F.avg(F.abs(predicted.cast("double") - actual))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, or null if the total weight is zero or null."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def has_variation(value: Column) -> Column:
    """Check that the group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation coefficient, or null if either column is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_variation(x) & has_variation(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
