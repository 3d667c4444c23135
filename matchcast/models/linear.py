"""Linear models: Poisson regression for goal rates and ordinary least squares."""

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.functions.statistics import has_variation
from matchcast.operators.features import LABELS, NETWORK_INPUTS
from matchcast.session import get_iteration_partitions, map_concurrently
from matchcast.settings import SIDES
from matchcast.sources.scratch import materialize_measured

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_DEPENDENCE_TOLERANCE = 1e-11


def fit_goal_rates(training_df: DataFrame) -> dict[str, Column]:
    """Fit a Poisson regression on the network inputs and return each side's expected goals."""
    spark = training_df.sparkSession
    projected_df = training_df.select(*NETWORK_INPUTS, *LABELS)
    materialized_df, metrics = materialize_measured(projected_df, rows=F.count("*"))
    if not metrics["rows"]:
        raise InputError("there are no matches to fit goal rates on")
    partitioned_df = materialized_df.repartition(
        get_iteration_partitions(spark, metrics["rows"], 1 / len(SIDES))
    )
    features_df = VectorAssembler(
        inputCols=NETWORK_INPUTS, outputCol="features"
    ).transform(partitioned_df)

    def fit_side(side: str) -> Column:
        model = GeneralizedLinearRegression(
            family="poisson",
            link="log",
            labelCol=f"{side}_score",
            regParam=0.0,
            maxIter=100,
        ).fit(features_df)
        return F.exp(
            _linear_predictor(
                model.intercept, model.coefficients.toArray(), NETWORK_INPUTS
            )
        )

    return map_concurrently(spark, fit_side, SIDES)


def outcome_chances(home_mean_col: str, away_mean_col: str) -> Column:
    """Return a struct of `p_home`, `p_draw` and `p_away`, assuming independent Poisson scores."""

    @F.pandas_udf("p_home double, p_draw double, p_away double")
    def poisson_outcomes(home: pd.Series, away: pd.Series) -> pd.DataFrame:
        means = np.sort(np.maximum([home, away], np.finfo(float).tiny), axis=0)
        # The underdog's probability mass beyond ten standard deviations is negligible.
        max_underdog_mean = means[0].max(initial=0.0)
        max_goals = (
            math.ceil(max_underdog_mean + 10 * math.sqrt(max_underdog_mean)) + 20
        )
        p_upset, p_draw, favourite_cdf = np.zeros((3, len(home)))
        for goals in range(max_goals + 1):
            underdog_pmf, favourite_pmf = np.exp(
                goals * np.log(means) - means - math.lgamma(goals + 1)
            )
            p_upset += underdog_pmf * favourite_cdf
            p_draw += underdog_pmf * favourite_pmf
            favourite_cdf += favourite_pmf
        p_favourite = np.maximum(1 - p_upset - p_draw, 0.0)
        p_home, p_away = np.where(
            home < away, [p_upset, p_favourite], [p_favourite, p_upset]
        )
        return pd.DataFrame({"p_home": p_home, "p_draw": p_draw, "p_away": p_away})

    return poisson_outcomes(home_mean_col, away_mean_col)


def fit_least_squares(
    training_df: DataFrame, feature_cols: list[str], label_col: str
) -> Column:
    """Fit OLS with an intercept and return the prediction, or null if the solution is not unique.

    The fit needs a single aggregation of covariances. MLlib's solver is not used because it returns
    an arbitrary solution when the system is rank deficient.
    """
    columns = [*feature_cols, label_col]
    means, covariances, variation_flags = training_df.agg(
        F.array(*[F.avg(name) for name in columns]),
        F.array(
            *[F.covar_pop(left, right) for left in feature_cols for right in columns]
        ),
        F.array(*[has_variation(F.col(name)) for name in feature_cols]),
    ).first()
    null_prediction = F.lit(None).cast("double")
    if not all(variation_flags):
        return null_prediction
    covariances = np.reshape(covariances, (len(feature_cols), len(columns)))
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    stddevs = np.sqrt(cov_xx.diagonal())
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _DEPENDENCE_TOLERANCE
    ):
        return null_prediction
    coefficients = np.linalg.solve(cov_xx, cov_xy)
    return _linear_predictor(
        means[-1] - coefficients @ means[:-1], coefficients, feature_cols
    )


def fit_lines(
    df: DataFrame, group_col: str, x: Column, y: Column, min_rows: int
) -> DataFrame:
    """Fit a linear regression of `y` on `x` per group and return its slope, intercept and MSE.

    The fit uses only aggregates, so skewed groups are partially aggregated in every task. It is
    null for a group with fewer than `min_rows` rows or a constant `x`.
    """
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    fit_exprs = {
        "slope": slope,
        "intercept": F.avg(y) - slope * F.avg(x),
        "mse": F.greatest(F.var_pop(y) - slope * F.covar_pop(x, y), F.lit(0.0)),
    }
    can_fit = (F.count("*") >= min_rows) & has_variation(x)
    return df.groupBy(group_col).agg(
        F.count("*").alias("rows"),
        *[F.when(can_fit, expr).alias(name) for name, expr in fit_exprs.items()],
    )


def _linear_predictor(
    intercept: float, coefficients: np.ndarray, feature_cols: list[str]
) -> Column:
    terms = (
        F.col(name) * float(coef)
        for name, coef in zip(feature_cols, coefficients, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
