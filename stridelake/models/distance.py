"""Correlations and a linear regression between trainer distance and phone motion in the matched readings.

Both need only means and covariances, which Spark aggregates in one numerically stable pass.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    covar_samp,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from stridelake.functions.sensors import (
    AXES,
    has_finite_axes,
    has_valid_distance,
    magnitude,
)
from stridelake.operators.rows import explode_records
from stridelake.sources.lake import Lake

TARGET = "distancefromobject"
PREDICTORS = (*AXES, "magnitude")
COEFFICIENTS = ("intercept", *(f"weight_{name}" for name in PREDICTORS))

# A predictor's relative standard deviation, or a correlation matrix eigenvalue, below this is rounding noise.
_EPSILON = 1e-12


def filter_valid_matches(matches: DataFrame) -> DataFrame:
    """Keep training rows with an in-range distance and finite axes, and add their `magnitude`."""
    return matches.filter(has_valid_distance() & has_finite_axes()).withColumn(
        "magnitude", magnitude()
    )


def _is_non_constant(name: str) -> Column:
    return F.min(name) < F.max(name)


def correlations(matches: DataFrame) -> DataFrame:
    """Compute pairwise sample covariance and Pearson correlation for distance, magnitude and the three axes."""

    def pair_stats(a: str, b: str) -> dict[str, object]:
        covariance = covar_samp(a, b)
        correlation = try_divide(covariance, stddev_samp(a) * stddev_samp(b))
        return {
            "column_a": a,
            "column_b": b,
            "row_count": count("*"),
            "covariance": covariance,
            "correlation": when(_is_non_constant(a) & _is_non_constant(b), correlation),
        }

    return filter_valid_matches(matches).select(
        explode_records(
            pair_stats(a, b) for a, b in combinations((TARGET, "magnitude", *AXES), 2)
        )
    )


def _solve_least_squares(moments: Row) -> list[float | None]:
    """Solve the normal equations for `COEFFICIENTS`. All are None if there is no unique solution."""
    no_fit = [None] * len(COEFFICIENTS)
    if moments["rows"] < len(COEFFICIENTS):
        return no_fit
    covariances = np.array(moments["covariances"]).reshape(len(PREDICTORS), -1)
    predictor_cov = covariances[:, :-1]
    target_cov = covariances[:, -1]
    scales = np.sqrt(np.diag(predictor_cov))
    if (scales <= _EPSILON * np.abs(moments["means"])).any():
        return no_fit
    correlation = predictor_cov / np.outer(scales, scales)
    if np.linalg.eigvalsh(correlation)[0] < _EPSILON:
        return no_fit
    weights = np.linalg.solve(correlation, target_cov / scales) / scales
    return [
        float(moments["target_mean"] - weights @ moments["means"]),
        *weights.tolist(),
    ]


def predicted_distance(coefficients: list[float | None]) -> Column:
    """Build the model's prediction expression over the `PREDICTORS` columns."""
    intercept, *weights = (lit(value).cast("double") for value in coefficients)
    return sum(
        (weight * col(name) for weight, name in zip(weights, PREDICTORS)), intercept
    )


def fit_distance_model(
    lake: Lake, matches: DataFrame, cutoff: int, max_magnitude: float = 20
) -> DataFrame:
    """Regress distance on the phone's axes and magnitude using matches before `cutoff`, and evaluate on the rest.

    Impact spikes above `max_magnitude` are excluded. Returns one row with the coefficients, the train and test set
    sizes, and the test RMSE of the model and of a training-mean baseline. The row is saved as distance_model.
    """
    is_training = col("sensorreadingtime") < cutoff
    valid_matches = filter_valid_matches(matches).filter(
        col("magnitude") <= max_magnitude
    )
    moments = (
        valid_matches.filter(is_training)
        .agg(
            count("*").alias("rows"),
            avg(TARGET).alias("target_mean"),
            array(*map(avg, PREDICTORS)).alias("means"),
            array(
                *(covar_pop(a, b) for a in PREDICTORS for b in (*PREDICTORS, TARGET))
            ).alias("covariances"),
        )
        .first()
    )
    coefficients = _solve_least_squares(moments)

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(col(TARGET) - prediction, 2)))

    model_summary = valid_matches.filter(~is_training).select(
        *(
            lit(value).cast("double").alias(name)
            for name, value in zip(COEFFICIENTS, coefficients)
        ),
        lit(moments["rows"]).cast("long").alias("train_rows"),
        count("*").alias("test_rows"),
        rmse(predicted_distance(coefficients)).alias("test_rmse"),
        rmse(lit(moments["target_mean"]).cast("double")).alias("baseline_rmse"),
    )
    return lake.save("distance_model", model_summary)
