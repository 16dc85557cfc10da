"""Least-squares regression of fuel efficiency, with one intercept per weather condition and shared slopes.

Within a condition the intercept drops out, so the slopes follow from pooled covariances. The fit is
exact after one pass over the readings, for any number of conditions.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.lookup import Lookup
from eventlake.session import materialize

PREDICTORS = ("temperature", "tire_pressure")
TARGET = "fuel_efficiency"


def fit_fuel_model(train_df: DataFrame) -> DataFrame:
    """Fit ``weather_condition, intercept, slopes``. The null-condition row is the fallback for unseen conditions."""
    variables = (*PREDICTORS, TARGET)
    pairs = {f"{a}_by_{b}": (a, b) for a in PREDICTORS for b in variables}
    has_variance = {
        name: (F.min(name) != F.max(name)).cast("int") for name in variables
    }
    groups = materialize(
        train_df.groupBy("weather_condition").agg(
            F.count("*").alias("readings"),
            *(F.avg(name).alias(name) for name in variables),
            *(
                (
                    F.covar_pop(a, b) * F.count("*") * has_variance[a] * has_variance[b]
                ).alias(name)
                for name, (a, b) in pairs.items()
            ),
        )
    )
    pooled_scatter = groups.agg(*(F.zeroifnull(F.sum(name)) for name in pairs)).first()
    slopes = _solve_normal_equations(
        np.array(pooled_scatter).reshape(len(PREDICTORS), -1)
    )

    intercept = F.col(TARGET) - sum(
        F.col(name) * slope for name, slope in zip(PREDICTORS, slopes)
    )
    per_condition = groups.select("weather_condition", intercept.alias("intercept"))
    fallback = groups.agg(
        F.zeroifnull(F.sum(intercept * F.col("readings")) / F.sum("readings")).alias(
            "intercept"
        )
    )
    return per_condition.unionByName(fallback, allowMissingColumns=True).withColumn(
        "slopes", F.lit(slopes)
    )


def _solve_normal_equations(scatter: np.ndarray) -> list[float]:
    """Solve the normal equations with standardised predictors. A constant predictor gets slope 0."""
    gram, moments = scatter[:, :-1], scatter[:, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), moments / scale, rcond=1e-10)[0]
        / scale
    ).tolist()


def predict_fuel(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_fuel`` to readings that have a temperature and a pressure."""
    fallback = model.where(F.col("weather_condition").isNull()).first()
    intercepts = Lookup(
        model.select("weather_condition", "intercept"), ["weather_condition"]
    )
    predicted = F.coalesce("intercept", F.lit(fallback.intercept)) + sum(
        F.col(name) * slope for name, slope in zip(PREDICTORS, fallback.slopes)
    )
    return (
        intercepts.join(readings, "left")
        .withColumn("predicted_fuel", predicted)
        .drop("intercept")
    )
