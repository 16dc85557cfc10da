"""Two-way fixed effects: model fuel efficiency as the sum of a car effect and a weather effect.

Given the weather effects, each car's effect is a simple mean. That leaves one equation per condition, solved by
conjugate gradients. Cars and conditions both stay distributed, and only a few sums per step are collected. Join
strategies are left to adaptive query execution (AQE), which broadcasts a small side or else splits skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.lookup import Lookup
from eventlake.session import materialize

MAX_STEPS = 500

_TOLERANCE = 1e-12
_CONDITION_COLUMN = "weather_condition"


def car_weather_effects(readings: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Return ``readings``, ``fuel_avg``, both effects and their sum ``fitted_fuel`` for each car and condition.

    The weather effects average 0 over all readings, so a car's effect is its efficiency in average weather.
    Raises ``ArithmeticError`` if the solver hasn't converged after ``max_steps``.
    """
    valid_readings = readings.dropna(
        subset=["car_id", _CONDITION_COLUMN, "fuel_efficiency"]
    )
    cells = materialize(
        valid_readings.groupBy("car_id", _CONDITION_COLUMN).agg(
            F.count("*").alias("readings"), F.avg("fuel_efficiency").alias("fuel_avg")
        )
    )
    with_weather = Lookup(
        _solve_weather_effects(cells, max_steps), [_CONDITION_COLUMN]
    ).join(cells)
    car_effects = _car_means(
        with_weather, F.col("fuel_avg") - F.col("weather_effect"), "car_effect"
    )
    fitted = (F.col("car_effect") + F.col("weather_effect")).alias("fitted_fuel")
    with_effects = Lookup(car_effects, ["car_id"]).join(with_weather)
    return with_effects.select(*cells.columns, fitted, "car_effect", "weather_effect")


def _car_means(cells: DataFrame, value: Column, output_col: str) -> DataFrame:
    return cells.groupBy("car_id").agg(
        (F.sum(F.col("readings") * value) / F.sum("readings")).alias(output_col)
    )


def _with_car_mean(
    cells: DataFrame, cell_values: DataFrame, value_col: str
) -> DataFrame:
    # A derived join key forces a new shuffle of the means, which AQE needs in order to split a skewed car_id.
    means = _car_means(cell_values, F.col(value_col), "car_mean").select(
        F.struct("car_id").alias("car"), "car_mean"
    )
    return cells.join(means, F.struct("car_id") == F.col("car"))


def _solve_weather_effects(cells: DataFrame, max_steps: int) -> DataFrame:
    """Solve a singular but consistent system, preconditioned by each condition's number of readings."""
    readings, weight, effect, residual, direction, product = map(
        F.col,
        ("readings", "weight", "weather_effect", "residual", "direction", "product"),
    )
    initial_residual = F.sum(readings * (F.col("fuel_avg") - F.col("car_mean")))
    by_condition = _with_car_mean(cells, cells, "fuel_avg").groupBy(_CONDITION_COLUMN)
    state = materialize(
        by_condition.agg(
            F.sum(readings).alias("weight"), initial_residual.alias("residual")
        )
    )
    state = state.withColumns(
        {"weather_effect": F.lit(0.0), "direction": residual / weight}
    )
    state_aggs = [F.max(name).alias(name) for name in state.columns[1:]]
    dot_terms = (
        residual**2 / weight,
        direction * product,
        direction**2 * weight,
        residual * product / weight,
    )
    dot_products = [
        F.zeroifnull(F.sum(term)) for term in (*dot_terms, product**2 / weight)
    ]

    error_threshold = None
    for _ in range(max_steps):
        with_mean_direction = _with_car_mean(
            cells, cells.join(state, _CONDITION_COLUMN), "direction"
        )
        absorbed = with_mean_direction.select(
            _CONDITION_COLUMN, (readings * F.col("car_mean")).alias("absorbed")
        )
        merged = state.unionByName(absorbed, allowMissingColumns=True).groupBy(
            _CONDITION_COLUMN
        )
        state = materialize(
            merged.agg(
                *state_aggs,
                (F.max(weight * direction) - F.sum("absorbed")).alias("product"),
            )
        )
        error, curvature, direction_norm_sq, cross_term, product_norm_sq = state.agg(
            *dot_products
        ).first()
        error_threshold = error_threshold or _TOLERANCE**2 * max(error, 1.0)
        # Near-zero curvature means only noise along a constant shift remains, which the car effects absorb.
        if error <= error_threshold or curvature <= _TOLERANCE * direction_norm_sq:
            return state.select(_CONDITION_COLUMN, effect)
        step = error / curvature
        next_error = max(error - 2 * step * cross_term + step**2 * product_norm_sq, 0.0)
        state = state.withColumns(
            {
                "weather_effect": effect + step * direction,
                "residual": residual - step * product,
            }
        )
        state = state.withColumn(
            "direction", residual / weight + next_error / error * direction
        ).drop("product")
    raise ArithmeticError(
        f"The weather effects haven't converged after {max_steps} steps"
    )
