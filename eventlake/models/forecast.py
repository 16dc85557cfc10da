"""Forecast the probability that a car's next trip raises a low-pressure alarm.

The model is a lookup table of alarm rates keyed by two features of the previous trip: whether it alarmed, and how
close its mean pressure was to the threshold. Rates with few examples are shrunk towards their parent group's rate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.fleet.alarms import PRESSURE_THRESHOLD
from eventlake.session import create_small_dataframe

FEATURE_COLUMNS = ("alarmed_before", "pressure_before")
RATES_SCHEMA = "alarmed_before boolean, pressure_before string, probability double, baseline double"

_PRESSURE_LEVELS = ("low", "marginal", "sound")
_PRESSURE_MARGIN = 0.25
_PRIOR_EXAMPLES = 10


def build_trip_examples(
    trips: DataFrame, threshold: float = PRESSURE_THRESHOLD
) -> DataFrame:
    """Return the ``alarmed`` label, the lagged ``FEATURE_COLUMNS`` and ``is_last`` for each trip after a car's first.

    Trips are at least five minutes apart, so a car has at most 288 a day regardless of its event volume.
    """
    car_window = Window.partitionBy("car_id").orderBy("trip_no")
    alarmed = F.col("alarms") > 0
    pressure = F.col("pressure_avg")
    low, marginal, normal = _PRESSURE_LEVELS
    level = (
        F.when(pressure < threshold, low)
        .when(pressure < threshold + _PRESSURE_MARGIN, marginal)
        .otherwise(normal)
    )
    examples = trips.select(
        "car_id",
        "trip_no",
        alarmed.alias("alarmed"),
        F.lag(alarmed).over(car_window).alias("alarmed_before"),
        F.lag(level).over(car_window).alias("pressure_before"),
        F.lead("trip_no").over(car_window).isNull().alias("is_last"),
    )
    return examples.where(F.col("trip_no") > 1)


def fit_alarm_rates(train_df: DataFrame) -> DataFrame:
    """Fit alarm rates, returning one ``RATES_SCHEMA`` row for each of the six feature combinations.

    ``baseline`` is the unsmoothed rate for the same ``alarmed_before``, which the model has to match or beat.
    """
    groups = (
        train_df.rollup(*FEATURE_COLUMNS)
        .agg(F.count_if("alarmed"), F.count("*"))
        .collect()
    )
    counts = {
        (alarmed_before, level): (n_alarmed, n_trips)
        for alarmed_before, level, n_alarmed, n_trips in groups
    }

    def estimate_rate(group: tuple, prior: float, prior_examples: int) -> float:
        n_alarmed, n_trips = counts.get(group, (0, 0))
        return (
            (n_alarmed + prior * prior_examples) / (n_trips + prior_examples)
            if n_trips
            else prior
        )

    overall_rate = estimate_rate((None, None), 0.5, 0)
    rows = []
    for alarmed_before in (False, True):
        baseline = estimate_rate((alarmed_before, None), overall_rate, 0)
        rows += [
            (
                alarmed_before,
                level,
                estimate_rate((alarmed_before, level), baseline, _PRIOR_EXAMPLES),
                baseline,
            )
            for level in _PRESSURE_LEVELS
        ]
    return create_small_dataframe(train_df.sparkSession, rows, RATES_SCHEMA)


def predict_alarms(examples: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``probability`` and ``baseline`` with a broadcast join to the six-row rate table."""
    return examples.join(F.broadcast(rates), list(FEATURE_COLUMNS))
