"""Predict flight time from distance, direction and aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, count, greatest, lit, radians, when

from legwork.functions import geo, times
from legwork.functions.columns import alias_columns, coalesce_zero
from legwork.models.regression import fit_linear_regression, predict_linear
from legwork.operators.lookups import lookup, measure
from legwork.operators.nearby import airport_positions
from legwork.operators.segments import (
    TIMESTAMP_COLUMNS,
    TIME_STRING_COLUMNS,
    deduplicate_segments,
    with_timestamps,
)
from legwork.schemas import ROUTE

MAX_FLIGHT_MINUTES = 1440
MIN_PREDICTION_MINUTES = 1.0
# Fallback used only when there is no training data: 30 minutes on the ground, then 800 km/h.
DEFAULT_COEFFICIENTS = {"level": 30.0, "first_slope": 60 / 800, "second_slope": 0.0}
# Shrinks an aircraft's slope corrections towards zero until its leg distances vary by about 1,000 km in total.
AIRCRAFT_RIDGE_PENALTY = 1000.0**2
AIRCRAFT_MIN_LEGS = 5


def _build_examples(
    segments: DataFrame, airport_entries: DataFrame, train_before: str
) -> DataFrame:
    positions = lookup(airport_positions(airport_entries))
    minutes = times.seconds_between(*TIMESTAMP_COLUMNS) / times.MINUTE
    label = when((minutes > 0) & (minutes < MAX_FLIGHT_MINUTES), minutes)
    is_before_cutoff = col("departure_at") < times.parse_zoned_timestamp(
        lit(train_before)
    )
    mean_latitude = radians((col("start.lat") + col("end.lat")) / 2)
    columns = alias_columns(
        split=when(label.isNull(), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test"),
        actual_minutes=label,
        km=geo.distance_km("start", "end"),
        km_east=radians(geo.longitude_delta("start", "end"))
        * cos(mean_latitude)
        * geo.EARTH_RADIUS_KM,
    )
    return (
        with_timestamps(
            deduplicate_segments(segments, *ROUTE, *TIME_STRING_COLUMNS, "aircraft")
        )
        .dropna(subset="departure_at")
        .join(positions.toDF("origin", "start"), "origin")
        .join(positions.toDF("destination", "end"), "destination")
        .select("segment_id", "aircraft", *columns)
    )


def predict_flight_times(
    segments: DataFrame, airport_entries: DataFrame, train_before: str
) -> DataFrame:
    """Predict flight minutes for geolocated segments, training on departures before the given zoned timestamp.

    A global regression on distance and eastward distance, a proxy for the prevailing wind, covers
    all aircraft. Its residuals are then fitted per aircraft, so unseen aircraft fall back to
    the global prediction.
    """
    is_training = col("split") == "train"
    regression_cols = ["actual_minutes", "km", "km_east"]
    global_fit = fit_linear_regression(
        *[when(is_training, col(name)) for name in regression_cols]
    )
    examples = measure(
        _build_examples(segments, airport_entries, train_before), plane=global_fit
    )
    coefficients = examples.aggregates["plane"]
    global_prediction = predict_linear(
        DEFAULT_COEFFICIENTS if coefficients["level"] is None else coefficients,
        "km",
        "km_east",
    )

    residual_fit = fit_linear_regression(
        "unexplained", "km", "km_east", stiffness=AIRCRAFT_RIDGE_PENALTY
    )
    corrections = (
        examples.rows.where(is_training)
        .withColumn("unexplained", col("actual_minutes") - global_prediction)
        .groupBy("aircraft")
        .agg(*alias_columns(plane=residual_fit, legs=count("*")))
        .where(col("legs") >= AIRCRAFT_MIN_LEGS)
    )
    prediction = global_prediction + coalesce_zero(
        predict_linear(col("plane"), "km", "km_east")
    )
    return examples.rows.join(lookup(corrections), "aircraft", "left").select(
        "segment_id",
        "split",
        "actual_minutes",
        greatest(prediction, lit(MIN_PREDICTION_MINUTES)).alias("predicted_minutes"),
    )
