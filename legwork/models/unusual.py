"""Anomaly scores that flag published itineraries for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullif,
    percentile,
    rint,
    size,
    sqrt,
    when,
)

from legwork.functions import geo
from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    explode_records,
    with_columns_evaluated_once,
)
from legwork.functions.text import distinct_list_items, list_length, number
from legwork.models.regression import fit_linear_regression, predict_linear
from legwork.operators.lookups import measure
from legwork.schemas import STOPS

REVIEW_THRESHOLD = 5.0
_CENTRAL_QUANTILES = [0.05, 0.5, 0.95]
# In a normal distribution the 5th and 95th percentiles lie this many standard deviations from the median.
_QUANTILE_Z_SCORE = 1.645
# Floor on the scale estimate. Features are log-scaled, so a difference under about 10% always scores below 1.
_MIN_DEVIATION = 0.1
# Zero and negative durations are clipped to this value for scoring.
_MIN_HOURS = 1 / 60
_MAX_HOURS = 1e6


def _build_features(lake: DataFrame) -> DataFrame:
    positions_df = with_columns_evaluated_once(
        lake, **{stop: geo.stop_position(stop) for stop in STOPS}
    )
    features_df = with_columns_evaluated_once(
        positions_df,
        legs=nullif(list_length("flights"), lit(0)),
        airlines=nullif(size(distinct_list_items("airline_codes")), lit(0)),
        direct_km=geo.distance_km("origin", "destination"),
        via_km=geo.distance_km("origin", "via") + geo.distance_km("via", "destination"),
        duration_hours=number("duration"),
    )
    detour = when(col("direct_km") >= 1, col("via_km") / col("direct_km")).alias(
        "detour"
    )
    return features_df.select(
        "row_id",
        "workbook_id",
        "legs",
        "airlines",
        "direct_km",
        detour,
        "duration_hours",
    )


def _robust_z_score(feature: Column, quantiles: list[float] | None) -> Column:
    """Return a feature's absolute z-score, using the median and a quantile-based scale that are robust to outliers.

    Each side of the median has its own scale because features are skewed: no detour is shorter than flying direct.
    """
    low, median, high = quantiles or (0.0, 0.0, 0.0)
    lower_scale, upper_scale = (
        max(spread / _QUANTILE_Z_SCORE, _MIN_DEVIATION)
        for spread in (median - low, high - median)
    )
    return coalesce_zero(
        greatest((median - feature) / lower_scale, (feature - median) / upper_scale)
    )


def _central_quantiles(
    df: DataFrame, features: dict[str, Column]
) -> dict[str, list[float] | None]:
    """Compute each feature's quantiles from value counts. Log-scaled values rounded to 0.001 have low cardinality."""
    values = explode_records(
        *[
            named_struct(trait=lit(name), value=rint(feature * 1000) / 1000)
            for name, feature in features.items()
        ]
    )
    counts_df = df.select(values).groupBy("trait", "value").count()
    return dict(
        counts_df.groupBy("trait")
        .agg(percentile("value", _CENTRAL_QUANTILES, col("count")))
        .collect()
    )


def score_itineraries(lake: DataFrame) -> DataFrame:
    """Return every published row with its anomaly ``score``, its top contributing feature and a review flag.

    Legs, airlines and detour are compared with their distributions in the lake, and duration with the
    prediction of a regression on distance and legs. The score is the Euclidean norm of these
    four robust z-scores; a missing or unparseable feature contributes zero.
    """
    clipped_hours = least(greatest("duration_hours", lit(_MIN_HOURS)), lit(_MAX_HOURS))
    log_columns = {
        "log_hours": when(col("duration_hours").isNotNull(), log(clipped_hours)),
        "log_km": log1p("direct_km"),
        "log_legs": log("legs"),
    }
    is_training = (
        (col("duration_hours") > 0)
        & col("direct_km").isNotNull()
        & col("legs").isNotNull()
    )
    examples = measure(
        _build_features(lake).withColumns(log_columns),
        plane=fit_linear_regression(
            *[when(is_training, col(name)) for name in log_columns]
        ),
    )
    expected_log_hours = predict_linear(
        examples.aggregates["plane"], "log_km", "log_legs"
    )
    features = {
        "legs": col("log_legs"),
        "airlines": log("airlines"),
        "detour": log("detour"),
        "duration": col("log_hours") - expected_log_hours,
    }
    quantiles = _central_quantiles(examples.rows, features)
    z_scores = {
        name: _robust_z_score(feature, quantiles.get(name))
        for name, feature in features.items()
    }
    top_feature = greatest(
        *[
            named_struct(size=z_score, trait=lit(name))
            for name, z_score in z_scores.items()
        ]
    )
    scores = alias_columns(
        expected_hours=exp(expected_log_hours),
        score=sqrt(sum(z_score**2 for z_score in z_scores.values())),
    )
    return (
        examples.rows.select("*", *scores)
        .withColumn("main_reason", when(col("score") > 0, top_feature["trait"]))
        .withColumn("needs_review", col("score") >= REVIEW_THRESHOLD)
        .drop("direct_km", *log_columns)
    )
