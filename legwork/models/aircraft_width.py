"""Predict a leg's aircraft body width from its duration, flight type, route and airline."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lit, log2, when

from legwork.functions import times
from legwork.functions.columns import alias_columns, coalesce_zero, named_struct
from legwork.operators.lookups import lookup
from legwork.operators.segments import (
    TIMESTAMP_COLUMNS,
    TIME_STRING_COLUMNS,
    deduplicate_segments,
    with_timestamps,
)
from legwork.schemas import ROUTE
from legwork.session import run_concurrently
from legwork.storage import checkpoint

WIDTHS = ["W", "N", "R"]
# Flight times within one band differ by less than 10%.
BANDS_PER_DOUBLING = 8
# Ordered from general to specific. An observed context outweighs the earlier ones as its counts grow.
CONTEXTS = [
    ["any_leg"],
    ["band"],
    ["band", "flight_type"],
    ROUTE,
    ["band", "airline_code"],
    [*ROUTE, "airline_code"],
]
# Weight of the prior from the more general contexts, as a pseudo-count of legs.
PRIOR_WEIGHT = 2.0


def _build_examples(segments: DataFrame, train_before: str) -> DataFrame:
    feature_cols = ["flight_type", *ROUTE, "airline_code"]
    label = when(col("width").isin(WIDTHS), col("width"))
    is_before_cutoff = col("departure_at") < times.parse_zoned_timestamp(
        lit(train_before)
    )
    columns = alias_columns(
        split=when(label.isNull(), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test"),
        actual_width=label,
        any_leg=lit(True),
        band=floor(
            BANDS_PER_DOUBLING * log2(times.seconds_between(*TIMESTAMP_COLUMNS))
        ),
    )
    legs = with_timestamps(
        deduplicate_segments(segments, *feature_cols, *TIME_STRING_COLUMNS, "width")
    )
    return legs.select("segment_id", *feature_cols, *columns)


def predict_widths(segments: DataFrame, train_before: str) -> DataFrame:
    """Predict every segment's width, training on departures before the zoned timestamp ``train_before``.

    Uses a back-off model: widths are counted in increasingly specific contexts, and each context's counts
    are smoothed towards the previous estimate. Null and unseen feature values leave the estimate unchanged.
    Training is one aggregation and prediction a few lookup joins, regardless of the number of routes and airlines.
    """
    examples = checkpoint(_build_examples(segments, train_before))
    feature_cols = dict.fromkeys(chain(*CONTEXTS))
    count_exprs = {
        **{width: count_if(col("actual_width") == width) for width in WIDTHS},
        "all": count("*"),
    }
    train_counts = checkpoint(
        examples.where(col("split") == "train")
        .groupBy(*feature_cols)
        .agg(*alias_columns(**count_exprs))
    )

    def build_count_lookup(context: list[str]) -> DataFrame:
        return lookup(
            train_counts.groupBy(*context).agg(
                named_struct(**{name: F.sum(name) for name in count_exprs}).alias(
                    "seen"
                )
            )
        )

    count_lookups = run_concurrently(
        segments.sparkSession,
        *[partial(build_count_lookup, context) for context in CONTEXTS],
    )
    scored_df = examples.withColumns(
        {f"belief_{width}": lit(1 / len(WIDTHS)) for width in WIDTHS}
    )
    posteriors = {
        f"belief_{width}": (
            coalesce_zero(f"seen.{width}") + PRIOR_WEIGHT * col(f"belief_{width}")
        )
        / (coalesce_zero("seen.all") + PRIOR_WEIGHT)
        for width in WIDTHS
    }
    for context, count_lookup in zip(CONTEXTS, count_lookups):
        scored_df = (
            scored_df.join(count_lookup, context, "left")
            .withColumns(posteriors)
            .drop("seen")
        )
    prediction = greatest(
        *[named_struct(belief=f"belief_{width}", width=lit(width)) for width in WIDTHS]
    )["width"]
    return scored_df.select(
        "segment_id", "split", "actual_width", prediction.alias("predicted_width")
    )
