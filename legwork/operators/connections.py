"""Analysis of connections between legs and of airline co-occurrence within itineraries."""

from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    product,
    size,
    sort_array,
)

from legwork.functions import times
from legwork.functions.columns import alias_columns, coalesce_zero
from legwork.functions.text import all_non_empty, whole_number
from legwork.operators.groups import Groups
from legwork.operators.itineraries import TRAVEL_ORDER, get_itinerary_endpoints
from legwork.operators.lookups import lookup, measure
from legwork.operators.planning import single_parameters, get_requested_pairs
from legwork.operators.ranking import exact_medians
from legwork.operators.segments import TIMESTAMP_COLUMNS, timed
from legwork.schemas import ITINERARY_KEY, ROUTE
from legwork.session import get_parallelism, run_concurrently
from legwork.storage import checkpoint

COMBINATION_MIN_ITINERARIES = 2
COMBINATION_ONE_IN = 2000


def _legs_with_next(segments: DataFrame) -> DataFrame:
    """Return distinct legs with valid times, adding the ``next`` leg, the ``gap`` in seconds and whether the airports match."""
    legs = timed(segments).select(
        *ITINERARY_KEY, "segment_id", *ROUTE, "airline_code", *TIMESTAMP_COLUMNS
    )
    connection_cols = {
        "gap": times.seconds_between("arrival_at", "next.departure_at"),
        "joins_up": all_non_empty("destination")
        & col("destination").eqNullSafe(col("next.origin")),
    }
    sequenced_legs = Groups(segments, ITINERARY_KEY).sequenced(
        legs, TRAVEL_ORDER, ahead=["origin", "airline_code"]
    )
    return sequenced_legs.withColumns(connection_cols)


def rule_violations(segments: DataFrame, parameter_sheet: DataFrame) -> DataFrame:
    """Return itineraries that violate their workbook's limits, or have disconnected legs or non-positive leg durations."""
    limits = single_parameters(parameter_sheet).select(
        "workbook_id",
        whole_number("maxStopCount.value").alias("most_stops"),
        (whole_number("minConnectionTime.value").cast("long") * times.MINUTE).alias(
            "least_gap"
        ),
    )
    violation_aggs = alias_columns(
        legs=count("*"),
        too_many_stops=count_if(col("position") - 1 > col("most_stops")) > 0,
        short_connections=count_if(col("gap") < col("least_gap")),
        broken_links=count_if(col("next").isNotNull() & ~col("joins_up")),
        backward_legs=count_if(col("arrival_at") <= col("departure_at")),
    )
    legs, limits = run_concurrently(
        segments.sparkSession,
        partial(_legs_with_next, segments),
        partial(lookup, limits),
    )
    return (
        legs.join(limits, "workbook_id", "left")
        .groupBy(*ITINERARY_KEY)
        .agg(*violation_aggs)
        .where(
            col("too_many_stops")
            | (greatest("short_connections", "broken_links", "backward_legs") > 0)
        )
    )


def layovers(segments: DataFrame) -> DataFrame:
    """Return connection counts, airline changes and layover duration statistics per transfer airport."""
    layover_counts = checkpoint(
        _legs_with_next(segments)
        .where(col("joins_up") & (col("gap") >= 0))
        .groupBy(col("destination").alias("airport"), "gap")
        .agg(
            *alias_columns(
                frequency=count("*"),
                changes=count_if(col("airline_code") != col("next.airline_code")),
            )
        )
    )
    minutes = col("gap") / times.MINUTE
    agg_exprs = alias_columns(
        connections=F.sum("frequency"),
        airline_changes=F.sum("changes"),
        min_minutes=F.min(minutes),
        avg_minutes=F.sum(minutes * col("frequency")) / F.sum("frequency"),
        max_minutes=F.max(minutes),
    )
    median = (col("median") / times.MINUTE).alias("median_minutes")
    return (
        layover_counts.groupBy("airport")
        .agg(*agg_exprs)
        .join(
            exact_medians(layover_counts, Groups(layover_counts, ["airport"]), "gap"),
            "airport",
        )
        .select(
            "airport",
            "connections",
            "airline_changes",
            "min_minutes",
            "avg_minutes",
            median,
            "max_minutes",
        )
    )


def pair_coverage(role_sheet: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each requested airport pair with its request count and the number of itineraries that serve it."""
    pair_key = ["workbook_id", *ROUTE]
    itinerary_counts = get_itinerary_endpoints(segments).groupBy(*pair_key).count()
    coverage = get_requested_pairs(role_sheet).join(itinerary_counts, pair_key, "left")
    return coverage.select(
        *pair_key, "times_requested", coalesce_zero("count").alias("itineraries")
    )


def frequent_airline_sets(segments: DataFrame) -> DataFrame:
    """Return sets of two or more airlines that frequently share an itinerary, with their support and lift.

    FP-growth finds itemsets of any size without enumerating the subsets of each itinerary.
    """
    per_itinerary = segments.where(all_non_empty("airline_code")).groupBy(
        *ITINERARY_KEY
    )
    baskets = measure(
        per_itinerary.agg(collect_set("airline_code").alias("items")).select("items")
    )
    total = max(baskets.count, COMBINATION_MIN_ITINERARIES)
    min_count = max(COMBINATION_MIN_ITINERARIES, -(-total // COMBINATION_ONE_IN))
    training_df = (
        baskets.rows if baskets.count >= min_count else baskets.rows.where(lit(False))
    )
    # Subtract 0.5 from the minimum count so that floating-point error cannot shift the threshold.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / total,
        numPartitions=get_parallelism(segments.sparkSession),
    )
    itemsets = checkpoint(fp_growth.fit(training_df).freqItemsets)

    support = col("freq") / total
    airline_support = itemsets.where(size("items") == 1).select(
        *alias_columns(airline=col("items")[0], single_support=support)
    )
    return (
        itemsets.where(size("items") > 1)
        .select(
            *alias_columns(
                airlines=sort_array("items"),
                itineraries="freq",
                support=support,
                airline=explode("items"),
            )
        )
        .join(airline_support, "airline")
        .groupBy("airlines", "itineraries", "support")
        .agg((col("support") / product("single_support")).alias("lift"))
    )
