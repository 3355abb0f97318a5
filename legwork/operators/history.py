"""Track changes to offers across runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from legwork.flight_types import service_category
from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    percent,
    named_struct,
    explode_records,
)
from legwork.functions.text import all_present
from legwork.operators.lake import run_day
from legwork.operators.lookups import lookup
from legwork.schemas import AIRPORT_PAIR, OFFER_KEY, RUN_KEY

HISTORY_KEY = ["workbook_id", *OFFER_KEY]
_LATEST_STATE = ["arrival_dt", "aircrafts", "duration"]


def build_run_sequence(lake: DataFrame) -> DataFrame:
    """Build a lookup of each run's sequence number and its previous and next runs within the workbook."""
    run_window = Window.partitionBy("workbook_id").orderBy("updated")
    sequence_columns = {
        "run_number": row_number().over(run_window),
        "previous_updated": lag("updated").over(run_window),
        "next_updated": lead("updated").over(run_window),
    }
    return lookup(lake.select(*RUN_KEY).distinct().withColumns(sequence_columns))


def diff_consecutive_runs(lake: DataFrame) -> DataFrame:
    """Return the offers added, removed or changed in each run compared with the workbook's previous run.

    Each row is emitted as 'new' for its own run and as 'old' for the next, so a single aggregation
    replaces both deduplication and a full outer self-join.
    """
    comparisons = explode_records(
        named_struct(
            updated="updated", previous_updated="previous_updated", is_new=lit(True)
        ),
        named_struct(
            updated="next_updated", previous_updated="updated", is_new=lit(False)
        ),
    )

    def get_first_state(condition: Column) -> Column:
        return min_by(struct("arrival_dt", "aircrafts"), when(condition, col("row_id")))

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    group_key = [*RUN_KEY, *OFFER_KEY, "previous_updated"]
    return (
        lake.where(all_present(*OFFER_KEY))
        .join(build_run_sequence(lake), RUN_KEY)
        .select("row_id", *HISTORY_KEY, "arrival_dt", "aircrafts", comparisons)
        .dropna(subset=["updated", "previous_updated"])
        .groupBy(*group_key)
        .agg(
            *alias_columns(
                old=get_first_state(~col("is_new")), new=get_first_state(col("is_new"))
            )
        )
        .select(
            *group_key,
            change_type.alias("change"),
            *alias_columns(
                old_arrival_dt="old.arrival_dt", new_arrival_dt="new.arrival_dt"
            ),
            *alias_columns(
                old_aircrafts="old.aircrafts", new_aircrafts="new.aircrafts"
            ),
        )
        .dropna(subset="change")
    )


def find_route_availability_periods(lake: DataFrame) -> DataFrame:
    """Find each maximal period of consecutive workbook runs in which a route is offered."""
    route_key = ["workbook_id", *AIRPORT_PAIR]
    # Gaps and islands: the run number minus the route's row number is constant within a period.
    runs_missed = col("run_number") - row_number().over(
        Window.partitionBy(*route_key).orderBy("run_number")
    )
    period_aggregates = alias_columns(
        first_updated=F.min("updated"),
        last_updated=F.max("updated"),
        closed_updated=max_by("next_updated", "run_number"),
        runs=count("*"),
        itineraries=F.sum("count"),
    )
    return (
        lake.where(all_present(*AIRPORT_PAIR))
        .groupBy(*route_key, "updated")
        .count()
        .join(build_run_sequence(lake), RUN_KEY)
        .withColumn("runs_missed", runs_missed)
        .groupBy(*route_key, "runs_missed")
        .agg(*period_aggregates)
        .drop("runs_missed")
    )


def capacity_changes(lake: DataFrame) -> DataFrame:
    """Count distinct passenger and freighter offers per destination country and day, with the day-over-day change."""
    market_key = ["destination_country", "service"]
    previous_day_window = (
        Window.partitionBy(*market_key)
        .orderBy(unix_date("run_day"))
        .rangeBetween(-1, -1)
    )
    return (
        lake.where(all_present("destination_country", "flights", "departure_dt"))
        .select(
            "destination_country",
            service_category("flight_type").alias("service"),
            run_day(),
            *OFFER_KEY,
        )
        .dropna(subset="service")
        .groupBy(*market_key, "run_day")
        .agg(count_distinct(*OFFER_KEY).alias("offers"))
        .withColumn(
            "previous_offers", coalesce_zero(F.sum("offers").over(previous_day_window))
        )
        .withColumn(
            "pct_change",
            percent(col("offers") - col("previous_offers"), "previous_offers"),
        )
    )


def get_latest_update_times(df: DataFrame) -> DataFrame:
    """Return the latest ``updated`` value for each workbook."""
    return df.groupBy("workbook_id").agg(F.max("updated").alias("updated"))


def filter_merge_candidates(history: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the history rows that merging ``lake`` could change: current rows and those in its departure range.

    Most rows in a long history are past departures, and this filter keeps them out of the merge's shuffle.
    """
    min_departure, max_departure = (
        lake.where(all_present(*OFFER_KEY))
        .agg(F.min("departure_dt"), F.max("departure_dt"))
        .first()
    )
    return history.where(
        col("is_current") | col("departure_dt").between(min_departure, max_departure)
    )


def compute_history_upserts(
    history: DataFrame | None, lake: DataFrame, latest_update_times: DataFrame
) -> DataFrame:
    """Return the rows to insert or update when merging ``lake`` into ``history``.

    Each row stores the offer's ``latest`` state and the set of ``runs`` that included it, which stays
    small because a departure is on sale for a limited time. These merge by maximum and union
    respectively, so the merge is idempotent and independent of load order. ``latest_update_times`` is
    the result of :func:`get_latest_update_times` over all data merged so far, including this load.
    """
    versioned_state = struct(
        "updated", bitwise_not("row_id").alias("precedence"), *_LATEST_STATE
    )
    merged = (
        lake.where(all_present(*OFFER_KEY))
        .groupBy(*HISTORY_KEY)
        .agg(
            *alias_columns(
                runs=sort_array(collect_set("updated")), latest=F.max(versioned_state)
            )
        )
    )
    state_columns = ["runs", "latest", "is_current"]
    if history is not None:
        existing = history.select(*HISTORY_KEY, struct(*state_columns).alias("known"))
        all_runs = array_union(
            coalesce("runs", array()), coalesce("known.runs", array())
        )
        merged = merged.join(existing, HISTORY_KEY, "full").withColumns(
            {"runs": sort_array(all_runs), "latest": greatest("latest", "known.latest")}
        )
    is_current = col("latest.updated") == col("updated")
    upserts = merged.join(lookup(latest_update_times), "workbook_id").withColumn(
        "is_current", is_current
    )
    if history is not None:
        upserts = upserts.where(~struct(*state_columns).eqNullSafe(col("known")))
    return upserts.select(*HISTORY_KEY, *state_columns)


def history_view(history: DataFrame) -> DataFrame:
    """Return each stored offer with its first and last seen times, run count and latest state."""
    seen_columns = alias_columns(
        first_seen=array_min("runs"),
        last_seen="latest.updated",
        runs_seen=size("runs").cast("long"),
    )
    return history.select(
        *HISTORY_KEY,
        *seen_columns,
        *[f"latest.{name}" for name in _LATEST_STATE],
        "is_current",
    )
