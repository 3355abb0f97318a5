"""The impact of closing a hub on the airport pairs that itineraries serve."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from legwork.functions.columns import (
    alias_columns,
    coalesce_zero,
    named_struct,
    explode_records,
    bit_mask,
)
from legwork.network.links import Links, Step, filter_valid_links
from legwork.operators.itineraries import get_itinerary_endpoints
from legwork.operators.lookups import lookup, measure
from legwork.schemas import ROUTE
from legwork.session import run_concurrently
from legwork.storage import checkpoint

_SCENARIOS = ["now", "closed"]
# Number of BFS levels expanded between termination checks.
_SEARCH_STEPS = 3
_ORIGINS_PER_WORD = 64
_ORIGINS_PER_SHARD = 4096


def _assign_origin_bits(origins: DataFrame, estimated_count: int) -> DataFrame:
    """Assign each of the distinct origins a unique ``bit`` in a 64-bit ``word``."""
    num_shards = estimated_count // _ORIGINS_PER_SHARD + 1
    shard = pmod(xxhash64("origin"), num_shards)
    index = row_number().over(Window.partitionBy(shard).orderBy("origin")) - 1
    word = floor(col("index") / _ORIGINS_PER_WORD) * num_shards + shard
    bit = bit_mask(col("index") % _ORIGINS_PER_WORD)
    return origins.withColumn("index", index).select(
        "origin", *alias_columns(word=word, bit=bit)
    )


def _build_bfs_step(network: Links, hub: str) -> Step:
    """Build one BFS level. ``now_seen`` masks origins that reached the airport, ``now_<n>`` those that did n steps ago."""
    is_self_message = col("stays")

    def get_previous(column: str) -> Column:
        return coalesce_zero(bit_or(when(is_self_message, col(column))))

    aggregates = {"wanted": get_previous("wanted")}
    for scenario, is_traversable in zip(
        _SCENARIOS, (~is_self_message, col("destination") != hub)
    ):
        visited = get_previous(f"{scenario}_seen")
        incoming = coalesce_zero(bit_or(when(is_traversable, col(f"{scenario}_0"))))
        aggregates[f"{scenario}_seen"] = visited.bitwiseOR(incoming)
        aggregates[f"{scenario}_0"] = incoming.bitwiseAND(bitwise_not(visited))
        aggregates |= {
            f"{scenario}_{lag}": get_previous(f"{scenario}_{lag - 1}")
            for lag in range(1, _SEARCH_STEPS)
        }
    return network.step(
        alias_columns(**aggregates), expr("now_0 != 0 OR closed_0 != 0"), per=["word"]
    )


def _arrivals(state: DataFrame, total_steps: int) -> DataFrame:
    """Return, per scenario and ``legs``, the origins that reached a target in the last ``_SEARCH_STEPS`` steps."""

    def build_arrival(lag: int) -> Column:
        origin_masks = {
            scenario: expr(f"wanted & {scenario}_{lag}") for scenario in _SCENARIOS
        }
        return named_struct(legs=lit(total_steps - lag), **origin_masks)

    arrivals = state.select(
        "word",
        col("airport").alias("destination"),
        explode_records(*map(build_arrival, range(_SEARCH_STEPS))),
    )
    return arrivals.where("now != 0 OR closed != 0")


def _multi_source_bfs(network: Links, seeds: DataFrame, hub: str) -> DataFrame:
    """Run a multi-source breadth-first search with ``hub`` open ('now') and 'closed'.

    ``seeds`` holds, per word and airport, bitmasks of the origins that start there (``start``) and that target it
    (``wanted``). Sixty-four origins share a row and advance with one bitwise OR (Then et al., The More the
    Merrier, 2014). An origin is pruned once it has reached all its targets or its frontier is empty.
    """
    step = _build_bfs_step(network, hub)
    active_mask_sql = " | ".join(
        f"(bit_or({scenario}_0) & bit_or(wanted & ~{scenario}_seen))"
        for scenario in _SCENARIOS
    )
    active_frontiers = {
        f"{scenario}_0": expr(f"{scenario}_0 & busy") for scenario in _SCENARIOS
    }
    state_cols = [
        f"{scenario}_{suffix}"
        for scenario in _SCENARIOS
        for suffix in ("seen", *range(_SEARCH_STEPS))
    ]

    state = seeds.withColumns(dict.fromkeys(state_cols, col("start"))).drop("start")
    arrivals = []
    while True:
        state, _ = network.run(state, step, _SEARCH_STEPS)
        arrivals.append(
            checkpoint(_arrivals(state, (len(arrivals) + 1) * _SEARCH_STEPS))
        )
        active_words = measure(
            state.groupBy("word")
            .agg(expr(active_mask_sql).alias("busy"))
            .where("busy != 0")
        )
        if not active_words.count:
            return reduce(DataFrame.union, arrivals)
        pruned_state = state.join(active_words.lookup, "word").where(
            "((now_seen | wanted) & busy) != 0"
        )
        state = pruned_state.withColumns(active_frontiers).drop("busy")


def closure_impact(segments: DataFrame, hub: str) -> DataFrame:
    """Return the minimum legs for each served airport pair with ``hub`` open and closed; null if there is no path."""
    endpoints_df = filter_valid_links(get_itinerary_endpoints(segments)).where(
        (col("origin") != hub) & (col("destination") != hub)
    )
    counts_df = endpoints_df.groupBy(*ROUTE).agg(count("*").alias("itineraries"))
    pairs, network = run_concurrently(
        segments.sparkSession,
        lambda: measure(counts_df, origins=approx_count_distinct("origin")),
        lambda: Links(filter_valid_links(segments).select(*ROUTE).distinct()),
    )
    num_origins = pairs.aggregates["origins"]
    indexed_pairs = pairs.rows.join(
        lookup(
            _assign_origin_bits(pairs.rows.select("origin").distinct(), num_origins)
        ),
        "origin",
    )

    empty_mask = lit(0).cast("long")
    seed_records = explode_records(
        named_struct(airport="origin", start="bit", wanted=empty_mask),
        named_struct(airport="destination", start=empty_mask, wanted="bit"),
    )
    merged_masks = alias_columns(start=bit_or("start"), wanted=bit_or("wanted"))
    seeds = checkpoint(
        indexed_pairs.select("word", seed_records)
        .groupBy("word", "airport")
        .agg(*merged_masks)
    )
    arrivals = _multi_source_bfs(network, seeds, hub)

    def get_min_legs(scenario: str) -> Column:
        return F.min(
            when(col(scenario).bitwiseAND(col("bit")) != 0, col("legs"))
        ).alias(f"legs_{scenario}")

    joined_df = indexed_pairs.join(arrivals, ["word", "destination"], "left")
    return joined_df.groupBy(*ROUTE, "itineraries").agg(*map(get_min_legs, _SCENARIOS))
