"""Incremental updates to the airport table from the airport and city entry streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from legwork.functions.columns import alias_columns
from legwork.operators import dimensions
from legwork.schemas import ENTRY_COLUMNS
from legwork.sinks.versions import KeyedTable
from legwork.streaming.runner import process_available_updates

AIRPORT_KEY = ENTRY_COLUMNS["airport"]
_MENTION_KEY = ["is_airport", *AIRPORT_KEY, "country"]
_CITY_PARTITION_EXPR = "pmod(xxhash64(city), 8)"


def update_airports(
    airport_entries: DataFrame, city_entries: DataFrame, folder: str
) -> DataFrame:
    """Maintain one row per distinct airport description with a known city, enriched with that city's first country.

    A stream-stream join would have to hold every entry in state and could not retract a country.
    Instead, the streams are unioned and aggregated into distinct descriptions, from which each
    micro-batch recomputes the airports of the affected cities.
    """
    spark = airport_entries.sparkSession
    city_mentions = city_entries.select(
        "entry_id", *alias_columns(is_airport=lit(False), city="code"), "country"
    )
    mention_counts = (
        airport_entries.withColumn("is_airport", lit(True))
        .unionByName(city_mentions, allowMissingColumns=True)
        .dropna(subset="city")
        .groupBy(*_MENTION_KEY)
        .agg(*alias_columns(mentions=count("*"), first_entry_id=F.min("entry_id")))
    )
    descriptions = KeyedTable(
        spark, f"{folder}/descriptions", _MENTION_KEY, _CITY_PARTITION_EXPR
    )
    table = KeyedTable(spark, f"{folder}/table", AIRPORT_KEY, _CITY_PARTITION_EXPR)

    def process_updates(updates: DataFrame) -> None:
        descriptions.upsert(updates)
        affected = descriptions.read(near=updates).join(
            updates.select("city"), "city", "left_semi"
        )
        entry_cols = alias_columns(
            entry_id="first_entry_id", code="city", country="country", name="name"
        )
        cities = dimensions.build_city_dimension(
            affected.where(~col("is_airport")).select(*entry_cols)
        )
        airports = dimensions.with_country(
            affected.where("is_airport").drop("country"), cities
        )
        table.upsert(
            airports.select(*AIRPORT_KEY, "country", "mentions", "first_entry_id")
        )

    process_available_updates(mention_counts, folder, process_updates)
    return table.read()
