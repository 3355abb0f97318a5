"""City, airport, carrier and aircraft dimensions, built by deduplicating the reference entries in responses.

Entries grow with the data but codes have low cardinality, so each step aggregates before it shuffles.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    format_string,
    lit,
)

from legwork.functions.columns import alias_columns
from legwork.operators.lookups import MeasuredCheckpoint, measure
from legwork.operators.ranking import first_per_group
from legwork.schemas import ENTRY_COLUMNS
from legwork.session import run_concurrently
from legwork.storage import checkpoint


class ReferenceEntries(NamedTuple):
    """One DataFrame of reference entries per kind, each with an ``entry_id`` that sorts in order of occurrence."""

    airport: DataFrame
    city: DataFrame
    carrier: DataFrame


def count_entry_versions(entries: DataFrame, kind: str) -> DataFrame:
    """Return each distinct entry with its occurrence count (``mentions``) and ``first_entry_id``."""
    return entries.groupBy(*ENTRY_COLUMNS[kind]).agg(
        *alias_columns(mentions=count("*"), first_entry_id=F.min("entry_id"))
    )


def deduplicate_entries(entries: ReferenceEntries) -> ReferenceEntries:
    """Keep the first occurrence of each distinct entry, checkpointed so that the raw entries are scanned only once."""

    def deduplicate(kind: str, df: DataFrame) -> DataFrame:
        return checkpoint(
            df.groupBy(*ENTRY_COLUMNS[kind]).agg(F.min("entry_id").alias("entry_id"))
        )

    spark = entries.airport.sparkSession
    return ReferenceEntries(
        *run_concurrently(
            spark,
            *[partial(deduplicate, *table) for table in entries._asdict().items()],
        )
    )


def build_city_dimension(city_entries: DataFrame) -> DataFrame:
    """Return the first entry for each non-null city code."""
    valid_entries = city_entries.where(col("code").isNotNull())
    versions = valid_entries.groupBy(*ENTRY_COLUMNS["city"]).agg(
        F.min("entry_id").alias("entry_id")
    )
    return first_per_group(versions, ["code"], ["entry_id"]).select(
        "code", "entry_id", "country", "name"
    )


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with a lazy assertion that fails the consuming job if ``key`` has duplicates."""
    value_cols = [name for name in df.columns if name != key]
    message = format_string(
        f"{key} '%s' is listed %s times but must be unique", key, "copies"
    )
    counted = df.groupBy(key).agg(
        count("*").alias("copies"), *[first(name).alias(name) for name in value_cols]
    )
    return counted.where(assert_true(col("copies") == 1, message).isNull()).select(
        *df.columns
    )


def with_country(airport_df: DataFrame, city_df: DataFrame) -> DataFrame:
    """Add each airport's country by joining on its city. Airports with no matching city are dropped."""
    countries = require_unique(
        city_df.select("code", "country"), "code"
    ).withColumnRenamed("code", "city")
    return airport_df.join(countries, "city").select(*airport_df.columns, "country")


def airports(airport_entries: DataFrame, city_entries: DataFrame) -> DataFrame:
    """Return each distinct airport entry with its country."""
    return with_country(
        airport_entries.select(*ENTRY_COLUMNS["airport"]).distinct(),
        build_city_dimension(city_entries),
    )


def carriers(carrier_entries: DataFrame) -> DataFrame:
    """Return each distinct carrier entry with its occurrence count."""
    return count_entry_versions(carrier_entries, "carrier").drop("first_entry_id")


def aircraft(entries: DataFrame) -> DataFrame:
    """Return each distinct aircraft entry with its occurrence count, given entries of all kinds."""
    aircraft_entries = entries.where(col("kind") == "aircraft")
    return aircraft_entries.groupBy(*ENTRY_COLUMNS["aircraft"]).agg(
        count("*").alias("mentions")
    )


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables for a run, materialised once and measured to choose a join strategy."""

    airports: MeasuredCheckpoint
    carriers: MeasuredCheckpoint
    countries: MeasuredCheckpoint | None = None

    @classmethod
    def build(
        cls, entries: ReferenceEntries, country_sheet: DataFrame | None = None
    ) -> "Dimensions":
        """Build the dimensions. ``country_sheet`` is optional for enriching segments but required for itineraries."""
        tables = [airports(entries.airport, entries.city), carriers(entries.carrier)]
        if country_sheet is not None:
            tables.append(country_sheet.select("code", "name"))
        return cls(
            *run_concurrently(
                entries.airport.sparkSession,
                *[partial(measure, table) for table in tables],
            )
        )

    @property
    def are_small(self) -> bool:
        return self.airports.is_small and self.carriers.is_small


def find_duplicate_codes(entries: ReferenceEntries) -> DataFrame:
    """Return codes that occur more than once, flagging those with conflicting entries."""
    versions_per_kind = [
        count_entry_versions(df, kind).select(
            lit(kind).alias("kind"), "code", "mentions", "first_entry_id"
        )
        for kind, df in entries._asdict().items()
    ]
    agg_exprs = alias_columns(
        mentions=F.sum("mentions"),
        versions=count("*"),
        conflicting=count("*") > 1,
        first_entry_id=F.min("first_entry_id"),
    )
    versions = reduce(DataFrame.unionByName, versions_per_kind).where(
        col("code").isNotNull()
    )
    return versions.groupBy("kind", "code").agg(*agg_exprs).where(col("mentions") > 1)


def table_sizes(entries: DataFrame, country_sheet: DataFrame) -> DataFrame:
    """Return row and column counts for the five dimension tables, given entries of all kinds."""
    fields = [name for name in entries.columns if name not in ("doc_id", "position")]
    versions = checkpoint(entries.groupBy(*fields).agg(count("*").alias("mentions")))
    by_kind = {kind: versions.where(col("kind") == kind) for kind in ENTRY_COLUMNS}
    matched_airports = by_kind["airport"].join(
        by_kind["city"].select(col("code").alias("city")), "city", "left_semi"
    )
    sizes = [
        (
            "aircraft",
            by_kind["aircraft"],
            coalesce(F.sum("mentions"), lit(0)),
            len(ENTRY_COLUMNS["aircraft"]),
        ),
        ("carrier", by_kind["carrier"], count("*"), len(ENTRY_COLUMNS["carrier"])),
        ("city", by_kind["city"], count_distinct("code"), len(ENTRY_COLUMNS["city"])),
        (
            "airport",
            matched_airports,
            count("*"),
            len([*ENTRY_COLUMNS["airport"], "country"]),
        ),
        (
            "countries",
            country_sheet,
            count("*"),
            len(country_sheet.drop("row_id").columns),
        ),
    ]
    return reduce(
        DataFrame.unionByName,
        (
            df.agg(
                *alias_columns(
                    table_name=lit(name),
                    row_count=row_count,
                    column_count=lit(column_count),
                )
            )
            for name, df, row_count, column_count in sizes
        ),
    )
