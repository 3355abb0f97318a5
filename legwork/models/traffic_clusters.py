"""Cluster airports by the time-of-day distribution of their departures."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from legwork.functions import times
from legwork.functions.columns import alias_columns
from legwork.functions.text import all_non_empty
from legwork.operators.lookups import measure
from legwork.operators.segments import deduplicate_segments

# The first and last local hour of each part of the day.
DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}
MIN_SEGMENTS = 5
NUM_CLUSTERS = 4
SEED = 1


def departure_profiles(segments: DataFrame) -> DataFrame:
    """Return the share of departures in each part of the local day, per airport with at least ``MIN_SEGMENTS``."""
    valid_df = segments.where(
        all_non_empty("origin") & times.is_zoned_timestamp("departure_time")
    )
    departures = deduplicate_segments(
        valid_df.withColumn("hour", times.extract_local_hour("departure_time")),
        "origin",
        "hour",
    )
    shares = alias_columns(
        **{
            part: avg(col("hour").between(*hours).cast("int"))
            for part, hours in DAY_PARTS.items()
        }
    )
    profiles = departures.groupBy(col("origin").alias("airport")).agg(
        count("*").alias("segments"), *shares
    )
    return profiles.where(col("segments") >= MIN_SEGMENTS)


def cluster_airports(
    segments: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the departure profiles with their k-means ``cluster``. Airports are not weighted by traffic."""
    profiles = measure(departure_profiles(segments))
    if not profiles.count:
        return profiles.rows.withColumn("cluster", lit(0))
    features_df = VectorAssembler(
        inputCols=list(DAY_PARTS), outputCol="features"
    ).transform(profiles.rows)
    model = KMeans(k=num_clusters, seed=SEED, predictionCol="cluster").fit(features_df)
    return model.transform(features_df).drop("features")
