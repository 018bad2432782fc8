"""Assign business names to service families (clusters), which are only useful if interpretable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.plans.families import N_FAMILIES, ServiceFamilies
from trackside.plans.feature_file import read_cleaned

# Median duration thresholds, in minutes, below which a cluster is regional or intercity. Durations
# above the plausible maximum are data errors caused by arrivals dated one day late.
REGIONAL_MINUTES = 90
INTERCITY_MINUTES = 180
MAX_PLAUSIBLE_MINUTES = 20 * 60

# Median departure hour thresholds for naming a cluster morning (exclusive) or evening (inclusive).
MORNING_END_HOUR = 11
EVENING_START_HOUR = 16

# Percentage thresholds. The dense and negligible ones apply to a cluster's share of all services;
# the mixed and night ones are lower bounds on the share of night services within the cluster.
DENSE_PCT = 25
NEGLIGIBLE_PCT = 1
MIXED_NIGHT_PCT = 35
NIGHT_PCT = 65


def name_profiles(profiles: DataFrame) -> DataFrame:
    """Add `name`, `is_explained` and `doubt` (the reason, if unexplained) to each profile."""
    minutes = F.col("duree_med")
    hour = F.col("heure_med")
    night_pct = F.col("pct_nuit")
    density = F.when(F.col("pct") >= DENSE_PCT, "dense")
    service_type = (
        F.when(minutes < REGIONAL_MINUTES, "regional")
        .when(minutes < INTERCITY_MINUTES, "intercity")
        .otherwise("long-distance")
    )
    time_of_day = (
        F.when(night_pct >= NIGHT_PCT, "night")
        .when(hour < MORNING_END_HOUR, "morning")
        .when(hour >= EVENING_START_HOUR, "evening")
        .otherwise("daytime")
    )
    name_window = Window.partitionBy("name").orderBy(F.desc("nb"), "family")
    unexplained_reason = (
        F.when(minutes > MAX_PLAUSIBLE_MINUTES, "durations too long to be real")
        .when(F.col("pct") < NEGLIGIBLE_PCT, "too few services")
        .when(
            (night_pct >= MIXED_NIGHT_PCT) & (night_pct < NIGHT_PCT),
            "mixes day and night services",
        )
        .when(F.row_number().over(name_window) > 1, "same profile as a larger family")
    )
    return (
        profiles.withColumn(
            "name", F.concat_ws(" ", density, service_type, time_of_day)
        )
        .withColumn("doubt", unexplained_reason)
        .withColumn("is_explained", F.isnull("doubt"))
        .select(
            "family", "name", "is_explained", "doubt", *profiles.drop("family").columns
        )
    )


def name_service_families(
    spark: SparkSession, source: str, k: int = N_FAMILIES
) -> DataFrame:
    """The discovered families under names such as `dense regional morning`, with their profiles."""
    return name_profiles(ServiceFamilies(read_cleaned(spark, source), k).profiles())
