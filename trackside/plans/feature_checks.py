"""Feature selection checks (consistency, redundancy, leakage) on the working file's valid rows."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.numbers import finite_or_null, percent
from trackside.functions.timetable import database_hour, night_by_hour
from trackside.operators.reports import build_fixed_report
from trackside.operators.statistics import column_quantile, correlation
from trackside.plans.feature_file import read_cleaned


def night_rule_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate the night flags from train type and departure hour, which should agree."""
    df = (
        read_cleaned(spark, source)
        .withColumn("hour", database_hour("heure_depart"))
        .withColumn("by_hour", night_by_hour("hour"))
    )

    def build_row(by_type: int, by_hour: int) -> dict:
        predicate = (F.col("is_nuit") == by_type) & (F.col("by_hour") == by_hour)
        return {
            "night_by_type": by_type,
            "night_by_hour": by_hour,
            "n_rows": F.count_if(predicate),
            "n_no_time": F.count_if(predicate & F.isnull("hour")),
            "pct": percent(F.count_if(predicate), F.count("*")),
        }

    return build_fixed_report(
        df, (build_row(*flags) for flags in product((0, 1), repeat=2))
    )


def co2_redundancy_check(spark: SparkSession, source: str) -> DataFrame:
    """Check whether emissions are proportional to duration and therefore a redundant feature."""
    co2_per_minute = finite_or_null(F.try_divide("emission_co2_kg", "duree_minutes"))
    df = read_cleaned(spark, source).withColumn("ratio", co2_per_minute)
    return df.agg(
        F.count("*").alias("n_rows"),
        correlation("emission_co2_kg", "duree_minutes").alias("correlation"),
        column_quantile(df, "ratio", 0.5).alias("ratio_median"),
        F.stddev_samp("ratio").alias("ratio_std"),
    )


def leakage_check(spark: SparkSession, source: str) -> DataFrame:
    """Show that speed leaks the distance, while duration and emissions only correlate with it."""
    df = (
        read_cleaned(spark, source)
        .filter(F.isnotnull("distance_km"))
        .withColumn(
            "distance_from_speed", F.col("vitesse_kmh") * F.col("duree_minutes") / 60
        )
        .withColumn(
            "gap",
            finite_or_null(F.abs(F.col("distance_from_speed") - F.col("distance_km"))),
        )
    )
    median_abs_error = F.round(column_quantile(df, "gap", 0.5), 6)
    allowed_by_feature = {
        "duree_minutes": True,
        "emission_co2_kg": True,
        "vitesse_kmh": False,
        "distance_from_speed": False,
    }
    report_rows = (
        {
            "signal": feature,
            "n_rows": F.count("*"),
            "correlation": correlation(feature, "distance_km"),
            "median_gap": (
                median_abs_error if feature == "distance_from_speed" else None
            ),
            "allowed_as_feature": is_allowed,
        }
        for feature, is_allowed in allowed_by_feature.items()
    )
    return build_fixed_report(df, report_rows)
