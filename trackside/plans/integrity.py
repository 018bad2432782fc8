"""Data integrity checks: invalid services, orphaned foreign keys and bad station coordinates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import MAX_TRAIN_SPEED_KMH
from trackside.functions.geography import speed_kmh
from trackside.functions.numbers import decimal_number, percent
from trackside.operators.reports import build_fixed_report, to_struct_array
from trackside.plans.services import (
    LINK,
    STATION_KEYS,
    read_valid_services,
    with_stations,
)
from trackside.sources.scratch import new_run_dir
from trackside.sources.tables import read_table
from trackside.sources.versioned import publish

KEPT = "kept"

# Maps each foreign key column of the services table to the table it references.
FOREIGN_KEYS = {
    "id_gare_depart": "gare",
    "id_gare_arrivee": "gare",
    "id_ligne": "ligne",
    "id_operateur": "operateur",
}


def _removal_reasons() -> dict[str, Column]:
    """Map each removal reason to its condition. Only the first matching reason is reported."""
    minutes = decimal_number("duree_minutes")
    emission = F.col("emission_co2_kg")
    return {
        "duration_missing": minutes.isNull(),
        "duration_not_positive": minutes <= 0,
        "co2_missing": emission.isNull(),
        "co2_negative": emission < 0,
    }


def cleaning_trace(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count services by cleaning outcome, and write the removed rows with their removal reason."""
    reasons = _removal_reasons()
    outcome = F.coalesce(
        *(F.when(cond, name) for name, cond in reasons.items()), F.lit(KEPT)
    )
    services = read_table(spark, source, "trajet").withColumn("outcome", outcome)
    publish(
        services.filter(F.col("outcome") != KEPT),
        output or new_run_dir(spark, "removed-services"),
    )

    counts = {name: F.count_if(F.col("outcome") == name) for name in (*reasons, KEPT)}
    report_rows = (
        {"outcome": name, "n_rows": n, "pct": percent(n, F.count("*"))}
        for name, n in counts.items()
    )
    return build_fixed_report(services, report_rows)


def _count_id_references(spark: SparkSession, source: str) -> DataFrame:
    """Count services per foreign key column and value, including null; `is_known` flags matches.

    Aggregating before the join reduces each hub station's services to one row, avoiding skew.
    """
    key_counts = (
        read_table(spark, source, "trajet")
        .unpivot("id_trajet", list(FOREIGN_KEYS), "reference", "id")
        .groupBy("reference", "id")
        .agg(
            F.count("*").alias("n_services"), F.min("id_trajet").alias("first_service")
        )
    )
    tables = {
        name: read_table(spark, source, name) for name in set(FOREIGN_KEYS.values())
    }
    dimension_keys = (
        tables[name].select(
            F.lit(column).alias("reference"),
            F.col(f"id_{name}").alias("id"),
            F.lit(True).alias("is_known"),
        )
        for column, name in FOREIGN_KEYS.items()
    )
    joined = key_counts.join(
        reduce(DataFrame.unionByName, dimension_keys), ["reference", "id"], "left"
    )
    return joined.fillna({"is_known": False})


def _is_orphaned() -> Column:
    return F.isnotnull("id") & ~F.col("is_known")


def join_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count services with null, orphaned and matched station, line and operator keys."""

    def count_services(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_services"))), F.lit(0))

    def build_row(column: str) -> dict:
        in_column = F.col("reference") == column
        is_known = F.col("is_known")
        return {
            "reference": column,
            "n_null": count_services(in_column & F.isnull("id")),
            "n_unknown": count_services(in_column & _is_orphaned()),
            "n_matched": count_services(in_column & is_known),
            "pct_unmatched": percent(
                count_services(in_column & ~is_known), count_services(in_column)
            ),
        }

    return build_fixed_report(
        _count_id_references(spark, source), map(build_row, FOREIGN_KEYS)
    )


def dangling_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return station, line and operator ids used by services but missing from their tables."""
    return (
        _count_id_references(spark, source)
        .filter(_is_orphaned())
        .select(
            "reference", F.col("id").alias("missing_id"), "n_services", "first_service"
        )
    )


def misplaced_stations(spark: SparkSession, source: str) -> DataFrame:
    """Return stations whose coordinates imply impossible train speeds on most of their links.

    Swapped or zeroed coordinates look valid, but put all of a station's services in the longest
    distance band. Each link counts once regardless of traffic, so a busy link to a misplaced
    station does not also flag the other endpoint, unless that endpoint has no other link.
    """
    links = (
        read_valid_services(spark, source)
        .groupBy(*LINK)
        .agg(F.count("*").alias("n_services"), F.avg("duree_minutes").alias("minutes"))
    )
    is_impossible = speed_kmh("distance_km", "minutes") > MAX_TRAIN_SPEED_KMH
    endpoints = to_struct_array(
        {
            "id_gare": F.col(key),
            "nom_officiel": F.col(f"nom_officiel_{suffix}"),
            "latitude": F.col(f"lat_{suffix}"),
            "longitude": F.col(f"lon_{suffix}"),
        }
        for suffix, key in STATION_KEYS.items()
    )
    return (
        with_stations(links, read_table(spark, source, "gare"), "nom_officiel")
        .filter(F.col("distance_km") > 0)
        .select(F.inline(endpoints), "n_services", is_impossible.alias("is_impossible"))
        .groupBy("id_gare", "nom_officiel", "latitude", "longitude")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if("is_impossible").alias("n_impossible_links"),
            F.sum("n_services").alias("n_services"),
        )
        .filter(2 * F.col("n_impossible_links") > F.col("n_links"))
    )
