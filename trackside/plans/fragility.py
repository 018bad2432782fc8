"""Network fragility reports: poorly served areas and fragile station-to-station links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.numbers import percent
from trackside.functions.timetable import database_hour
from trackside.operators.lookup import join_dimensions
from trackside.operators.statistics import column_quantile
from trackside.plans.services import LINK, STATION_KEYS, read_valid_services
from trackside.sources.scratch import materialize
from trackside.sources.tables import read_table

# Grid cell size in degrees. Each cell is one area, numbered in row-major order.
AREA_DEGREES = 0.5
_AREAS_PER_ROW = 1_000

# An area is poorly served if its calls per station are below this percentage of the median.
POORLY_SERVED_PCT = 50

# Minimum number of consecutive clock hours without a departure that counts as a long gap.
LONG_GAP_HOURS = 12

# A link is fragile if it has at least this many weaknesses.
MIN_WEAKNESSES = 2


def _with_area(stations: DataFrame) -> DataFrame:
    """Add `id_area`, which is null for stations with missing or out-of-range coordinates."""
    lat_offset = F.col("latitude") + 90
    lon_offset = F.col("longitude") + 180
    area_id = F.floor(lat_offset / AREA_DEGREES) * _AREAS_PER_ROW + F.floor(
        lon_offset / AREA_DEGREES
    )
    in_bounds = lat_offset.between(0, 180) & lon_offset.between(0, 360)
    return stations.withColumn("id_area", F.when(in_bounds, area_id))


def _compute_area_coverage(services: DataFrame, stations: DataFrame) -> DataFrame:
    call_counts = (
        services.select(F.explode(F.array(*LINK)).alias("id_gare"))
        .groupBy("id_gare")
        .count()
    )
    areas = materialize(
        _with_area(stations)
        .filter(F.isnotnull("id_area"))
        .join(call_counts, "id_gare", "left")
        .groupBy("id_area")
        .agg(
            F.count("*").alias("n_stations"),
            F.count_if(F.isnull("count")).alias("n_unserved_stations"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_calls"),
        )
        .withColumn("calls_per_station", F.col("n_calls") / F.col("n_stations"))
    )
    median = column_quantile(areas, "calls_per_station", 0.5)
    coverage = areas.withColumn("pct_of_median", percent("calls_per_station", median))
    is_poorly_served = F.coalesce(
        F.col("pct_of_median") < POORLY_SERVED_PCT, F.col("n_calls") == 0
    )
    return coverage.withColumn("is_poorly_served", is_poorly_served)


def area_service_levels(spark: SparkSession, source: str) -> DataFrame:
    """Count valid departures and arrivals per area, identified by its south-west corner."""
    areas = _compute_area_coverage(
        read_valid_services(spark, source), read_table(spark, source, "gare")
    )
    return areas.select(
        (F.floor(F.col("id_area") / _AREAS_PER_ROW) * AREA_DEGREES - 90).alias(
            "south_latitude"
        ),
        (F.col("id_area") % _AREAS_PER_ROW * AREA_DEGREES - 180).alias(
            "west_longitude"
        ),
        *areas.drop("id_area").columns,
    )


def _longest_gap(hour_mask: Column) -> Column:
    """Return the longest run of unset bits in a 24-hour bitmask, wrapping around midnight."""
    two_day_bits = F.repeat(F.lpad(F.bin(hour_mask), 24, "0"), 2)
    return F.array_max(
        F.transform(F.split(two_day_bits, "1"), lambda run: F.length(run))
    )


def _aggregate_links(services: DataFrame) -> DataFrame:
    hour_bit = F.pow(2, F.floor(database_hour("heure_depart"))).cast("long")
    return (
        services.filter(F.col(LINK[0]) != F.col(LINK[1]))
        .groupBy(*LINK)
        .agg(
            F.count("*").alias("nb_services"), F.bit_or(hour_bit).alias("served_hours")
        )
        .withColumn("longest_gap_hours", _longest_gap(F.col("served_hours")))
    )


def _link_station_dimensions(
    links: DataFrame, stations: DataFrame, areas: DataFrame
) -> dict[str, DataFrame]:
    """Build departure and arrival station dimensions with link counts and a poorly served flag."""
    area_dims = {"id_area": areas.select("id_area", "is_poorly_served")}
    station_dim = join_dimensions(
        _with_area(stations), area_dims, spread_by=["id_gare"]
    )
    for suffix, key in STATION_KEYS.items():
        degrees = links.groupBy(F.col(key).alias("id_gare")).agg(
            F.count("*").alias(f"links_{suffix}")
        )
        station_dim = station_dim.join(degrees, "id_gare", "left")
    station_dim = materialize(station_dim)
    return {
        key: station_dim.select(
            F.col("id_gare").alias(key),
            f"links_{suffix}",
            F.col("nom_officiel").alias(f"nom_officiel_{suffix}"),
            F.col("is_poorly_served").alias(f"poorly_served_{suffix}"),
        )
        for suffix, key in STATION_KEYS.items()
    }


def fragile_links(spark: SparkSession, source: str) -> DataFrame:
    """Return links between known stations with at least `MIN_WEAKNESSES` of these weaknesses.

    - `few_services`: the valid service count is at or below the first quartile of all links.
    - `long_gap`: at least `LONG_GAP_HOURS` consecutive hours have no departure.
    - `only_link`: the only link out of its origin, or the only one into its destination.
    - `poorly_served_area`: either endpoint is in a poorly served area.
    """
    services = read_valid_services(spark, source)
    stations = read_table(spark, source, "gare")
    links = materialize(_aggregate_links(services))
    station_dims = _link_station_dimensions(
        links, stations, _compute_area_coverage(services, stations)
    )
    conditions = {
        "few_services": F.col("nb_services")
        <= column_quantile(links, "nb_services", 0.25),
        "long_gap": F.col("longest_gap_hours") >= LONG_GAP_HOURS,
        "only_link": F.least("links_dep", "links_arr") == 1,
        "poorly_served_area": F.col("poorly_served_dep") | F.col("poorly_served_arr"),
    }
    weaknesses = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    return (
        join_dimensions(links, station_dims, spread_by=LINK)
        .dropna(subset=["links_dep", "links_arr"])
        .select(
            *LINK,
            "nom_officiel_dep",
            "nom_officiel_arr",
            "nb_services",
            "longest_gap_hours",
            "poorly_served_dep",
            "poorly_served_arr",
            F.size(weaknesses).alias("n_weaknesses"),
            F.array_join(weaknesses, ",").alias("weaknesses"),
        )
        .filter(F.col("n_weaknesses") >= MIN_WEAKNESSES)
    )
