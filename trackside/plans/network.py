"""Rail network reports: the busiest links and where rail can replace flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import (
    CATEGORICAL_FEATURES,
    DIFFICULT_MIN_KM,
    MAX_TRAIN_SPEED_KMH,
    MISSING,
    POSSIBLE,
    TARGET,
    UNLABELLED,
)
from trackside.functions.geography import distance_band, speed_kmh
from trackside.functions.numbers import percent
from trackside.operators.quantiles import exact_medians
from trackside.operators.reports import top_n
from trackside.plans.services import (
    LINK,
    join_known_stations,
    read_service_features,
    read_valid_services,
    with_numeric_duration,
    with_stations,
)
from trackside.sources.literals import literal_table
from trackside.sources.scratch import checkpoint
from trackside.sources.tables import read_table, read_tables

# France bans domestic flights on routes where the train takes less than this.
FLIGHT_BAN_MINUTES = 150


def busiest_links(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the top `n` links by service count (valid or not), with median duration and CO2."""
    services, stations = read_tables(spark, source, "trajet", "gare")
    counts = services.groupBy(*LINK).agg(F.count("*").alias("nb_services"))
    links = join_known_stations(counts, stations, "nom_officiel").select(
        *LINK, "nom_officiel_dep", "nom_officiel_arr", "nb_services"
    )
    ranked = top_n(links, n, [F.desc("nb_services"), *LINK])
    # Medians are only needed for the top n links.
    top_links = literal_table(spark, ranked.collect(), ranked.schema)
    link_services = with_numeric_duration(
        services.join(F.broadcast(top_links), LINK, "left_semi")
    )
    median_columns = {"duree_med": "duree_minutes", "co2_med": "emission_co2_kg"}
    medians = exact_medians(link_services, LINK, median_columns)
    return top_links.join(medians, LINK).select(*top_links.columns, *median_columns)


def substitution_candidate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return lines with services long enough to replace flights, and their median duration."""
    services = read_service_features(spark, source).filter(F.isnotnull("id_ligne"))
    candidate_minutes = F.when(F.col(TARGET) == POSSIBLE, F.col("duree_minutes")).alias(
        "minutes"
    )
    duration_counts = checkpoint(
        services.groupBy("id_ligne", TARGET, candidate_minutes).count()
    )
    line_counts = duration_counts.groupBy("id_ligne").agg(
        F.sum("count").alias("n_services"),
        F.sum(F.when(F.isnotnull(TARGET), F.col("count"))).alias("n_labelled"),
    )
    candidates = duration_counts.filter(F.isnotnull("minutes"))
    return (
        exact_medians(
            candidates, ["id_ligne"], {"duree_med": "minutes"}, copies="count"
        )
        .join(line_counts, "id_ligne")
        .join(read_table(spark, source, "ligne"), "id_ligne")
        .select(
            "id_ligne",
            "nom_ligne",
            "n_services",
            "n_labelled",
            F.col("n_rows").alias("n_possible"),
            percent("n_rows", "n_labelled").alias("pct_possible"),
            "duree_med",
        )
    )


def flight_ban_links(spark: SparkSession, source: str) -> DataFrame:
    """Return links long enough to fly that have a train faster than the flight ban threshold.

    France's ban covers domestic flights: `is_domestic` flags links within one country (null if
    unknown), and `under_french_ban` flags links within France. Services with impossible speeds are
    excluded as data errors.
    """
    fast_minutes = F.when(
        F.col("duree_minutes") < FLIGHT_BAN_MINUTES, F.col("duree_minutes")
    )
    counts = (
        read_valid_services(spark, source)
        .groupBy(*LINK, fast_minutes.alias("minutes"))
        .count()
    )
    is_plausible = F.isnull("minutes") | (
        speed_kmh("distance_km", "minutes") <= MAX_TRAIN_SPEED_KMH
    )
    name_columns = "nom_officiel_dep", "nom_officiel_arr"
    dep_country, arr_country = (F.upper(F.trim(name)) for name in CATEGORICAL_FEATURES)
    return (
        join_known_stations(
            counts, read_table(spark, source, "gare"), "nom_officiel", "code_pays"
        )
        .filter((F.col("distance_km") >= DIFFICULT_MIN_KM) & is_plausible)
        .groupBy(*LINK, *name_columns, *CATEGORICAL_FEATURES, "distance_km")
        .agg(
            F.sum("count").alias("nb_services"),
            F.sum(F.nvl2("minutes", "count", F.lit(0))).alias("n_fast_services"),
            F.min("minutes").alias("fastest_minutes"),
        )
        .filter(F.col("n_fast_services") > 0)
        .withColumn("is_domestic", dep_country == arr_country)
        .withColumn("under_french_ban", (dep_country == "FR") & (arr_country == "FR"))
    )


def co2_by_corridor(spark: SparkSession, source: str) -> DataFrame:
    """Return total, per-minute and per-km CO2 of valid services by country pair and distance band."""
    links = (
        read_valid_services(spark, source)
        .groupBy(*LINK)
        .agg(
            F.count("*").alias("services"),
            F.sum("emission_co2_kg").alias("kg"),
            F.sum("duree_minutes").alias("minutes"),
        )
    )
    total_co2 = F.sum("kg")
    total_km = F.sum(F.col("services") * F.col("distance_km"))
    return (
        with_stations(links, read_table(spark, source, "gare"), "code_pays")
        .withColumn(TARGET, distance_band("distance_km"))
        .fillna({**dict.fromkeys(CATEGORICAL_FEATURES, MISSING), TARGET: UNLABELLED})
        .groupBy(*CATEGORICAL_FEATURES, TARGET)
        .agg(
            F.sum("services").alias("n_services"),
            total_co2.alias("co2_kg"),
            F.try_divide(total_co2, F.sum("minutes")).alias("co2_per_minute"),
            F.try_divide(total_co2, total_km).alias("co2_per_km"),
        )
    )
