"""Build features, labels and the analysts' working dataset from the service and station tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import CLASSES, SPLIT, TARGET, UNLABELLED
from trackside.errors import UnusableDataError
from trackside.functions.geography import (
    country_pair,
    crosses_border,
    distance_band,
    great_circle_km,
)
from trackside.functions.numbers import decimal_number, percent
from trackside.functions.timetable import database_hour, night_by_hour, train_type
from trackside.operators.lookup import join_dimensions
from trackside.operators.lottery import SORT_KEY, with_sort_keys
from trackside.operators.reports import build_fixed_report
from trackside.operators.splits import stratified_split
from trackside.sources.schemas import SERVICE_FEATURES_SCHEMA, WORKING_FILE_SCHEMA
from trackside.sources.scratch import materialize, new_run_dir
from trackside.sources.tables import read_table, read_tables
from trackside.sources.versioned import publish

log = logging.getLogger(__name__)

# Foreign keys to a service's departure and arrival stations.
STATION_KEYS = {"dep": "id_gare_depart", "arr": "id_gare_arrivee"}
LINK = list(STATION_KEYS.values())
COORDINATES = ("lat_dep", "lon_dep", "lat_arr", "lon_arr")


def is_valid() -> Column:
    """Return a predicate for services with a positive duration and non-negative emissions."""
    return (F.col("duree_minutes") > 0) & _has_valid_emission()


def _has_valid_emission() -> Column:
    return F.col("emission_co2_kg") >= 0


def with_numeric_duration(services_df: DataFrame) -> DataFrame:
    """Parse the duration, which the database stores as text. Non-numeric values become null."""
    return services_df.withColumn("duree_minutes", decimal_number("duree_minutes"))


def filter_valid_services(services_df: DataFrame) -> DataFrame:
    """Parse the duration as a number and drop invalid services."""
    return with_numeric_duration(services_df).filter(is_valid())


def read_valid_services(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid services from a source, pushing the emission filter down to the scan."""
    return filter_valid_services(
        read_table(spark, source, "trajet", where=_has_valid_emission())
    )


def station_dimensions(
    stations_df: DataFrame, *attributes: str
) -> dict[str, DataFrame]:
    """Return both station dimensions by join key, with columns suffixed `_dep` or `_arr`.

    Only the coordinates and the given attributes are selected, so unused columns do not count
    towards the broadcast threshold.
    """
    return {
        join_key: stations_df.select(
            F.col("id_gare").alias(join_key),
            F.lit(True).alias(f"known_{suffix}"),
            F.col("latitude").alias(f"lat_{suffix}"),
            F.col("longitude").alias(f"lon_{suffix}"),
            *(F.col(name).alias(f"{name}_{suffix}") for name in attributes),
        )
        for suffix, join_key in STATION_KEYS.items()
    }


def with_stations(df: DataFrame, stations_df: DataFrame, *attributes: str) -> DataFrame:
    """Left join services or links to both `station_dimensions` and add `distance_km`."""
    key_columns = ["id_trajet"] if "id_trajet" in df.columns else LINK
    joined_df = join_dimensions(
        df, station_dimensions(stations_df, *attributes), spread_by=key_columns
    )
    return joined_df.withColumn("distance_km", great_circle_km(*COORDINATES))


def join_known_stations(
    df: DataFrame, stations_df: DataFrame, *attributes: str
) -> DataFrame:
    """Apply `with_stations`, keeping only the services or links where both stations match."""
    non_null_keys_df = df.filter(F.isnotnull(LINK[0]) & F.isnotnull(LINK[1]))
    return with_stations(non_null_keys_df, stations_df, *attributes).filter(
        "known_dep and known_arr"
    )


def build_service_features(valid_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Enrich valid services with their stations, the six features and the distance band."""
    joined_df = with_stations(valid_df, stations_df, "code_pays")
    return joined_df.withColumn(
        "heure_decimale", database_hour("heure_depart")
    ).withColumns(
        {
            "is_nuit": night_by_hour("heure_decimale"),
            "is_transfrontalier": crosses_border("code_pays_dep", "code_pays_arr"),
            TARGET: distance_band("distance_km"),
        }
    )


def read_service_features(spark: SparkSession, source: str) -> DataFrame:
    """Read valid services and stations from a source and apply `build_service_features`."""
    return build_service_features(
        read_valid_services(spark, source), read_table(spark, source, "gare")
    )


def class_shares(df: DataFrame, weight_column: str | None = None) -> DataFrame:
    """Count rows per class, including unlabelled, with percentages of all and of labelled rows.

    If `weight_column` is given, its values are summed instead of counting each row once.
    """

    def count_where(condition: str) -> Column:
        return F.expr(
            f"coalesce(sum({weight_column or 1}) filter (where {condition}), 0)"
        )

    def build_report_row(class_order: int | None, label: str) -> dict:
        n = count_where(f"coalesce({TARGET}, '{UNLABELLED}') = '{label}'")
        n_labelled = count_where(f"{TARGET} is not null")
        return {
            TARGET: label,
            "class_order": class_order,
            "n": n,
            "pct_of_valid": percent(n, count_where("true")),
            "pct_of_labelled": None if class_order is None else percent(n, n_labelled),
        }

    return build_fixed_report(
        df,
        [
            build_report_row(*entry)
            for entry in (*enumerate(CLASSES), (None, UNLABELLED))
        ],
    )


def extract_services(spark: SparkSession, source: str) -> DataFrame:
    """Return all services, valid or not, with the country and coordinates of both stations."""
    return with_stations(
        *read_tables(spark, source, "trajet", "gare"), "code_pays"
    ).select(
        "id_trajet",
        "duree_minutes",
        "emission_co2_kg",
        "heure_depart",
        "code_pays_dep",
        "code_pays_arr",
        *COORDINATES,
    )


def class_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Report label coverage and class imbalance for the valid services."""
    links_df = (
        read_valid_services(spark, source)
        .groupBy(*LINK)
        .agg(F.count("*").alias("services"))
    )
    joined_df = with_stations(links_df, read_table(spark, source, "gare"))
    return class_shares(
        joined_df.withColumn(TARGET, distance_band("distance_km")), "services"
    )


def build_training_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the training table of valid services with their features, label and split.

    Labelled services get a 70/15/15 split, stratified by class. The job fails if there are none.
    """
    output = output or new_run_dir(spark, "training-features")
    training_df = publish_training_table(read_service_features(spark, source), output)
    n_services = read_table(spark, source, "trajet").count()
    log.info("Cleaning kept %d of %d services", training_df.count(), n_services)
    return training_df


def publish_training_table(features_df: DataFrame, output: str) -> DataFrame:
    """Assign stratified splits to the output of `build_service_features` and publish it."""
    keyed_df = with_sort_keys(
        materialize(features_df.select(*SERVICE_FEATURES_SCHEMA.names)),
        SPLIT,
        "id_trajet",
    )
    labelled_split, n_labelled, _ = stratified_split(keyed_df, TARGET)
    if n_labelled == 0:
        raise UnusableDataError(
            "no service can be labelled: none has two located stations"
        )
    log.info("%d valid services can be labelled", n_labelled)
    split = F.coalesce(labelled_split, F.lit(UNLABELLED))
    return publish(keyed_df.withColumn(SPLIT, split).drop(SORT_KEY), output)


def export_working_dataset(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized CSV of all services with their stations, line, operator and distance.

    Invalid rows are kept so that analysts can also study data quality issues.
    """
    services_df, stations_df, lines_df, operators_df = read_tables(
        spark, source, "trajet", "gare", "ligne", "operateur"
    )
    dimensions = {
        **station_dimensions(stations_df, "nom_officiel", "code_pays", "type_liaison"),
        "id_ligne": lines_df,
        "id_operateur": operators_df.withColumnRenamed("nom", "operateur"),
    }
    joined_df = join_dimensions(
        with_numeric_duration(services_df), dimensions, spread_by=["id_trajet"]
    )
    export_df = joined_df.withColumns(
        {
            "distance_km": great_circle_km(*COORDINATES),
            "type_train": train_type(database_hour("heure_depart")),
            "paire_pays": country_pair("code_pays_dep", "code_pays_arr"),
        }
    ).select(*WORKING_FILE_SCHEMA.names)
    return publish(export_df, output or new_run_dir(spark, "working-file"), "csv")
