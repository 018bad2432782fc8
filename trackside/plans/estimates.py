"""Single-pass approximate aggregations over the whole database, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import MISSING
from trackside.operators.reports import build_fixed_report
from trackside.plans.profiling import MEASURES, TAIL_PERCENTILES
from trackside.plans.services import (
    LINK,
    join_known_stations,
    read_service_features,
    read_valid_services,
)
from trackside.sources.literals import literal_table
from trackside.sources.tables import read_tables

TOTAL_LABEL = "(total)"

# A quantile's rank error is at most the number of values divided by the accuracy.
_TABLE_ACCURACY = 10_000
_LINK_ACCURACY = 1_000

# Relative standard error of the approximate distinct link count.
_COUNT_RELATIVE_ERROR = 0.01


def approx_numeric_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate valid services' duration, distance and emissions percentiles (0.01% rank error)."""
    probs = [percentile / 100 for percentile in TAIL_PERCENTILES]
    quantiles = {
        name: F.percentile_approx(name, probs, _TABLE_ACCURACY) for name in MEASURES
    }
    report_rows = (
        {
            "column_name": name,
            "percentile": percentile,
            "n": F.count(name),
            "value": values[index],
        }
        for name, values in quantiles.items()
        for index, percentile in enumerate(TAIL_PERCENTILES)
    )
    return build_fixed_report(read_service_features(spark, source), report_rows)


def approx_link_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count services and estimate distinct links, per departure country and in total.

    Only services between known stations are included.
    """
    services, stations = read_tables(spark, source, "trajet", "gare")
    group_keys = F.array(
        F.coalesce("code_pays_dep", F.lit(MISSING)), F.lit(TOTAL_LABEL)
    )
    service_links = join_known_stations(services, stations, "code_pays").select(
        F.explode(group_keys).alias("code_pays_dep"), F.xxhash64(*LINK).alias("link")
    )
    # The null link is not counted, but guarantees a total row when the database is empty.
    placeholder = literal_table(
        spark, [(TOTAL_LABEL, None)], "code_pays_dep string, link bigint"
    )
    return (
        service_links.unionByName(placeholder)
        .groupBy("code_pays_dep")
        .agg(
            F.count("link").alias("n_services"),
            F.approx_count_distinct("link", _COUNT_RELATIVE_ERROR).alias("n_links"),
        )
    )


def approx_link_medians(spark: SparkSession, source: str) -> DataFrame:
    """Count valid services per link and estimate their median duration (0.1% rank error)."""
    return (
        read_valid_services(spark, source)
        .dropna(subset=LINK)
        .groupBy(*LINK)
        .agg(
            F.count("*").alias("nb_services"),
            F.percentile_approx("duree_minutes", 0.5, _LINK_ACCURACY).alias(
                "duree_med"
            ),
        )
    )
