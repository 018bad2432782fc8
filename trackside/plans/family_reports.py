"""Reports on service families (clusters) for given centroids: profiles, silhouette and outliers.

Fixed centroids keep clusters comparable across reports. The defaults can be replaced with the
centroids that `discover_service_families` writes to its summary.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.learning.points import PointCloud, assign_clusters
from trackside.learning.silhouette import silhouettes
from trackside.operators.quantiles import exact_medians
from trackside.operators.reports import top_n
from trackside.operators.statistics import with_z_scores
from trackside.plans.feature_file import COMPLETE_FEATURES, read_cleaned
from trackside.plans.profiling import LINK_NAMES
from trackside.sources.literals import literal_table
from trackside.sources.scratch import new_run_dir
from trackside.sources.versioned import publish

Centres = Sequence[Sequence[float]]

SERVICE_AXES = ("duree_minutes_z", "heure_decimale_z", "is_nuit")

# Centroids over SERVICE_AXES for short daytime, long daytime, evening and early night services.
STANDARD_CENTRES = (
    (-0.5, 0.0, 0.0),
    (1.5, 0.0, 0.0),
    (0.0, 1.2, 0.0),
    (0.0, -1.5, 1.0),
)

_PROFILE_MEDIANS = {
    "duree_med": "duree_minutes",
    "heure_med": "heure_decimale",
    "distance_med": "distance_km",
    "co2_med": "emission_co2_kg",
}


def read_service_points(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid services that have a departure hour, standardised over all valid services."""
    standardised = with_z_scores(read_cleaned(spark, source), COMPLETE_FEATURES)
    return standardised.filter(F.isnotnull("heure_decimale"))


def _read_services_with_family(
    spark: SparkSession, source: str, centres: Centres
) -> DataFrame:
    return assign_clusters(read_service_points(spark, source), SERVICE_AXES, centres)


def profile_families(services: DataFrame, n_clusters: int) -> DataFrame:
    """Return size, medians, and night and cross-border shares per cluster, including empty ones."""
    medians = {
        r.family: r
        for r in exact_medians(services, ["family"], _PROFILE_MEDIANS).collect()
    }
    aggs = (100 * F.avg(flag) for flag in ("is_nuit", "is_transfrontalier"))
    flag_pcts = {
        family: pcts
        for family, *pcts in services.groupBy("family").agg(*aggs).collect()
    }
    total = sum(row.n_rows for row in medians.values())

    def build_row(family: int) -> tuple:
        _, size, *median_values = medians.get(
            family, (family, 0, *[None] * len(_PROFILE_MEDIANS))
        )
        pct = 100 * size / total if total else None
        return family, size, pct, *median_values, *flag_pcts.get(family, (None, None))

    measures = ("pct", *_PROFILE_MEDIANS, "pct_nuit", "pct_transfrontalier")
    fields = ["family int", "nb bigint", *(f"{name} double" for name in measures)]
    report_rows = map(build_row, range(n_clusters))
    return literal_table(
        services.sparkSession, report_rows, ", ".join(fields)
    ).coalesce(1)


def family_profiles(
    spark: SparkSession, source: str, centres: Centres = STANDARD_CENTRES
) -> DataFrame:
    """Profile clusters by size, duration, hour, distance, CO2, night and cross-border share."""
    return profile_families(
        _read_services_with_family(spark, source, centres), len(centres)
    )


def family_silhouette(
    spark: SparkSession, source: str, centres: Centres = STANDARD_CENTRES
) -> DataFrame:
    """Return one row with the estimated silhouette score of the clusters, from -1 to 1."""
    dataset = PointCloud(read_service_points(spark, source), SERVICE_AXES)
    [result] = silhouettes(dataset, [np.array(centres, dtype=float)])
    return literal_table(
        spark,
        [(dataset.n_rows, *result)],
        "n_points bigint, n_families int, silhouette double",
    )


def atypicality_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    centres: Centres = STANDARD_CENTRES,
) -> DataFrame:
    """Write each service's cluster and its distance to that cluster's centroid."""
    scores = _read_services_with_family(spark, source, centres).select(
        "id_trajet", "family", F.col("centre_distance").alias("atypicality")
    )
    return publish(scores, output or new_run_dir(spark, "atypicality"))


def atypical_links(
    spark: SparkSession, source: str, n: int = 50, centres: Centres = STANDARD_CENTRES
) -> DataFrame:
    """Return the top `n` links by their services' median distance to the assigned centroid."""
    services = _read_services_with_family(spark, source, centres).dropna(
        subset=LINK_NAMES
    )
    links = exact_medians(services, LINK_NAMES, {"median": "centre_distance"}).select(
        *LINK_NAMES,
        F.col("n_rows").alias("nb_services"),
        F.round("median", 6).alias("median_atypicality"),
    )
    return top_n(
        links, n, [F.desc("median_atypicality"), F.desc("nb_services"), *LINK_NAMES]
    )
