"""Cluster the working file's services and links into families."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import SPLITS, TRAIN
from trackside.errors import UnusableDataError
from trackside.functions.literals import doubles
from trackside.functions.numbers import percent
from trackside.learning.hierarchy import fit_hierarchy
from trackside.learning.kmeans import fit_centroids, fit_kmeans
from trackside.learning.points import PointCloud, assign_clusters
from trackside.learning.silhouette import silhouettes
from trackside.operators.quantiles import exact_medians
from trackside.operators.reports import build_fixed_report
from trackside.operators.statistics import compute_scaling_stats, with_z_scores
from trackside.plans.family_reports import (
    SERVICE_AXES,
    Centres,
    profile_families,
    read_service_points,
)
from trackside.plans.feature_file import (
    COMPLETE_FEATURES,
    build_clustering_features,
    enriched_feature_set,
    read_cleaned,
)
from trackside.plans.profiling import LINK_NAMES
from trackside.session import map_concurrently, run_concurrently
from trackside.sources.literals import literal_table
from trackside.sources.scratch import materialize, new_run_dir
from trackside.sources.versioned import publish, publish_json

log = logging.getLogger(__name__)

N_FAMILIES = 4
FAMILY_COUNTS = range(2, 11)


def _prepare_clustering_data(cleaned: DataFrame) -> tuple[DataFrame, PointCloud]:
    """Return the feature rows with a departure hour, and their training split as a PointCloud."""
    points = build_clustering_features(cleaned).filter(F.isnotnull("heure_decimale"))
    return points, PointCloud(points.filter(F.col("split") == TRAIN), SERVICE_AXES)


class ServiceFamilies:
    """K-means clusters fitted on the feature file's training split and applied to all splits."""

    def __init__(self, cleaned: DataFrame, k: int = N_FAMILIES):
        points, self._train = _prepare_clustering_data(cleaned)
        self.centres = fit_centroids(self._train, k)
        self.services = assign_clusters(points, SERVICE_AXES, self.centres)

    def train_silhouette(self) -> float | None:
        return silhouettes(self._train, [self.centres])[0].silhouette

    def profiles(self) -> DataFrame:
        return profile_families(self.services, len(self.centres))


def discover_service_families(
    spark: SparkSession, source: str, output: str | None = None, k: int = N_FAMILIES
) -> DataFrame:
    """Cluster the services that have a departure hour by duration, hour and night flag.

    Also writes the cluster profiles and a summary with the centroids and training silhouette score.
    """
    families = ServiceFamilies(read_cleaned(spark, source), k)
    silhouette, profiles = run_concurrently(
        spark, families.train_silhouette, families.profiles
    )
    log.info("Silhouette of the training rows: %s", silhouette)
    summary = {
        "axes": SERVICE_AXES,
        "centres": families.centres.tolist(),
        "silhouette": silhouette,
    }
    output = output or new_run_dir(spark, "families")
    publish(profiles, f"{output}/profiles", "csv")
    publish_json(spark, f"{output}/summary", "summary.json", summary)
    return families.services.select("id_trajet", *SERVICE_AXES, "split", "family")


def family_stability(
    spark: SparkSession, source: str, k: int = N_FAMILIES
) -> DataFrame:
    """Report each cluster's share of rows and mean distance to its centroid, per split.

    A stable cluster has similar values in all three splits.
    """
    families = ServiceFamilies(read_cleaned(spark, source), k)
    return _shares_by_split(families.services, families.centres, k)


def _shares_by_split(services: DataFrame, centroids: Centres, k: int) -> DataFrame:
    centroids = dict(enumerate(map(doubles, centroids)))
    stats = services.groupBy("split", "family").agg(
        F.count("*").alias("n"), F.avg("centre_distance").alias("mean_distance")
    )

    def count(predicate: str) -> Column:
        return F.expr(f"coalesce(sum(n) filter (where {predicate}), 0)")

    def compute_pct(split: str, family: int) -> Column:
        return percent(
            count(f"split = '{split}' and family = {family}"),
            count(f"split = '{split}'"),
        )

    def build_row(split: str, family: int) -> dict:
        predicate = f"split = '{split}' and family = {family}"
        return {
            "split": split,
            "family": family,
            "centre": F.lit(centroids.get(family)).cast("array<double>"),
            "n": count(predicate),
            "pct": compute_pct(split, family),
            "mean_distance": F.expr(f"max(mean_distance) filter (where {predicate})"),
            "pct_shift": compute_pct(split, family) - compute_pct(TRAIN, family),
        }

    return build_fixed_report(
        stats, (build_row(split, family) for split in SPLITS for family in range(k))
    )


def choose_family_count(
    spark: SparkSession, source: str, ks: Iterable[int] = FAMILY_COUNTS
) -> DataFrame:
    """Report the k-means cost and silhouette score for each k. `chosen` flags the best score."""
    return _compare_cluster_counts(
        PointCloud(read_service_points(spark, source), SERVICE_AXES), ks
    )


def _compare_cluster_counts(dataset: PointCloud, ks: Iterable[int]) -> DataFrame:
    models = fit_kmeans(dataset, ks)
    silhouette_results = silhouettes(
        dataset, [model.centres for model in models.values()]
    )
    scores = {
        k: result.silhouette
        for k, result in zip(models, silhouette_results, strict=True)
    }
    best_k = max(scores, key=scores.get, default=None)
    report_rows = [
        (
            k,
            centroids.tolist(),
            cost,
            100 * sizes.min() / dataset.n_rows,
            scores[k],
            k == best_k,
        )
        for k, (centroids, sizes, cost) in models.items()
    ]
    return literal_table(
        dataset.points.sparkSession,
        report_rows,
        "k int, centres array<array<double>>, cost double, smallest_pct double,"
        " silhouette double, chosen boolean",
    )


def characterise_service_offer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    ks: Iterable[int] = FAMILY_COUNTS,
) -> DataFrame:
    """Run the full clustering pipeline: select k, fit the clusters, and return their profiles.

    Clusters are fitted on the training split and applied to all services with a departure hour.
    Writes `family_counts` (the comparison of k values), `model` (centroids and scaling statistics),
    `services` (each service's cluster and atypicality score), `split_shares` and `profiles`.
    """
    cleaned = read_cleaned(spark, source)
    points, train = _prepare_clustering_data(cleaned)
    k_comparison = _compare_cluster_counts(train, ks)
    candidates = sorted(k_comparison.collect())
    if not candidates:
        raise UnusableDataError(
            "there are too few distinct training points to form families"
        )
    [centroids] = (candidate.centres for candidate in candidates if candidate.chosen)
    services = assign_clusters(points, SERVICE_AXES, centroids)
    scores = services.select(
        "id_trajet", "family", F.col("centre_distance").alias("atypicality")
    )
    atypicality_stats = scores.groupBy("family").agg(
        F.avg("atypicality").alias("mean_atypicality"),
        F.max("atypicality").alias("max_atypicality"),
    )
    profiles = profile_families(services, len(centroids)).join(
        atypicality_stats, "family"
    )
    profiles = profiles.select(
        "family",
        F.array(*map(doubles, centroids))[F.col("family")].alias("centre"),
        *profiles.columns[1:],
        doubles(candidate.silhouette for candidate in candidates).alias("silhouettes"),
    )

    output = output or new_run_dir(spark, "service-offer")
    scaling_stats = compute_scaling_stats(cleaned, COMPLETE_FEATURES)
    model = {
        "axes": SERVICE_AXES,
        "centres": centroids,
        "mean_and_scale": scaling_stats,
    }
    publish_json(spark, f"{output}/model", "model.json", model)
    tables = {
        "profiles": profiles,
        "family_counts": k_comparison,
        "services": scores,
        "split_shares": _shares_by_split(services, centroids, len(centroids)),
    }
    return map_concurrently(
        spark, lambda name: publish(tables[name], f"{output}/{name}"), tables
    )[0]


def _fit_and_assign_clusters(
    df: DataFrame, feature_cols: list[str], k: int
) -> DataFrame:
    centroids = fit_centroids(PointCloud(df, feature_cols), k)
    return assign_clusters(df, feature_cols, centroids).drop("centre_distance")


def enriched_families(
    spark: SparkSession, source: str, k: int = N_FAMILIES
) -> DataFrame:
    """Cluster the services with a known distance, adding distance and speed as features."""
    points = enriched_feature_set(spark, source)
    return _fit_and_assign_clusters(points, points.drop("id_trajet").columns, k)


def hierarchical_families(
    spark: SparkSession, source: str, family_counts: tuple[int, ...] = (2, 3, 4)
) -> DataFrame:
    """Cluster the services hierarchically, adding one `family_<count>` column per level."""
    points = read_service_points(spark, source)
    hierarchy = fit_hierarchy(PointCloud(points, SERVICE_AXES), family_counts)
    return hierarchy.with_families(
        points.select("id_trajet", *SERVICE_AXES), SERVICE_AXES
    )


def link_families(spark: SparkSession, source: str, k: int = N_FAMILIES) -> DataFrame:
    """Cluster origin-destination links, weighting each equally regardless of its service count."""
    services = read_cleaned(spark, source)
    services = services.dropna(subset=["heure_decimale", *LINK_NAMES])
    medians = {"duree_med": "duree_minutes", "heure_med": "heure_decimale"}
    night_shares = services.groupBy(*LINK_NAMES).agg(
        F.avg("is_nuit").alias("night_share")
    )
    links = materialize(
        exact_medians(services, LINK_NAMES, medians)
        .withColumnRenamed("n_rows", "nb_services")
        .join(night_shares, LINK_NAMES)
    )
    feature_cols = [*(f"{name}_z" for name in medians), "night_share"]
    return _fit_and_assign_clusters(
        with_z_scores(links, list(medians)), feature_cols, k
    ).select(*links.columns, "family")
