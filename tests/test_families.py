import json

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_matches_sql, write_source
from trackside.domain import SPLITS, TRAIN
from trackside.errors import UnusableDataError
from trackside.learning import hierarchy, kmeans, silhouette
from trackside.learning.points import PointCloud
from trackside.plans import families, family_names, family_reports
from trackside.plans.family_reports import (
    SERVICE_AXES,
    STANDARD_CENTRES,
    read_service_points,
)
from trackside.sources.literals import literal_table
from trackside.sources.versioned import VersionedTable, read_published_file
from trackside.sql_texts import load_duckdb_sql

AXES = list(SERVICE_AXES)


@pytest.fixture(scope="module")
def points(spark, odd_source):
    return read_service_points(spark, odd_source).toPandas()[AXES].to_numpy()


def assert_good_kmeans(points, labels, train_mask=slice(None)):
    labels = np.asarray(labels)
    centroids = brute_force.cluster_centroids(points[train_mask], labels[train_mask])
    assert set(labels) == {0, 1, 2, 3}
    assert (brute_force.nearest_centroid(points, centroids) == labels).mean() >= 0.99
    cost = brute_force.kmeans_cost(points[train_mask], labels[train_mask])
    assert cost <= 1.03 * brute_force.best_kmeans_cost(points[train_mask], 4)


def test_families_are_fitted_on_training_split(spark, odd_source, tmp_path):
    result_pdf = families.discover_service_families(
        spark, odd_source, str(tmp_path)
    ).toPandas()
    assert_good_kmeans(
        result_pdf[AXES].to_numpy(), result_pdf.family, result_pdf.split == TRAIN
    )
    profiles_pdf = VersionedTable(spark, tmp_path / "profiles").read().toPandas()
    assert profiles_pdf.nb.tolist() == np.bincount(result_pdf.family).tolist()

    stability = families.family_stability(spark, odd_source).collect()
    assert [row[:2] for row in stability] == [
        (s, family) for s in SPLITS for family in range(4)
    ]
    for row in stability:
        split_pdf = result_pdf[result_pdf.split == row.split]
        members = split_pdf[split_pdf.family == row.family][AXES].to_numpy()
        assert (row.n, row.pct) == (
            len(members),
            pytest.approx(100 * len(members) / len(split_pdf)),
        )
        assert row.mean_distance == pytest.approx(
            np.linalg.norm(members - row.centre, axis=1).mean()
        )
        assert row.pct_shift == pytest.approx(row.pct - stability[row.family].pct)


def test_enriched_families(spark, odd_source):
    result_df = families.enriched_families(spark, odd_source)
    assert_matches_sql(
        result_df.drop("family"), load_duckdb_sql("enriched_feature_set"), odd_source
    )
    result_pdf = result_df.toPandas()
    assert_good_kmeans(result_pdf.iloc[:, 1:-1].to_numpy(), result_pdf.family)


def test_link_families(spark, odd_source):
    result_df = families.link_families(spark, odd_source)
    links_sql = f"""
        SELECT nom_officiel_dep, nom_officiel_arr, count(*) AS nb_services,
               median(duree_minutes) AS duree_med, median(heure_decimale) AS heure_med,
               avg(is_nuit) AS night_share
        FROM ({load_duckdb_sql("prepared_rows")})
        WHERE heure_decimale IS NOT NULL AND nom_officiel_dep || nom_officiel_arr IS NOT NULL
        GROUP BY ALL"""
    assert_matches_sql(result_df.drop("family"), links_sql, odd_source)
    result_pdf = result_df.toPandas()
    medians = result_pdf[["duree_med", "heure_med"]]
    scaled = (medians - medians.mean()) / medians.std(ddof=0)
    assert_good_kmeans(
        np.column_stack([scaled, result_pdf.night_share]), result_pdf.family
    )


def test_hierarchical_families_are_nested(spark, odd_source, points):
    result_pdf = families.hierarchical_families(spark, odd_source).toPandas()
    for k in (2, 3, 4):
        assert set(result_pdf[f"family_{k}"]) == set(range(k))
        level_columns = [f"family_{level}" for level in range(2, k + 1)]
        assert len(result_pdf[level_columns].drop_duplicates()) == k
    cost = brute_force.kmeans_cost(
        result_pdf[AXES].to_numpy(), result_pdf.family_4.to_numpy()
    )
    assert cost <= 1.3 * brute_force.best_kmeans_cost(points, 4)


def test_family_count_is_selected_by_silhouette(spark, odd_source, points):
    candidates = families.choose_family_count(spark, odd_source).collect()
    assert [row.k for row in candidates] == list(range(2, 11))
    assert [c for c in candidates if c.chosen] == [
        max(candidates, key=lambda c: c.silhouette)
    ]
    for row in candidates:
        centroids = np.array(row.centres)
        labels = brute_force.nearest_centroid(points, centroids)
        assert row.cost == pytest.approx(((points - centroids[labels]) ** 2).sum())
        assert row.cost <= 1.05 * brute_force.best_kmeans_cost(points, row.k, starts=10)
        assert row.smallest_pct == pytest.approx(
            100 * np.bincount(labels).min() / len(points)
        )
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(points, labels), abs=1e-6
        )


def test_silhouette_is_exact_for_small_datasets(spark, odd_source, points):
    expected = brute_force.silhouette(
        points, brute_force.nearest_centroid(points, np.array(STANDARD_CENTRES))
    )
    actual = family_reports.family_silhouette(spark, odd_source).first()
    assert actual == (len(points), 4, pytest.approx(expected, abs=1e-6))


def test_sampling_covers_heavily_duplicated_point_and_outliers(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "N_PROBES", 1_000)
    rng = np.random.default_rng(4)
    blobs = [
        rng.normal(mean, 1, (n, 2)) for mean, n in ((0, 3_000), (5, 3_000), (400, 2))
    ]
    points = np.vstack([*blobs, np.full((3_000, 2), -6.0)])
    cloud = PointCloud(
        literal_table(spark, points.tolist(), "x double, y double"), ["x", "y"]
    )

    centroids = kmeans.fit_centroids(cloud, 4)

    assert centroids[:, 0] == pytest.approx([-6, 0, 5, 400], abs=1.5)
    expected = brute_force.silhouette(
        points, brute_force.nearest_centroid(points, centroids)
    )
    assert silhouette.silhouettes(cloud, [centroids]) == [
        (4, pytest.approx(expected, abs=0.02))
    ]


@pytest.mark.parametrize("hours", [(), (8, 8, 8), (8, 8, 20)])
def test_fewer_distinct_points_than_families(spark, tmp_path, hours):
    service = {
        "id_trajet": 1,
        "duree_minutes": 30.0,
        "emission_co2_kg": 1.0,
        "distance_km": 9.0,
    }
    rows = [{**service, "heure_depart": f"{hour}:00:00"} for hour in hours]
    source = write_source(tmp_path, service_export=rows)
    n_distinct = len(set(hours))

    assert families.discover_service_families(spark, source).dropna().count() == len(
        hours
    )
    assert (
        families.hierarchical_families(spark, source).toPandas().family_4.nunique()
        == n_distinct
    )
    assert families.choose_family_count(spark, source).count() == max(0, n_distinct - 1)
    assert (family_reports.family_silhouette(spark, source).first()[2] is None) == (
        n_distinct < 2
    )
    if n_distinct < 2:
        with pytest.raises(UnusableDataError):
            families.characterise_service_offer(spark, source)


def test_family_names_are_derived_from_profiles(spark):
    # Inputs: share of all services, median duration, median hour, night share. Outputs: name, doubt.
    cases = [
        (45.0, 60.0, 8.0, 5.0, "dense regional morning", None),
        (
            30.0,
            70.0,
            9.0,
            5.0,
            "dense regional morning",
            "same profile as a larger family",
        ),
        (15.0, 120.0, 17.0, 50.0, "intercity evening", "mixes day and night services"),
        (7.0, 480.0, 22.5, 90.0, "long-distance night", None),
        (
            2.5,
            1500.0,
            12.0,
            5.0,
            "long-distance daytime",
            "durations too long to be real",
        ),
        (0.5, 30.0, 12.0, 5.0, "regional daytime", "too few services"),
    ]
    profiles_df = literal_table(
        spark,
        [(family, int(10 * row[0]), *row[:4]) for family, row in enumerate(cases)],
        "family int, nb bigint, pct double, duree_med double, heure_med double, pct_nuit double",
    )
    actual = sorted(family_names.name_profiles(profiles_df).collect())
    assert [(row.name, row.doubt) for row in actual] == [row[4:] for row in cases]
    assert [row.is_explained for row in actual] == [row[5] is None for row in cases]


def test_every_discovered_family_is_named(spark, odd_source, points):
    named_pdf = family_names.name_service_families(spark, odd_source).toPandas()
    assert (len(named_pdf), named_pdf.nb.sum()) == (4, len(points))
    assert named_pdf.name[named_pdf.is_explained].is_unique


def test_all_ten_kmeans_initialisations_converge(spark, points, monkeypatch):
    models, run_start = [], kmeans.run_start

    def spy_run_start(*args):
        models.append(model := run_start(*args))
        return model

    monkeypatch.setattr(kmeans, "run_start", spy_run_start)
    cloud = PointCloud(
        literal_table(spark, points.tolist(), "x double, y double, z double"), "xyz"
    )
    best = kmeans.fit_kmeans(cloud, [5])[5]
    assert len(models) == 10
    assert best.cost == pytest.approx(
        min(m.summary.trainingCost for m in models), rel=1e-3
    )
    for centroids in (np.array(model.clusterCenters()) for model in models):
        means = brute_force.cluster_centroids(
            points, brute_force.nearest_centroid(points, centroids)
        )
        assert means == pytest.approx(centroids, abs=0.01)


def test_hierarchy_returns_requested_cluster_count(spark):
    cloud = PointCloud(spark.range(60).selectExpr("id * id as x"), ["x"])
    assert len(set(hierarchy.fit_hierarchy(cloud, [55]).cuts[55])) == 55


def test_characterise_service_offer_profiles_selected_families(
    spark, odd_source, points, tmp_path
):
    profiles_df = families.characterise_service_offer(
        spark, odd_source, tmp_path, [2, 3, 4]
    )
    rows = sorted(profiles_df.collect())
    centroids = np.array([row.centre for row in rows])
    assert (
        len(rows) == 2 + np.argmax(rows[0].silhouettes)
        and len(rows[0].silhouettes) == 3
    )
    labels = brute_force.nearest_centroid(points, centroids)
    for row in rows:
        distances = np.linalg.norm(points[labels == row.family] - row.centre, axis=1)
        expected = len(distances), distances.mean(), distances.max()
        assert (row.nb, row.mean_atypicality, row.max_atypicality) == pytest.approx(
            expected
        )

    table_names = "family_counts", "services", "split_shares"
    row_counts = [
        VersionedTable(spark, tmp_path / name).read().count() for name in table_names
    ]
    assert row_counts == [3, len(points), 3 * len(rows)]
    model = json.loads(read_published_file(spark, tmp_path / "model"))
    assert model["centres"] == centroids.tolist() and len(model["mean_and_scale"]) == 2
