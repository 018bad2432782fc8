from collections import Counter

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sample_source,
    write_source,
)
from trackside.domain import FEATURES, SPLIT, SPLITS, TARGET, UNLABELLED
from trackside.errors import UnusableDataError
from trackside.operators.corrections import get_accepted_messages
from trackside.operators.splits import class_quotas, split_sizes
from trackside.plans import feature_file, imports, profiling, services
from trackside.sources.schemas import FEATURE_FILE_SCHEMA
from trackside.sources.tables import read_table, read_tables, read_services_file
from trackside.sources.versioned import VersionedTable
from trackside.sql_texts import load_duckdb_sql


def assert_stratified(rows):
    counts = Counter((row[TARGET], row[SPLIT]) for row in rows)
    class_sizes = Counter(row[TARGET] for row in rows)
    assert counts[None, UNLABELLED] == class_sizes.pop(None)
    assert {
        c: tuple(counts[c, s] for s in SPLITS) for c in class_sizes
    } == class_quotas(class_sizes)


def test_training_features_match_valid_services_and_are_stratified(spark, odd_source):
    for source in (odd_source, sample_source()):
        features_df = services.build_training_features(spark, source)
        assert_matches_sql(
            features_df.drop(SPLIT), load_duckdb_sql("service_features_stream"), source
        )
        assert_stratified(features_df.collect())


def test_training_features_require_service_with_coordinates(spark, tmp_path):
    service = {"id_trajet": 1, "duree_minutes": "5", "emission_co2_kg": 1.0}
    with pytest.raises(UnusableDataError, match="no service can be labelled"):
        services.build_training_features(
            spark, write_source(tmp_path, trajet=[service])
        )


def test_feature_file_is_cleaned_standardised_and_split(spark, odd_source):
    features_df = feature_file.prepare_clustering_features(spark, odd_source)
    columns = ", ".join(FEATURE_FILE_SCHEMA.names[:-1])
    sql = f"SELECT {columns} FROM ({load_duckdb_sql('prepared_rows')})"
    assert_matches_sql(features_df.drop("split"), sql, odd_source)
    counts = Counter(row.split for row in features_df.collect())
    assert tuple(counts[split] for split in SPLITS) == split_sizes(counts.total())

    repartitioned_df = feature_file.read_cleaned(spark, odd_source).repartition(5)
    assert_same_rows(
        feature_file.build_clustering_features(repartitioned_df).collect(),
        features_df.collect(),
    )


def test_labelling_preserves_features_and_is_idempotent(spark, odd_source, tmp_path):
    path = str(tmp_path)
    labelled_rows = feature_file.label_feature_file(spark, odd_source, path).collect()
    features_df = feature_file.build_clustering_features(
        feature_file.read_cleaned(spark, odd_source)
    )
    assert_same_rows([row[:14] for row in labelled_rows], features_df.collect())
    assert_stratified(labelled_rows)
    assert Counter(feature_file.add_labels(spark, path).collect()) == Counter(
        labelled_rows
    )


def test_labelling_leaves_file_unchanged_when_class_is_missing(spark, tmp_path):
    short_trip = {"duree_minutes": 30.0, "emission_co2_kg": 1.0, "distance_km": 40.0}
    source = write_source(
        tmp_path, service_export=[{"id_trajet": n, **short_trip} for n in range(20)]
    )
    path = str(tmp_path / "features")
    feature_file.prepare_clustering_features(spark, source, path)
    with pytest.raises(UnusableDataError, match="train lacks substitution_difficile"):
        feature_file.add_labels(spark, path)
    assert VersionedTable(spark, path).read().columns == FEATURE_FILE_SCHEMA.names


def test_split_sizes_flag_unstratified_splits(spark, tmp_path):
    rows = [
        {
            "id_trajet": n,
            "duree_minutes": 9.0,
            "emission_co2_kg": 0.0,
            "distance_km": km,
        }
        for n, km in enumerate([10.0] * 50 + [300.0] * 10 + [500.0])
    ]
    source = write_source(tmp_path, service_export=rows)
    sizes_pdf = feature_file.stratified_split_sizes(spark, source).toPandas()
    assert not sizes_pdf.stratified.any()
    assert sizes_pdf.groupby(SPLIT).n_rows.sum().to_dict() == {
        "train": 42,
        "val": 9,
        "test": 10,
    }
    assert sizes_pdf.groupby(TARGET).n_rows.sum().tolist() == [50, 10, 1]


@pytest.mark.parametrize("leak", ["distance_km", "vitesse_kmh"])
def test_rejects_features_with_target_leakage(spark, leak):
    with pytest.raises(UnusableDataError, match=leak):
        feature_file.add_labels(spark, "never read", model_features=[*FEATURES, leak])


def test_scatter_sample_draws_from_rows_with_non_null_distance(spark, odd_source):
    population = Counter(profiling.scatter_sample(spark, odd_source).collect())
    sample = Counter(profiling.scatter_sample(spark, odd_source, size=200).collect())
    assert (
        population.total()
        == read_services_file(spark, odd_source).toPandas().distance_km.count()
    )
    assert sample.total() == 200
    assert sample <= population


def test_merge_is_idempotent(spark, odd_source, tmp_path):
    imports.merge_imported_services(spark, odd_source, str(tmp_path))
    version = VersionedTable(spark, tmp_path).version
    merged_df = imports.merge_imported_services(spark, odd_source, str(tmp_path))
    assert VersionedTable(spark, tmp_path).version == version
    n_existing = read_table(spark, odd_source, "trajet").count()
    assert version.notes["inserted"] == merged_df.count() - n_existing
    assert (
        version.notes["updated"]
        == n_existing - merged_df.where("id_message is null").count()
    )


def test_incremental_refresh_resumes_and_is_independent_of_batching(
    spark, odd_source, tmp_path
):
    table_names = "trajet", "gare", "trajet_feed", "historique_import"
    existing_df, stations_df, feed_df, import_log_df = read_tables(
        spark, odd_source, *table_names
    )
    store = imports.FeatureStore(spark, str(tmp_path), stations_df)
    store.create_if_absent(existing_df)
    first_batch_df = get_accepted_messages(
        feed_df.where("id_import <= 2"), import_log_df
    )
    for _ in range(2):
        store.apply(
            first_batch_df, dict(first_batch_df.groupBy("id_import").count().collect())
        )

    features_df = imports.refresh_features_incrementally(
        spark, odd_source, str(tmp_path), 3
    )

    assert_matches_sql(
        features_df, load_duckdb_sql("refresh_features_incrementally"), odd_source
    )
    version = VersionedTable(spark, tmp_path).version
    imports.refresh_features_incrementally(spark, odd_source, str(tmp_path))
    assert VersionedTable(spark, tmp_path).version == version
