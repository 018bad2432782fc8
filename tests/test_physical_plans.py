"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.ml.linalg import SparseVector

from trackside.domain import TRAIN
from trackside.learning.candidates import LOGISTIC
from trackside.learning.samples import build_full_sample
from trackside.plans import (
    evaluation,
    feature_file,
    network,
    profiling,
    scoring,
    services,
)
from trackside.plans.training_data import TrainingData, read_feature_rows
from trackside.sources import payloads
from trackside.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, odd_source, plan_of):
    plan = plan_of(services.class_distribution(spark, odd_source))
    assert columns_read(plan) == [
        {"duree_minutes", "emission_co2_kg", "id_gare_depart", "id_gare_arrivee"},
        {"id_gare", "latitude", "longitude"},
        {"id_gare", "latitude", "longitude"},
    ]
    assert "GreaterThanOrEqual(emission_co2_kg,0.0)" in plan


def test_top_k_report_avoids_full_sort_and_shuffle(spark, odd_source, plan_of):
    plan = plan_of(profiling.negative_co2_examples(spark, odd_source))
    assert "LessThan(emission_co2_kg,0.0)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_top_k_per_group_applies_limit_before_shuffle(spark, odd_source, plan_of):
    assert "8, Partial" in plan_of(profiling.top_category_values(spark, odd_source))


def test_all_columns_are_profiled_in_one_scan(spark, odd_source, plan_of):
    assert len(columns_read(plan_of(profiling.null_rates(spark, odd_source)))) == 1


def test_roc_auc_uses_one_scan_and_no_join(spark, odd_source, plan_of):
    plan = plan_of(evaluation.roc_auc_one_vs_rest(spark, odd_source))
    assert len(columns_read(plan)) == 1
    assert "Join" not in plan


def test_linear_model_scores_without_python_udfs_or_shuffle(spark, odd_source, plan_of):
    model = scoring.load_model(spark, odd_source)
    plan = plan_of(model.score(read_feature_rows(spark, odd_source), "row_id"))
    assert not re.search("Python|Exchange|Join", plan)


def test_payloads_are_parsed_without_python_udfs(spark, odd_source, plan_of):
    plan = plan_of(payloads.validate_files(payloads.read_deliveries(spark, odd_source)))
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("job", [services.class_distribution, network.co2_by_corridor])
def test_services_are_aggregated_by_link_before_station_join(
    spark, odd_source, plan_of, job
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(job(spark, odd_source)), re.MULTILINE
    )
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


def test_pruned_station_columns_do_not_prevent_broadcast(
    spark, odd_source, plan_of, setting
):
    stations_df = read_table(spark, odd_source, "gare")
    table_bytes = (
        stations_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    setting("spark.sql.autoBroadcastJoinThreshold", str(table_bytes * 3 // 4))
    assert "SortMergeJoin" not in plan_of(
        services.read_service_features(spark, odd_source)
    )


def test_scatter_sample_shuffles_only_hashes_and_sampled_rows(
    spark, odd_source, plan_of
):
    plan = plan_of(profiling.scatter_sample(spark, odd_source))
    exchange_ids = re.findall(
        r"^\((\d+)\) Exchange\nInput.*distance_km", plan, re.MULTILINE
    )
    [join_id] = re.findall(r"^\((\d+)\) BroadcastHashJoin", plan, re.MULTILINE)
    assert exchange_ids and all(
        int(exchange_id) > int(join_id) for exchange_id in exchange_ids
    )


def test_split_shares_plan_has_no_parquet_scan(spark, odd_source, plan_of):
    assert "Scan parquet" not in plan_of(feature_file.split_shares(spark, odd_source))


def test_logistic_regression_uses_sparse_vectors_without_binning(spark, odd_source):
    sample = build_full_sample(
        TrainingData.read(spark, odd_source).rows(TRAIN), LOGISTIC.n_bins
    )
    [vector] = sample.rows.select(sample.preparation.vector()).first()
    assert sample.grid is None and isinstance(vector, SparseVector)
    assert (vector.size, len(vector.indices)) == (
        len(sample.preparation.encoded_names),
        6,
    )
