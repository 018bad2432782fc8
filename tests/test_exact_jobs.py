"""Compare every job that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_network import model_row
from tests.support import assert_matches_sql, sample_source, write_source
from trackside.plans import (
    evaluation,
    family_reports,
    feature_checks,
    feature_file,
    fragility,
    imports,
    integrity,
    network,
    profiling,
    retraining,
    scoring,
    services,
    training_data,
)
from trackside.sources.registry import read_database_registry
from trackside.sql_texts import load_duckdb_sql
from trackside.streaming.retraining import retrain_trigger_stream
from trackside.streaming.services import (
    daily_feed_quality_stream,
    service_features_stream,
    service_upsert_stream,
)

JOIN_JOBS = (
    services.export_working_dataset,
    network.busiest_links,
    fragility.fragile_links,
    imports.refresh_features_incrementally,
    daily_feed_quality_stream,
)
TIME_JOBS = (
    retraining.retrain_change_check,
    retrain_trigger_stream,
    service_upsert_stream,
)
JOBS = (
    *JOIN_JOBS,
    *TIME_JOBS,
    services.extract_services,
    services.class_distribution,
    integrity.cleaning_trace,
    integrity.join_coverage,
    integrity.dangling_keys,
    integrity.misplaced_stations,
    profiling.working_file_preview,
    profiling.column_profile,
    profiling.null_rates,
    profiling.duplicate_service_ids,
    profiling.negative_co2_examples,
    profiling.describe_numeric,
    profiling.numeric_histograms,
    profiling.box_plot_stats,
    profiling.correlation_matrix,
    profiling.top_category_values,
    profiling.top_country_pairs,
    profiling.distance_thresholds,
    profiling.od_rollup,
    profiling.profile_service_export,
    profiling.export_csv_round_trip,
    feature_checks.night_rule_consistency,
    feature_checks.co2_redundancy_check,
    feature_checks.leakage_check,
    feature_file.stratified_split_sizes,
    feature_file.split_shares,
    feature_file.describe_derived_features,
    feature_file.enriched_feature_set,
    training_data.validate_feature_file,
    training_data.split_class_crosstab,
    training_data.class_weights,
    training_data.fit_preprocessor,
    training_data.encode_feature_rows,
    evaluation.confusion_matrix,
    evaluation.accuracy_and_macro_f1,
    evaluation.classification_report,
    evaluation.roc_auc_one_vs_rest,
    scoring.score_feature_rows,
    scoring.score_unlabelled_services,
    scoring.evaluate_active_model,
    scoring.active_model_importance,
    retraining.model_registry_history,
    read_database_registry,
    imports.merge_imported_services,
    family_reports.family_profiles,
    family_reports.atypicality_scores,
    family_reports.atypical_links,
    network.substitution_candidate_lines,
    network.flight_ban_links,
    network.co2_by_corridor,
    fragility.area_service_levels,
    service_features_stream,
)


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def check(spark, job, source):
    assert_matches_sql(job(spark, source), load_duckdb_sql(job.__name__), source)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, odd_source, tmp_path_factory):
    """Yield a future for each job's comparison on one source. They are small, so they run concurrently."""
    if request.param == "empty":
        source = write_source(
            tmp_path_factory.mktemp("empty"), model_artifact=[model_row(1)]
        )
    else:
        source = odd_source if request.param == "odd" else sample_source()
    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(check, spark, job, source) for job in JOBS}


@parametrize_jobs(JOBS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


@parametrize_jobs(JOIN_JOBS)
def test_job_matches_reference_sql_with_auto_broadcast_disabled(
    spark, job, odd_source, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    check(spark, job, odd_source)


@parametrize_jobs(TIME_JOBS)
def test_timestamps_are_independent_of_session_time_zone(
    spark, job, odd_source, setting
):
    setting("spark.sql.session.timeZone", "Europe/Paris")
    check(spark, job, odd_source)
