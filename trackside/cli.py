"""Command-line interface: `python -m trackside <command>`.

The exit code is 0 on success, 1 if the job fails, and 2 on a usage error.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from trackside.errors import TracksideError, UnusableDataError
from trackside.learning.candidates import FULL_SEARCH, QUICK_SEARCH
from trackside.learning.search import N_FOLDS
from trackside.operators.reports import round_doubles
from trackside.plans import (
    database_route,
    estimates,
    evaluation,
    families,
    family_names,
    family_reports,
    feature_checks,
    feature_file,
    file_route,
    fragility,
    imports,
    integrity,
    model_selection,
    network,
    profiling,
    publication,
    retraining,
    scoring,
    services,
    training_data,
)
from trackside.session import build_session
from trackside.sources.registry import read_database_registry
from trackside.sources.scratch import new_run_dir
from trackside.sources.versioned import VersionedTable, publish
from trackside.streaming.inputs import read_folder_stream
from trackside.streaming.retraining import RetrainSignalStream
from trackside.streaming.scoring import ReloadingScoringStream, ScoringStream
from trackside.streaming.services import (
    FeatureStream,
    FeedQualityStream,
    ServiceUpsertStream,
)

log = logging.getLogger(__name__)

_MAX_ROWS_SHOWN = 100

REPORTS = {
    report.__name__: report
    for report in (
        *profiling.STUDY_REPORTS,
        services.extract_services,
        services.class_distribution,
        integrity.join_coverage,
        integrity.dangling_keys,
        integrity.misplaced_stations,
        feature_checks.night_rule_consistency,
        feature_checks.co2_redundancy_check,
        feature_checks.leakage_check,
        feature_file.describe_derived_features,
        feature_file.enriched_feature_set,
        feature_file.split_shares,
        feature_file.stratified_split_sizes,
        training_data.validate_feature_file,
        training_data.split_class_crosstab,
        training_data.stratified_folds,
        training_data.class_weights,
        evaluation.confusion_matrix,
        evaluation.accuracy_and_macro_f1,
        evaluation.classification_report,
        evaluation.roc_auc_one_vs_rest,
        scoring.evaluate_active_model,
        scoring.active_model_importance,
        retraining.retrain_change_check,
        retraining.model_registry_history,
        read_database_registry,
        families.choose_family_count,
        families.family_stability,
        families.enriched_families,
        families.hierarchical_families,
        families.link_families,
        family_names.name_service_families,
        family_reports.family_profiles,
        family_reports.family_silhouette,
        family_reports.atypical_links,
        network.busiest_links,
        network.substitution_candidate_lines,
        network.flight_ban_links,
        network.co2_by_corridor,
        fragility.area_service_levels,
        fragility.fragile_links,
        estimates.approx_numeric_quantiles,
        estimates.approx_link_counts,
        estimates.approx_link_medians,
    )
}

STREAMS = {
    "scores": ScoringStream,
    "scores-with-reload": ReloadingScoringStream,
    "features": FeatureStream,
    "upserts": ServiceUpsertStream,
    "feed-quality": FeedQualityStream,
    "retrain-signal": RetrainSignalStream,
}


def _score(spark: SparkSession, source: str, model: str, output: str | None) -> None:
    """Score CSV and JSON payload files; without an output folder, show the first predictions."""
    output_dir = output or new_run_dir(spark, "payload-scores")
    scoring.score_payload_files(spark, source, output_dir, model)
    predictions_df, rejected_df = (
        VersionedTable(spark, f"{output_dir}/{name}").read().drop("id_file")
        for name in ("predictions", "rejected")
    )
    if output is None:
        predictions_df.orderBy("file_name", "record_no").show(
            _MAX_ROWS_SHOWN, truncate=False
        )
    for row in rejected_df.take(_MAX_ROWS_SHOWN):
        log.warning("Rejected %s: %s %s", row.file_name, row.status, row.missing or "")
    n_scored = predictions_df.count()
    n_rejected = rejected_df.count()
    print(f"{n_scored} predictions and {n_rejected} rejected files.")
    if output is not None:
        print(f"All are in {output}/predictions and {output}/rejected.")
    elif max(n_scored, n_rejected) > _MAX_ROWS_SHOWN:
        print(
            f"Only {_MAX_ROWS_SHOWN} of each are shown; use --output to keep them all."
        )
    if n_rejected and not n_scored:
        raise UnusableDataError("no payload file could be scored")


def _report(
    spark: SparkSession, name: str, source: str, output: str | None, decimals: int
) -> None:
    """Run one report; without an output folder, show its first rows."""
    report_df = REPORTS[name](spark, source)
    if output is None:
        round_doubles(report_df, decimals).show(_MAX_ROWS_SHOWN, truncate=False)
    else:
        publish(report_df, output)


def _stream(
    spark: SparkSession,
    name: str,
    source: str,
    inbox: str,
    output: str,
    keep_running: bool,
) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job = STREAMS[name](spark, source, output)
    job.start(
        read_folder_stream(spark, inbox, job.input_table), keep_running=keep_running
    ).awaitTermination()


def _add_source(command: argparse.ArgumentParser) -> None:
    url = os.environ.get("DATABASE_URL") or None
    command.add_argument(
        "--source",
        default=url,
        required=url is None,
        help="folder of tables, or database URL (default: the variable DATABASE_URL)",
    )


def _add_data(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--data", dest="source", required=True, help="CSV or Parquet input"
    )


def _add_output(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder to write to")


def _add_model(command: argparse.ArgumentParser) -> None:
    command.add_argument("--model", required=True, help="a saved model or a registry")


def _add_registry(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--registry", help="registry folder (default: inside the output folder)"
    )


def _add_search(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--cv-splits", dest="n_folds", type=int, default=N_FOLDS, help="folds"
    )
    command.add_argument(
        "--quick",
        dest="candidates",
        action="store_const",
        const=QUICK_SEARCH,
        default=FULL_SEARCH,
        help="try two small settings per kind of model instead of the full search",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each job option's `dest` matches a parameter of that job."""
    parser = argparse.ArgumentParser(
        prog="trackside", description="Railway analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *option_adders: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        command.set_defaults(job=job)
        command.add_argument("--log-level", default="INFO", type=str.upper)
        for add_option in option_adders:
            add_option(command)
        return command

    training_options = (_add_source, _add_output, _add_search, _add_registry)
    add_command(
        "database-route", database_route.imports_to_predictions, *training_options
    )
    retrain_parser = add_command(
        "retrain", retraining.retrain_from_database, *training_options
    )
    retrain_parser.add_argument(
        "--force", action="store_true", help="train even without a newer import"
    )
    add_command("features", services.build_training_features, _add_source, _add_output)
    add_command("trace-cleaning", integrity.cleaning_trace, _add_source, _add_output)
    add_command("merge", imports.merge_imported_services, _add_source, _add_output)
    add_command(
        "refresh", imports.refresh_features_incrementally, _add_source, _add_output
    )

    add_command("export", services.export_working_dataset, _add_source, _add_output)
    add_command("profile", profiling.profile_service_export, _add_data, _add_output)
    add_command(
        "prepare", feature_file.prepare_clustering_features, _add_data, _add_output
    )
    label_parser = add_command("label", feature_file.add_labels, _add_data)
    label_parser.add_argument(
        "--output", help="folder to write to (default: replace the input)"
    )
    add_command("publish", publication.publish_table, _add_data, _add_output)
    add_command(
        "characterise", families.characterise_service_offer, _add_data, _add_output
    )
    families_parser = add_command(
        "families", families.discover_service_families, _add_data, _add_output
    )
    families_parser.add_argument(
        "-k", type=int, default=families.N_FAMILIES, help="number of families"
    )
    add_command(
        "atypicality", family_reports.atypicality_scores, _add_data, _add_output
    )
    add_command(
        "train",
        model_selection.train_from_feature_file,
        _add_data,
        _add_output,
        _add_search,
    )
    add_command(
        "cv-report",
        model_selection.candidate_cv_report,
        _add_data,
        _add_output,
        _add_search,
    )
    file_route_parser = add_command(
        "file-route",
        file_route.export_to_predictions,
        _add_data,
        _add_output,
        _add_search,
    )
    file_route_parser.add_argument(
        "--payload", dest="payloads", help="payload file or folder"
    )

    score_parser = add_command("score", _score, _add_model)
    score_parser.add_argument(
        "--payload", dest="source", required=True, help="payload file or folder"
    )
    score_parser.add_argument("--output", help="folder to write to")
    add_command(
        "score-rows", scoring.score_feature_rows, _add_data, _add_model, _add_output
    )
    add_command(
        "score-services",
        scoring.score_unlabelled_services,
        _add_source,
        _add_model,
        _add_output,
    )

    report_parser = add_command("report", _report, _add_source)
    report_parser.add_argument("name", choices=sorted(REPORTS))
    report_parser.add_argument("--output", help="folder to write to")
    report_parser.add_argument(
        "--decimals", type=int, default=3, help="decimals of the numbers shown"
    )
    stream_parser = add_command("stream", _stream, _add_source, _add_output)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--keep-running", action="store_true", help="wait for further files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trackside").setLevel(options.pop("log_level"))
    job = options.pop("job")
    try:
        job(build_session(), **options)
    except TracksideError as error:
        log.error("%s", error)
        return 1
    return 0
