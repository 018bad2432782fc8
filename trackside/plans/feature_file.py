"""Build the feature file from the working file: cleaning, derived features, splits and labels."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.domain import (
    CLASSES,
    FEATURES,
    LEAKAGE_COLUMNS,
    SPLIT,
    SPLITS,
    TARGET,
    UNLABELLED,
)
from trackside.errors import UnusableDataError
from trackside.functions.geography import crosses_border, distance_band, speed_kmh
from trackside.functions.numbers import percent
from trackside.functions.timetable import decimal_hour, night_by_type
from trackside.operators.lottery import materialize_with_content_sort_keys
from trackside.operators.splits import (
    class_quotas,
    random_split,
    split_sizes,
    stratified_split,
)
from trackside.operators.statistics import describe, with_z_scores, z_scores
from trackside.plans.services import class_shares, is_valid
from trackside.session import run_concurrently
from trackside.sources.literals import literal_table
from trackside.sources.schemas import FEATURE_FILE_SCHEMA, LABELLED_FEATURE_FILE_SCHEMA
from trackside.sources.scratch import new_run_dir
from trackside.sources.tables import read_file, read_services_file
from trackside.sources.versioned import publish

log = logging.getLogger(__name__)

# The complete features are populated for nearly every service; the enriched set needs a distance.
# `is_nuit` is added to both unscaled, since standardising a rare flag would make it dominate.
COMPLETE_FEATURES = ("duree_minutes", "heure_decimale")
ENRICHED_FEATURES = (*COMPLETE_FEATURES, "distance_km", "vitesse_kmh")


def read_cleaned(spark: SparkSession, source: str) -> DataFrame:
    """Read the working file's valid rows and add hour, night flag, speed and cross-border flag."""
    return read_services_file(spark, source, where=is_valid()).withColumns(
        {
            "heure_decimale": decimal_hour("heure_depart"),
            "is_nuit": night_by_type("type_train"),
            "vitesse_kmh": speed_kmh("distance_km", "duree_minutes"),
            "is_transfrontalier": crosses_border("code_pays_dep", "code_pays_arr"),
        }
    )


def build_clustering_features(cleaned: DataFrame) -> DataFrame:
    """Build the 14 feature file columns, including z-scores and a random 70/15/15 split."""
    passthrough_cols = [
        name for name in FEATURE_FILE_SCHEMA.names if name in cleaned.columns
    ]
    df = materialize_with_content_sort_keys(cleaned.select(*passthrough_cols), "split")
    split, z_score_cols = run_concurrently(
        df.sparkSession,
        lambda: random_split(df),
        lambda: z_scores(df, COMPLETE_FEATURES),
    )
    return df.withColumns({**z_score_cols, "split": split}).select(
        *FEATURE_FILE_SCHEMA.names
    )


def build_labelled_features(features: DataFrame) -> DataFrame:
    """Add the distance band label and a split stratified by it."""
    derived = [f"{name}_z" for name in COMPLETE_FEATURES]
    keyed_df = materialize_with_content_sort_keys(
        features.select(*FEATURE_FILE_SCHEMA.names), SPLIT, derived
    )
    df = keyed_df.withColumn(TARGET, distance_band("distance_km"))
    split = F.coalesce(stratified_split(df, TARGET).column, F.lit(UNLABELLED))
    return df.withColumn(SPLIT, split).select(*LABELLED_FEATURE_FILE_SCHEMA.names)


def check_target_leakage(model_features: Collection[str]) -> None:
    """Raise UnusableDataError if any model feature leaks the target."""
    leaks = [
        f"{name} ({reason})"
        for name, reason in LEAKAGE_COLUMNS.items()
        if name in model_features
    ]
    if leaks:
        raise UnusableDataError(f"not allowed as model features: {', '.join(leaks)}")


def _compute_split_shares(n_rows: int) -> list[tuple[str, int, float | None]]:
    """Derive each split's row count and percentage from the total, since split sizes are exact."""
    sizes = zip(SPLITS, split_sizes(n_rows), strict=True)
    return [(name, n, 100 * n / n_rows if n_rows else None) for name, n in sizes]


def prepare_clustering_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the working file and write the 14-column feature file as CSV."""
    features = build_clustering_features(read_cleaned(spark, source))
    n_rows = read_services_file(spark, source).count()
    n_valid = features.count()
    log.info("Cleaning removed %d of %d rows", n_rows - n_valid, n_rows)
    for name, n, pct in _compute_split_shares(n_valid):
        log.info("%s: %d rows (%.1f %%)", name, n, pct or 0)
    return publish(features, output or new_run_dir(spark, "feature-file"), "csv")


def add_labels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model_features: Collection[str] = FEATURES,
) -> DataFrame:
    """Add the target and a stratified split to a feature file, in place unless `output` is set.

    The job is idempotent, and the old version stays readable until the new one is complete. It
    fails before writing if any split is missing a class.
    """
    check_target_leakage(model_features)
    labelled = build_labelled_features(read_file(spark, source, FEATURE_FILE_SCHEMA))
    for row in class_shares(labelled).collect():
        log.info("%s: %d rows (%.1f %%)", row[TARGET], row.n, row.pct_of_valid or 0)
    counts = _split_class_counts(labelled)
    missing_classes = [
        f"{s} lacks {c}" for s in SPLITS for c in CLASSES if (s, c) not in counts
    ]
    if missing_classes:
        raise UnusableDataError(
            f"too few labelled services: {', '.join(missing_classes)}"
        )
    return publish(labelled, output or source, "csv")


def label_feature_file(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Prepare the feature file from the working file, then label it in place."""
    output = output or new_run_dir(spark, "feature-file")
    prepare_clustering_features(spark, source, output)
    return add_labels(spark, output)


def stratified_split_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return the row counts per split and class that labelling will produce."""
    cleaned = read_cleaned(spark, source)
    located = cleaned.filter(F.isnotnull("distance_km"))
    quotas = class_quotas(
        dict(located.groupBy(distance_band("distance_km")).count().collect())
    )
    if quotas is None:
        # With an unstratified stage, class counts depend on the sample, so run the actual split.
        counts = _split_class_counts(
            build_labelled_features(build_clustering_features(cleaned))
        )
    else:
        counts = {
            (s, c): n
            for c, row in quotas.items()
            for s, n in zip(SPLITS, row, strict=True)
        }
    return literal_table(
        spark,
        [
            (s, c, counts.get((s, c), 0), quotas is not None)
            for s in SPLITS
            for c in CLASSES
        ],
        f"{SPLIT} string, {TARGET} string, n_rows bigint, stratified boolean",
    )


def _split_class_counts(labelled: DataFrame) -> dict[tuple[str, str], int]:
    return {(s, c): n for s, c, n in labelled.groupBy(SPLIT, TARGET).count().collect()}


def split_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count and percentage of each of the feature file's random splits."""
    shares = _compute_split_shares(read_cleaned(spark, source).count())
    return literal_table(spark, shares, "split string, n_rows bigint, pct double")


def describe_derived_features(spark: SparkSession, source: str) -> DataFrame:
    """Report completeness and distribution for each candidate clustering feature after cleaning."""
    candidates = (
        *COMPLETE_FEATURES,
        "is_nuit",
        "is_transfrontalier",
        "distance_km",
        "vitesse_kmh",
    )
    summary = describe(read_cleaned(spark, source), candidates, (25, 50, 75))
    return summary.select(
        F.col("column_name").alias("feature"),
        "n",
        percent("n", "n_rows").alias("pct_complete"),
        *("mean", "std", "min", "p25", "p50", "p75", "max"),
    )


def enriched_feature_set(spark: SparkSession, source: str) -> DataFrame:
    """Return enriched clustering features, standardised over services with an hour and distance."""
    complete = read_cleaned(spark, source).dropna(subset=list(ENRICHED_FEATURES))
    return with_z_scores(complete, ENRICHED_FEATURES).select(
        "id_trajet", *(f"{name}_z" for name in ENRICHED_FEATURES), "is_nuit"
    )
