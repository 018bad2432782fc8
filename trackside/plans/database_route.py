"""End-to-end database pipeline: merge the imports, retrain if needed, and score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.learning.candidates import FULL_SEARCH, Candidate
from trackside.learning.search import N_FOLDS
from trackside.plans.imports import merge_imported_services
from trackside.plans.retraining import retrain_from_database
from trackside.plans.scoring import load_model
from trackside.plans.services import build_service_features, filter_valid_services
from trackside.session import map_concurrently
from trackside.sources.schemas import SERVICES_SCHEMA
from trackside.sources.scratch import new_run_dir
from trackside.sources.stages import StageManifest, fingerprint
from trackside.sources.tables import read_table, read_tables
from trackside.sources.versioned import VersionedTable, publish


def imports_to_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    registry: str | None = None,
    *,
    candidates: Sequence[Candidate] = FULL_SEARCH,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Merge the imports and return predictions for the services with no known distance.

    A model is trained only if an import is newer than every registered one, and scoring uses the
    registry's active model. Rerunning with the same `output` executes only the stages whose inputs
    have changed, so it resumes an interrupted run and picks up imports that succeed late.
    """
    output = output or new_run_dir(spark, "database-route")
    registry = registry or f"{output}/registry"
    tables = read_tables(
        spark, source, "gare", "trajet", "trajet_feed", "historique_import"
    )
    station_fingerprint, *service_fingerprints = map_concurrently(
        spark, fingerprint, tables
    )

    manifest = StageManifest(spark, output)
    merge_stage = manifest.run(
        "merge",
        tuple(service_fingerprints),
        lambda: merge_imported_services(
            spark, source, f"{output}/services", rebuild=True
        ),
    )
    services = VersionedTable(spark, f"{output}/services", SERVICES_SCHEMA).read()
    features = build_service_features(
        filter_valid_services(services), read_table(spark, source, "gare")
    )

    search_config = {"candidates": candidates, "n_folds": n_folds}
    training_dir = f"{output}/training"
    retrain_from_database(
        spark, source, training_dir, registry, features=features, **search_config
    )

    model = load_model(spark, registry)
    scored = model.score(
        features.filter(F.isnull("distance_km")), "id_trajet", "duree_minutes"
    )
    manifest.run(
        "score",
        (merge_stage, station_fingerprint, registry, model.id_model),
        lambda: publish(scored, f"{output}/predictions"),
    )
    return VersionedTable(spark, f"{output}/predictions").read()
