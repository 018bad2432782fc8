"""Explicit schemas for all tables and files. Types are never inferred from data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from trackside.errors import MissingColumnsError

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
LOCAL_TIME = TimestampNTZType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by `columns` as nullable fields."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise `MissingColumnsError` with the sorted names of any missing required columns."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(missing)


SERVICES_SCHEMA = schema(
    id_trajet=BIGINT,
    duree_minutes=TEXT,
    emission_co2_kg=DOUBLE,
    heure_depart=TEXT,
    id_gare_depart=BIGINT,
    id_gare_arrivee=BIGINT,
    id_ligne=BIGINT,
    id_operateur=BIGINT,
)
STATIONS_SCHEMA = schema(
    id_gare=BIGINT,
    nom_officiel=TEXT,
    code_pays=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    type_liaison=TEXT,
)
LINES_SCHEMA = schema(id_ligne=BIGINT, nom_ligne=TEXT)
OPERATORS_SCHEMA = schema(id_operateur=BIGINT, nom=TEXT)
IMPORTS_SCHEMA = schema(id_import=BIGINT, date_import=LOCAL_TIME, statut=TEXT)
FEED_SCHEMA = schema(
    *schema(id_message=BIGINT, id_import=BIGINT, date_maj=LOCAL_TIME), *SERVICES_SCHEMA
)
MODELS_SCHEMA = schema(
    id_model=BIGINT,
    created_at=TimestampType(),
    model_name=TEXT,
    library_version=TEXT,
    trained_on_import_date=LOCAL_TIME,
    n_rows_train=INT,
    metrics=TEXT,
    artifact=BinaryType(),
    is_active=BOOLEAN,
)
# Registries written by this library use 64-bit row counts. The metadata schema omits the artifact.
REGISTRY_SCHEMA = schema(
    *(StructField(c.name, BIGINT) if c.dataType == INT else c for c in MODELS_SCHEMA)
)
MODEL_METADATA_SCHEMA = schema(
    *(column for column in REGISTRY_SCHEMA if column.name != "artifact")
)
PAYLOAD_FILES_SCHEMA = schema(
    id_file=BIGINT, file_name=TEXT, received_at=LOCAL_TIME, content=TEXT
)
SCORED_HOLDOUT_SCHEMA = schema(
    id_score=BIGINT,
    id_model=BIGINT,
    classe_substitution=TEXT,
    proba_non_pertinent=DOUBLE,
    proba_substitution_difficile=DOUBLE,
    proba_substitution_possible=DOUBLE,
)

WORKING_FILE_SCHEMA = schema(
    id_trajet=BIGINT,
    duree_minutes=DOUBLE,
    emission_co2_kg=DOUBLE,
    heure_depart=TEXT,
    distance_km=DOUBLE,
    type_train=TEXT,
    type_liaison_dep=TEXT,
    nom_officiel_dep=TEXT,
    nom_officiel_arr=TEXT,
    code_pays_dep=TEXT,
    code_pays_arr=TEXT,
    paire_pays=TEXT,
    nom_ligne=TEXT,
    operateur=TEXT,
)
FEATURE_FILE_SCHEMA = schema(
    id_trajet=BIGINT,
    duree_minutes=DOUBLE,
    emission_co2_kg=DOUBLE,
    distance_km=DOUBLE,
    vitesse_kmh=DOUBLE,
    heure_decimale=DOUBLE,
    is_nuit=INT,
    is_transfrontalier=DOUBLE,
    code_pays_dep=TEXT,
    code_pays_arr=TEXT,
    type_train=TEXT,
    duree_minutes_z=DOUBLE,
    heure_decimale_z=DOUBLE,
    split=TEXT,
)
LABELLED_FEATURE_FILE_SCHEMA = schema(
    *FEATURE_FILE_SCHEMA, classe_substitution=TEXT, split_classif=TEXT
)

MODEL_INPUT_SCHEMA = schema(
    duree_minutes=DOUBLE,
    heure_decimale=DOUBLE,
    is_nuit=INT,
    is_transfrontalier=DOUBLE,
    code_pays_dep=TEXT,
    code_pays_arr=TEXT,
)
TRAINING_INPUT_SCHEMA = schema(
    *MODEL_INPUT_SCHEMA, classe_substitution=TEXT, split_classif=TEXT
)
TRAINING_SET_SCHEMA = schema(
    *schema(row_id=BIGINT, id_trajet=BIGINT), *TRAINING_INPUT_SCHEMA
)
SERVICE_FEATURES_SCHEMA = schema(
    SERVICES_SCHEMA["id_trajet"],
    *MODEL_INPUT_SCHEMA,
    distance_km=DOUBLE,
    classe_substitution=TEXT
)

# Source table schemas by table name. The first column of each is its ID column.
TABLE_SCHEMAS = {
    "trajet": SERVICES_SCHEMA,
    "gare": STATIONS_SCHEMA,
    "ligne": LINES_SCHEMA,
    "operateur": OPERATORS_SCHEMA,
    "historique_import": IMPORTS_SCHEMA,
    "trajet_feed": FEED_SCHEMA,
    "model_artifact": MODELS_SCHEMA,
    "service_export": WORKING_FILE_SCHEMA,
    "training_set": TRAINING_SET_SCHEMA,
    "payload_file": PAYLOAD_FILES_SCHEMA,
    "scored_holdout": SCORED_HOLDOUT_SCHEMA,
}
