"""Column names, thresholds and business rules shared by all jobs.

Column names and labels are in French to match the railway database.
"""

SEED = 42

# Target column: how plausible it is that a service replaces a flight. The classes are ordered
# by distance, which is also their alphabetical order.
TARGET = "classe_substitution"
CLASSES = ("non_pertinent", "substitution_difficile", "substitution_possible")
NOT_RELEVANT, DIFFICULT, POSSIBLE = CLASSES
PROBABILITIES = tuple(f"proba_{name}" for name in CLASSES)

# Inclusive lower distance bounds of the second and third classes.
DIFFICULT_MIN_KM = 300
POSSIBLE_MIN_KM = 500

# Train/validation/test split column and its values.
SPLIT = "split_classif"
SPLITS = ("train", "val", "test")
TRAIN, VAL, TEST = SPLITS
UNLABELLED = "non_etiquete"

# Classifier input features.
NUMERIC_FEATURES = ("duree_minutes", "heure_decimale", "is_nuit", "is_transfrontalier")
CATEGORICAL_FEATURES = ("code_pays_dep", "code_pays_arr")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Columns that leak the target and must be excluded from the classifier's features.
LEAKAGE_COLUMNS = {
    "distance_km": "the target is a band of this distance",
    "vitesse_kmh": "speed times duration gives the distance back",
}

# Night window: the start hour is inclusive and the end hour is exclusive.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6

# Maximum plausible average speed between two stations, based on great-circle distance.
MAX_TRAIN_SPEED_KMH = 400

# Lower-cased statuses of imports that loaded data into the database.
ACCEPTED_IMPORT_STATUSES = ("succès", "succes", "partiel")

# Placeholder for a missing category in reports.
MISSING = "(manquant)"
