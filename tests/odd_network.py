"""A small, fully synthetic railway database with every data quality issue the jobs must handle.

The data is skewed: a third of the services share one link, and a third of the working dataset
consists of duplicates of one row.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import make_records
from trackside.domain import CLASSES, FEATURES

NAN, INF = math.nan, math.inf

# Synthetic station and line names that cover edge cases in CSV handling and string comparison.
NAMES = (
    "Aube",
    "aube",
    " Aube ",
    "Île",
    "I\N{COMBINING CIRCUMFLEX ACCENT}le",
    'Pont "Neuf", Est',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#1 \N{STEAM LOCOMOTIVE}",
    "",
    "long " * 300,
    None,
)
COUNTRIES = ("FR", "FR", "FR", "DE", "BE", "fr", "FR ", "", "(manquant)", None)
EDGE_CASE_DURATIONS = (
    "95.5",
    " 95 ",
    "+.5e2",
    "7.",
    "0",
    "-12",
    "95,5",
    "95d",
    "nan",
    "1e999",
    "",
    None,
)
EDGE_CASE_TIMES = (
    *(
        "8:30:00",
        "8:5:0",
        "08:30:00.250",
        "8:30:00.250",
        "22:00:00",
        "05:59:59",
        "06:00:00",
    ),
    *(
        "25:10:00",
        "23:59:60",
        "08:30",
        "08h30",
        "2025-01-01 08:00:00",
        "8:30:00\n",
        "",
        None,
    ),
)
STATUSES = (
    "succès",
    "SUCCÈS",
    "Succes",
    "partiel",
    "échec",
    "succès ",
    "succès",
    None,
)
HEADER = ",".join(FEATURES)

# Falls in a DST gap: clocks in Paris skip from 02:00 to 03:00 on this date.
START = datetime(2025, 3, 30, 2, 30, 0, 123456)


def linear_artifact(slope: float = 1.0) -> bytes:
    """Return a synthetic linear model artifact that assigns longer services to higher classes."""

    def make_numeric_feature(
        median: float, mean: float, scale: float, *coef: float
    ) -> dict:
        return {"median": median, "mean": mean, "scale": scale, "coef": coef}

    model = {
        "class_names": CLASSES,
        "intercept": [1.5, -0.25, -1.25],
        "numeric": {
            "duree_minutes": make_numeric_feature(
                70, 95, 70, -2 * slope, 0.75 * slope, 1.25 * slope
            ),
            "heure_decimale": make_numeric_feature(13, 13, 5, 0.02, 0.0, -0.02),
            "is_nuit": make_numeric_feature(0, 0.1, 0.3, 0.1, -0.1, 0.0),
            "is_transfrontalier": make_numeric_feature(0, 0.1, 0.25, -0.1, 0.0, 0.1),
        },
        "categorical": {
            "code_pays_dep": {
                "mode": "FR",
                "coef": {"FR": [0.3, -0.3, 0], "DE": [0, 0.1, 0.2]},
            },
            "code_pays_arr": {
                "mode": "LU",
                "coef": {"FR": [0.1, -0.2, 0], "BE": [0, 0.3, 0]},
            },
        },
    }
    return json.dumps(model).encode()


def model_row(id_model: int, is_active: bool = True, **overrides) -> dict:
    return {
        "id_model": id_model,
        "created_at": datetime(2025, 1, 1, tzinfo=UTC),
        "model_name": "logistic_regression",
        "artifact": linear_artifact(),
        "is_active": is_active,
        **overrides,
    }


def edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    return {
        "gare": _stations(rng),
        "ligne": [{"id_ligne": n, "nom_ligne": name} for n, name in enumerate(NAMES)],
        "operateur": make_records(
            "id_operateur nom", [(1, "Rail"), (2, "RAIL"), (3, None)]
        ),
        "trajet": [{"id_trajet": 2**53 + n, **_make_service(rng)} for n in range(900)],
        "historique_import": _make_imports(rng),
        "trajet_feed": _make_feed_messages(rng),
        "model_artifact": _make_model_rows(),
        "service_export": _make_working_dataset(rng),
        "training_set": training_rows(600),
        "scored_holdout": _make_holdout(rng),
        "payload_file": _make_payloads(),
    }


def training_rows(n_rows: int, seed: int = 2) -> list[dict]:
    """Generate feature rows whose class correlates with duration, with noise and missing values."""
    rng, rows = random.Random(seed), []
    for row_id in range(n_rows):
        label = rng.choices(range(3), (75, 17, 8))[0]
        hour = rng.randrange(24 * 60) / 60
        split = rng.choices(("train", "val", "test"), (60, 20, 20))[0]
        rare_country = "DE" if split == "train" else "XX"
        rows.append(
            {
                "row_id": row_id,
                "id_trajet": row_id // 2,
                "duree_minutes": _maybe_edge_case(
                    rng, round(rng.gauss(70 + 130 * label, 30)), None, INF
                ),
                "heure_decimale": _maybe_edge_case(rng, hour, None, NAN),
                "is_nuit": _maybe_edge_case(rng, int(not 6 <= hour < 22), None),
                "is_transfrontalier": _maybe_edge_case(rng, 0.0, None),
                "code_pays_dep": rng.choice(COUNTRIES),
                "code_pays_arr": _maybe_edge_case(
                    rng, "FR", "it's", None, rare_country
                ),
                "classe_substitution": _maybe_edge_case(
                    rng, CLASSES[label], None, "Non_pertinent"
                ),
                "split_classif": _maybe_edge_case(
                    rng, split, "Train", "non_etiquete", None
                ),
            }
        )
    return rows


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.02 * len(edge_cases) else default


def _stations(rng: random.Random) -> list[dict]:
    return [
        {
            "id_gare": n,
            "nom_officiel": rng.choice(NAMES),
            "code_pays": rng.choice(COUNTRIES),
            "latitude": (
                48.0
                if n < 2
                else _maybe_edge_case(rng, rng.uniform(44, 50), None, NAN, 0.0, INF)
            ),
            "longitude": (
                2.0 + n
                if n < 2
                else _maybe_edge_case(rng, rng.uniform(0, 6), None, -178.0)
            ),
            "type_liaison": rng.choice(("Régionale", "Nationale", None)),
        }
        for n in range(30)
    ]


def _make_service(rng: random.Random) -> dict:
    minutes = rng.randrange(10, 400)
    station_ids = [
        _maybe_edge_case(rng, rng.randrange(28), None, None, None, 777)
        for _ in range(2)
    ]
    departure, arrival = (0, 1) if rng.random() < 1 / 3 else station_ids
    return {
        "duree_minutes": _maybe_edge_case(rng, str(minutes), *EDGE_CASE_DURATIONS),
        "emission_co2_kg": _maybe_edge_case(
            rng, minutes / 20, 0.0, -1.0, NAN, INF, None
        ),
        "heure_depart": _maybe_edge_case(
            rng, f"{rng.randrange(24):02}:15:00", *EDGE_CASE_TIMES
        ),
        "id_gare_depart": departure,
        "id_gare_arrivee": arrival,
        "id_ligne": _maybe_edge_case(rng, rng.randrange(len(NAMES)), None, 555),
        "id_operateur": _maybe_edge_case(rng, None, 1, 3, 9),
    }


def _make_imports(rng: random.Random) -> list[dict]:
    return [
        {
            "id_import": n,
            "date_import": None if n == 9 else START - timedelta(days=(19 - n) // 2),
            "statut": STATUSES[n % len(STATUSES)],
        }
        for n in rng.sample(range(24), 24)
    ]


def _make_feed_messages(rng: random.Random) -> list[dict]:
    messages = [
        {
            "id_message": n,
            "id_import": _maybe_edge_case(rng, rng.randrange(24), None, 99),
            "date_maj": _maybe_edge_case(
                rng, START - timedelta(days=rng.randrange(12)), None, None, None
            ),
            "id_trajet": _maybe_edge_case(
                rng, 2**53 + rng.choice((850, rng.randrange(860, 940))), None
            ),
            **_make_service(rng),
        }
        for n in range(400)
    ]
    return rng.sample(messages + messages[:60], 460)


def _make_model_rows() -> list[dict]:
    full_metrics = {"accuracy": 1, "f1_macro": 0.5, "confusion_matrix": [[1, 2, 3]] * 3}
    return [
        model_row(
            2, artifact=linear_artifact(0.5), metrics="not JSON", n_rows_train=10
        ),
        model_row(5, metrics=json.dumps(full_metrics)),
        model_row(
            3, False, trained_on_import_date=START - timedelta(days=1), metrics="[]"
        ),
        model_row(
            9, False, artifact=b"\xff", metrics='{"accuracy": null, "f1_macro": 0.25}'
        ),
    ]


def _make_working_dataset(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(600):
        km = rng.expovariate(1 / 220)
        minutes = round(10 + km * rng.uniform(0.5, 0.7))
        dep = rng.choice(COUNTRIES)
        arr = rng.choice(COUNTRIES)
        rows.append(
            {
                "id_trajet": 2**53 + _maybe_edge_case(rng, n, n - 1, 7),
                "duree_minutes": _maybe_edge_case(rng, minutes, 0.0, -5.0, NAN, None),
                "emission_co2_kg": _maybe_edge_case(
                    rng, minutes / 20, 0.0, -2.0, -INF, None
                ),
                "heure_depart": _maybe_edge_case(
                    rng, f"{rng.randrange(24)}:{n % 60}:00", *EDGE_CASE_TIMES
                ),
                "distance_km": _maybe_edge_case(
                    rng, km, 0.0, 300.0, 500.0, 800.0, NAN, *[None] * 8
                ),
                "type_train": _maybe_edge_case(
                    rng, "jour", *["nuit"] * 6, "Nuit", "jour ", "", None
                ),
                "nom_officiel_dep": rng.choice(NAMES),
                "nom_officiel_arr": rng.choice(NAMES[:4] + (None,)),
                "code_pays_dep": dep,
                "code_pays_arr": arr,
                "paire_pays": f"{dep}-{arr}" if dep and arr else None,
                "nom_ligne": rng.choice(NAMES),
                "operateur": _maybe_edge_case(rng, None, "Rail\r"),
            }
        )
    hot_row_values = {
        "duree_minutes": 35.0,
        "emission_co2_kg": 1.75,
        "distance_km": 40.0,
    }
    return rows + [{**rows[0], **hot_row_values, "heure_depart": "07:00:00"}] * 300


def _make_holdout(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(400):
        model_id = rng.choice((1, 1, 2, 3, 4))
        label = {3: rng.randrange(2), 4: 0}.get(model_id, rng.randrange(3))
        scores = [
            rng.randrange(4) + 2 * (c == label) + 1e-12 * rng.randrange(3)
            for c in range(3)
        ]
        probs = (
            [0.4, 0.4, 0.2]
            if model_id == 2
            else [score / sum(scores) for score in scores]
        )
        true_class = _maybe_edge_case(rng, CLASSES[label], None, "other")
        rows.append(
            (
                n,
                model_id,
                true_class,
                _maybe_edge_case(rng, probs[0], None, NAN),
                *probs[1:],
            )
        )
    columns = "id_score id_model classe_substitution " + " ".join(
        f"proba_{c}" for c in CLASSES
    )
    return make_records(columns, [*rows, *rows[:20], (999, 5, None, 1.0, 0.0, 0.0)])


def _make_payloads() -> list[dict]:
    lines = "".join(f"{minutes},8.5,0,0,FR,FR\n" for minutes in (20, 40, 55, 380, 450))
    files = [
        (1, "day.csv", START, f"{HEADER}\n{lines}"),
        (2, "cut.json", START, '[{"duree_minutes": 12'),
        (3, "one.JSON", START, json.dumps(dict.fromkeys(FEATURES))),
        (4, "notes.txt", START, "hello"),
        (5, "far.csv", START, f"{HEADER}\n1e308,,,-1e308,XX,\n"),
    ]
    return make_records(
        "id_file file_name received_at content", [*files, files[1], files[0]]
    )
