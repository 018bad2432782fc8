"""Payload validation and scoring tests. All payloads are synthetic; many are malformed by design."""

import json
import math

import pytest

from tests.odd_network import HEADER, START, linear_artifact, model_row
from tests.support import assert_same_rows, make_records, write_source
from trackside.domain import FEATURES, NOT_RELEVANT, POSSIBLE, PROBABILITIES
from trackside.errors import MissingColumnsError, ModelError
from trackside.plans import scoring
from trackside.sources.versioned import VersionedTable

RECORD = dict(zip(FEATURES, (120, 8.5, 0, 1, "FR", "DE"), strict=True))
OBJECT = json.dumps(RECORD)
LINE = "120,8.5,0,1,FR,DE"

# Each case is (file name, content, expected status, missing features or record count).
VALIDATION_CASES = [
    ("a.csv", f"{HEADER}\n{LINE}\n{LINE}", "ok", 2),
    ("a.CSV", f"\r\n{HEADER}\r\n\r\n{LINE}\r\n", "ok", 1),
    ("a.csv", f"\N{BYTE ORDER MARK}{HEADER}\n{LINE}", "ok", 1),
    ("a.csv", HEADER, "ok", 0),
    ("a.csv", f'{HEADER},note\n{LINE},"{"x" * 200_000},\n"""', "ok", 1),
    ("a.Json", OBJECT, "ok", 1),
    ("a.json", f"[{OBJECT}, {{}}]", "ok", 2),
    ("a.json", OBJECT.replace("FR", "\\ud800"), "ok", 1),
    ("a.csv.bak", None, "bad_type", None),
    ("json", OBJECT, "bad_type", None),
    ("a.csv", None, "unreadable", None),
    ("a.json", " \n\t", "unreadable", None),
    ("a.csv", f'{HEADER}\n120,8.5,0,1,FR,"DE', "unreadable", None),
    ("a.csv", '"duree', "unreadable", None),
    ("a.csv", f"{HEADER}\n{LINE},", "unreadable", None),
    ("a.csv", "x\n1,2", "unreadable", None),
    ("a.json", OBJECT[:-1], "unreadable", None),
    ("a.json", OBJECT + OBJECT, "unreadable", None),
    ("a.json", f"[{OBJECT}, 3]", "unreadable", None),
    ("a.json", "null", "unreadable", None),
    ("a.json", f"{OBJECT}, {OBJECT}", "unreadable", None),
    ("a.json", f"{OBJECT}] and more", "unreadable", None),
    ("a.json", f"[{OBJECT}, null]", "unreadable", None),
    ("a.json", f"[[{OBJECT}]]", "unreadable", None),
    ("a.json", json.dumps(OBJECT), "unreadable", None),
    ("a.json", OBJECT.replace('"', "'"), "unreadable", None),
    ("a.csv", " \r\n\t", "unreadable", None),
    ("a.json", OBJECT.replace("{", '{"x": 1, "x": 2, '), "ok", 1),
    ("a.csv", f'{HEADER},note\n{LINE},5" wide\n""\n', "ok", 2),
    ("a.csv", HEADER + f'\n"120",{LINE[4:]}' * 20_000, "ok", 20_000),
    ("a.json", OBJECT.replace("120", "NaN"), "unreadable", None),
    ("a.json", "[" * 100_000, "unreadable", None),
    ("a.json", "[]", "missing_columns", HEADER),
    ("a.csv", f"{HEADER}\n{LINE}".replace(",", ";"), "missing_columns", HEADER),
    (
        "a.csv",
        HEADER.replace("co", "CO") + "\nx",
        "missing_columns",
        "code_pays_dep,code_pays_arr",
    ),
    ("a.csv", f"{HEADER}\n{LINE}\ntwo hours", "bad_value", None),
    ("a.csv", f"{HEADER}\nnan", "bad_value", None),
    ("a.json", OBJECT.replace("120", "1e999"), "bad_value", None),
    ("a.json", OBJECT.replace("120", "true"), "bad_value", None),
    ("a.json", OBJECT.replace("120", "[120]"), "bad_value", None),
]


def write_payload_source(base_dir, files, **tables):
    rows = [
        (id_file, name, START, content) for id_file, (name, content) in enumerate(files)
    ]
    deliveries = make_records("id_file file_name received_at content", rows + rows[:2])
    return write_source(base_dir / "source", payload_file=deliveries, **tables)


def test_validation_assigns_first_matching_status(spark, tmp_path):
    source = write_payload_source(tmp_path, [case[:2] for case in VALIDATION_CASES])
    rows = sorted(
        scoring.validate_payload_files(spark, source, str(tmp_path)).collect()
    )
    actual = [(row.status, row.missing or row.n_records) for row in rows]
    assert actual == [case[2:] for case in VALIDATION_CASES]
    rejected_df = (
        VersionedTable(spark, tmp_path / "rejected").read().select("id_file", "status")
    )
    assert sorted(rejected_df.collect()) == [
        row[:2] for row in rows if row.status != "ok"
    ]


def test_csv_and_json_parse_to_same_records(spark, tmp_path):
    csv_text = (
        "is_nuit,note,code_pays_dep,duree_minutes,heure_decimale,is_transfrontalier,code_pays_arr\n"
        '"1","a,\nb"," fr", 1e2 ,"",0.0,DE\n'
        "0,,,35\n"
    )
    first_record = dict(
        zip(FEATURES, (" 100 ", None, 1, "0", " fr", "DE"), strict=True)
    )
    json_text = json.dumps(
        [
            first_record,
            {"duree_minutes": 35, "is_nuit": 0, "code_pays_dep": "", "x": {}},
        ]
    )
    source = write_payload_source(
        tmp_path, [("a.csv", csv_text), ("b.json", json_text), ("c.csv", "junk")]
    )
    records = [
        (1, 100.0, None, 1.0, 0.0, " fr", "DE"),
        (2, 35.0, None, 0.0, None, None, None),
    ]
    expected = [(id_file, *record) for id_file in (0, 1) for record in records]
    assert_same_rows(scoring.read_payload_files(spark, source).collect(), expected)


def test_probabilities_are_softmax_of_logits(spark, tmp_path):
    files = [("a.csv", f"{HEADER}\n165,,0.1,0.1,,XX")]
    source = write_payload_source(tmp_path, files, model_artifact=[model_row(7)])
    [scored] = scoring.score_payload_files(spark, source).collect()
    # Logit terms: intercept, duration at one standard deviation, most frequent departure country.
    exp_logits = [
        math.exp(logit) for logit in (1.5 - 2 + 0.3, -0.25 + 0.75 - 0.3, -1.25 + 1.25)
    ]
    assert scored[:4] == (0, 1, 7, "substitution_difficile")
    assert scored[4:] == pytest.approx(
        [value / sum(exp_logits) for value in exp_logits]
    )


def test_scoring_handles_nulls_and_extreme_values(spark, odd_source):
    scored = {
        row[:2]: row for row in scoring.score_payload_files(spark, odd_source).collect()
    }
    assert len(scored) == 7
    assert (scored[3, 1].prediction, scored[1, 5].prediction) == (
        NOT_RELEVANT,
        POSSIBLE,
    )
    for row in scored.values():
        assert sum(row[name] for name in PROBABILITIES) == pytest.approx(1)


@pytest.mark.parametrize(
    ("model", "complaint"),
    [
        (model_row(1, is_active=False), "no active model"),
        (model_row(1, artifact=b"\x80opaque"), "not a usable model"),
        (
            model_row(1, artifact=linear_artifact().replace(b"is_nuit", b"x")),
            "lacks 'is_nuit'",
        ),
        (
            model_row(1, artifact=linear_artifact().replace(b"[1.5, ", b"[")),
            "not a usable model",
        ),
        (
            model_row(1, artifact=linear_artifact().replace(b"non_", b"")),
            "not the distance bands",
        ),
    ],
)
def test_scoring_rejects_unusable_model(spark, tmp_path, model, complaint):
    with pytest.raises(ModelError, match=complaint):
        scoring.score_payload_files(
            spark, write_source(tmp_path, model_artifact=[model])
        )


def test_scoring_error_lists_missing_features(spark, tmp_path, odd_source):
    path = tmp_path / "rows.csv"
    path.write_text("row_id,duree_minutes,is_nuit,is_transfrontalier,code_pays_dep\n")
    with pytest.raises(MissingColumnsError, match="code_pays_arr, heure_decimale$"):
        scoring.score_feature_rows(spark, str(path), model=odd_source)
