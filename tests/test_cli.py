import inspect
import json

import pytest

from tests.odd_network import HEADER, linear_artifact
from tests.support import sample_source, write_source
from trackside.cli import build_parser, main
from trackside.domain import FEATURES
from trackside.plans.profiling import STUDY_REPORTS
from trackside.sources.schemas import LABELLED_FEATURE_FILE_SCHEMA
from trackside.sources.versioned import VersionedTable

pytestmark = pytest.mark.usefixtures("spark")


def run(command_line):
    return main(command_line.split())


@pytest.mark.parametrize(
    "line",
    [
        "retrain --source s --output o --registry r --force --cv-splits 3 --quick",
        *(
            f"{name} --source s --output o"
            for name in ("features", "trace-cleaning", "merge")
        ),
        *(
            f"{name} --data d --output o"
            for name in ("train", "families", "atypicality")
        ),
        "refresh --source s --output o",
        "file-route --data d --payload p --output o",
        "score-rows --data d --model m --output o",
        "score-services --source s --model m --output o",
        "stream features --source s --inbox i --output o",
    ],
)
def test_options_match_job_signature(line):
    options = vars(build_parser().parse_args(line.split()))
    job = options.pop("job")
    _ = options.pop("log_level")
    inspect.signature(job).bind("session", **options)


def test_retrain_without_source_exits_with_code_2(monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    with pytest.raises(SystemExit) as exc_info:
        run("retrain --output somewhere")
    assert exc_info.value.code == 2


def test_failed_job_exits_with_code_1(tmp_path, caplog):
    assert run(f"train --data {tmp_path}/absent.csv --output {tmp_path}") == 1
    assert "absent.csv does not exist" in caplog.text


def test_analyst_pipeline_stages_chain_via_csv(spark, tmp_path):
    assert run(f"export --source {sample_source()} --output {tmp_path}/working") == 0
    assert run(f"profile --data {tmp_path}/working --output {tmp_path}/study") == 0
    assert run(f"prepare --data {tmp_path}/working --output {tmp_path}/features") == 0
    assert run(f"label --data {tmp_path}/features") == 0
    assert {path.name for path in (tmp_path / "study").iterdir()} == {
        report.__name__ for report in STUDY_REPORTS
    }
    assert (
        VersionedTable(spark, tmp_path / "features").read().schema
        == LABELLED_FEATURE_FILE_SCHEMA
    )


def test_scores_local_payload_files_with_model_file(spark, tmp_path, capsys):
    (tmp_path / "model.json").write_bytes(linear_artifact())
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text(f"{HEADER}\n30\n600\n")
    (inbox / "b é%20.json").write_text(json.dumps(dict.fromkeys(FEATURES)))
    (inbox / "latin.csv").write_bytes(f"{HEADER},durée\n".encode("latin-1"))
    (inbox / "empty.csv").touch()

    score_command = f"score --model {tmp_path}/model.json --payload"
    assert run(f"{score_command} {inbox} --output {tmp_path}/out") == 0
    predictions, rejected = (
        sorted(
            row.file_name
            for row in VersionedTable(spark, tmp_path / name).read().collect()
        )
        for name in ("out/predictions", "out/rejected")
    )
    assert predictions == ["a.csv", "a.csv", "b é%20.json"]
    assert rejected == ["empty.csv", "latin.csv"]

    assert run(f"{score_command} {inbox}/a.csv") == 0
    stdout = capsys.readouterr().out
    assert (
        "|substitution_possible" in stdout
        and "3 predictions and 2 rejected files" in stdout
    )
    assert run(f"{score_command} {inbox}/latin.csv") == 1


def test_report_output_rounds_half_to_even(tmp_path, capsys):
    rows = [{"id_trajet": n, "distance_km": 900.0 * (n == 0)} for n in range(16)]
    source = write_source(tmp_path, service_export=rows)
    assert run(f"report distance_thresholds --source {source} --decimals 1") == 0
    assert "|6.2|" in capsys.readouterr().out
