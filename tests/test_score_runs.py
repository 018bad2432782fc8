import numpy as np
import pyarrow as pa
import pytest

from trackside.domain import CLASSES, PROBABILITIES, TARGET
from trackside.operators import metrics
from trackside.operators.score_runs import build_score_runs

N_ROWS = 30_000


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    probs = rng.dirichlet([3, 3, 3], N_ROWS)
    probs[:900] = np.repeat([[0.5, 0.5, 0], [0, 0, 1], [1e-300, 1, -0.0]], 300, axis=0)
    return pa.table(
        {
            "model": [("first", None)[n % 2] for n in range(N_ROWS)],
            TARGET: np.array(CLASSES)[
                (probs + 2 * rng.random(probs.shape)).argmax(axis=1)
            ],
            "copies": rng.integers(1, 5, N_ROWS),
            **dict(zip(PROBABILITIES, probs.T, strict=True)),
        }
    )


def compute_reference_metrics(pdf):
    pdf = pdf.loc[pdf.index.repeat(pdf["copies"])]
    probs = pdf[list(PROBABILITIES)].to_numpy()
    actual = pdf[TARGET].to_numpy()
    predicted = np.array(CLASSES)[probs.argmax(axis=1)]
    f1_scores = []
    weighted_auc = 0
    for label, scores in zip(CLASSES, probs.T, strict=True):
        pos = scores[actual == label]
        neg = np.sort(scores[actual != label])
        u_statistic = (
            neg.searchsorted(pos, "left") + neg.searchsorted(pos, "right")
        ).sum() / 2
        weighted_auc += u_statistic / len(neg) / len(pdf)
        true_positives = (predicted[actual == label] == label).sum()
        f1_scores.append(2 * true_positives / (len(pos) + (predicted == label).sum()))
    return len(pdf), (predicted == actual).mean(), np.mean(f1_scores), weighted_auc


@pytest.mark.parametrize("most_scores", [50, 200_000])
def test_weighted_metrics_match_reference(spark, table, monkeypatch, most_scores):
    monkeypatch.setattr(metrics, "_MOST_SCORES_PER_RANGE", most_scores)
    scored_df = spark.createDataFrame(table).repartition(3)
    pdf = table.to_pandas()
    actual = metrics.compute_overall_metrics(scored_df, ["model"], "copies").collect()
    assert {row.model for row in actual} == {"first", None}
    for model, *metric_values in actual:
        model_pdf = pdf[pdf["model"].isna() == (model is None)]
        assert metric_values == pytest.approx(
            compute_reference_metrics(model_pdf), rel=1e-12
        )


def test_score_runs_pack_all_scores_into_few_rows(spark, table):
    runs_df = build_score_runs(
        spark.createDataFrame(table).repartition(2), [], "copies"
    )
    n_runs, n_scores = runs_df.selectExpr("count(*)", "sum(size(scores))").first()
    assert n_scores == N_ROWS * len(CLASSES)
    assert n_runs < n_scores / 20
