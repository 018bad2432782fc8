"""Test reports against hand-calculated results on small datasets."""

import pytest

from tests.support import assert_same_rows, make_records, write_source
from trackside.domain import CLASSES, PROBABILITIES
from trackside.plans import (
    evaluation,
    feature_file,
    fragility,
    integrity,
    network,
    profiling,
)

# All stations share a longitude, so each degree of latitude between them is 111.2 km.
STATIONS = make_records(
    "id_gare code_pays latitude longitude",
    [
        (1, "FR", 44.0, 2.0),
        (2, "fr ", 48.0, 2.0),
        (3, "BE", 47.1, 2.0),
        (4, "FR", 44.1, 2.0),
    ],
)


def services(*trips):
    """Build valid service records from (origin, destination, minutes) tuples."""
    rows = [
        (n, a, b, str(minutes), 1.0, "08:00:00")
        for n, (a, b, minutes) in enumerate(trips)
    ]
    columns = "id_trajet id_gare_depart id_gare_arrivee duree_minutes emission_co2_kg heure_depart"
    return make_records(columns, rows)


@pytest.fixture(scope="module")
def holdout(tmp_path_factory):
    """Write a scored holdout set from six (actual, predicted) class index pairs."""
    pairs = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (2, 1)]
    rows = [
        (n, 1, CLASSES[actual], *(0.8 if c == predicted else 0.1 for c in range(3)))
        for n, (actual, predicted) in enumerate(pairs)
    ]
    columns = f"id_score id_model classe_substitution {' '.join(PROBABILITIES)}"
    return write_source(
        tmp_path_factory.mktemp("holdout"), scored_holdout=make_records(columns, rows)
    )


def test_confusion_matrix_accuracy_and_macro_f1(spark, holdout):
    cells = sorted(evaluation.confusion_matrix(spark, holdout).collect())
    assert [cell.n for cell in cells] == [3, 1, 0, 0, 1, 0, 0, 1, 0]
    metrics = evaluation.accuracy_and_macro_f1(spark, holdout).first()
    assert (metrics.accuracy, metrics.f1_macro) == pytest.approx(
        (4 / 6, (6 / 7 + 1 / 2) / 3)
    )


def test_classification_report(spark, holdout):
    report_df = evaluation.classification_report(spark, holdout)
    assert_same_rows(
        report_df.select("precision", "recall", "f1", "support").collect(),
        [
            (1.0, 3 / 4, 6 / 7, 4),
            (1 / 3, 1.0, 1 / 2, 1),
            (0.0, 0.0, 0.0, 1),
            (4 / 9, 7 / 12, 19 / 42, 6),
            (13 / 18, 2 / 3, 55 / 84, 6),
        ],
    )


def test_roc_auc_counts_ties_as_half(spark, holdout):
    aucs = dict(
        evaluation.roc_auc_one_vs_rest(spark, holdout).select("label", "auc").collect()
    )
    expected = [7 / 8, 4 / 5, 1 / 2, (4 * 7 / 8 + 4 / 5 + 1 / 2) / 6]
    assert [aucs[label] for label in (*CLASSES, "weighted")] == pytest.approx(expected)


def test_box_plot_preview_and_split_shares(spark, tmp_path):
    minutes = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    columns = "id_trajet duree_minutes emission_co2_kg"
    rows = make_records(columns, [(-n, value, 1.0) for n, value in enumerate(minutes)])
    source = write_source(tmp_path, service_export=rows)
    stats = (
        profiling.box_plot_stats(spark, source)
        .filter("column_name = 'duree_minutes'")
        .first()
    )
    assert (stats.q1, stats.median, stats.q3) == (3, 5, 7)
    assert (stats.whisker_low, stats.whisker_high) == (1, 8)
    preview = sorted(profiling.working_file_preview(spark, source).collect())
    assert [row.duree_minutes for row in preview] == [100, 8, 7, 6, 5]
    assert [
        row.n_rows for row in feature_file.split_shares(spark, source).collect()
    ] == [6, 1, 2]


def test_join_coverage(spark, tmp_path):
    trips = services((1, 2, 9), (None, 2, 9), (99, 2, 9), (99, 2, 9))
    df = integrity.join_coverage(
        spark, write_source(tmp_path, gare=STATIONS, trajet=trips)
    )
    by_foreign_key = {row[0]: row[1:] for row in df.collect()}
    assert by_foreign_key["id_gare_depart"] == (1, 2, 1, 75.0)
    assert by_foreign_key["id_gare_arrivee"] == (0, 0, 4, 0.0)


def test_implausible_service_does_not_exclude_link_from_flight_ban(spark, tmp_path):
    trips = services(
        (1, 2, 5), (1, 2, 140), (1, 2, 150), (1, 3, 120), (2, 1, 5), (1, 4, 20)
    )
    df = network.flight_ban_links(
        spark, write_source(tmp_path, gare=STATIONS, trajet=trips)
    )
    assert sorted((*row[:2], *row[-5:]) for row in df.collect()) == [
        (1, 2, 2, 1, 140.0, True, True),
        (1, 3, 1, 1, 120.0, False, False),
    ]


def test_station_with_zero_coordinates_is_flagged_as_misplaced(spark, tmp_path):
    stations = [*STATIONS, {"id_gare": 5, "latitude": 0.0, "longitude": 0.0}]
    trips = services((5, 1, 30), (5, 1, 40), (2, 5, 30), (1, 2, 200))
    df = integrity.misplaced_stations(
        spark, write_source(tmp_path, gare=stations, trajet=trips)
    )
    assert df.collect() == [(5, None, 0.0, 0.0, 2, 2, 3)]


def test_branch_line_to_underserved_area_is_fragile(spark, tmp_path):
    main_line = [(1, 2, 60), (2, 1, 60), (4, 2, 60), (2, 4, 60), (1, 4, 9), (4, 1, 9)]
    trips = services(*main_line, *main_line, (1, 3, 60))
    for trip in trips[:6]:
        trip["heure_depart"] = "20:00:00"
    source = write_source(tmp_path, gare=STATIONS, trajet=trips)
    # Arrivals plus departures: 17 at stations 1 and 4 (same area), 8 at station 2, 1 at station 3.
    assert sorted(fragility.area_service_levels(spark, source).collect()) == [
        (44.0, 2.0, 2, 0, 17, 8.5, 106.25, False),
        (47.0, 2.0, 1, 0, 1, 1.0, 12.5, True),
        (48.0, 2.0, 1, 0, 8, 8.0, 100.0, False),
    ]
    [link] = fragility.fragile_links(spark, source).collect()
    assert (*link[:2], link.longest_gap_hours, link.n_weaknesses) == (1, 3, 23, 4)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            lambda n: (n / 20, None, f"line {n}", "jour"),
            ["redundant", "too sparse", "too many categories", "constant"],
        ),
        (
            lambda n: (n % 7, "AB"[n % 2], f"line {n % 5}", ("jour", "nuit")[n % 2]),
            ["usable"] * 4,
        ),
    ],
)
def test_variable_decisions_reflect_column_statistics(
    spark, tmp_path, values, expected
):
    names = "emission_co2_kg operateur nom_ligne type_train"
    rows = make_records(
        f"duree_minutes distance_km {names}", [(n, n, *values(n)) for n in range(300)]
    )
    df = profiling.variable_decisions(
        spark, write_source(tmp_path, service_export=rows)
    )
    decisions = dict(df.select("variable", "decision").collect())
    assert [decisions[name] for name in names.split()] == expected
    assert (decisions["duree_minutes"], decisions["distance_km"]) == (
        "usable",
        "leaks the target",
    )
