import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from trackside.domain import CLASSES, DIFFICULT, NOT_RELEVANT, POSSIBLE
from trackside.functions import classes, geography, literals, numbers, timetable
from trackside.sources.literals import literal_table

NAN, INF = math.nan, math.inf


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, setting):
    """Return a helper that evaluates a column function on scalars or tuples of one SQL type."""
    setting("spark.sql.ansi.enabled", request.param)

    def apply(func, dtype, values):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        df = literal_table(
            spark, rows, ", ".join(f"c{n} {dtype}" for n in range(len(rows[0])))
        )
        return [row[0] for row in df.select(func(*df.columns)).collect()]

    return apply


def test_decimal_number_parses_only_plain_decimal_strings(evaluate):
    valid = {"95": 95, " 95.5 ": 95.5, "-3": -3, "+.5": 0.5, "7.": 7, "1E2": 100}
    invalid = [
        "95,5",
        "95 min",
        "95d",
        "0x1p3",
        "nan",
        "Infinity",
        "1e999",
        "9\n",
        ".",
        "",
        None,
    ]
    assert evaluate(numbers.decimal_number, "string", valid) == list(valid.values())
    assert set(evaluate(numbers.decimal_number, "string", invalid)) == {None}


def test_percent_is_null_for_zero_denominator(evaluate):
    assert evaluate(numbers.percent, "bigint", [(1, 8), (0, 0)]) == [12.5, None]


def test_magnitude_buckets_preserve_order(evaluate):
    ascending = [-1.7e308, -2.0, -1.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 1.001, 1.7e308]
    for resolution in (2**13, 2**33):
        to_bucket = partial(numbers.magnitude_bucket, resolution=resolution)
        buckets = evaluate(to_bucket, "double", ascending)
        assert buckets == sorted(set(buckets))


def test_hour_parsing_ignores_seconds_and_returns_null_for_invalid_times(evaluate):
    times = [
        "08:30:59",
        "8:30:0",
        "08:30:00.250",
        "25:10:00",
        "23:59:60",
        "2024-01-01 08:00",
        None,
    ]
    assert evaluate(timetable.database_hour, "string", times) == [8.5] * 3 + [None] * 4
    assert evaluate(timetable.decimal_hour, "string", times) == [8.5] * 2 + [None] * 5


def test_night_rules_differ_in_null_handling(evaluate):
    hours = [22.0, 5.99, 6.0, 21.99, None]
    assert evaluate(timetable.night_by_hour, "double", hours) == [1, 1, 0, 0, 1]
    assert evaluate(timetable.train_type, "double", hours) == [
        "nuit",
        "nuit",
        "jour",
        "jour",
        None,
    ]
    assert evaluate(timetable.night_by_type, "string", ["nuit", "Nuit", None]) == [
        1,
        0,
        0,
    ]


def test_great_circle_distances(evaluate):
    coords = [(0, 0, 0, 180), (48, 2, 48, 2), (0, 0, 1, 0), (48.85, 2.35, 43.3, 5.37)]
    distances = evaluate(geography.great_circle_km, "double", coords)
    lat1, lat2, delta_lon = map(math.radians, (48.85, 43.3, 5.37 - 2.35))
    cosine = math.sin(lat1) * math.sin(lat2)
    cosine += math.cos(lat1) * math.cos(lat2) * math.cos(delta_lon)
    assert distances == pytest.approx(
        [20015.087, 0, 111.195, 6371 * math.acos(cosine)], abs=1e-3
    )
    assert (
        evaluate(geography.great_circle_km, "double", [c[2:] + c[:2] for c in coords])
        == distances
    )


def test_distance_is_null_for_null_or_non_finite_coordinates(evaluate):
    coords = [(None, 2, 43, 5), (48, NAN, 43, 5), (48, 2, INF, 5), (48, 2, 43, None)]
    assert set(evaluate(geography.great_circle_km, "double", coords)) == {None}


def test_distance_bands_include_lower_bound(evaluate):
    bands = evaluate(
        geography.distance_band, "double", [0, 299.999, 300, 499.999, 500, None, NAN]
    )
    assert bands == [
        NOT_RELEVANT,
        NOT_RELEVANT,
        DIFFICULT,
        DIFFICULT,
        POSSIBLE,
        None,
        None,
    ]
    assert evaluate(geography.replaces_flights, "string", [*CLASSES, None]) == [
        0,
        0,
        1,
        None,
    ]


def test_speed_requires_distance_and_positive_duration(evaluate):
    journeys = [(50, 30), (50, 0), (None, 5)]
    assert evaluate(geography.speed_kmh, "double", journeys) == [100, None, None]


def test_border_functions_require_both_countries(evaluate):
    pairs = [("FR", "DE"), ("FR", "FR"), ("FR", "fr"), ("FR", None)]
    assert evaluate(geography.crosses_border, "string", pairs) == [1, 0, 1, None]
    assert evaluate(geography.country_pair, "string", pairs) == [
        "FR-DE",
        "FR-FR",
        "FR-fr",
        None,
    ]


def test_most_likely_class_breaks_ties_by_class_order(evaluate):
    probs = [(0.2, 0.4, 0.4), (0.5, 0.0, 0.5), (0.1, 0.2, 0.7)]
    actual = evaluate(
        lambda *columns: classes.most_likely_class(columns, CLASSES), "double", probs
    )
    assert actual == [DIFFICULT, NOT_RELEVANT, POSSIBLE]


def test_literals_round_trip_through_sql(spark):
    strings = ["it's", "a\\b", "${x}", "", "é\n"]
    floats = [0.1 + 0.2, -1e-300, 1.7e308]
    columns = (
        literals.string_array_literal(strings),
        literals.doubles(floats),
        F.size(literals.string_array_literal([])),
    )
    assert tuple(spark.range(1).select(*columns).first()) == (strings, floats, 0)
