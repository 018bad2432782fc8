import math
import random

import pytest

from tests.support import write_source
from trackside.domain import MISSING
from trackside.plans import estimates
from trackside.plans.services import LINK, read_service_features


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write enough synthetic services to make the sketches approximate, a third of them on one link."""
    rng = random.Random(6)
    stations = [
        {
            "id_gare": n,
            "code_pays": rng.choices(("FR", "DE", "LU", None), (60, 30, 1, 9))[0],
            "latitude": rng.uniform(43, 52),
            "longitude": rng.choice((rng.uniform(-2, 12), 3.0, math.nan)),
        }
        for n in range(300)
    ]
    services = [
        {
            "id_trajet": n,
            "duree_minutes": "inconnu" if n % 50 == 1 else str(rng.expovariate(0.01)),
            "emission_co2_kg": rng.uniform(-0.1, 9),
            "id_gare_depart": rng.randrange(310) if n % 3 else 1,
            "id_gare_arrivee": (
                rng.choice((rng.randrange(310), 5, None)) if n % 3 else 2
            ),
        }
        for n in range(90_000)
    ]
    return write_source(tmp_path_factory.mktemp("many"), gare=stations, trajet=services)


@pytest.fixture(scope="module")
def valid(spark, source):
    return read_service_features(spark, source).toPandas()


def test_approx_quantiles_are_within_rank_error(spark, source, valid):
    actual = estimates.approx_numeric_quantiles(spark, source).collect()
    assert len(actual) == 18
    for row in actual:
        values = valid[row.column_name].dropna()
        assert row.n == len(values)
        assert (values < row.value).mean() - 2e-4 <= row.percentile / 100
        assert (values <= row.value).mean() + 2e-4 >= row.percentile / 100


def test_approx_link_medians_are_within_rank_error(spark, source, valid):
    actual = estimates.approx_link_medians(spark, source).collect()
    durations_by_link = valid.groupby(LINK).duree_minutes.agg(sorted).to_dict()
    assert len(actual) == len(durations_by_link)
    for departure, arrival, n, median in actual:
        durations = durations_by_link[departure, arrival]
        assert n == len(durations)
        assert (
            durations[math.ceil(0.498 * n) - 1]
            <= median
            <= durations[math.floor(0.502 * n)]
        )


def test_approx_link_counts_are_within_tolerance(spark, source):
    services, stations = (
        spark.read.parquet(f"{source}/{name}.parquet").toPandas()
        for name in ("trajet", "gare")
    )
    matched_services = services[services[LINK].isin(set(stations.id_gare)).all(axis=1)]
    country = matched_services.id_gare_depart.map(
        stations.set_index("id_gare").code_pays
    ).fillna(MISSING)
    groups = {
        estimates.TOTAL_LABEL: matched_services,
        **dict(list(matched_services.groupby(country))),
    }

    actual = estimates.approx_link_counts(spark, source).collect()

    assert {row.code_pays_dep for row in actual} == set(groups)
    for name, n_services, n_links in actual:
        assert n_services == len(groups[name])
        assert n_links == pytest.approx(
            len(groups[name].drop_duplicates(LINK)), rel=0.04, abs=2
        )


def test_empty_source_returns_zero_count_rows(spark, tmp_path):
    source = write_source(tmp_path)
    assert estimates.approx_link_counts(spark, source).collect() == [
        (estimates.TOTAL_LABEL, 0, 0)
    ]
    percentiles = estimates.approx_numeric_quantiles(spark, source).collect()
    assert [(row.n, row.value) for row in percentiles] == [(0, None)] * 18
