import math

import pytest

from reelstar.plans import approx
from reelstar.sources.extracts import read_sources
from tests.oracle import duck_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    return d, read_sources(spark, d)


def test_distinct_renters_within_bound(case):
    d, src = case
    _, exact = duck_rows(d, approx.APPROX_DISTINCT_RENTERS_BY_CITY_EXACT_SQL)
    exact = dict(exact)
    got = dict(tuple(r) for r in approx.approx_distinct_renters_by_city(src).collect())
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= max(2, 0.05 * n)


def test_top_films_bounds(case):
    d, src = case
    _, rows = duck_rows(d, approx.APPROX_TOP_FILMS_EXACT_SQL)
    exact = {f: n for f, n, _ in rows}
    total = sum(exact.values())
    got = dict(tuple(r) for r in approx.approx_top_films(src).collect())
    for film, n in exact.items():
        if n >= 0.01 * total:
            assert film in got
    for film, est in got.items():
        assert exact[film] >= 0.009 * total
        assert abs(est - exact[film]) <= 0.001 * total


def test_top_films_small_summary_still_bounded(case):
    d, src = case
    _, rows = duck_rows(d, approx.APPROX_TOP_FILMS_EXACT_SQL)
    exact = {f: n for f, n, _ in rows}
    total = sum(exact.values())
    # Ten counters: estimates may be off by a tenth of N, and no more.
    got = dict(tuple(r) for r in approx.approx_top_films(src, share=0.15, error=0.1).collect())
    for film, est in got.items():
        assert exact[film] - total / 10 <= est <= exact[film]
    for film, n in exact.items():
        if n >= 0.15 * total:
            assert film in got


def test_quantiles_rank_error(case):
    d, src = case
    _, rows = duck_rows(d, approx.RENTAL_LENGTH_EXACT_SQL)
    groups = {}
    for name, h in rows:
        groups.setdefault(name, []).append(float(h))
    got = {r["category_name"]: r for r in approx.approx_rental_length_quantiles(src).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        assert got[name]["returned"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            target = math.ceil(q * n)
            v = got[name][col]
            lo = sum(1 for x in values if x < v - 1e-9) + 1
            hi = sum(1 for x in values if x <= v + 1e-9)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol, (name, q, lo, hi, target)
