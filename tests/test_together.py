import datetime as dt
import re
from collections import Counter
from itertools import permutations

import pytest

from reelstar.plans import together
from reelstar.sources.extracts import read_sources
from tests.oracle import assert_same


@pytest.mark.parametrize("many_films", [1_000, 9, 0])
def test_films_rented_together(spark, odd_dir, many_films):
    """However many customers are counted by groups of films, the result is that of counting all pairs."""
    src = read_sources(spark, odd_dir)
    if many_films == 0:  # every customer: keep the groups few
        src = {**src, "rental": src["rental"].where("customer_id <= 12")}
        all_pairs = together.films_rented_together(src, many_films=1_000).collect()
        assert sorted(together.films_rented_together(src, many_films=0).collect()) == sorted(all_pairs)
    else:
        assert_same(together.films_rented_together(src, many_films=many_films), odd_dir, together.FILMS_RENTED_TOGETHER_SQL)


def _shop(spark, rentals):
    """Tables of rentals given as (customer_id, film_id); each film has one copy with its own id."""
    day = dt.datetime(2024, 1, 1)
    films = sorted({film for _, film in rentals if film is not None})
    return {
        "rental": spark.createDataFrame([(n, customer, film, day) for n, (customer, film) in enumerate(rentals)],
                                        "rental_id long, customer_id long, inventory_id long, last_update timestamp_ntz"),
        "inventory": spark.createDataFrame([(film, film) for film in films], "inventory_id long, film_id long"),
        "film": spark.createDataFrame([(film,) for film in films], "film_id long")}


@pytest.mark.parametrize("many_films", [100, 12, 5, 0])
def test_best_films_with_nulls_repeats_and_ties(spark, many_films):
    """Rentals without a customer or copy count for nothing, repeated ones once, and the smaller id wins a tie."""
    rentals = [(customer, film) for customer in range(1, 13) for film in range(1, 21) if (customer * film + film) % (customer + 1) < 2]
    rentals += rentals[::3] + [(None, film) for film in range(1, 9)] + [(1, None), (None, None)]
    rented = {pair for pair in rentals if None not in pair}
    shared = Counter(pair for customer in range(1, 13) for pair in permutations([f for c, f in rented if c == customer], 2))
    best = []
    for film in range(1, 21):
        others = sorted((-n, other) for (one, other), n in shared.items() if one == film)[:5]
        best += [(film, place, other, -n) for place, (n, other) in enumerate(others, 1)]
    found = together.films_rented_together(_shop(spark, rentals), many_films=many_films).collect()
    assert sorted(map(tuple, found)) == best


def test_tasks_grow_with_pairs(spark, monkeypatch):
    """Customers are dealt over as many tasks as their pairs of films need, not as their rentals do."""
    monkeypatch.setattr(together, "PAIRS_IN_A_TASK", 10)
    src = _shop(spark, [(customer, film) for customer in range(20) for film in range(10)])
    plan = together.films_rented_together(src)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer_id#\d+L, 90\), REPARTITION_BY_NUM", plan)
