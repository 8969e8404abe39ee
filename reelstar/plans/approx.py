"""Approximate reports: sketches that bound their error instead of exact counts.

* Distinct renters per city: HyperLogLog++ (``approx_count_distinct``), merged
  map-side, so no per-city set of customer ids is ever shuffled.
* Loan-length quantiles per genre: ``percentile_approx`` (a mergeable
  quantile summary) with rank error at most ``1 / accuracy`` of the group.
* Most-rented films: a frequent-items sketch (``approx_top_k``), merged map-side.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.columns import hours_between
from reelstar.plans.reports import _returned_by_genre
from reelstar.plans.star import STAR_SQL
from reelstar.sources.versions import current_rentals, current_renters

Sources = Mapping[str, DataFrame]


def approx_distinct_renters_by_city(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers renting per customer city name (relative std. error ``rsd``)."""
    rentals = current_rentals(src["rental"]).select("customer_id")
    renters = current_renters(src["renter"]).select("customer_id", "address_id")
    address = src["address"].select("address_id", "city_id")
    city = src["city"].select("city_id", "city")
    return (rentals.join(renters, "customer_id").join(address, "address_id").join(city, "city_id")
            .groupBy("city").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def approx_rental_length_quantiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of loan length in hours per genre, with exact counts."""
    rows = _returned_by_genre(src).withColumn("_hours", hours_between("rental_date", "return_date"))
    q = F.percentile_approx("_hours", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("category_name").agg(F.count(F.lit(1)).alias("returned"), q.alias("_q"))
    return out.select("category_name", "returned", F.col("_q")[0].alias("p50_hours"),
                      F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))


def approx_top_films(src: Sources, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Films rented at least ``share`` of the time, with estimated rental counts.

    One pass with a frequent-items sketch.  Estimates are off by at most
    ``error * N``; films are returned when theirs reaches ``(share - error / 2) * N``.
    """
    rentals = current_rentals(src["rental"]).select("inventory_id")
    films = rentals.join(src["inventory"].select("inventory_id", "film_id"), "inventory_id")
    # The sketch errs by under 4 / tracked of all rows.
    tracked, places = 1 << math.ceil(math.log2(8 / error)), math.ceil(1 / (share - error))
    found = films.agg(F.expr(f"approx_top_k(film_id, {places}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= F.lit(share - error / 2) * F.col("n"))
            .select(F.col("item").alias("film_id"), F.col("count").alias("estimated_rentals")))


# Expected-result SQL (DuckDB dialect): the exact quantities the estimates approximate.
APPROX_DISTINCT_RENTERS_BY_CITY_EXACT_SQL = STAR_SQL + """
SELECT c.city, count(DISTINCT r.customer_id) AS approx_customers
FROM cur_rental r JOIN cur_renter u ON r.customer_id = u.customer_id
JOIN address a ON u.address_id = a.address_id JOIN city c ON a.city_id = c.city_id
GROUP BY c.city
"""

APPROX_TOP_FILMS_EXACT_SQL = STAR_SQL + """
, counts AS (
  SELECT i.film_id, count(*) AS n FROM cur_rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1
)
SELECT film_id, n AS estimated_rentals, n / (SELECT sum(n) FROM counts) AS share FROM counts
"""

RENTAL_LENGTH_EXACT_SQL = STAR_SQL + """
SELECT c.name AS category_name,
       epoch_us(r.return_date - r.rental_date) / 3600000000.0 AS hours
FROM cur_rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
WHERE r.return_date IS NOT NULL
"""
