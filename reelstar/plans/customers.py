"""Customer accounts over time: their versions and what they owe."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.sources.versions import current_rentals, distinct_payments

Sources = Mapping[str, DataFrame]

#: A late day costs one unit, up to this many.
MOST_LATE_DAYS = 10
_DAY_MICROSECONDS = 86_400_000_000


def build_customer_history(src: Sources) -> DataFrame:
    """Every version of each customer account, the period it held, and the rentals made in it.

    A period starts with its version and ends with the next one; the oldest has
    no start and the newest no end, so each rental of a known customer falls in
    exactly one.
    """
    line = Window.partitionBy("customer_id").orderBy("last_update")
    versions = (src["renter"].dropDuplicates(["customer_id", "last_update"])
                .withColumn("valid_from", F.when(F.lag("last_update").over(line).isNotNull(), F.col("last_update")))
                .withColumn("valid_to", F.lead("last_update").over(line)))
    periods = versions.select("customer_id", "last_update", "valid_from", "valid_to")
    made = (current_rentals(src["rental"]).select("customer_id", "rental_date").join(periods, "customer_id")
            .where("(valid_from IS NULL OR valid_from <= rental_date) AND (valid_to IS NULL OR rental_date < valid_to)")
            .groupBy("customer_id", "last_update").agg(F.count(F.lit(1)).alias("rentals")))
    return (versions.join(made, ["customer_id", "last_update"], "left")
            .select("customer_id", "last_update", "valid_from", "valid_to", "store_id", "first_name", "last_name", "email",
                    "address_id", "active", "create_date", F.coalesce("rentals", F.lit(0)).alias("rentals")))


def customer_balances(src: Sources) -> DataFrame:
    """Per customer: rentals, their price with late fees, what was paid for them, and the difference.

    A rental costs the film's rate and one unit for each started day past the
    loan period, at most MOST_LATE_DAYS. Payments count for the rental they name,
    whoever made them.
    """
    films = src["film"].select("film_id", "rental_rate", "rental_duration")
    copies = src["inventory"].select("inventory_id", "film_id").join(films, "film_id")
    late = F.expr("timestampdiff(MICROSECOND, rental_date + make_dt_interval(rental_duration), return_date)")
    days = F.expr(f"least({MOST_LATE_DAYS}, greatest(0, (late + {_DAY_MICROSECONDS - 1}) DIV {_DAY_MICROSECONDS}))")
    rentals = (current_rentals(src["rental"]).join(copies, "inventory_id").withColumn("late", late)
               .select("rental_id", "customer_id",
                       (F.col("rental_rate") + F.coalesce(days, F.lit(0)).cast("decimal(4,0)")).alias("charge")))
    paid = (distinct_payments(src["payment"].where("rental_id IS NOT NULL"))
            .groupBy("rental_id").agg(F.sum("amount").alias("amount")))
    money = "decimal(15,2)"
    return (rentals.join(paid, "rental_id", "left").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("rentals"), F.sum("charge").cast(money).alias("charged"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(money).alias("paid"))
            .withColumn("balance", (F.col("charged") - F.col("paid")).cast("decimal(16,2)")))


# Expected-result SQL (DuckDB dialect) over the extracts.
CUSTOMER_HISTORY_SQL = """
WITH version AS (SELECT DISTINCT * FROM renter),
period AS (
  SELECT *, CASE WHEN lag(last_update) OVER w IS NOT NULL THEN last_update END AS valid_from,
         lead(last_update) OVER w AS valid_to
  FROM version WINDOW w AS (PARTITION BY customer_id ORDER BY last_update)),
cur_rental AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental) WHERE rn = 1)
SELECT p.customer_id, p.last_update, valid_from, valid_to, store_id, first_name, last_name, email, address_id, active,
       create_date, (SELECT count(*) FROM cur_rental r WHERE r.customer_id = p.customer_id
                     AND (valid_from IS NULL OR r.rental_date >= valid_from)
                     AND (valid_to IS NULL OR r.rental_date < valid_to)) AS rentals
FROM period p
"""

CUSTOMER_BALANCES_SQL = """
WITH cur_rental AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental) WHERE rn = 1),
charge AS (
  SELECT r.rental_id, r.customer_id, f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0 ELSE
         least(10, greatest(0, ceil((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0 - f.rental_duration))) END AS charge
  FROM cur_rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id),
paid AS (SELECT rental_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id)
SELECT customer_id, count(*) AS rentals, CAST(sum(charge) AS DECIMAL(15,2)) AS charged,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(15,2)) AS paid,
       CAST(sum(charge) - coalesce(sum(amount), 0) AS DECIMAL(16,2)) AS balance
FROM charge LEFT JOIN paid ON charge.rental_id = paid.rental_id GROUP BY customer_id
"""
