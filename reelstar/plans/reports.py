"""Business reports, on the star and on the source extracts.

Star reports take a mapping with ``fact_transaction`` and the four dimensions
(stored tables, or :func:`reelstar.plans.star.star_for_reports`).  Source
reports take the extracts.  Every report aggregates before it joins wherever
the grouping allows, so a hot customer or store is reduced map-side instead of
being shuffled row by row; the few remaining joins are to small dimension
projections that adaptive execution broadcasts when their measured size allows.

Ties in top-k reports are broken on the group name or id so results are
repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.columns import date_of, hours_between, month_index, month_of, percent_change, year_of
from reelstar.plans.star import STAR_SQL
from reelstar.sources.versions import as_timestamp, current_rentals, current_renters, distinct_payments

Star = Mapping[str, DataFrame]
Sources = Mapping[str, DataFrame]


# ---------------------------------------------------------------------------
# Star reports


def city_counts_star(star: Star) -> DataFrame:
    """Fact rows per customer city name, all cities."""
    customers = star["dim_customer"].select("customer_key", "customer_city")
    per_key = star["fact_transaction"].groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.join(customers, "customer_key")
            .groupBy("customer_city").agg(F.sum("n").cast("bigint").alias("count_transaction")))


def top_cities_star(star: Star, k: int = 5) -> DataFrame:
    """The k customer cities with most fact rows (namesakes merge, text exact)."""
    return city_counts_star(star).orderBy(F.desc("count_transaction"), F.asc("customer_city")).limit(k)


def category_revenue_star(star: Star) -> DataFrame:
    """Gross payments per genre name on the star, most profitable first."""
    films = star["dim_film"].select("film_key", "film_category_name")
    per_key = star["fact_transaction"].groupBy("film_key").agg(F.sum("payment_amount").alias("s"))
    out = (per_key.join(films, "film_key").groupBy("film_category_name")
           .agg(F.sum("s").cast("decimal(15,2)").alias("total_profit_rental")))
    return out.orderBy(F.desc("total_profit_rental"), F.asc("film_category_name"))


def monthly_revenue(star: Star) -> DataFrame:
    """Payments per month number, every year merged into twelve months."""
    fact = star["fact_transaction"]
    return (fact.groupBy(month_of("payment_date").alias("payment_month"))
            .agg(F.sum("payment_amount").cast("decimal(15,2)").alias("total_sales"))
            .orderBy("payment_month"))


def daily_sales_vs_cost(star: Star) -> DataFrame:
    """Payments and replacement cost of the rented films per payment date."""
    films = star["dim_film"].select("film_key", "film_replacement_cost")
    per_day_film = (star["fact_transaction"]
                    .groupBy(date_of("payment_date").alias("Date"), "film_key")
                    .agg(F.sum("payment_amount").alias("s"), F.count(F.lit(1)).alias("n")))
    out = (per_day_film.join(films, "film_key").groupBy("Date")
           .agg(F.sum("s").cast("decimal(15,2)").alias("Total_Sales"),
                F.sum(F.col("film_replacement_cost") * F.col("n")).cast("decimal(15,2)")
                .alias("Total_Replacement_Cost")))
    return out.orderBy("Date")


def daily_sales_head(star: Star, n: int = 40) -> DataFrame:
    """The first n dates that have sales (gaps skipped), as charted."""
    return daily_sales_vs_cost(star).orderBy("Date").limit(n)


def monthly_revenue_by_year(star: Star) -> DataFrame:
    fact = star["fact_transaction"]
    return (fact.groupBy(year_of("payment_date").alias("payment_year"),
                         month_of("payment_date").alias("payment_month"))
            .agg(F.sum("payment_amount").cast("decimal(15,2)").alias("revenue")))


def month_over_month_revenue(star: Star) -> DataFrame:
    """Revenue per calendar month with the previous calendar month's and the growth.

    The previous month is matched by month number, not by row position, so a
    month without sales leaves the next month's previous_revenue null.
    """
    months = monthly_revenue_by_year(star).withColumn(
        "_m", month_index("payment_year", "payment_month"))
    prev = months.select((F.col("_m") + 1).alias("_m"), F.col("revenue").alias("previous_revenue"))
    out = months.join(prev, "_m", "left")
    return (out.select("payment_year", "payment_month", "revenue", "previous_revenue",
                       percent_change("revenue", "previous_revenue").alias("growth_pct"))
            .orderBy("payment_year", "payment_month"))


def _store_payments(star: Star) -> DataFrame:
    """One row per payment on the star with its store (genre duplicates removed)."""
    stores = star["dim_store"].select("store_key", "store_id")
    return (star["fact_transaction"].select("payment_id", "rental_id", "store_key", "payment_date",
                                            "payment_amount")
            .dropDuplicates(["payment_id"])
            .join(stores, "store_key"))


def store_monthly_revenue(star: Star) -> DataFrame:
    """Rentals, payments and revenue per store and calendar month, each payment once."""
    pays = _store_payments(star)
    return (pays.groupBy("store_id", year_of("payment_date").alias("payment_year"),
                         month_of("payment_date").alias("payment_month"))
            .agg(F.countDistinct("rental_id").alias("rentals"),
                 F.count("payment_id").alias("payments"),
                 F.sum("payment_amount").cast("decimal(15,2)").alias("revenue")))


def running_revenue_by_store(star: Star) -> DataFrame:
    """Daily revenue per store and its running total since the store's first day."""
    daily = (_store_payments(star)
             .groupBy("store_id", date_of("payment_date").alias("payment_day"))
             .agg(F.sum("payment_amount").cast("decimal(15,2)").alias("day_revenue")))
    running = Window.partitionBy("store_id").orderBy("payment_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(running).cast("decimal(25,2)"))


def double_counted_payments(star: Star) -> DataFrame:
    """Payments held by more than one fact row (films with several genres)."""
    fact = star["fact_transaction"]
    grouped = (fact.groupBy("payment_id")
               .agg(F.count(F.lit(1)).alias("fact_rows"), F.max("payment_amount").alias("amount"))
               .where(F.col("fact_rows") > 1))
    return grouped.select("payment_id", "fact_rows", "amount",
                          (F.col("amount") * (F.col("fact_rows") - 1)).cast("decimal(26,2)")
                          .alias("overstated_by"))


# ---------------------------------------------------------------------------
# Source reports


def _paid_rentals(src: Sources) -> DataFrame:
    """Distinct payments whose rental is current and whose copy exists, with the copy's film and store."""
    pay = distinct_payments(src["payment"]).where(F.col("rental_id").isNotNull()).select(
        "payment_id", "rental_id", "amount")
    rental = current_rentals(src["rental"]).select("rental_id", "inventory_id")
    inventory = src["inventory"].select("inventory_id", "film_id", "store_id")
    return pay.join(rental, "rental_id").join(inventory, "inventory_id")


def city_counts_source(src: Sources) -> DataFrame:
    """Current rentals per customer city name, through renter, address and city."""
    per_customer = (current_rentals(src["rental"]).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    renters = current_renters(src["renter"]).select("customer_id", "address_id")
    address = src["address"].select("address_id", "city_id")
    city = src["city"].select("city_id", "city")
    return (per_customer.join(renters, "customer_id").join(address, "address_id").join(city, "city_id")
            .groupBy("city").agg(F.sum("n").cast("bigint").alias("Count_Transaction")))


def top_cities_source(src: Sources, k: int = 5) -> DataFrame:
    """The k customer cities with most current rentals, on the source tables."""
    return city_counts_source(src).orderBy(F.desc("Count_Transaction"), F.asc("city")).limit(k)


def category_revenue_source(src: Sources) -> DataFrame:
    """Gross payments per genre on the source tables (payment -> rental -> copy -> film -> genre)."""
    per_film = _paid_rentals(src).groupBy("film_id").agg(F.sum("amount").alias("s"))
    film = src["film"].select("film_id")
    bridge = src["film_category"].select("film_id", "category_id")
    category = src["category"].select("category_id", F.col("name").alias("film_category_name"))
    out = (per_film.join(film, "film_id").join(bridge, "film_id").join(category, "category_id")
           .groupBy("film_category_name").agg(F.sum("s").cast("decimal(15,2)").alias("total_profit_rental")))
    return out.orderBy(F.desc("total_profit_rental"), F.asc("film_category_name"))


def top_films_by_revenue(src: Sources, k: int = 5) -> DataFrame:
    """The k films with most payments, with how many of their rentals were paid."""
    per_film = (_paid_rentals(src).groupBy("film_id")
                .agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"),
                     F.countDistinct("rental_id").alias("rentals")))
    film = src["film"].select("film_id", "title")
    return (per_film.join(film, "film_id").select("film_id", "title", "revenue", "rentals")
            .orderBy(F.desc("revenue"), F.asc("film_id")).limit(k))


def revenue_by_rating(src: Sources) -> DataFrame:
    """Payments and revenue per film rating (null rating is its own group)."""
    per_film = (_paid_rentals(src).groupBy("film_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    film = src["film"].select("film_id", "rating")
    return (per_film.join(film, "film_id").groupBy("rating")
            .agg(F.sum("n").cast("bigint").alias("payments"),
                 F.sum("s").cast("decimal(15,2)").alias("revenue")))


def _due_date(rental_date: str = "rental_date", duration: str = "rental_duration"):
    return F.timestamp_add("DAY", F.col(duration).cast("int"), F.col(rental_date))


def overdue_rentals(src: Sources, as_of: dt.datetime | str = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Rentals still out whose due date (rental date + loan days) is before ``as_of``."""
    moment = as_timestamp(as_of)
    rental = (current_rentals(src["rental"]).where(F.col("return_date").isNull())
              .select("rental_id", "customer_id", "inventory_id", "rental_date"))
    inventory = src["inventory"].select("inventory_id", "film_id", "store_id")
    film = src["film"].select("film_id", "rental_duration")
    out = (rental.join(inventory, "inventory_id").join(film, "film_id")
           .withColumn("due_date", _due_date())
           .where(F.col("due_date") < moment))
    return out.select("rental_id", "customer_id", "store_id", "film_id", "due_date",
                      F.timestamp_diff("DAY", F.col("due_date"), moment).cast("int").alias("days_overdue"))


def _returned_by_genre(src: Sources) -> DataFrame:
    rental = (current_rentals(src["rental"]).where(F.col("return_date").isNotNull())
              .select("rental_id", "inventory_id", "rental_date", "return_date"))
    inventory = src["inventory"].select("inventory_id", "film_id")
    film = src["film"].select("film_id", "rental_duration")
    bridge = src["film_category"].select("film_id", "category_id")
    category = src["category"].select("category_id", F.col("name").alias("category_name"))
    return (rental.join(inventory, "inventory_id").join(film, "film_id")
            .join(bridge, "film_id").join(category, "category_id"))


def late_returns_by_category(src: Sources) -> DataFrame:
    """Per genre: returned rentals, those returned after the loan period, and the share."""
    rows = _returned_by_genre(src)
    late = (F.col("return_date") > _due_date()).cast("int")
    out = rows.groupBy("category_name").agg(F.count(F.lit(1)).alias("returned"),
                                            F.sum(late).cast("bigint").alias("late"))
    return out.withColumn("late_share", F.col("late") / F.col("returned"))


def staff_monthly_performance(src: Sources) -> DataFrame:
    """Payments, revenue and refunds per staff member and calendar month."""
    pay = distinct_payments(src["payment"])
    per = (pay.groupBy("staff_id", year_of("payment_date").alias("payment_year"),
                       month_of("payment_date").alias("payment_month"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum("amount").cast("decimal(15,2)").alias("revenue"),
                F.count(F.when(F.col("amount") < 0, 1)).alias("refunds")))
    staff = src["staff"].select("staff_id", "store_id")
    return per.join(staff, "staff_id", "left").select(
        "staff_id", "store_id", "payment_year", "payment_month", "payments", "revenue", "refunds")


def customer_rental_summary(src: Sources) -> DataFrame:
    """Per customer: rentals, first and last rental, and total paid."""
    renters = current_renters(src["renter"]).select("customer_id", "active")
    rentals = (current_rentals(src["rental"]).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
                    F.max("rental_date").alias("last_rental")))
    paid = (distinct_payments(src["payment"]).groupBy("customer_id")
            .agg(F.sum("amount").alias("total_paid")))
    out = renters.join(rentals, "customer_id", "left").join(paid, "customer_id", "left")
    return out.select("customer_id", "active",
                      F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                      "first_rental", "last_rental",
                      F.coalesce("total_paid", F.lit(0)).cast("decimal(15,2)").alias("total_paid"))


def customer_cohort_retention(src: Sources) -> DataFrame:
    """Customers by joining month and how many of them rented in each later month."""
    renters = current_renters(src["renter"]).select(
        "customer_id", F.trunc("create_date", "month").alias("cohort_month"))
    sizes = renters.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (current_rentals(src["rental"])
                     .select("customer_id", F.trunc("rental_date", "month").alias("rental_month"))
                     .distinct())
    joined = active_months.join(renters, "customer_id")
    months_since = (month_index(F.year("rental_month"), F.month("rental_month"))
                    - month_index(F.year("cohort_month"), F.month("cohort_month"))).cast("int")
    per = (joined.groupBy("cohort_month", months_since.alias("months_since"))
           .agg(F.count(F.lit(1)).alias("active_customers")))
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size")


def inventory_utilisation(src: Sources) -> DataFrame:
    """Per store: copies, copies ever rented, idle copies and rentals per copy."""
    per_copy = (current_rentals(src["rental"]).groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("n")))
    copies = src["inventory"].select("inventory_id", "store_id").join(per_copy, "inventory_id", "left")
    per_store = copies.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("n").alias("rented_copies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rentals"))
    out = src["store"].select("store_id").join(per_store, "store_id", "left")
    copies_n = F.coalesce("copies", F.lit(0)).cast("bigint")
    rented = F.coalesce("rented_copies", F.lit(0)).cast("bigint")
    return out.select(
        "store_id", copies_n.alias("copies"), rented.alias("rented_copies"),
        (copies_n - rented).alias("idle_copies"),
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.when(copies_n > 0, F.coalesce("rentals", F.lit(0)) / copies_n).cast("double").alias("rentals_per_copy"))


def rental_demand_by_weekday_hour(src: Sources) -> DataFrame:
    """Current rentals per weekday (1 = Monday) and hour, as stored (no time-zone shift)."""
    rental = current_rentals(src["rental"])
    return (rental.groupBy((F.weekday("rental_date") + 1).alias("weekday"),
                           F.hour("rental_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rentals")))


# ---------------------------------------------------------------------------
# Reconciliation of the star against the source


def reconcile_city_counts(star: Star, src: Sources) -> DataFrame:
    """Star and source counts per city name side by side, before the top-k cut."""
    s = city_counts_star(star).withColumnRenamed("customer_city", "city") \
        .withColumnRenamed("count_transaction", "star_count")
    o = city_counts_source(src).withColumnRenamed("Count_Transaction", "source_count")
    out = s.join(o, "city", "full_outer")
    return out.select("city", "star_count", "source_count",
                      (F.coalesce("star_count", F.lit(0)) - F.coalesce("source_count", F.lit(0)))
                      .alias("difference"))


def reconcile_category_revenue(star: Star, src: Sources) -> DataFrame:
    """Star and source revenue per genre side by side with the difference."""
    s = category_revenue_star(star).withColumnRenamed("total_profit_rental", "star_total")
    o = category_revenue_source(src).withColumnRenamed("total_profit_rental", "source_total")
    zero = F.lit(0).cast("decimal(15,2)")
    out = s.join(o, "film_category_name", "full_outer")
    return out.select("film_category_name", "star_total", "source_total",
                      (F.coalesce("star_total", zero) - F.coalesce("source_total", zero))
                      .cast("decimal(16,2)").alias("difference"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the reports above.

_CUR = STAR_SQL

TOP_CITIES_STAR_SQL = _CUR + """
SELECT d.customer_city, count(*) AS count_transaction
FROM fact_transaction f JOIN dim_customer d ON f.customer_key = d.customer_key
GROUP BY d.customer_city ORDER BY count_transaction DESC, d.customer_city LIMIT 5
"""

CATEGORY_REVENUE_STAR_SQL = _CUR + """
SELECT d.film_category_name, CAST(sum(f.payment_amount) AS DECIMAL(15,2)) AS total_profit_rental
FROM fact_transaction f JOIN dim_film d ON f.film_key = d.film_key
GROUP BY d.film_category_name ORDER BY total_profit_rental DESC, d.film_category_name
"""

MONTHLY_REVENUE_SQL = _CUR + """
SELECT CAST(month(payment_date) AS INTEGER) AS payment_month,
       CAST(sum(payment_amount) AS DECIMAL(15,2)) AS total_sales
FROM fact_transaction GROUP BY 1 ORDER BY 1
"""

DAILY_SALES_VS_COST_SQL = _CUR + """
SELECT CAST(f.payment_date AS DATE) AS "Date",
       CAST(sum(f.payment_amount) AS DECIMAL(15,2)) AS "Total_Sales",
       CAST(sum(d.film_replacement_cost) AS DECIMAL(15,2)) AS "Total_Replacement_Cost"
FROM fact_transaction f JOIN dim_film d ON f.film_key = d.film_key
GROUP BY 1 ORDER BY 1
"""

DAILY_SALES_HEAD_SQL = DAILY_SALES_VS_COST_SQL + " LIMIT 40"

MONTH_OVER_MONTH_REVENUE_SQL = _CUR + """
, m AS (
  SELECT CAST(year(payment_date) AS INTEGER) AS payment_year, CAST(month(payment_date) AS INTEGER) AS payment_month,
         CAST(sum(payment_amount) AS DECIMAL(15,2)) AS revenue
  FROM fact_transaction GROUP BY 1, 2
)
SELECT a.payment_year, a.payment_month, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE round(CAST((a.revenue - b.revenue) AS DOUBLE) / CAST(b.revenue AS DOUBLE) * 100, 3) END AS growth_pct
FROM m a LEFT JOIN m b ON a.payment_year * 12 + a.payment_month - 1 = b.payment_year * 12 + b.payment_month
ORDER BY 1, 2
"""

STORE_MONTHLY_REVENUE_SQL = _CUR + """
, p AS (
  SELECT DISTINCT f.payment_id, f.rental_id, s.store_id, f.payment_date, f.payment_amount
  FROM fact_transaction f JOIN dim_store s ON f.store_key = s.store_key
)
SELECT store_id, CAST(year(payment_date) AS INTEGER) AS payment_year, CAST(month(payment_date) AS INTEGER) AS payment_month,
       count(DISTINCT rental_id) AS rentals, count(DISTINCT payment_id) AS payments,
       CAST(sum(payment_amount) AS DECIMAL(15,2)) AS revenue
FROM p GROUP BY 1, 2, 3
"""

RUNNING_REVENUE_BY_STORE_SQL = _CUR + """
, p AS (
  SELECT DISTINCT f.payment_id, s.store_id, f.payment_date, f.payment_amount
  FROM fact_transaction f JOIN dim_store s ON f.store_key = s.store_key
), d AS (
  SELECT store_id, CAST(payment_date AS DATE) AS payment_day, CAST(sum(payment_amount) AS DECIMAL(15,2)) AS day_revenue
  FROM p GROUP BY 1, 2
)
SELECT store_id, payment_day, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY store_id ORDER BY payment_day) AS DECIMAL(25,2)) AS cumulative_revenue
FROM d
"""

DOUBLE_COUNTED_PAYMENTS_SQL = _CUR + """
SELECT payment_id, count(*) AS fact_rows, max(payment_amount) AS amount,
       CAST(max(payment_amount) * (count(*) - 1) AS DECIMAL(26,2)) AS overstated_by
FROM fact_transaction GROUP BY payment_id HAVING count(*) > 1
"""

_PAID = """
, paid AS (
  SELECT p.payment_id, p.rental_id, p.amount, i.film_id, i.store_id
  FROM pay p JOIN cur_rental r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
)
"""

_CITY_SOURCE = """
, city_source AS (
  SELECT c.city, count(*) AS "Count_Transaction"
  FROM cur_rental r JOIN cur_renter u ON r.customer_id = u.customer_id
  JOIN address a ON u.address_id = a.address_id JOIN city c ON a.city_id = c.city_id
  GROUP BY c.city
)
"""

TOP_CITIES_SOURCE_SQL = _CUR + _CITY_SOURCE + """
SELECT * FROM city_source ORDER BY "Count_Transaction" DESC, city LIMIT 5
"""

_CATEGORY_SOURCE = _PAID + """
, category_source AS (
  SELECT c.name AS film_category_name, CAST(sum(paid.amount) AS DECIMAL(15,2)) AS total_profit_rental
  FROM paid JOIN film f ON paid.film_id = f.film_id JOIN film_category fc ON f.film_id = fc.film_id
  JOIN category c ON fc.category_id = c.category_id
  GROUP BY c.name
)
"""

CATEGORY_REVENUE_SOURCE_SQL = _CUR + _CATEGORY_SOURCE + """
SELECT * FROM category_source ORDER BY total_profit_rental DESC, film_category_name
"""

TOP_FILMS_BY_REVENUE_SQL = _CUR + _PAID + """
SELECT f.film_id, f.title, CAST(sum(paid.amount) AS DECIMAL(15,2)) AS revenue, count(DISTINCT paid.rental_id) AS rentals
FROM paid JOIN film f ON paid.film_id = f.film_id
GROUP BY f.film_id, f.title ORDER BY revenue DESC, f.film_id LIMIT 5
"""

REVENUE_BY_RATING_SQL = _CUR + _PAID + """
SELECT f.rating, count(*) AS payments, CAST(sum(paid.amount) AS DECIMAL(15,2)) AS revenue
FROM paid JOIN film f ON paid.film_id = f.film_id GROUP BY f.rating
"""

OVERDUE_RENTALS_SQL = _CUR + """
SELECT r.rental_id, r.customer_id, i.store_id, i.film_id,
       r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) AS due_date,
       CAST(floor(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - (r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)))) / 86400000000.0) AS INTEGER) AS days_overdue
FROM cur_rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
WHERE r.return_date IS NULL
  AND r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) < TIMESTAMP '2025-01-01 00:00:00'
"""

LATE_RETURNS_BY_CATEGORY_SQL = _CUR + """
SELECT c.name AS category_name, count(*) AS returned,
       CAST(sum(CASE WHEN r.return_date > r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) THEN 1 ELSE 0 END) AS BIGINT) AS late,
       sum(CASE WHEN r.return_date > r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) THEN 1 ELSE 0 END) / count(*) AS late_share
FROM cur_rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
WHERE r.return_date IS NOT NULL
GROUP BY c.name
"""

STAFF_MONTHLY_PERFORMANCE_SQL = _CUR + """
SELECT p.staff_id, s.store_id, CAST(year(p.payment_date) AS INTEGER) AS payment_year,
       CAST(month(p.payment_date) AS INTEGER) AS payment_month, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue, count(*) FILTER (WHERE p.amount < 0) AS refunds
FROM pay p LEFT JOIN staff s ON p.staff_id = s.staff_id
GROUP BY 1, 2, 3, 4
"""

CUSTOMER_RENTAL_SUMMARY_SQL = _CUR + """
SELECT u.customer_id, u.active,
       (SELECT count(*) FROM cur_rental r WHERE r.customer_id = u.customer_id) AS rentals,
       (SELECT min(rental_date) FROM cur_rental r WHERE r.customer_id = u.customer_id) AS first_rental,
       (SELECT max(rental_date) FROM cur_rental r WHERE r.customer_id = u.customer_id) AS last_rental,
       CAST(coalesce((SELECT sum(amount) FROM pay p WHERE p.customer_id = u.customer_id), 0) AS DECIMAL(15,2)) AS total_paid
FROM cur_renter u
"""

CUSTOMER_COHORT_RETENTION_SQL = _CUR + """
, u AS (SELECT customer_id, CAST(date_trunc('month', create_date) AS DATE) AS cohort_month FROM cur_renter),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1)
SELECT u.cohort_month,
       CAST((year(r.rental_date) * 12 + month(r.rental_date)) - (year(u.cohort_month) * 12 + month(u.cohort_month)) AS INTEGER) AS months_since,
       count(DISTINCT u.customer_id) AS active_customers, max(s.cohort_size) AS cohort_size
FROM cur_rental r JOIN u ON r.customer_id = u.customer_id JOIN sizes s ON u.cohort_month = s.cohort_month
GROUP BY 1, 2
"""

INVENTORY_UTILISATION_SQL = _CUR + """
, per_copy AS (SELECT inventory_id, count(*) AS n FROM cur_rental GROUP BY 1),
per_store AS (
  SELECT i.store_id, count(*) AS copies, count(pc.n) AS rented_copies, coalesce(sum(pc.n), 0) AS rentals
  FROM inventory i LEFT JOIN per_copy pc ON i.inventory_id = pc.inventory_id GROUP BY 1
)
SELECT s.store_id, coalesce(ps.copies, 0) AS copies, coalesce(ps.rented_copies, 0) AS rented_copies,
       coalesce(ps.copies, 0) - coalesce(ps.rented_copies, 0) AS idle_copies,
       CAST(coalesce(ps.rentals, 0) AS BIGINT) AS rentals,
       CASE WHEN coalesce(ps.copies, 0) > 0 THEN ps.rentals / ps.copies END AS rentals_per_copy
FROM store s LEFT JOIN per_store ps ON s.store_id = ps.store_id
"""

RENTAL_DEMAND_BY_WEEKDAY_HOUR_SQL = _CUR + """
SELECT CAST(isodow(rental_date) AS INTEGER) AS weekday, CAST(hour(rental_date) AS INTEGER) AS hour, count(*) AS rentals
FROM cur_rental GROUP BY 1, 2
"""

_CITY_STAR = """
, city_star AS (
  SELECT d.customer_city AS city, count(*) AS star_count
  FROM fact_transaction f JOIN dim_customer d ON f.customer_key = d.customer_key GROUP BY 1
)
"""

RECONCILE_CITY_COUNTS_SQL = _CUR + _CITY_SOURCE + _CITY_STAR + """
SELECT coalesce(s.city, o.city) AS city, s.star_count, o."Count_Transaction" AS source_count,
       coalesce(s.star_count, 0) - coalesce(o."Count_Transaction", 0) AS difference
FROM city_star s FULL OUTER JOIN city_source o ON s.city = o.city
"""

RECONCILE_CATEGORY_REVENUE_SQL = _CUR + _CATEGORY_SOURCE + """
, category_star AS (
  SELECT d.film_category_name, CAST(sum(f.payment_amount) AS DECIMAL(15,2)) AS star_total
  FROM fact_transaction f JOIN dim_film d ON f.film_key = d.film_key GROUP BY 1
)
SELECT coalesce(s.film_category_name, o.film_category_name) AS film_category_name, s.star_total,
       o.total_profit_rental AS source_total,
       CAST(coalesce(s.star_total, 0) - coalesce(o.total_profit_rental, 0) AS DECIMAL(16,2)) AS difference
FROM category_star s FULL OUTER JOIN category_source o ON s.film_category_name = o.film_category_name
"""
