import pytest

from reelstar.plans import reports as R
from reelstar.plans.star import star_for_reports
from reelstar.sources.extracts import read_sources
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    src = read_sources(spark, d)
    return d, src, star_for_reports(src)


STAR_REPORTS = [
    (R.top_cities_star, R.TOP_CITIES_STAR_SQL, True),
    (R.category_revenue_star, R.CATEGORY_REVENUE_STAR_SQL, True),
    (R.monthly_revenue, R.MONTHLY_REVENUE_SQL, True),
    (R.daily_sales_vs_cost, R.DAILY_SALES_VS_COST_SQL, True),
    (R.daily_sales_head, R.DAILY_SALES_HEAD_SQL, True),
    (R.month_over_month_revenue, R.MONTH_OVER_MONTH_REVENUE_SQL, True),
    (R.store_monthly_revenue, R.STORE_MONTHLY_REVENUE_SQL, False),
    (R.running_revenue_by_store, R.RUNNING_REVENUE_BY_STORE_SQL, False),
    (R.double_counted_payments, R.DOUBLE_COUNTED_PAYMENTS_SQL, False),
]

SOURCE_REPORTS = [
    (R.top_cities_source, R.TOP_CITIES_SOURCE_SQL, True),
    (R.category_revenue_source, R.CATEGORY_REVENUE_SOURCE_SQL, True),
    (R.top_films_by_revenue, R.TOP_FILMS_BY_REVENUE_SQL, True),
    (R.revenue_by_rating, R.REVENUE_BY_RATING_SQL, False),
    (R.overdue_rentals, R.OVERDUE_RENTALS_SQL, False),
    (R.late_returns_by_category, R.LATE_RETURNS_BY_CATEGORY_SQL, False),
    (R.staff_monthly_performance, R.STAFF_MONTHLY_PERFORMANCE_SQL, False),
    (R.customer_rental_summary, R.CUSTOMER_RENTAL_SUMMARY_SQL, False),
    (R.customer_cohort_retention, R.CUSTOMER_COHORT_RETENTION_SQL, False),
    (R.inventory_utilisation, R.INVENTORY_UTILISATION_SQL, False),
    (R.rental_demand_by_weekday_hour, R.RENTAL_DEMAND_BY_WEEKDAY_HOUR_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", STAR_REPORTS, ids=[f[0].__name__ for f in STAR_REPORTS])
def test_star_report(case, fn, sql, ordered):
    d, src, star = case
    assert_same(fn(star), d, sql, ordered=ordered)


@pytest.mark.parametrize("fn,sql,ordered", SOURCE_REPORTS, ids=[f[0].__name__ for f in SOURCE_REPORTS])
def test_source_report(case, fn, sql, ordered):
    d, src, star = case
    assert_same(fn(src), d, sql, ordered=ordered)


def test_reconcile(case):
    d, src, star = case
    assert_same(R.reconcile_city_counts(star, src), d, R.RECONCILE_CITY_COUNTS_SQL)
    assert_same(R.reconcile_category_revenue(star, src), d, R.RECONCILE_CATEGORY_REVENUE_SQL)


def test_running_total_ends_at_store_total(case):
    from pyspark.sql import functions as F
    d, src, star = case
    run = R.running_revenue_by_store(star)
    last = {r["store_id"]: r["cumulative_revenue"] for r in
            run.groupBy("store_id").agg(F.max_by("cumulative_revenue", "payment_day").alias("cumulative_revenue")).collect()}
    totals = {r["store_id"]: r["t"] for r in
              R.store_monthly_revenue(star).groupBy("store_id").agg(F.sum("revenue").alias("t")).collect()}
    assert last == totals


def test_double_counted_law(case):
    from pyspark.sql import functions as F
    d, src, star = case
    fact = star["fact_transaction"]
    over = R.double_counted_payments(star).agg(F.sum("overstated_by")).first()[0] or 0
    total = fact.agg(F.sum("payment_amount")).first()[0] or 0
    once = fact.dropDuplicates(["payment_id"]).agg(F.sum("payment_amount")).first()[0] or 0
    assert over == total - once
