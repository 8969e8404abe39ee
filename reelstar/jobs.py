"""Runnable jobs: each takes a session and the folder holding the extracts.

These are the entry points a scheduler or a notebook calls.  Jobs that store
tables write under ``warehouse_root``; by default a new folder in the shared
scratch area named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelstar.functions.columns import day_start
from reelstar.ml import features as ml_features
from reelstar.ml import models
from reelstar.plans import approx, customers, incremental, quality, repair, reports, star, strict, together, totals, unwatched
from reelstar.plans.star_schema import STAR_TABLES
from reelstar.sources import jdbc
from reelstar.plans.warehouse import Warehouse, cascade_delete_customers, full_load, preview
from reelstar.plans import warehouse as wh
from reelstar.session import scratch_path
from reelstar.sources import extracts
from reelstar.sources.versions import current_rentals as _current_rentals
from reelstar.sources.versions import current_renters as _current_renters


def _src(spark: SparkSession, source_dir: str):
    return extracts.read_sources(spark, source_dir)


def _warehouse(spark: SparkSession, warehouse_root: str | None, namespace: str = "star") -> Warehouse:
    return Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"), namespace)


def _stored_star(spark: SparkSession, source_dir: str, warehouse_root: str | None, namespace: str = "star") -> Warehouse:
    """The star found in the warehouse; one that holds none yet is loaded first."""
    store = _warehouse(spark, warehouse_root, namespace)
    if store.exists():
        store.ensure()
    else:
        full_load(spark, _src(spark, source_dir), store)
    return store


def _star_as_of(spark: SparkSession, src, warehouse_root: str | None, day: dt.date | str) -> Warehouse:
    """The star found in the warehouse; one that holds none yet starts with the star as of ``day``."""
    store = _warehouse(spark, warehouse_root)
    if store.exists():
        store.ensure()
    else:
        incremental.load_star_as_of(spark, src, store, day)
    return store


def _report_star(spark: SparkSession, source_dir: str):
    return star.star_for_reports(_src(spark, source_dir))


# -- extracts ------------------------------------------------------------------

def load_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.load_source_extracts(_src(spark, source_dir))


def profile_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.profile_source_tables(_src(spark, source_dir))


def current_renters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current_renters(extracts.read_source(spark, source_dir, "renter"))


def current_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current_rentals(extracts.read_source(spark, source_dir, "rental"))


# -- star ----------------------------------------------------------------------

def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_dim_customer(_src(spark, source_dir))


def build_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_dim_store(_src(spark, source_dir))


def build_dim_staff(spark: SparkSession, source_dir: str, include_password: bool = False) -> DataFrame:
    return star.build_dim_staff(_src(spark, source_dir), include_password)


def build_dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_dim_film(_src(spark, source_dir))


def build_fact_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_fact_transaction(_src(spark, source_dir))


def full_load_star(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                   namespace: str = "star") -> DataFrame:
    return full_load(spark, _src(spark, source_dir), _warehouse(spark, warehouse_root, namespace))


def strict_load_star(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                     on_violation: str = "quarantine") -> DataFrame:
    """Full load that sets rows breaking a column limit aside, or refuses the load (``on_violation="abort"``)."""
    return strict.strict_load(spark, _src(spark, source_dir), _warehouse(spark, warehouse_root), on_violation)


def list_warehouse_tables(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                          namespace: str = "star") -> DataFrame:
    store = _stored_star(spark, source_dir, warehouse_root, namespace)
    return spark.createDataFrame(store.list_tables(), "namespace_name string, table_name string, table_type string")


def preview_table(spark: SparkSession, source_dir: str, n: int = 5, warehouse_root: str | None = None) -> DataFrame:
    store = _stored_star(spark, source_dir, warehouse_root)
    return preview(store, "fact_transaction", n)


def cascade_delete_customer(spark: SparkSession, source_dir: str, customer_ids: list[int] | None = None,
                            warehouse_root: str | None = None) -> DataFrame:
    store = _stored_star(spark, source_dir, warehouse_root)
    return cascade_delete_customers(store, [1] if customer_ids is None else customer_ids)


def export_fact_partitioned(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    fact = star.build_fact_transaction(_src(spark, source_dir))
    return wh.export_fact_partitioned(spark, fact, path or scratch_path(spark, "fact-export"))


def quarantine_unloaded_rentals(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    store = _stored_star(spark, source_dir, warehouse_root)
    return store.quarantine()


# -- quality -------------------------------------------------------------------

def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    dims = star.build_dimensions(src)
    return quality.check_columns({**dims, "fact_transaction": star.build_fact_transaction(src, dims)})


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_key(_src(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_src(spark, source_dir))


# -- reports -------------------------------------------------------------------

def top_cities_star(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return reports.top_cities_star(_report_star(spark, source_dir), k)


def top_cities_source(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return reports.top_cities_source(_src(spark, source_dir), k)


def category_revenue_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_revenue_star(_report_star(spark, source_dir))


def category_revenue_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_revenue_source(_src(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue(_report_star(spark, source_dir))


def daily_sales_vs_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sales_vs_cost(_report_star(spark, source_dir))


def daily_sales_head(spark: SparkSession, source_dir: str, n: int = 40) -> DataFrame:
    return reports.daily_sales_head(_report_star(spark, source_dir), n)


def month_over_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month_revenue(_report_star(spark, source_dir))


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_monthly_revenue(_report_star(spark, source_dir))


def running_revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.running_revenue_by_store(_report_star(spark, source_dir))


def double_counted_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.double_counted_payments(_report_star(spark, source_dir))


def top_films_by_revenue(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return reports.top_films_by_revenue(_src(spark, source_dir), k)


def revenue_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_rating(_src(spark, source_dir))


def overdue_rentals(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    return reports.overdue_rentals(_src(spark, source_dir), as_of)


def late_returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_returns_by_category(_src(spark, source_dir))


def staff_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.staff_monthly_performance(_src(spark, source_dir))


def customer_rental_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_rental_summary(_src(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(_src(spark, source_dir))


def inventory_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_utilisation(_src(spark, source_dir))


def rental_demand_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rental_demand_by_weekday_hour(_src(spark, source_dir))


def reconcile_city_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return reports.reconcile_city_counts(star.star_for_reports(src), src)


def reconcile_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return reports.reconcile_category_revenue(star.star_for_reports(src), src)


def films_rented_together(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return together.films_rented_together(_src(spark, source_dir), k)


def build_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.build_customer_history(_src(spark, source_dir))


def customer_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_balances(_src(spark, source_dir))


# -- daily loads ---------------------------------------------------------------

DEFAULT_DAY = dt.date(2024, 6, 15)


def count_changes(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    return incremental.count_changes(_src(spark, source_dir), day)


def _refresh_one_dimension(spark, source_dir, name, day, warehouse_root, include_password=False):
    src = _src(spark, source_dir)
    store = _warehouse(spark, warehouse_root)
    if store.exists():
        store.ensure()
    else:
        incremental.load_dimension_as_of(store, src, name, day)
    incremental.refresh_dimension(store, src, name, day, include_password)
    return store.table(name)


def refresh_dim_customer(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                         warehouse_root: str | None = None) -> DataFrame:
    return _refresh_one_dimension(spark, source_dir, "dim_customer", day, warehouse_root)


def refresh_dim_store(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                      warehouse_root: str | None = None) -> DataFrame:
    return _refresh_one_dimension(spark, source_dir, "dim_store", day, warehouse_root)


def refresh_dim_staff(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                      warehouse_root: str | None = None, include_password: bool = False) -> DataFrame:
    return _refresh_one_dimension(spark, source_dir, "dim_staff", day, warehouse_root, include_password)


def refresh_dim_film(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                     warehouse_root: str | None = None) -> DataFrame:
    return _refresh_one_dimension(spark, source_dir, "dim_film", day, warehouse_root)


def refresh_fact_transaction(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                             warehouse_root: str | None = None) -> DataFrame:
    """Start from the star as of ``day``, refresh the four dimensions, then the fact."""
    src = _src(spark, source_dir)
    store = _star_as_of(spark, src, warehouse_root, day)
    incremental.daily_refresh(store, src, day).collect()
    return store.table("fact_transaction")


def daily_refresh(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                  warehouse_root: str | None = None) -> DataFrame:
    """The scheduled daily job, started from the star as of ``day`` when no warehouse is given."""
    src = _src(spark, source_dir)
    store = _star_as_of(spark, src, warehouse_root, day)
    return incremental.daily_refresh(store, src, day)


def refresh_report_totals(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                          warehouse_root: str | None = None) -> DataFrame:
    """Merge ``day`` and show the stored totals of the revenue reports before and after it."""
    src = _src(spark, source_dir)
    store = _star_as_of(spark, src, warehouse_root, day)
    if not totals.are_stored(store):
        totals.build(store)
    before = store.stage("totals_before", totals.read(store))
    incremental.daily_refresh(store, src, day).collect()
    return totals.compared(before, totals.read(store))


def daily_refresh_append(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                         warehouse_root: str | None = None) -> DataFrame:
    src = _src(spark, source_dir)
    store = _star_as_of(spark, src, warehouse_root, day)
    return incremental.append_refresh(store, src, day)


def repair_star(spark: SparkSession, source_dir: str, warehouse_root: str) -> DataFrame:
    """Remove the copies that appended loads left in the stored star, and bring its rows up to date."""
    return repair.repair(_stored_star(spark, source_dir, warehouse_root), _src(spark, source_dir))


def refresh_unwatched_changes(spark: SparkSession, source_dir: str, first_day: dt.date | str, last_day: dt.date | str,
                              warehouse_root: str) -> DataFrame:
    """Carry a range's changes of addresses, cities, countries, genres, staff and payments into the stored star."""
    return unwatched.refresh_unwatched(_stored_star(spark, source_dir, warehouse_root), _src(spark, source_dir), first_day, last_day)


def backfill_daily_refreshes(spark: SparkSession, source_dir: str, first_day: dt.date | str = dt.date(2024, 6, 1),
                             last_day: dt.date | str = dt.date(2024, 6, 30),
                             warehouse_root: str | None = None) -> DataFrame:
    src = _src(spark, source_dir)
    store = _star_as_of(spark, src, warehouse_root, first_day)
    return incremental.backfill(store, src, first_day, last_day)


def check_star_keys(spark: SparkSession, source_dir: str, first_day: dt.date | str = dt.date(2024, 6, 15),
                    last_day: dt.date | str = dt.date(2024, 6, 16), warehouse_root: str | None = None) -> DataFrame:
    """Merge each day in order and report the star's keys after it; a merge that breaks one fails."""
    src = _src(spark, source_dir)
    store = _star_as_of(spark, src, warehouse_root, first_day)
    day, found = incremental.as_date(first_day), []
    while day <= incremental.as_date(last_day):
        incremental.daily_refresh(store, src, day)
        found += [(day, *row) for row in quality.star_key_violations(store.star()).collect()]  # nine rows a day
        day = incremental.next_day(day)
    return spark.createDataFrame(found, "day date, table_name string, column_name string, rule string, "
                                        "rows_checked bigint, violations bigint")


def check_key_updates(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    return incremental.check_key_updates(_src(spark, source_dir), day)


def detect_star_drift(spark: SparkSession, source_dir: str, day: dt.date | str = DEFAULT_DAY,
                      warehouse_root: str | None = None) -> DataFrame:
    """Merge ``day`` into the star as of ``day`` and compare with a rebuild as of the next day."""
    src = _src(spark, source_dir)
    store = _star_as_of(spark, src, warehouse_root, day)
    incremental.daily_refresh(store, src, day).collect()
    after = star.sources_as_of(src, day_start(incremental.next_day(day)))
    dims = star.build_dimensions(after)
    rebuilt = {**dims, "fact_transaction": star.fact_rows(after, dims)}
    kept = store.star()
    return incremental.star_drift(kept, rebuilt)


# -- classification ------------------------------------------------------------

def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.labelled_features(_report_star(spark, source_dir))


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml_features.customer_features(_report_star(spark, source_dir))


def encode_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml_features.encode_label(ml_features.customer_features(_report_star(spark, source_dir)))


def train_test_split(spark: SparkSession, source_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    feats = ml_features.customer_features(_report_star(spark, source_dir))
    return ml_features.train_test_split(feats, "customer_key", test_size, seed).select("customer_key", "split")


def minmax_scale(spark: SparkSession, source_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    feats = ml_features.customer_features(_report_star(spark, source_dir))
    split = ml_features.train_test_split(feats, "customer_key", test_size, seed)
    return ml_features.minmax_scale(split).select("customer_key", "split", *ml_features.FEATURES)


def class_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.class_distribution_report(_features(spark, source_dir))


def smote_oversample(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    return models.smote_oversample(_features(spark, source_dir), k, seed)


def logistic_regression_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.logistic_regression_activity(_features(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = models.logistic_regression_activity(_features(spark, source_dir))
    return models.classification_report(scored.where("split = 'test'"))


def decision_tree_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.decision_tree_activity(_features(spark, source_dir))


def logistic_regression_oversampled(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.logistic_regression_oversampled(_features(spark, source_dir))


def compare_classifiers(spark: SparkSession, source_dir: str, protocol: str = "as_written") -> DataFrame:
    return models.compare_classifiers(_features(spark, source_dir), protocol)


# -- approximate reports -------------------------------------------------------

def approx_distinct_renters_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_renters_by_city(_src(spark, source_dir))


def approx_rental_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_rental_length_quantiles(_src(spark, source_dir))


def approx_top_films(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_films(_src(spark, source_dir))


# -- relational databases --------------------------------------------------------

def extract_rentals_from_database(spark: SparkSession, url: str, user: str | None = None,
                                  password: str | None = None, partitions: int = 8) -> DataFrame:
    """Parallel read of the operational rental table (the database must be reachable by every executor)."""
    return jdbc.extract_rentals(spark, url, partitions, user, password)


def land_star_in_database(spark: SparkSession, source_dir: str, url: str, user: str | None = None,
                          password: str | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Full load, copy the five star tables into a database, and count them back there."""
    store = _stored_star(spark, source_dir, warehouse_root)
    names = [t.name for t in STAR_TABLES]
    jdbc.land_tables({n: store.table(n) for n in names}, url, user, password)
    return jdbc.read_back_counts(spark, names, url, user, password)
