import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from reelstar.functions.columns import day_start
from reelstar import jobs
from reelstar.plans import incremental, star
from reelstar.plans.warehouse import Warehouse
from reelstar.sources.extracts import read_sources

DAY = dt.date(2024, 6, 15)


@pytest.fixture(scope="module")
def src(spark, small_dir):
    return read_sources(spark, small_dir)


def _store(spark, scratch_dir, ns="star"):
    return Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}", ns)


def _rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_merge_twice_equals_once_and_keeps_keys(spark, src, scratch_dir):
    store = _store(spark, scratch_dir)
    incremental.load_star_as_of(spark, src, store, DAY)
    before = {r["customer_id"]: r["customer_key"] for r in store.table("dim_customer").collect()}
    first = _rows(incremental.daily_refresh(store, src, DAY))
    once = {t: _rows(store.table(t)) for t in ("dim_customer", "dim_film", "fact_transaction")}
    second = _rows(incremental.daily_refresh(store, src, DAY))
    twice = {t: _rows(store.table(t)) for t in ("dim_customer", "dim_film", "fact_transaction")}
    assert first == second
    assert once == twice
    after = {r["customer_id"]: r["customer_key"] for r in store.table("dim_customer").collect()}
    assert all(after[c] == k for c, k in before.items() if c in after)
    new_keys = [k for c, k in after.items() if c not in before]
    assert all(k > max(before.values()) for k in new_keys)


def test_merged_dimensions_equal_next_day_build(spark, src, scratch_dir):
    store = _store(spark, scratch_dir)
    incremental.load_star_as_of(spark, src, store, DAY)
    incremental.daily_refresh(store, src, DAY)
    after = star.sources_as_of(src, day_start(DAY + dt.timedelta(days=1)))
    for name, build, key in (("dim_customer", star.dim_customer_rows, "customer_key"),
                             ("dim_staff", star.dim_staff_rows, "staff_key"),
                             ("dim_film", star.dim_film_rows, "film_key")):
        assert _rows(store.table(name), [key]) == _rows(build(after)), name
    stores = ["store_manager_first_name", "store_manager_last_name", "store_key"]
    assert _rows(store.table("dim_store"), stores) == _rows(star.dim_store_rows(after), stores[:2])


def test_fact_rows_of_changed_rentals_equal_rebuild(spark, src, scratch_dir):
    store = _store(spark, scratch_dir)
    incremental.load_star_as_of(spark, src, store, DAY)
    incremental.daily_refresh(store, src, DAY)
    changed = incremental.changed_on(src, "rental", DAY).select("rental_id")
    merged = incremental.natural_facts(store.star()).join(changed, "rental_id", "left_semi")
    after = star.sources_as_of(src, day_start(DAY + dt.timedelta(days=1)))
    dims = star.build_dimensions(after)
    rebuilt = incremental.natural_facts({**dims, "fact_transaction": star.fact_rows(after, dims)}) \
        .join(changed, "rental_id", "left_semi")
    assert _rows(merged) == _rows(rebuilt)
    fact = store.table("fact_transaction")
    assert fact.groupBy("transaction_key").count().where("count > 1").count() == 0


def test_append_twice_multiplies(spark, src, scratch_dir):
    store = _store(spark, scratch_dir)
    incremental.load_star_as_of(spark, src, store, DAY)
    base = {r["table_name"]: r["row_count"] for r in store.row_counts().collect()}
    one = {r["table_name"]: (r["rows_added"], r["rows_after"]) for r in
           incremental.append_refresh(store, src, DAY).collect()}
    two = {r["table_name"]: (r["rows_added"], r["rows_after"]) for r in
           incremental.append_refresh(store, src, DAY).collect()}
    for t in base:
        assert one[t][1] == base[t] + one[t][0]
        assert two[t][1] == one[t][1] + two[t][0]
    if one["fact_transaction"][0]:
        assert two["fact_transaction"][0] > one["fact_transaction"][0]


def test_backfill_resumes(spark, src, scratch_dir):
    first_day, last_day = dt.date(2024, 6, 14), dt.date(2024, 6, 16)
    store = _store(spark, scratch_dir)
    incremental.load_star_as_of(spark, src, store, first_day)
    keys = {r[0]: r[1] for r in store.table("dim_customer").select("customer_id", "customer_key").collect()}
    first = incremental.backfill(store, src, first_day, "2024-06-15").collect()
    again = incremental.backfill(store, src, first_day, last_day).collect()
    assert len(first) == 10 and len(again) == 15 and set(first) < set(again)
    for day in (first_day, dt.date(2024, 6, 15), last_day):
        counted = {r["table_name"]: r["changed_rows"] for r in incremental.count_changes(src, day).collect()}
        assert {r["table_name"]: r["changed_rows"] for r in again if r["day"] == day} == counted
    after = star.sources_as_of(src, day_start(last_day + dt.timedelta(days=1)))
    for name, build, key in (("dim_customer", star.dim_customer_rows, "customer_key"),
                             ("dim_staff", star.dim_staff_rows, "staff_key"), ("dim_film", star.dim_film_rows, "film_key")):
        assert _rows(store.table(name), [key]) == _rows(build(after)), name
    kept = {r[0]: r[1] for r in store.table("dim_customer").select("customer_id", "customer_key").collect()}
    assert all(kept[customer] == key for customer, key in keys.items())
    changed = incremental.changed_on(src, "rental", first_day, last_day).select("rental_id").distinct()
    dims = star.build_dimensions(after)
    rebuilt = incremental.natural_facts({**dims, "fact_transaction": star.fact_rows(after, dims)})
    assert _rows(incremental.natural_facts(store.star()).join(changed, "rental_id", "left_semi")) == \
        _rows(rebuilt.join(changed, "rental_id", "left_semi"))


def test_a_longer_backfill_repeats_little_work(spark, src, scratch_dir):
    store = _store(spark, scratch_dir)
    incremental.load_star_as_of(spark, src, store, dt.date(2024, 6, 10))
    tracker = spark.sparkContext.statusTracker()
    before = max(tracker.getJobIdsForGroup(None))
    report = incremental.backfill(store, src, dt.date(2024, 6, 10), dt.date(2024, 6, 17)).collect()
    assert len(report) == 40 and any(r["changed_rows"] for r in report)
    assert max(tracker.getJobIdsForGroup(None)) - before < 400


def test_store_joins_when_its_manager_appears(spark, src, scratch_dir):
    manager = src["store"].join(src["staff"], F.col("manager_staff_id") == F.col("staff_id")).select("staff_id", "manager_staff_id").first()[0]
    # The manager's row is made to appear first on the day; the store's own row is older.
    late = F.when(F.col("staff_id") == manager, F.lit(f"{DAY} 09:00:00").cast("timestamp_ntz")).otherwise(F.col("last_update"))
    old = F.lit("2023-01-02 00:00:00").cast("timestamp_ntz")
    edited = {**src, "staff": src["staff"].withColumn("last_update", late), "store": src["store"].withColumn("last_update", old)}
    store = _store(spark, scratch_dir)
    incremental.load_star_as_of(spark, edited, store, DAY)
    before = store.table("dim_store").count()
    report = {r["table_name"]: r["changed_rows"] for r in incremental.daily_refresh(store, edited, DAY).collect()}
    after = star.sources_as_of(edited, day_start(DAY + dt.timedelta(days=1)))
    assert store.table("dim_store").count() == star.dim_store_rows(after).count() > before
    day = F.to_date("rental_last_update") == F.lit(DAY)
    assert store.table("fact_transaction").where(day).count() == report["fact_transaction"]


@pytest.mark.parametrize("name,job", [("customer", jobs.refresh_dim_customer), ("store", jobs.refresh_dim_store),
                                      ("staff", jobs.refresh_dim_staff), ("film", jobs.refresh_dim_film)])
def test_two_days_in_one_warehouse_repeat_no_key(spark, small_dir, scratch_dir, name, job):
    root = f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}"
    first = {r[f"{name}_key"] for r in job(spark, small_dir, "2023-07-01", root).collect()}
    rows = job(spark, small_dir, DAY, root)
    keys = [r[f"{name}_key"] for r in rows.collect()]
    assert len(keys) == len(set(keys)) and first <= set(keys)


def test_empty_day_skips(spark, src, scratch_dir):
    store = _store(spark, scratch_dir)
    incremental.load_star_as_of(spark, src, store, dt.date(2030, 1, 1))
    report = incremental.daily_refresh(store, src, dt.date(2030, 1, 1)).collect()
    assert all(r["changed_rows"] == 0 and r["action"] == "skipped" for r in report)


def test_drift_lists_only_differences(spark, src, scratch_dir):
    kept = star.star_for_reports(src)
    same = incremental.star_drift(kept, kept)
    assert same.count() == 0
    edited = dict(kept)
    edited["dim_customer"] = kept["dim_customer"].withColumn(
        "customer_email", F.when(F.col("customer_id") == F.lit(kept["dim_customer"].first()["customer_id"]),
                                 F.lit("changed@example.invalid")).otherwise(F.col("customer_email")))
    diff = incremental.star_drift(edited, kept).collect()
    assert len(diff) == 1 and diff[0]["column_name"] == "customer_email"
