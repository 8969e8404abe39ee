import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import quality, star
from reelstar.plans.star_schema import FACT_TRANSACTION
from reelstar.plans.warehouse import (Warehouse, cascade_delete_customers, export_fact_partitioned, full_load,
                                      preview)
from reelstar.sources.extracts import SchemaMismatch, load_source_extracts, profile_source_tables, read_source, \
    read_sources
from reelstar.sources import extracts
from reelstar.sources.versions import current_rentals
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def src(spark, small_dir):
    return read_sources(spark, small_dir)


@pytest.fixture(scope="module")
def loaded(spark, src, scratch_dir):
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}", f"star_{uuid.uuid4().hex[:6]}")
    counts = {r["table_name"]: r["row_count"] for r in full_load(spark, src, store).collect()}
    return store, counts


def test_full_load_counts_match_builds(src, loaded):
    store, counts = loaded
    dims = star.build_dimensions(src)
    for name, df in dims.items():
        assert counts[name] == df.count()
    assert counts["fact_transaction"] == star.fact_rows(src, dims).count()
    quality.verify_star_keys(store.star())
    assert all(r["orphan_rows"] == 0 for r in quality.star_orphans(store.star()).collect())


def test_rerun_gives_same_counts(spark, src, loaded):
    store, counts = loaded
    again = {r["table_name"]: r["row_count"] for r in full_load(spark, src, store).collect()}
    assert again == counts


def test_catalog_listing_and_new_session_view(spark, loaded):
    store, counts = loaded
    tables = {t for _, t, _ in store.list_tables()}
    assert tables == {"dim_customer", "dim_store", "dim_staff", "dim_film", "fact_transaction",
                      "quarantine_rentals"}
    assert store.namespace in store.list_catalog()["namespaces"]
    # Another warehouse object over the same root (as a new session would) sees the data.
    other = Warehouse(spark, store.root, store.namespace)
    other.ensure()
    assert other.table("fact_transaction").count() == counts["fact_transaction"]
    assert spark.table(f"{store.namespace}.dim_film").count() == counts["dim_film"]


def test_preview(loaded):
    store, counts = loaded
    rows = preview(store, n=5).collect()
    assert len(rows) == min(5, counts["fact_transaction"])
    assert len({r["transaction_key"] for r in rows}) == len(rows)


def test_quarantine_law(src, loaded):
    store, counts = loaded
    current = current_rentals(src["rental"]).count()
    in_fact = store.table("fact_transaction").select("rental_id").distinct().count()
    assert current == in_fact + store.quarantine().count()


def test_cascade_delete(spark, src, scratch_dir):
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}", f"star_{uuid.uuid4().hex[:6]}")
    full_load(spark, src, store)
    first = {r["table_name"]: r for r in cascade_delete_customers(store, [1, 999999999]).collect()}
    again = {r["table_name"]: r for r in cascade_delete_customers(store, [1]).collect()}
    assert first["dim_customer"]["rows_deleted"] == 1
    assert all(r["rows_deleted"] == 0 for r in again.values())
    assert store.table("fact_transaction").join(store.table("dim_customer"), "customer_key", "left_anti").count() == 0


def test_export_replaces_only_changed_months(spark, src, scratch_dir):
    fact = star.build_fact_transaction(src).checkpoint()
    path = f"{scratch_dir}/export-{uuid.uuid4().hex[:8]}"
    first = {(r[0], r[1]): r[2] for r in export_fact_partitioned(spark, fact, path).collect()}
    assert sum(first.values()) == fact.count()
    months = sorted(first)
    gone, changed = months[0], months[1]
    stamps = {}
    for y, m in months:
        folder = f"{path}/payment_year={y}/payment_month={m}"
        stamps[(y, m)] = sorted(os.listdir(folder))
    month_of = F.struct(F.year("payment_date").cast("int"), F.month("payment_date").cast("int"))
    edited = (fact.where(month_of != F.struct(F.lit(gone[0]), F.lit(gone[1])))
              .withColumn("payment_amount", F.when(month_of == F.struct(F.lit(changed[0]), F.lit(changed[1])),
                                                   F.col("payment_amount") + F.lit(1)).otherwise(
                  F.col("payment_amount")).cast("decimal(5,2)")))
    second = {(r[0], r[1]): r[2] for r in export_fact_partitioned(spark, edited, path).collect()}
    assert gone not in second
    assert not os.path.exists(f"{path}/payment_year={gone[0]}/payment_month={gone[1]}")
    for month in months[2:]:
        assert sorted(os.listdir(f"{path}/payment_year={month[0]}/payment_month={month[1]}")) == stamps[month]
    assert sum(second.values()) == edited.count()


def test_conform_fills_defaults(spark):
    df = spark.createDataFrame([(1, 2)], "rental_id long, payment_id long")
    row = FACT_TRANSACTION.conform(df).first()
    assert row["rental_date"] == dt.datetime(1970, 1, 1) and row["payment_amount"] is None


def test_schema_mismatch_fails(spark, scratch_dir):
    bad = f"{scratch_dir}/bad-{uuid.uuid4().hex[:6]}"
    spark.createDataFrame([(1, "x")], "country_id int, country string").write.parquet(f"{bad}/country.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, bad, "country")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quality_oracles(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    s = read_sources(spark, d)
    dims = star.build_dimensions(s)
    assert_same(quality.check_columns({**dims, "fact_transaction": star.build_fact_transaction(s, dims)}), d,
                quality.CHECK_COLUMNS_SQL)
    assert_same(quality.check_primary_key(s), d, quality.CHECK_PRIMARY_KEY_SQL)
    assert_same(quality.check_foreign_keys(s), d, quality.CHECK_FOREIGN_KEYS_SQL)
    assert_same(quality.quarantine_unloaded_rentals(s, dims), d, quality.QUARANTINE_UNLOADED_RENTALS_SQL)
    assert_same(load_source_extracts(s), d, extracts.LOAD_SOURCE_EXTRACTS_SQL)
    assert_same(profile_source_tables(s), d, extracts.PROFILE_SOURCE_TABLES_SQL)


def test_export_again_after_one_rental_is_gone(spark, src, scratch_dir):
    path = f"{scratch_dir}/export-{uuid.uuid4().hex[:8]}"
    fact = star.build_fact_transaction(src).checkpoint()
    export_fact_partitioned(spark, fact, path)
    before = {folder: sorted(files) for folder, _, files in os.walk(path) if "payment_month=" in folder}
    gone = fact.first()
    paid = {(r[0].year, r[0].month) for r in fact.where(F.col("rental_id") == gone["rental_id"]).select("payment_date").collect()}
    # A rebuilt fact numbers its rows anew.
    rest = fact.where(F.col("rental_id") != gone["rental_id"]).withColumn("transaction_key", F.col("transaction_key") + 7)
    export_fact_partitioned(spark, rest, path)
    after = {folder: sorted(files) for folder, _, files in os.walk(path) if "payment_month=" in folder}
    changed = {folder for folder in before if before[folder] != after.get(folder)}
    assert changed == {f"{path}/payment_year={year}/payment_month={month}" for year, month in paid}


def test_reset_hides_the_old_star_and_its_keys(spark, src, scratch_dir):
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}", f"star_{uuid.uuid4().hex[:6]}")
    full_load(spark, src, store, quarantine=False)
    assert store.key_start("fact_transaction") == store.table("fact_transaction").count() > 0
    broken = {**src, "payment": src["payment"].withColumn("payment_date", F.lit(None).cast("timestamp_ntz"))}
    with pytest.raises(quality.StarCheckFailed):
        full_load(spark, broken, store)
    later = Warehouse(spark, store.root, store.namespace)
    assert later.table("fact_transaction").count() == 0
    assert later.key_start("fact_transaction") == 0


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_load_leaves_the_session_alone(spark, src, scratch_dir, mode):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}", f"star_{uuid.uuid4().hex[:6]}")
        first = sorted(map(tuple, full_load(spark, src, store, quarantine=False).collect()))
        assert spark.conf.get(key) == mode
        fewer = {**src, "payment": src["payment"].where("payment_date < '2024-01-01'")}
        store.overwrite("fact_transaction", star.build_fact_transaction(fewer, store.dimensions()))
        assert store.table("fact_transaction").where("payment_date >= '2024-01-01'").count() == 0
        assert sorted(map(tuple, full_load(spark, src, store, quarantine=False).collect())) == first
    finally:
        spark.conf.set(key, before)


def test_a_large_month_is_split(spark, scratch_dir):
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}", f"star_{uuid.uuid4().hex[:6]}")
    store.ensure()
    paid = F.lit("2024-05-03 10:00:00").cast("timestamp_ntz")
    rows = spark.range(200_000).select(F.col("id").alias("transaction_key"), F.col("id").alias("rental_id"),
                                       F.col("id").alias("payment_id"), paid.alias("payment_date"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        store.overwrite("fact_transaction", rows)
    finally:
        spark.conf.set(size, before)
    folder = f"{store.table_location('fact_transaction')}/payment_year=2024/payment_month=5"
    assert len([name for name in os.listdir(folder) if name.endswith(".parquet")]) > 1
    assert store.table("fact_transaction").count() == 200_000


def test_jobs_work_on_the_stored_star(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}"
    first = {r["table_name"]: r for r in jobs.cascade_delete_customer(spark, small_dir, [1], root).collect()}
    again = {r["table_name"]: r for r in jobs.cascade_delete_customer(spark, small_dir, [1], root).collect()}
    assert first["dim_customer"]["rows_deleted"] == 1 and first["fact_transaction"]["rows_deleted"] > 0
    assert all(row["rows_deleted"] == 0 for row in again.values())
    files = sorted(os.walk(root))
    assert jobs.preview_table(spark, small_dir, warehouse_root=root).count() == 5
    assert sorted(os.walk(root)) == files
