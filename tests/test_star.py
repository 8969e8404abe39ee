import re

import pytest

from reelstar.operators.keys import assign_surrogate_keys
from reelstar.plans import quality, star
from reelstar.sources.extracts import read_sources
from reelstar.sources.versions import current_rentals, current_renters
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    src = read_sources(spark, d)
    return d, src


def test_current_versions(case):
    d, src = case
    assert_same(current_renters(src["renter"]), d, star.CURRENT_RENTERS_SQL)
    assert_same(current_rentals(src["rental"]), d, star.CURRENT_RENTALS_SQL)


def test_dimensions(case):
    d, src = case
    assert_same(star.build_dim_customer(src), d, star.BUILD_DIM_CUSTOMER_SQL)
    assert_same(star.build_dim_store(src), d, star.BUILD_DIM_STORE_SQL)
    assert_same(star.build_dim_staff(src), d, star.BUILD_DIM_STAFF_SQL)
    assert_same(star.build_dim_film(src), d, star.BUILD_DIM_FILM_SQL)


def test_fact(case):
    d, src = case
    assert_same(star.build_fact_transaction(src), d, star.BUILD_FACT_TRANSACTION_SQL)


def test_keys_do_not_depend_on_partitioning(spark, small_dir):
    src = read_sources(spark, small_dir)
    a = star.build_dim_customer(src).select("customer_key", "customer_id").collect()
    src2 = dict(src)
    src2["renter"] = src["renter"].repartition(7)
    b = star.build_dim_customer(src2).select("customer_key", "customer_id").collect()
    assert sorted(a) == sorted(b)


def test_large_tables_move_seldom(spark, small_dir):
    src = read_sources(spark, small_dir)
    dims = {f"dim_{name}": spark.createDataFrame([], f"{name}_id long, {name}_key long") for name in ("customer", "store", "staff", "film")}
    # Without broadcasts the plan is that of tables that are all large.
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = star.fact_rows(src, dims)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    moved_by = re.findall(r"Exchange hashpartitioning\(([a-z]\w+)#", plan)  # keys of shop copies and dimensions begin with _
    assert sorted(moved_by) == ["customer_id", "inventory_id", "rental_id", "rental_id", "staff_id"]


def test_keys_without_an_order_stay_where_rows_are(spark):
    rows = spark.range(0, 50, 1, 5).where("id % 7 != 0")
    keyed = assign_surrogate_keys(rows, "key", [], start=100)
    assert sorted(r.key for r in keyed.collect()) == list(range(101, 101 + rows.count()))
    assert [r.id for r in keyed.orderBy("key").collect()] == [r.id for r in rows.collect()]


def _keys_only(spark, customers, facts):
    """A star of nothing but keys: customers as given, one staff member, film and store."""
    fact = "transaction_key long, customer_key long, staff_key long, film_key long, store_key long"
    return {"dim_customer": spark.createDataFrame([(key,) for key in customers], "customer_key long"),
            **{f"dim_{name}": spark.createDataFrame([(1,)], f"{name}_key long") for name in ("staff", "film", "store")},
            "fact_transaction": spark.createDataFrame(facts, fact)}


def test_key_violations_count_nulls_repeats_and_dangling_keys(spark):
    stored = _keys_only(spark, [1, 2, 2, None], [(1, 1, 1, 1, 1), (1, 2, 1, 1, 1), (None, None, 1, 9, 1), (4, 7, None, 1, 1), (5, 7, 1, 1, 1)])
    found = {(row[0], row[1], row[2]): (row[3], row[4]) for row in quality.star_key_violations(stored).collect()}
    assert found == {
        ("dim_customer", "customer_key", "primary_key"): (4, 3), ("dim_staff", "staff_key", "primary_key"): (1, 0),
        ("dim_film", "film_key", "primary_key"): (1, 0), ("dim_store", "store_key", "primary_key"): (1, 0),
        ("fact_transaction", "transaction_key", "primary_key"): (5, 3), ("fact_transaction", "customer_key", "foreign_key"): (5, 3),
        ("fact_transaction", "staff_key", "foreign_key"): (5, 1), ("fact_transaction", "film_key", "foreign_key"): (5, 1),
        ("fact_transaction", "store_key", "foreign_key"): (5, 0)}
    nothing = quality.star_key_violations({name: table.limit(0) for name, table in stored.items()}).collect()
    assert len(nothing) == 9 and all(row[3:] == (0, 0) for row in nothing)


def test_key_check_reads_the_fact_twice(spark, tmp_path):
    """Once for its own key and once for all references; each dimension is read once."""
    stored = {}
    for name, table in _keys_only(spark, [1], [(1, 1, 1, 1, 1)]).items():
        table.write.parquet(str(tmp_path / name))
        stored[name] = spark.read.parquet(str(tmp_path / name))
    plan = quality.star_key_violations(stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 6
