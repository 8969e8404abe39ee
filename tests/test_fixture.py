"""Hand-built extracts with known answers.

All rows below are made up for the test: two countries, two cities named
Springfield, an address whose city does not exist, a film without a genre, an
unreturned rental and a payment without a rental.
"""

import datetime as dt
import decimal
import uuid

import pytest
from pyspark.sql import functions as F
from reelstar.plans import incremental, reports, star
from reelstar.plans.warehouse import Warehouse, cascade_delete_customers, full_load
from reelstar.sources.extracts import SOURCE_SCHEMAS

T0 = dt.datetime(2024, 1, 1)
D = decimal.Decimal


def _default(field):
    t = field.dataType.simpleString()
    if t == "timestamp_ntz":
        return T0
    if t == "string":
        return f"{field.name} text"
    if t == "binary":
        return b"\x01\x02"
    if t.startswith("decimal"):
        return D("1.00")
    if t == "smallint":
        return 2006
    return 1


def table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(r.get(f.name, _default(f)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def base_rows():
    return {
        "country": [dict(country_id=1, country="Northland"), dict(country_id=2, country="Southland")],
        "city": [dict(city_id=1, city="Springfield", country_id=1), dict(city_id=2, city="Springfield", country_id=2),
                 dict(city_id=3, city="Lakeside", country_id=1)],
        "address": [dict(address_id=i, city_id=c) for i, c in ((1, 1), (2, 2), (3, 3), (4, 99))],
        "renter": [dict(customer_id=i, address_id=a, active=act) for i, a, act in
                   ((1, 1, 1), (2, 2, 0), (3, 3, 1), (4, 4, 1))],
        "store": [dict(store_id=1, address_id=1, manager_staff_id=1)],
        "staff": [dict(staff_id=1, address_id=3, store_id=1)],
        "category": [dict(category_id=1, name="Action"), dict(category_id=2, name="Drama")],
        "film": [dict(film_id=i, length=n, rental_rate=D(r), replacement_cost=D(c)) for i, n, r, c in
                 ((1, 90, "2.99", "10.00"), (2, 120, "0.99", "20.00"), (3, 60, "4.99", "30.00"))],
        "film_category": [dict(film_id=1, category_id=1), dict(film_id=2, category_id=2)],
        "inventory": [dict(inventory_id=i, film_id=f, store_id=1) for i, f in ((1, 1), (2, 2), (3, 3))],
        "rental": [dict(rental_id=i, customer_id=c, inventory_id=inv, staff_id=1,
                        rental_date=dt.datetime(2023, 4, 1), return_date=None if i == 3 else dt.datetime(2023, 4, 5))
                   for i, c, inv in ((1, 1, 1), (2, 2, 2), (3, 3, 1), (4, 1, 2), (5, 4, 1), (6, 3, 3))],
        "payment": [dict(payment_id=i, rental_id=r, payment_date=d, amount=D(a), customer_id=1, staff_id=1)
                    for i, r, d, a in ((1, 1, dt.datetime(2023, 5, 1), "3.00"), (2, 1, dt.datetime(2023, 5, 1), "1.00"),
                                       (3, 2, dt.datetime(2022, 5, 10), "2.00"), (4, 3, dt.datetime(2023, 6, 1), "5.00"),
                                       (5, 5, dt.datetime(2023, 6, 1), "7.00"), (6, 6, dt.datetime(2023, 6, 2), "4.00"),
                                       (7, None, dt.datetime(2023, 6, 3), "9.00"))],
    }


def sources(spark, rows):
    return {name: table(spark, name, r) for name, r in rows.items()}


@pytest.fixture(scope="module")
def src(spark):
    return sources(spark, base_rows())


def _total(df):
    return df.agg(F.sum("payment_amount")).first()[0]


def test_star_builds(src):
    dims = star.build_dimensions(src)
    assert dims["dim_customer"].count() == 3
    assert dims["dim_store"].count() == 1 and dims["dim_staff"].count() == 1
    assert dims["dim_film"].count() == 2
    fact = star.build_fact_transaction(src, dims)
    assert sorted(r[0] for r in fact.select("payment_id").collect()) == [1, 2, 3, 4]
    assert _total(fact) == D("11.00")
    assert fact.where(F.col("return_date").isNull()).count() == 1


def test_reports(src):
    s = star.star_for_reports(src)
    assert [tuple(r) for r in reports.top_cities_star(s).collect()] == [("Springfield", 3), ("Lakeside", 1)]
    assert [tuple(r) for r in reports.top_cities_source(src).collect()] == [("Springfield", 3), ("Lakeside", 2)]
    assert [tuple(r) for r in reports.category_revenue_star(s).collect()] == [("Action", D("9.00")), ("Drama", D("2.00"))]
    assert [tuple(r) for r in reports.category_revenue_source(src).collect()] == \
        [("Action", D("16.00")), ("Drama", D("2.00"))]
    assert [tuple(r) for r in reports.monthly_revenue(s).collect()] == [(5, D("6.00")), (6, D("5.00"))]
    assert [tuple(r) for r in reports.daily_sales_vs_cost(s).collect()] == [
        (dt.date(2022, 5, 10), D("2.00"), D("20.00")), (dt.date(2023, 5, 1), D("4.00"), D("20.00")),
        (dt.date(2023, 6, 1), D("5.00"), D("10.00"))]
    rec = {r["city"]: tuple(r)[1:] for r in reports.reconcile_city_counts(s, src).collect()}
    assert rec == {"Springfield": (3, 3, 0), "Lakeside": (1, 2, -1)}


def test_cascade_delete_and_second_genre(spark, src, scratch_dir):
    store = Warehouse(spark, f"{scratch_dir}/fx-{uuid.uuid4().hex[:8]}", f"fx_{uuid.uuid4().hex[:6]}")
    full_load(spark, src, store)
    cascade_delete_customers(store, [1])
    fact = store.table("fact_transaction")
    assert fact.count() == 2 and _total(fact) == D("7.00")
    rows = base_rows()
    rows["film_category"].append(dict(film_id=1, category_id=2))
    twice = sources(spark, rows)
    dims = star.build_dimensions(twice)
    assert dims["dim_film"].count() == 3
    fact2 = star.build_fact_transaction(twice, dims)
    assert fact2.count() == 7 and _total(fact2) == D("20.00")


DAY = dt.date(2024, 6, 15)


def day_rows():
    rows = base_rows()
    rows["renter"].append(dict(customer_id=3, address_id=3, active=1, email="new@example.invalid",
                               last_update=dt.datetime(2024, 6, 15)))
    rows["renter"].append(dict(customer_id=5, address_id=1, active=1, last_update=dt.datetime(2024, 6, 15, 12)))
    rows["renter"].append(dict(customer_id=1, address_id=1, active=0, last_update=dt.datetime(2024, 6, 16)))
    rows["rental"].append(dict(rental_id=3, customer_id=3, inventory_id=1, staff_id=1,
                               rental_date=dt.datetime(2023, 4, 1), return_date=dt.datetime(2024, 6, 15, 23, 59, 59),
                               last_update=dt.datetime(2024, 6, 15, 23, 59, 59)))
    rows["address"][1] = dict(address_id=2, city_id=2, address="moved", last_update=dt.datetime(2024, 6, 15, 8))
    return rows


@pytest.mark.parametrize("mode,runs,customers,facts,total", [
    ("merge", 1, 4, 4, "11.00"), ("merge", 2, 4, 4, "11.00"),
    ("append", 1, 5, 6, "21.00"), ("append", 2, 7, 9, "36.00")])
def test_daily_load(spark, scratch_dir, mode, runs, customers, facts, total):
    src = sources(spark, day_rows())
    store = Warehouse(spark, f"{scratch_dir}/fx-{uuid.uuid4().hex[:8]}", f"fx_{uuid.uuid4().hex[:6]}")
    incremental.load_star_as_of(spark, src, store, DAY)
    for _ in range(runs):
        if mode == "merge":
            report = {r["table_name"]: r for r in incremental.daily_refresh(store, src, DAY).collect()}
            assert report["dim_store"]["action"] == "skipped" and report["dim_film"]["action"] == "skipped"
        else:
            incremental.append_refresh(store, src, DAY).collect()
    assert store.table("dim_customer").count() == customers
    fact = store.table("fact_transaction")
    assert fact.count() == facts and _total(fact) == D(total)
    if mode == "merge":
        returned = fact.where("rental_id = 3").select("return_date").distinct().collect()
        assert [r[0] for r in returned] == [dt.datetime(2024, 6, 15, 23, 59, 59)]
        emails = {r["customer_id"]: r["customer_email"] for r in store.table("dim_customer").collect()}
        assert emails[3] == "new@example.invalid"
