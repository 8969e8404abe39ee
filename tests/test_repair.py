import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from reelstar.plans import incremental, quality, repair, star
from reelstar.plans.star_schema import DIMENSIONS, FACT_TRANSACTION, STAR_TABLES
from reelstar.plans.warehouse import Warehouse
from reelstar.sources.extracts import read_sources

DAY = dt.date(2024, 6, 15)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _by_natural_key(tables):
    found = {spec.name: _rows(tables[spec.name].drop(spec.key)) for spec in DIMENSIONS}
    fact = incremental.natural_facts(tables)
    return {**found, "fact_transaction": _rows(fact.select(*sorted(fact.columns)))}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repaired_star_equals_a_rebuild(spark, scratch_dir, folder, request, monkeypatch):
    src = read_sources(spark, request.getfixturevalue(folder))
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}")
    incremental.load_star_as_of(spark, src, store, DAY)
    first_keys = {r[0]: r[1] for r in store.table("dim_customer").select("customer_id", "customer_key").collect()}
    for _ in range(2):
        incremental.append_refresh(store, src, DAY)
    before = {t.name: store.table(t.name).count() for t in STAR_TABLES}
    staged, stage = [], Warehouse.stage
    monkeypatch.setattr(Warehouse, "stage", lambda self, name, df: staged.append(name) or stage(self, name, df))
    report = {r.table_name: r for r in repair.repair(store, src).collect()}
    assert "compared_fact_transaction" in staged and "fact_transaction" not in staged  # written aside once, not twice

    dims = star.build_dimensions(src)
    rebuilt = _by_natural_key({**dims, "fact_transaction": star.fact_rows(src, dims)})
    assert _by_natural_key({**store.star(), "fact_transaction": store.table("fact_transaction").drop("transaction_key")}) == rebuilt
    quality.verify_star_keys(store.star())
    for name, row in report.items():
        assert row.rows_before == before[name] and row.rows_after == len(rebuilt[name])
        assert row.rows_after == row.rows_before - row.rows_removed + row.rows_added
    assert report["dim_film"].rows_removed > 0 and report["dim_customer"].rows_removed > 0
    keys = {r[0]: r[1] for r in store.table("dim_customer").select("customer_id", "customer_key").collect()}
    assert all(keys[customer] == key for customer, key in first_keys.items())

    kept = {t.name: _rows(store.table(t.name)) for t in STAR_TABLES}
    again = repair.repair(store, src).collect()
    assert all((r.rows_removed, r.rows_updated, r.rows_added) == (0, 0, 0) for r in again)
    assert {t.name: _rows(store.table(t.name)) for t in STAR_TABLES} == kept


def test_a_merge_that_breaks_a_key_is_refused(spark, small_dir, scratch_dir):
    src = read_sources(spark, small_dir)
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}")
    incremental.load_star_as_of(spark, src, store, DAY)
    kept = {t.name: _rows(store.table(t.name)) for t in STAR_TABLES}
    # A staff member's row appears twice among the day's changes.
    twice = src["staff"].where(F.to_date("last_update") < F.lit(DAY)).limit(1).withColumn("last_update", F.lit(f"{DAY} 10:00:00").cast("timestamp_ntz"))
    broken = {**src, "staff": src["staff"].join(twice, "staff_id", "left_anti").unionByName(twice).unionByName(twice)}
    with pytest.raises(quality.StarCheckFailed, match="staff_key primary_key"):
        incremental.daily_refresh(store, broken, DAY)
    # A film loses the genre under which stored facts count.
    film = (src["film"].where(F.to_date("last_update") == F.lit(DAY)).select("film_id")
            .join(src["inventory"].join(src["rental"].where(F.to_date("last_update") < F.lit(DAY)), "inventory_id"), "film_id", "left_semi")
            .join(src["film_category"].groupBy("film_id").count().where("count > 1"), "film_id").first())
    if film:
        fewer = src["film_category"].where((F.col("film_id") != film.film_id) | (F.col("category_id") % 2 == 0))
        if fewer.where(F.col("film_id") == film.film_id).count() == 1:
            with pytest.raises(quality.StarCheckFailed):
                incremental.daily_refresh(store, {**src, "film_category": fewer}, DAY)
    assert {t.name: _rows(store.table(t.name)) for t in STAR_TABLES} == kept


def test_changed_months_come_with_the_comparison(spark, scratch_dir):
    """A month changes if a fact in it is new, gone, stored twice, different or moved; the rest stays unwritten."""
    def facts(*rows):
        empty = dict.fromkeys(FACT_TRANSACTION.column_names)
        return spark.createDataFrame([tuple({**empty, "transaction_key": key, "payment_id": payment, "film_key": 1, "rental_id": rental,
                                             "payment_date": dt.datetime(2024, month, 9)}.values())
                                      for key, payment, rental, month in rows], FACT_TRANSACTION.schema)

    stored = facts((1, 1, 1, 1), (2, 2, 2, 2), (3, 3, 3, 3), (4, 3, 3, 3), (5, 4, 4, 4), (6, 5, 5, 5))
    built = facts((None, 1, 1, 1), (None, 3, 3, 3), (None, 4, 9, 4), (None, 5, 5, 6), (None, 7, 7, 8))
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}")
    table, months = repair._match(store, FACT_TRANSACTION, stored, built, ["payment_id", "film_key"], ["payment_id", "film_key"])
    assert months == [(2024, month) for month in (2, 3, 4, 5, 6, 8)]
    assert (table.before, table.kept, table.updated, table.added) == (6, 4, 2, 1)
