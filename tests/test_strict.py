import uuid

import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import quality, strict
from reelstar.plans.star_schema import STAR_TABLES
from reelstar.plans.warehouse import Warehouse, full_load
from reelstar.sources.extracts import read_sources
from tests.oracle import assert_same


def _store(spark, scratch_dir):
    return Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}")


def _rows(store):
    return {t.name: sorted(map(tuple, store.table(t.name).collect()), key=repr) for t in STAR_TABLES}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_and_laws(spark, scratch_dir, folder, request):
    source_dir = request.getfixturevalue(folder)
    store = _store(spark, scratch_dir)
    report = jobs.strict_load_star(spark, source_dir, store.root)
    assert_same(report, source_dir, strict.STRICT_LOAD_STAR_SQL)
    assert quality.check_columns(store.star()).count() == 0
    quality.verify_star_keys(store.star())
    for row in report.collect():
        aside = store.read_beside(strict.quarantine_name(row.table_name))
        assert aside.count() == row.rows_quarantined + row.rows_held_back
        if row.table_name != "fact_transaction":
            assert aside.where(F.size(strict.FAULTS) == 0).count() == 0


def test_abort_leaves_the_stored_star(spark, small_dir, scratch_dir):
    src, store = read_sources(spark, small_dir), _store(spark, scratch_dir)
    full_load(spark, src, store)
    before = _rows(store)
    broken = {**src, "store": src["store"], "country": src["country"].withColumn("country", F.repeat("country", 30))}
    with pytest.raises(quality.StarCheckFailed, match="customer_country max_length"):
        strict.strict_load(spark, broken, store, on_violation="abort")
    assert _rows(Warehouse(spark, store.root)) == before


def test_clean_extracts_give_the_full_load(spark, small_dir, scratch_dir):
    src = dict(read_sources(spark, small_dir))
    for table, columns in {"renter": ["email"], "address": ["address", "district", "phone", "postal_code"], "staff": ["email", "username"],
                           "film": ["title", "special_features"], "city": ["city"]}.items():
        for column in columns:
            src[table] = src[table].withColumn(column, F.substring(column, 1, 16))
    plain, checked = _store(spark, scratch_dir), _store(spark, scratch_dir)
    full_load(spark, src, plain)
    report = strict.strict_load(spark, src, checked, on_violation="abort").collect()
    assert all(row.rows_built == row.rows_stored for row in report)
    assert _rows(plain) == _rows(checked)
