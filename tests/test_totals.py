import datetime as dt

import uuid

from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import incremental, reports, totals
from reelstar.plans.warehouse import Warehouse
from reelstar.sources.extracts import read_sources

DAY = dt.date(2024, 6, 15)


def _reported(stored_star):
    """The three reports over the whole fact, in the form of the stored totals."""
    found = {("category_revenue_star", "payments", r[0]): r[1] for r in reports.category_revenue_star(stored_star).collect()}
    found |= {("monthly_revenue", "payments", str(r[0])): r[1] for r in reports.monthly_revenue(stored_star).collect()}
    for day, sales, cost in reports.daily_sales_vs_cost(stored_star).collect():
        found["daily_sales_vs_cost", "payments", day.isoformat()] = sales
        found["daily_sales_vs_cost", "replacement_cost", day.isoformat()] = cost
    return found


def test_totals_follow_the_merge(spark, small_dir, scratch_dir):
    src = dict(read_sources(spark, small_dir))
    # Every film of the day becomes dearer, also under rentals that do not change.
    changed = F.to_date("last_update") == F.lit(DAY)
    day_films = src["film"].where(changed)
    later = src["film"].where(~changed).limit(5).withColumn("last_update", F.lit(f"{DAY} 08:00:00").cast("timestamp_ntz"))
    dearer = later.unionByName(day_films).withColumn("replacement_cost", (F.col("replacement_cost") + 1).cast("decimal(5,2)"))
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}")
    incremental.load_star_as_of(spark, src, store, DAY)
    totals.build(store)
    before = _reported(store.star())
    assert {tuple(r)[:3]: r.total for r in totals.read(store).collect()} == before
    src["film"] = src["film"].join(dearer, "film_id", "left_anti").unionByName(dearer).checkpoint()
    incremental.daily_refresh(store, src, DAY)
    after = _reported(store.star())
    assert after != before
    assert {tuple(r)[:3]: r.total for r in totals.read(store).collect()} == after
    again = jobs.refresh_report_totals(spark, small_dir, "2030-01-01", store.root)
    assert again.where("NOT total_before <=> total_after").count() == 0 and again.count() == len(after)
