import uuid

from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import incremental, star, unwatched
from reelstar.plans.warehouse import Warehouse, full_load
from reelstar.sources.extracts import read_sources

DAY = "2025-03-01"


def test_a_renamed_city_reaches_all_its_rows(spark, small_dir, scratch_dir):
    src = dict(read_sources(spark, small_dir))
    store = Warehouse(spark, f"{scratch_dir}/wh-{uuid.uuid4().hex[:8]}")
    full_load(spark, src, store)
    city = store.table("dim_customer").groupBy("customer_city_id").count().orderBy(F.desc("count"), "customer_city_id").first()
    renamed = F.col("city_id") == city.customer_city_id
    src["city"] = (src["city"].withColumn("city", F.when(renamed, "Newtown").otherwise(F.col("city")))
                   .withColumn("last_update", F.when(renamed, F.lit(f"{DAY} 10:00:00").cast("timestamp_ntz")).otherwise(F.col("last_update"))))
    found = unwatched.refresh_unwatched(store, src, DAY, DAY).collect()
    assert {(r.column_name.split("_", 1)[1], r.new_value) for r in found} == {("city", "Newtown")}
    assert sum(r.table_name == "dim_customer" for r in found) == city["count"]
    assert incremental.star_drift(store.star(), star.star_for_reports(src)).count() == 0
    assert jobs.refresh_unwatched_changes(spark, small_dir, "2030-01-01", "2030-01-02", store.root).count() == 0
