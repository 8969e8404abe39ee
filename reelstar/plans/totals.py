"""Stored totals of the revenue reports, kept current by the daily merge.

Beside the star lies a summary of the fact: payments and rows for each film and
day, in the same months as the fact. A merge sums up only the months it
rewrites. The reports' totals come from the summary and the film dimension, so they
also follow a film whose cost or genre changes, without reading the fact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.columns import date_of, month_of
from reelstar.plans.warehouse import PARTITION_COLUMNS, Warehouse
from reelstar.session import path_exists

SUMMARY, TOTALS = "film_days", "report_totals"
_SUMMARY_SCHEMA = "day date, film_key bigint, payments decimal(25,2), rows bigint, payment_year int, payment_month int"


def are_stored(store: Warehouse) -> bool:
    return path_exists(store.spark, store.table_location(TOTALS))


def _summarise(store: Warehouse, fact: DataFrame, months: Iterable[tuple[int, int]]) -> None:
    """Replace the summary of ``months``; one without facts is left with a row that counts nothing."""
    sums = (Warehouse.with_partitions(fact).groupBy(date_of("payment_date").alias("day"), "film_key", *PARTITION_COLUMNS)
            .agg(F.sum("payment_amount").cast("decimal(25,2)").alias("payments"), F.count("*").alias("rows"))
            .select("day", "film_key", "payments", "rows", *PARTITION_COLUMNS))
    empty = store.spark.createDataFrame([(None, None, None, 0, *month) for month in months], _SUMMARY_SCHEMA)
    (sums.unionByName(empty).repartition(*PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(store.table_location(SUMMARY)))


def _totals(store: Warehouse) -> DataFrame:
    """Total of every group of the three revenue reports, from the summary."""
    films = store.table("dim_film").select("film_key", "film_category_name", "film_replacement_cost")
    days = (store.spark.read.schema(_SUMMARY_SCHEMA).parquet(store.table_location(SUMMARY)).where("rows > 0").join(films, "film_key"))
    paid, cost = F.sum("payments"), F.sum(F.col("film_replacement_cost") * F.col("rows"))
    found = None
    for report, measure, group, total in (
            ("category_revenue_star", "payments", F.col("film_category_name"), paid),
            ("monthly_revenue", "payments", month_of("day").cast("string"), paid),
            ("daily_sales_vs_cost", "payments", F.col("day").cast("string"), paid),
            ("daily_sales_vs_cost", "replacement_cost", F.col("day").cast("string"), cost)):
        rows = (days.groupBy(group.alias("group_name")).agg(total.cast("decimal(15,2)").alias("total"))
                .select(F.lit(report).alias("report"), F.lit(measure).alias("measure"), "group_name", "total"))
        found = rows if found is None else found.unionByName(rows)
    return found


def build(store: Warehouse) -> None:
    """Sum up the whole stored fact once; from then on the daily merge keeps the totals current."""
    _summarise(store, store.table("fact_transaction"), [])
    store.store_beside(TOTALS, _totals(store))


def update(store: Warehouse, months: Iterable[tuple[int, int]]) -> None:
    """Bring the totals up to date after a merge that rewrote ``months`` of the fact or any dimension."""
    if months:
        _summarise(store, store.fact_months(months), months)
    store.store_beside(TOTALS, _totals(store))


def read(store: Warehouse) -> DataFrame:
    """report, measure, group_name and total of every group."""
    return store.read_beside(TOTALS)


def compared(before: DataFrame, after: DataFrame) -> DataFrame:
    """Totals side by side; one is null where its star has no fact in the group."""
    keys = ["report", "measure", "group_name"]
    return (before.withColumnRenamed("total", "total_before")
            .join(after.withColumnRenamed("total", "total_after"), keys, "full_outer")
            .select(*keys, "total_before", "total_after"))
