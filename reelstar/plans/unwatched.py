"""Changes that the daily job does not watch.

The daily job looks for changed customers, stores, staff, films and rentals. A
renamed city or genre, a corrected address, a manager's new name or a corrected
payment changes star rows too, though none of those is touched. Here such a
change is followed along the joins to the rows it alters, and only those are built anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.columns import day_start
from reelstar.plans import totals
from reelstar.plans.incremental import (DRIVING, dimension_rows, merge_dimension, next_day, require_sound_merge,
                                        stage_rental_facts)
from reelstar.plans.quality import FACT_REFERENCES
from reelstar.plans.star_schema import DIMENSIONS, FACT_TRANSACTION, StarTable
from reelstar.plans.warehouse import Warehouse
from reelstar.sources.versions import current_rentals, current_renters

Sources = Mapping[str, DataFrame]


def changed_between(table: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Rows stamped on a day from the first to the last."""
    return table.where((F.col("last_update") >= day_start(first_day)) & (F.col("last_update") < day_start(next_day(last_day))))


def altered_rows(src: Sources, first_day: dt.date | str, last_day: dt.date | str) -> dict[str, DataFrame]:
    """For each star table the driving rows whose star rows take a value from a changed lookup row."""
    changed = {name: changed_between(src[name], first_day, last_day)
               for name in ("country", "city", "address", "category", "staff", "payment")}

    def holding(table: DataFrame, key: str, rows: DataFrame) -> DataFrame:
        return table.join(rows.select(key).distinct(), key, "left_semi")

    cities = holding(src["city"], "country_id", changed["country"]).unionByName(changed["city"])
    addresses = holding(src["address"], "city_id", cities).unionByName(changed["address"]).select("address_id").distinct()
    managed = holding(src["store"], "manager_staff_id", changed["staff"].withColumnRenamed("staff_id", "manager_staff_id"))
    genres = holding(src["film_category"], "category_id", changed["category"])
    return {
        "dim_customer": holding(current_renters(src["renter"]), "address_id", addresses),
        "dim_store": holding(src["store"], "address_id", addresses).unionByName(managed.select(src["store"].columns)).dropDuplicates(["store_id"]),
        "dim_staff": holding(src["staff"], "address_id", addresses).unionByName(changed["staff"]).dropDuplicates(["staff_id"]),
        "dim_film": holding(src["film"], "film_id", genres),
        "fact_transaction": current_rentals(holding(src["rental"], "rental_id", changed["payment"])),
    }


def _altered_values(spec: StarTable, before: DataFrame, after: DataFrame, natural_key: list[str]) -> DataFrame:
    """Each value that differs between two states of rows with the same surrogate key; ``after`` holds ``natural_key``."""
    keys = {spec.key, *(key for _, key in FACT_REFERENCES)}
    values = [c.name for c in spec.columns if c.name not in keys]
    text = {c.name: F.hex if c.dtype.typeName() == "binary" else lambda column: F.col(column).cast("string") for c in spec.columns}
    old = before.select(spec.key, F.struct(*[text[c](c).alias(c) for c in values]).alias("old"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), text[c](c).alias("new_value"))
                      for c in values])
    return (after.join(old, spec.key)
            .select(F.concat_ws(":", *natural_key).alias("natural_key"),
                    F.explode(F.filter(pairs, lambda pair: ~pair.old_value.eqNullSafe(pair.new_value))).alias("pair"))
            .select(F.lit(spec.name).alias("table_name"), "natural_key", "pair.*"))


def refresh_unwatched(store: Warehouse, src: Sources, first_day: dt.date | str, last_day: dt.date | str,
                      include_password: bool = False) -> DataFrame:
    """Carry the range's lookup changes into the stored star and list every value that changes.

    Returns table_name, natural_key (ids joined by ``:``), column_name, old_value
    and new_value. Surrogate keys stay. A refresh that would break a key is an error and
    leaves every table as it was; running it again changes nothing.
    """
    store.ensure()
    # Stored aside, the size of the changed payments is known: few of them go to the rentals, not the reverse.
    payments = store.stage("changed_payments", changed_between(src["payment"], first_day, last_day).select("rental_id", "last_update"))
    rows, merged, found = altered_rows({**src, "payment": payments}, first_day, last_day), {}, []
    for spec in DIMENSIONS:
        built = dimension_rows(spec.name, src, rows[spec.name], include_password).checkpoint(eager=True)
        if not built.head(1):
            continue
        start, table = store.key_start(spec.name), store.table(spec.name)
        store.record_key_max(spec.name, start + built.count())
        merged[spec.name] = store.stage(spec.name, merge_dimension(table, built, spec, DRIVING[spec.name][2], start))
        found.append(_altered_values(spec, table, merged[spec.name], list(spec.natural_key)))
    dims = {**store.dimensions(), **merged}
    facts = stage_rental_facts(store, src, rows["fact_transaction"], dims)
    if facts.rows is not None:
        films = dims["dim_film"].select("film_key", "film_id", "film_category_id")
        found.append(_altered_values(FACT_TRANSACTION, store.fact_months(facts.months), facts.rows.join(films, "film_key"),
                                     ["payment_id", "film_id", "film_category_id"]))
    report = store.spark.createDataFrame([], "table_name string, natural_key string, column_name string, old_value string, new_value string")
    for part in found:
        report = report.unionByName(part)
    # The list compares with the stored tables, so it is written down before they change.
    report = store.stage("altered_values", report)
    require_sound_merge(store, merged, facts)
    for name, table in merged.items():
        store.overwrite(name, table)
    if facts.rows is not None:
        store.write_fact_months(facts.rows, facts.months)
    if totals.are_stored(store):
        totals.update(store, facts.months)
    return report
