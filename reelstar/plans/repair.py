"""Repairing a star that appended loads have filled with copies.

The legacy daily job added every changed row under a new key, so the star holds
several rows for one customer or film, and facts multiply with them. The repair keeps
the first row of each natural key with its surrogate key, brings it up to date,
points the facts at it, and removes the copies.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.operators.keys import assign_surrogate_keys
from reelstar.plans import star as star_build
from reelstar.plans.quality import verify_star_keys
from reelstar.plans.star_schema import DIMENSIONS, FACT_TRANSACTION, StarTable
from reelstar.plans.warehouse import Warehouse


class _Repaired(NamedTuple):
    """A table as it should be, and what leads there: rows before, kept, updated and added."""

    rows: DataFrame
    before: int
    kept: int
    updated: int
    added: int

    @property
    def changes(self) -> bool:
        return bool(self.before - self.kept or self.updated or self.added)


def _differs(columns: list[str]) -> Column:
    same = F.lit(True)
    for column in columns:
        same = same & F.col(column).eqNullSafe(F.col(f"first.{column}"))
    return ~same


def _match(store: Warehouse, spec: StarTable, stored: DataFrame, built: DataFrame, match: list[str],
           order: list[str]) -> tuple[_Repaired, list[tuple[int, int]]]:
    """Give each built row the key of the first stored row with the same ``match`` columns, or a new one.

    Also returns the fact months (year, month) that hold or get a row that changes; a dimension has none.
    """
    attributes = [c for c in spec.column_names if c not in (spec.key, *match)]
    month = F.struct(F.year("payment_date"), F.month("payment_date")) if spec is FACT_TRANSACTION else F.lit(None)
    months = F.collect_set(F.when(F.col("payment_date").isNotNull(), month)) if spec is FACT_TRANSACTION else F.array()
    first = stored.groupBy(*match).agg(F.min(spec.key).alias(spec.key), F.min_by(F.struct(*attributes), spec.key).alias("first"),
                                       F.count("*").alias("stored"), months.alias("months"))
    compared = store.stage(f"compared_{spec.name}", (
        spec.conform(built).drop(spec.key).withColumn("built", F.lit(True)).join(first, match, "full_outer")
        .withColumn("differs", _differs(attributes)).drop("first")))
    made, known = F.col("built").isNotNull(), F.col("stored").isNotNull()
    touched = F.expr("stored IS NULL OR built IS NULL OR stored > 1 OR differs")
    before, kept, updated, added, left, entered = compared.agg(
        F.coalesce(F.sum("stored"), F.lit(0)), F.count_if(made & known), F.count_if(made & known & F.col("differs")),
        F.count_if(made & ~known), F.flatten(F.collect_set(F.when(touched, F.col("months")))),
        F.collect_set(F.when(touched & made, month))).first()  # at most a few values a month
    start = store.key_start(spec.name)
    fresh = assign_surrogate_keys(compared.where(made & ~known).drop(spec.key), spec.key, order, start=start)
    store.record_key_max(spec.name, start + added)
    rows = spec.conform(compared.where(made & known)).unionByName(spec.conform(fresh))
    return _Repaired(rows, before, kept, updated, added), sorted({tuple(month) for month in left + entered})


def _redirected(fact: DataFrame, stored: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """The stored facts with the surviving key of each dimension row, null where none survives."""
    for spec in DIMENSIONS:
        survivor = dims[spec.name].select(*spec.natural_key, F.col(spec.key).alias("survivor"))
        moved = stored[spec.name].select(*spec.natural_key, spec.key).join(survivor, list(spec.natural_key)).select(spec.key, "survivor")
        fact = fact.join(moved, spec.key, "left").withColumn(spec.key, F.col("survivor")).drop("survivor")
    return fact


def repair(store: Warehouse, src: Mapping[str, DataFrame], include_password: bool = False) -> DataFrame:
    """Make the stored star equal a rebuild from ``src``, apart from surrogate keys, which stay.

    Returns for each table rows_before, rows_removed, rows_updated, rows_added and
    rows_after. A row counts as updated if anything but a surrogate key differs; a fact's
    references are compared by the rows they lead to. Nothing is stored
    unless all keys are unique and resolve. Of the fact only months with a change are
    rewritten. A second repair finds nothing to do.
    """
    store.ensure()
    stored = store.star()
    builders = {"dim_customer": star_build.dim_customer_rows, "dim_store": star_build.dim_store_rows,
                "dim_staff": lambda s: star_build.dim_staff_rows(s, include_password=include_password),
                "dim_film": star_build.dim_film_rows}
    repaired = {}
    for spec in DIMENSIONS:
        match = list(spec.natural_key)
        table, _ = _match(store, spec, stored[spec.name], builders[spec.name](src), match, match)
        repaired[spec.name] = table._replace(rows=store.stage(spec.name, table.rows))
    dims = {name: table.rows for name, table in repaired.items()}

    fact = _redirected(stored["fact_transaction"], stored, dims)
    table, months = _match(store, FACT_TRANSACTION, fact, star_build.fact_rows(src, dims), ["payment_id", "film_key"],
                           ["rental_id", "payment_id", "film_key"])
    verify_star_keys({**dims, "fact_transaction": table.rows})
    repaired["fact_transaction"] = table

    for name in dims:
        if repaired[name].changes:
            store.overwrite(name, dims[name])
    if months:
        month = F.struct(F.year("payment_date"), F.month("payment_date"))
        # The rows come from the comparison, which is stored aside already.
        store.write_fact_months(table.rows.where(month.isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])), months)
    return store.spark.createDataFrame(
        [(name, t.before, t.before - t.kept, t.updated, t.added, t.kept + t.added) for name, t in repaired.items()],
        "table_name string, rows_before bigint, rows_removed bigint, rows_updated bigint, rows_added bigint, rows_after bigint")
