"""Loading the star under its declared column limits.

A database with strict checks loses a whole load to one overlong text. Here the
rows at fault are set aside instead, with the names of the columns to mend, and
facts that refer to them wait with them.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans import star as star_build
from reelstar.plans.quality import FACT_REFERENCES, column_faults, require_clean_columns, verify_star_keys
from reelstar.plans.star_schema import DIMENSIONS, FACT_TRANSACTION, STAR_TABLES
from reelstar.plans.warehouse import Warehouse

#: Columns beside the declared ones in the tables of quarantined rows.
FAULTS, HELD_BACK_BY = "faulty_columns", "quarantined_dimensions"


def quarantine_name(table: str) -> str:
    """The table beside the star that holds what ``table`` could not take."""
    return f"quarantine_{table}"


def _built(src: Mapping[str, DataFrame], include_password: bool) -> dict[str, DataFrame]:
    """All rows of the star with their keys; the independent dimensions are numbered side by side."""
    builders = (star_build.build_dim_customer, star_build.build_dim_store,
                lambda s: star_build.build_dim_staff(s, include_password), star_build.build_dim_film)
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        dims = dict(zip((spec.name for spec in DIMENSIONS), pool.map(lambda build: build(src), builders)))
    return {**dims, FACT_TRANSACTION.name: star_build.build_fact_transaction(src, dims)}


def mark_faults(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The star's rows with the columns at fault, and for facts the dimensions whose row is at fault."""
    marked = {spec.name: star[spec.name].withColumn(FAULTS, column_faults(spec)) for spec in STAR_TABLES}
    fact = marked[FACT_TRANSACTION.name]
    for dim, key in FACT_REFERENCES:
        # Few rows are at fault, so this side is small unless the whole extract is broken; Spark measures it.
        faulty = marked[dim].where(F.size(FAULTS) > 0).select(key, F.lit(dim).alias(f"_{dim}"))
        fact = fact.join(faulty, key, "left")
    held = F.array_compact(F.array(*[F.col(f"_{dim}") for dim, _ in FACT_REFERENCES])).alias(HELD_BACK_BY)
    marked[FACT_TRANSACTION.name] = fact.select(*FACT_TRANSACTION.column_names, FAULTS, held)
    return marked


def strict_load(spark: SparkSession, src: Mapping[str, DataFrame], warehouse: Warehouse, on_violation: str = "quarantine",
                include_password: bool = False) -> DataFrame:
    """Rebuild the star with only those rows that keep every column limit; report per table what became of the rest.

    A dimension row that breaks a limit goes to ``quarantine_<table>`` beside the
    star. A fact row waits there if one of its dimension rows does, or if it breaks a
    limit itself. Keys are given before rows are set aside, so a mended load can
    keep them. With ``on_violation="abort"`` any broken limit is an error, and the star stored before
    stays as it was.
    """
    if on_violation not in ("quarantine", "abort"):
        raise ValueError(f"on_violation must be quarantine or abort, not {on_violation!r}")
    built = _built(src, include_password)
    if on_violation == "abort":
        require_clean_columns(built)
    marked = mark_faults(built)
    held = {name: F.size(HELD_BACK_BY) > 0 if name == FACT_TRANSACTION.name else F.lit(False) for name in marked}
    faulty = F.size(FAULTS) > 0
    counts = {}
    for name, rows in marked.items():
        counts[name] = rows.agg(F.count("*"), F.count_if(~held[name] & faulty), F.count_if(held[name])).first()

    warehouse.reset()
    for name, rows in marked.items():
        warehouse.record_key_max(name, counts[name][0])
        warehouse.overwrite(name, rows.where(~held[name] & ~faulty))
        warehouse.store_beside(quarantine_name(name), rows.where(held[name] | faulty))
    verify_star_keys(warehouse.star())
    report = spark.createDataFrame([(name, *row) for name, row in counts.items()],
                                   "table_name string, rows_built bigint, rows_quarantined bigint, rows_held_back bigint")
    return report.join(warehouse.row_counts().withColumnRenamed("row_count", "rows_stored"), "table_name")


# Expected-result SQL (DuckDB dialect) from the same declarations, over the shared star SQL.
def _strict_load_sql() -> str:
    def broken(spec) -> str:
        rules = [f"{c.name} IS NULL" for c in spec.columns if c.required]
        rules += [f"coalesce(length({c.name}) > {c.max_length}, false)" for c in spec.columns if c.max_length is not None]
        return " OR ".join(rules)

    parts = [f"SELECT '{spec.name}' AS table_name, count(*) AS rows_built, count(*) FILTER (WHERE {broken(spec)}) AS rows_quarantined, "
             f"0 AS rows_held_back, count(*) FILTER (WHERE NOT ({broken(spec)})) AS rows_stored FROM {spec.name}" for spec in DIMENSIONS]
    dims = {spec.name: spec for spec in DIMENSIONS}
    held = " OR ".join(f"{key} IN (SELECT {key} FROM {dim} WHERE {broken(dims[dim])})" for dim, key in FACT_REFERENCES)
    parts.append(
        f"SELECT 'fact_transaction', count(*), count(*) FILTER (WHERE NOT held AND broken), count(*) FILTER (WHERE held), "
        f"count(*) FILTER (WHERE NOT held AND NOT broken) "
        f"FROM (SELECT {held} AS held, {broken(FACT_TRANSACTION)} AS broken FROM fact_transaction)")
    return star_build.STAR_SQL + "\nUNION ALL\n".join(parts)


STRICT_LOAD_STAR_SQL = _strict_load_sql()
