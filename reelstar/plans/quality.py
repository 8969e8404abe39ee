"""Data-quality checks on the extracts and on the star.

The legacy warehouse relied on database constraints (NOT NULL, lengths,
primary and foreign keys) that it switched off while loading.  Here they are
set-based Spark jobs: each check is one aggregate per table, pre-aggregated by
value before any join, so a hot key costs one row per task instead of one row
per occurrence.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.plans.star_schema import FACT_TRANSACTION, STAR_TABLES, StarTable
from reelstar.sources.versions import current_rentals


class StarCheckFailed(RuntimeError):
    """A load found data that breaks the declared star schema or its keys."""


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violation_counts(spec: StarTable, df: DataFrame, rules: tuple[str, ...]) -> DataFrame | None:
    checks = []
    for c in spec.columns:
        if "not_null" in rules and c.required:
            checks.append((c.name, "not_null", F.count_if(F.col(c.name).isNull())))
        if "max_length" in rules and c.max_length is not None:
            checks.append((c.name, "max_length", F.count_if(F.length(F.col(c.name)) > c.max_length)))
    if not checks:
        return None
    counts = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
    stack = ", ".join(f"'{name}', '{rule}', v{i}" for i, (name, rule, _) in enumerate(checks))
    return counts.selectExpr(f"'{spec.name}' AS table_name",
                             f"stack({len(checks)}, {stack}) AS (column_name, rule, violations)")


def null_violations(spec: StarTable, df: DataFrame) -> DataFrame:
    """Nulls per required column of one star table (zeros included)."""
    return _violation_counts(spec, df, ("not_null",))


def check_columns(star: Mapping[str, DataFrame]) -> DataFrame:
    """Values breaking the declared schema: nulls in required columns, text over its length.

    Lengths count characters (code points), spaces included.  Only rules with
    at least one violation are returned; an empty result means the load may go on.
    """
    parts = [p for spec in STAR_TABLES if spec.name in star
             for p in [_violation_counts(spec, star[spec.name], ("not_null", "max_length"))] if p is not None]
    return _union_all(parts).where(F.col("violations") > 0)


def column_faults(spec: StarTable) -> Column:
    """Names of the columns in which a row breaks the declared schema, for the same rules as :func:`check_columns`."""
    faults = []
    for c in spec.columns:
        broken = F.col(c.name).isNull() if c.required else F.lit(False)
        if c.max_length is not None:
            broken = broken | F.coalesce(F.length(F.col(c.name)) > c.max_length, F.lit(False))
        faults.append(F.when(broken, c.name))
    return F.array_compact(F.array(*faults))


def require_clean_columns(star: Mapping[str, DataFrame]) -> None:
    """Stop a load when :func:`check_columns` finds anything."""
    bad = check_columns(star).collect()  # at most one row per column and rule
    if bad:
        raise StarCheckFailed("; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad))


#: Dimension and key of each reference in the fact.
FACT_REFERENCES = (("dim_customer", "customer_key"), ("dim_staff", "staff_key"), ("dim_film", "film_key"), ("dim_store", "store_key"))


def star_key_violations(star: Mapping[str, DataFrame]) -> DataFrame:
    """Nine rows, one for each primary and foreign key of the star: rows checked and rows that break the rule.

    A primary key is broken by a null or a value that several rows share, a
    foreign key by a null or a value without a dimension row. Each dimension is read
    once, and the fact twice: for its own key and for all its references.
    """
    fact = star["fact_transaction"]
    rows = (fact.unpivot([], [key for _, key in FACT_REFERENCES], "column_name", "value")
            .select("column_name", "value", F.lit(1).alias("used"), F.lit(0).alias("stored")))
    for dim, key in FACT_REFERENCES:
        rows = rows.unionByName(star[dim].select(F.lit(key).alias("column_name"), F.col(key).alias("value"),
                                                 F.lit(0).alias("used"), F.lit(1).alias("stored")))
    found = (rows.groupBy("column_name", "value").agg(F.sum("used").alias("used"), F.sum("stored").alias("stored"))
             .groupBy("column_name").agg(
                 F.sum("stored").alias("stored"), F.sum(F.expr("IF(value IS NULL OR stored > 1, stored, 0)")).alias("repeated"),
                 F.sum("used").alias("used"), F.sum(F.expr("IF(value IS NULL OR stored = 0, used, 0)")).alias("dangling")))
    references = fact.sparkSession.createDataFrame(list(FACT_REFERENCES), "dimension string, column_name string")
    checked = references.join(found, "column_name", "left").na.fill(0).selectExpr(
        "stack(2, dimension, column_name, 'primary_key', stored, repeated,"
        " 'fact_transaction', column_name, 'foreign_key', used, dangling)"
        " AS (table_name, column_name, rule, rows_checked, violations)")
    own = fact.groupBy(F.col(FACT_TRANSACTION.key).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.expr("IF(value IS NULL OR n > 1, n, 0)")), F.lit(0)).alias("violations"))
    return checked.unionByName(own.select(F.lit(FACT_TRANSACTION.name).alias("table_name"), F.lit(FACT_TRANSACTION.key).alias("column_name"),
                                          F.lit("primary_key").alias("rule"), "rows_checked", "violations"))


def verify_star_keys(star: Mapping[str, DataFrame]) -> None:
    """Surrogate keys are unique and every fact key names exactly one dimension row, or the load fails."""
    problems = [f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['violations']}"
                for r in star_key_violations(star).where("violations > 0").collect()]
    if problems:
        raise StarCheckFailed("; ".join(problems))


#: Key of each extract: its first column, except the film-genre bridge.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "country": ("country_id",), "city": ("city_id",), "address": ("address_id",),
    "renter": ("customer_id",), "store": ("store_id",), "staff": ("staff_id",),
    "category": ("category_id",), "film": ("film_id",), "film_category": ("film_id", "category_id"),
    "inventory": ("inventory_id",), "rental": ("rental_id",), "payment": ("payment_id",),
}


def check_primary_key(src: Mapping[str, DataFrame]) -> DataFrame:
    """Key values that are null or held by several stored rows, per extract.

    ``distinct_rows`` tells copies (1) from versions (more than 1).  Exact
    repeats collapse in the first, map-side-combined aggregation over all
    columns; the second counts per key.
    """
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        df = src[name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("rows"),
                                             F.count(F.lit(1)).alias("distinct_rows"))
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        key_text = F.when(any_null, F.lit(None).cast("string")).otherwise(
            F.concat_ws(",", *[F.col(k).cast("string") for k in keys]))
        parts.append(per_key.where(any_null | (F.col("rows") > 1))
                     .select(F.lit(name).alias("table_name"), key_text.alias("key_value"),
                             "rows", "distinct_rows"))
    return _union_all(parts)


#: References the loads rely on: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("city", "country_id", "country", "country_id"),
    ("address", "city_id", "city", "city_id"),
    ("renter", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
    ("renter", "store_id", "store", "store_id"),
    ("staff", "store_id", "store", "store_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
)


def check_foreign_keys(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: stored child rows (and distinct values) naming no parent row.

    Child values are counted per value first, so the anti-join sees one row
    per distinct value; nulls are never orphans.
    """
    parts = []
    for child, c_col, parent, p_col in FOREIGN_KEYS:
        values = (src[child].where(F.col(c_col).isNotNull())
                  .groupBy(F.col(c_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
        parents = src[parent].select(F.col(p_col).alias("_v"))
        orphans = values.join(parents, "_v", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                                 F.count(F.lit(1)).alias("orphan_values"))
                     .select(F.lit(f"{child}.{c_col}").alias("child_column"),
                             F.lit(f"{parent}.{p_col}").alias("parent_column"),
                             "orphan_rows", "orphan_values"))
    return _union_all(parts)


def quarantine_unloaded_rentals(src: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Current rentals the fact leaves out, with the first reason each fails.

    Reasons, in order: unknown_customer, unknown_staff, unknown_copy,
    unknown_film, unknown_store, unpaid.
    """
    rental = current_rentals(src["rental"].select("rental_id", "customer_id", "staff_id", "inventory_id", "last_update"))
    customers = dims["dim_customer"].select(F.col("customer_id").alias("_c"), F.lit(True).alias("_has_c"))
    staff = dims["dim_staff"].select(F.col("staff_id").alias("_s"), F.lit(True).alias("_has_s"))
    copies = src["inventory"].select(F.col("inventory_id").alias("_i"), F.col("film_id").alias("_f_id"),
                                     F.col("store_id").alias("_st_id"), F.lit(True).alias("_has_i"))
    films = dims["dim_film"].select(F.col("film_id").alias("_f")).distinct().withColumn("_has_f", F.lit(True))
    stores = dims["dim_store"].select(F.col("store_id").alias("_st"), F.lit(True).alias("_has_st"))
    paid = (src["payment"].where(F.col("rental_id").isNotNull())
            .select(F.col("rental_id").alias("_r")).distinct().withColumn("_has_p", F.lit(True)))
    j = (rental.join(paid, F.col("rental_id") == F.col("_r"), "left")
         .join(copies, F.col("inventory_id") == F.col("_i"), "left")
         .join(customers, F.col("customer_id") == F.col("_c"), "left")
         .join(staff, F.col("staff_id") == F.col("_s"), "left")
         .join(films, F.col("_f_id") == F.col("_f"), "left")
         .join(stores, F.col("_st_id") == F.col("_st"), "left"))
    reason = (F.when(F.col("_has_c").isNull(), "unknown_customer")
              .when(F.col("_has_s").isNull(), "unknown_staff")
              .when(F.col("_has_i").isNull(), "unknown_copy")
              .when(F.col("_has_f").isNull(), "unknown_film")
              .when(F.col("_has_st").isNull(), "unknown_store")
              .when(F.col("_has_p").isNull(), "unpaid"))
    return j.select("rental_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# Expected-result SQL (DuckDB dialect) for the checks above, generated from the same
# declarations; the star comes from the shared star SQL.
def _check_columns_sql() -> str:
    from reelstar.plans.star import STAR_SQL

    parts = []
    for spec in STAR_TABLES:
        for c in spec.columns:
            if c.required:
                parts.append(f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, 'not_null' AS rule, "
                             f"count(*) FILTER (WHERE {c.name} IS NULL) AS violations FROM {spec.name}")
            if c.max_length is not None:
                parts.append(f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, 'max_length' AS rule, "
                             f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) AS violations "
                             f"FROM {spec.name}")
    return STAR_SQL + "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


CHECK_COLUMNS_SQL = _check_columns_sql()


def _check_primary_key_sql() -> str:
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        key_text = " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
        parts.append(
            f"SELECT '{name}' AS table_name, {key_text} AS key_value, CAST(sum(n) AS BIGINT) AS rows, "
            f"count(*) AS distinct_rows FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) "
            f"GROUP BY {', '.join(keys)} HAVING {' OR '.join(f'{k} IS NULL' for k in keys)} OR sum(n) > 1")
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEY_SQL = _check_primary_key_sql()

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{c_col}' AS child_column, '{parent}.{p_col}' AS parent_column, "
    f"count(*) AS orphan_rows, count(DISTINCT c.{c_col}) AS orphan_values FROM {child} c "
    f"WHERE c.{c_col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{p_col} = c.{c_col})"
    for child, c_col, parent, p_col in FOREIGN_KEYS)


def _quarantine_sql() -> str:
    from reelstar.plans.star import STAR_SQL

    return STAR_SQL + """
SELECT * FROM (
  SELECT r.rental_id,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = r.customer_id) THEN 'unknown_customer'
      WHEN NOT EXISTS (SELECT 1 FROM dim_staff d WHERE d.staff_id = r.staff_id) THEN 'unknown_staff'
      WHEN i.inventory_id IS NULL THEN 'unknown_copy'
      WHEN NOT EXISTS (SELECT 1 FROM dim_film d WHERE d.film_id = i.film_id) THEN 'unknown_film'
      WHEN NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = i.store_id) THEN 'unknown_store'
      WHEN NOT EXISTS (SELECT 1 FROM pay p WHERE p.rental_id = r.rental_id) THEN 'unpaid'
    END AS reason
  FROM cur_rental r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
) WHERE reason IS NOT NULL
"""


QUARANTINE_UNLOADED_RENTALS_SQL = _quarantine_sql()


def star_orphans(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact key: fact rows whose key names no dimension row (zeros included)."""
    fact = star["fact_transaction"]
    parts = []
    for dim, key in (("dim_customer", "customer_key"), ("dim_staff", "staff_key"),
                     ("dim_film", "film_key"), ("dim_store", "store_key")):
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_key.join(star[dim].select(key), key, "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))
                     .select(F.lit(key).alias("fact_key"), F.lit(dim).alias("dimension"), "orphan_rows"))
    return _union_all(parts)
