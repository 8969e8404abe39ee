"""The twelve operational extracts: declared schemas and validated reads.

Each extract is one Parquet table.  Reads check the stored schema against the
declared one (names and types) before any data moves, then select the declared
columns in declared order, so a renamed or retyped upstream column fails the
job at planning time instead of loading wrong values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Declared schemas of the shop's extracts, in stored column order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "country": _schema(("country_id", _ID), ("country", _S), ("last_update", _TS)),
    "city": _schema(("city_id", _ID), ("city", _S), ("country_id", _ID), ("last_update", _TS)),
    "address": _schema(
        ("address_id", _ID), ("address", _S), ("address2", _S), ("district", _S), ("city_id", _ID),
        ("postal_code", _S), ("phone", _S), ("location", T.BinaryType()), ("last_update", _TS)),
    "renter": _schema(
        ("customer_id", _ID), ("store_id", _ID), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("address_id", _ID), ("active", T.ByteType()), ("create_date", _TS), ("last_update", _TS)),
    "store": _schema(("store_id", _ID), ("manager_staff_id", _ID), ("address_id", _ID), ("last_update", _TS)),
    "staff": _schema(
        ("staff_id", _ID), ("first_name", _S), ("last_name", _S), ("address_id", _ID),
        ("picture", T.BinaryType()), ("email", _S), ("store_id", _ID), ("active", T.ByteType()),
        ("username", _S), ("password", _S), ("last_update", _TS)),
    "category": _schema(("category_id", _ID), ("name", _S), ("last_update", _TS)),
    "film": _schema(
        ("film_id", _ID), ("title", _S), ("description", _S), ("release_year", T.ShortType()),
        ("language_id", _ID), ("language_name", _S), ("original_language_id", _ID),
        ("rental_duration", T.ByteType()), ("rental_rate", T.DecimalType(4, 2)), ("length", T.ShortType()),
        ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S), ("special_features", _S),
        ("last_update", _TS)),
    "film_category": _schema(("film_id", _ID), ("category_id", _ID), ("last_update", _TS)),
    "inventory": _schema(("inventory_id", _ID), ("film_id", _ID), ("store_id", _ID), ("last_update", _TS)),
    "rental": _schema(
        ("rental_id", _ID), ("rental_date", _TS), ("inventory_id", _ID), ("customer_id", _ID),
        ("return_date", _TS), ("staff_id", _ID), ("last_update", _TS)),
    "payment": _schema(
        ("payment_id", _ID), ("customer_id", _ID), ("staff_id", _ID), ("rental_id", _ID),
        ("amount", T.DecimalType(5, 2)), ("payment_date", _TS), ("last_update", _TS)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

#: Change extracts hold several versions per id, told apart by last_update.
VERSIONED_KEYS: dict[str, str] = {"renter": "customer_id", "rental": "rental_id"}


class SchemaMismatch(ValueError):
    """A stored extract lacks a declared column or stores it with another type."""


def validate_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract, checked against its declared schema."""
    declared = SOURCE_SCHEMAS[name]
    df = spark.read.parquet(table_path(source_dir, name))
    validate_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_sources(spark: SparkSession, source_dir: str,
                 names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read the named extracts (all twelve by default) as a name -> DataFrame map."""
    return {name: read_source(spark, source_dir, name) for name in names}


def load_source_extracts(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per extract: rows stored, rows after exact repeats, rows the loads use.

    ``current_rows`` is one per id for the change extracts (the newest version)
    and the distinct row count elsewhere.  Every count is one aggregate over a
    shuffle of the whole table; nothing is collected.
    """
    from reelstar.sources.versions import current_versions

    parts = []
    for name, df in src.items():
        distinct = df.distinct()
        if name in VERSIONED_KEYS:
            current = current_versions(df, VERSIONED_KEYS[name])
        else:
            current = distinct
        stored = df.agg(F.count(F.lit(1)).alias("rows_read"))
        parts.append(
            stored.crossJoin(distinct.agg(F.count(F.lit(1)).alias("distinct_rows")))
            .crossJoin(current.agg(F.count(F.lit(1)).alias("current_rows")))
            .select(F.lit(name).alias("table_name"), "rows_read", "distinct_rows", "current_rows"))
    return _union_all(parts)


def profile_source_tables(src: Mapping[str, DataFrame]) -> DataFrame:
    """Type, row count and non-null count of every column of every extract.

    One aggregate pass per table (``count(col)`` for each column), turned into
    one row per column with ``stack``; row order follows the stored columns.
    """
    parts = []
    for t_index, (name, df) in enumerate(src.items()):
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("row_count")]
        aggs += [F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
        counts = df.agg(*aggs)
        stack_args = ", ".join(
            f"{i}, '{f.name}', '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields))
        parts.append(counts.selectExpr(
            f"'{name}' AS table_name", "row_count",
            f"stack({len(fields)}, {stack_args}) AS (column_position, column_name, data_type, non_null_count)")
            .withColumn("table_position", F.lit(t_index)))
    out = _union_all(parts)
    return (out.orderBy("table_position", "column_position")
            .select("table_name", "column_name", "data_type", "row_count", "non_null_count"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Expected-result SQL (DuckDB dialect), built from the declarations above, stating
# what load_source_extracts and profile_source_tables return.
def _extract_counts_sql(name: str) -> str:
    current = (f"(SELECT count(DISTINCT {VERSIONED_KEYS[name]}) FROM {name})" if name in VERSIONED_KEYS
               else f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))")
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, {current} AS current_rows")


LOAD_SOURCE_EXTRACTS_SQL = "\nUNION ALL\n".join(_extract_counts_sql(n) for n in SOURCE_TABLES)


def _profile_sql(name: str) -> str:
    cols = SOURCE_SCHEMAS[name].fields
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count(*) AS row_count, count({f.name}) AS non_null_count FROM {name}" for f in cols)


PROFILE_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in SOURCE_TABLES)
