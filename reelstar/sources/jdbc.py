"""The shop's operational database and reporting databases over JDBC.

Reads split the id range into ``partitions`` slices read in parallel, one
task each; Spark's JDBC reader puts every row with a null or out-of-range id
into the first or last slice, so each row is read exactly once.  Credentials
come from the caller, never from code.  The database must be reachable from
every executor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.sources.extracts import SOURCE_SCHEMAS


def _options(url: str, user: str | None, password: str | None, extra: Mapping[str, str] | None) -> dict:
    opts = {"url": url}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    opts.update(extra or {})
    return opts


def read_table_in_ranges(spark: SparkSession, url: str, table: str, id_column: str, partitions: int = 8,
                         user: str | None = None, password: str | None = None,
                         options: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel slices of ``id_column``.

    The bounds come from one ``min``/``max`` query; they only shape the
    slices (rows outside them still land in the end slices).
    """
    opts = _options(url, user, password, options)
    bounds = (spark.read.format("jdbc").options(**opts)
              .option("query", f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    if lo is None or partitions <= 1 or lo == hi:
        return reader.load()
    return (reader.option("partitionColumn", id_column).option("lowerBound", int(lo))
            .option("upperBound", int(hi) + 1).option("numPartitions", partitions).load())


def extract_rentals(spark: SparkSession, url: str, partitions: int = 8, user: str | None = None,
                    password: str | None = None, table: str = "rental",
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """The rental table, every stored row once, in its declared schema."""
    df = read_table_in_ranges(spark, url, table, "rental_id", partitions, user, password, options)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS["rental"].fields])


def land_tables(tables: Mapping[str, DataFrame], url: str, user: str | None = None, password: str | None = None,
                options: Mapping[str, str] | None = None, batch_size: int = 10000) -> None:
    """Write each DataFrame to a database table of the same name, replacing an earlier copy."""
    opts = _options(url, user, password, options)
    for name, df in tables.items():
        (df.write.format("jdbc").options(**opts).option("dbtable", name).option("batchsize", batch_size)
         .mode("overwrite").save())


def read_back_counts(spark: SparkSession, names, url: str, user: str | None = None, password: str | None = None,
                     options: Mapping[str, str] | None = None) -> DataFrame:
    """``(table_name, row_count)`` counted by the database for each landed table."""
    opts = _options(url, user, password, options)
    parts = [spark.read.format("jdbc").options(**opts)
             .option("query", f"SELECT COUNT(*) AS row_count FROM {name}").load()
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count"))
             for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
