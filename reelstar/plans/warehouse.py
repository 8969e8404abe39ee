"""The stored star: namespace, tables, full load and maintenance jobs.

Tables are Parquet tables registered in the session catalog with explicit
locations under a warehouse root, so a later session finds them again with
:meth:`Warehouse.ensure`.  The fact is partitioned by payment year and month
and sorted by rental_id inside each partition: a daily merge rewrites only
the months it touches, and row-group statistics on rental_id let the merge's
rental lookups skip most files.

A table is never overwritten from a read of itself: replacements are staged in
the shared scratch area first and then published.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.functions.columns import month_of, year_of
from reelstar.plans import star as star_build
from reelstar.plans.quality import StarCheckFailed, null_violations, quarantine_unloaded_rentals, verify_star_keys
from reelstar.session import path_exists
from reelstar.plans.star_schema import BY_NAME, DIMENSIONS, FACT_TRANSACTION, STAR_TABLES, StarTable

PARTITION_COLUMNS = ("payment_year", "payment_month")


def _ddl(fields: Iterable[T.StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


class Warehouse:
    """A star namespace stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "star"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._generation: str | None = None
        self._marks: dict[str, int] = {}

    # -- names and locations ------------------------------------------------
    @property
    def location(self) -> str:
        """Folder of the star's current generation; every reset starts a new one."""
        if self._generation is None:
            at = f"{self.root}/{self.namespace}/_generation"
            self._generation = (self.spark.read.schema("generation string").parquet(at).first()[0]
                                if path_exists(self.spark, at) else "first")
        return f"{self.root}/{self.namespace}/{self._generation}"

    def table_location(self, name: str) -> str:
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def staging_location(self, name: str) -> str:
        return f"{self.root}/_staging/{self.namespace}/{name}-{uuid.uuid4().hex[:12]}"

    @staticmethod
    def stored_schema(table: StarTable) -> T.StructType:
        fields = list(table.schema.fields)
        if table is FACT_TRANSACTION:
            fields += [T.StructField(c, T.IntegerType(), True) for c in PARTITION_COLUMNS]
        return T.StructType(fields)

    # -- namespace ------------------------------------------------------------
    def exists(self) -> bool:
        """Whether a star has been stored here."""
        return path_exists(self.spark, self.location)

    def reset(self) -> None:
        """Drop the namespace and create it empty.

        The new star gets a folder of its own, so tables, key marks and backfill
        progress of the old one are out of reach even if the next load fails.
        The old folder's files stay for whoever manages the storage.
        """
        self._generation, self._marks = f"star-{uuid.uuid4().hex[:12]}", {}
        self.spark.createDataFrame([(self._generation,)], "generation string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.root}/{self.namespace}/_generation")
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.namespace}` CASCADE")
        self.ensure()

    def ensure(self, tables: Iterable[StarTable] = STAR_TABLES) -> None:
        """Create the namespace and the star tables if missing; keep any data.

        A table registered at another place is registered here instead, which
        leaves the stored files alone, so a new session, or a session that used
        another root, finds this data.
        """
        # Dropping a namespace deletes its own folder, so that must not be the folder of the tables.
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        for table in tables:
            if self._registered_location(table.name) != self.table_location(table.name):
                self._register(table)

    def _register(self, table: StarTable) -> None:
        """Enter a table and the partitions stored for it in the catalog."""
        partitioned = f" PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})" if table is FACT_TRANSACTION else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table.name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(table.name)} ({_ddl(self.stored_schema(table).fields)}) "
                       f"USING parquet{partitioned} LOCATION '{self.table_location(table.name)}'")
        if partitioned and path_exists(self.spark, self.table_location(table.name)):
            self.spark.catalog.recoverPartitions(self.qualified(table.name))

    def _registered_location(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'")
        first = rows.first()
        location = first["data_type"] if first else None
        return location.removeprefix("file:") if location else None

    def list_catalog(self) -> dict[str, list]:
        """Namespaces of the catalog and the tables of this namespace with their kind."""
        return {"namespaces": [d.name for d in self.spark.catalog.listDatabases()],
                "tables": self.list_tables()}

    def list_tables(self) -> list[tuple[str, str, str]]:
        return [(self.namespace, t.name, t.tableType)
                for t in self.spark.catalog.listTables(self.namespace) if not t.isTemporary]

    # -- reads ---------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A stored star table with its declared columns (fact partition columns dropped)."""
        spec = BY_NAME[name]
        location = self.table_location(name)
        if not path_exists(self.spark, location):
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.schema(self.stored_schema(spec)).parquet(location)
        return df.select(*spec.column_names)

    def star(self) -> dict[str, DataFrame]:
        return {t.name: self.table(t.name) for t in STAR_TABLES}

    def dimensions(self) -> dict[str, DataFrame]:
        return {t.name: self.table(t.name) for t in DIMENSIONS}

    # -- writes --------------------------------------------------------------
    @staticmethod
    def with_partitions(fact: DataFrame) -> DataFrame:
        return (fact.withColumn("payment_year", year_of("payment_date"))
                .withColumn("payment_month", month_of("payment_date")))

    def _write(self, name: str, df: DataFrame, mode: str, partitions: str = "static") -> None:
        """Store rows; ``partitions`` says what an overwrite replaces, whatever the session's setting.

        The fact is dealt by month, and a month larger than a task should hold
        is split over several files.
        """
        spec = BY_NAME[name]
        rows = spec.conform(df)
        writer = rows.write
        if spec is FACT_TRANSACTION:
            writer = (self.with_partitions(rows).hint("rebalance", *PARTITION_COLUMNS)
                      .sortWithinPartitions(*PARTITION_COLUMNS, "rental_id").write.partitionBy(*PARTITION_COLUMNS))
        writer.mode(mode).option("partitionOverwriteMode", partitions).parquet(self.table_location(name))
        self._register(spec)

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table with ``df``, which must not read the table itself."""
        self._write(name, df, "overwrite")

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table (they may read it: appends never delete)."""
        self._write(name, df, "append")

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows aside and read them back: they no longer depend on the stored tables."""
        staged_at = self.staging_location(name)
        df.write.mode("errorifexists").parquet(staged_at)
        return self.spark.read.schema(df.schema).parquet(staged_at)

    def publish(self, name: str, df: DataFrame) -> None:
        """Replace a table with ``df`` that may read it: stage, then overwrite from the stage."""
        self.overwrite(name, self.stage(name, BY_NAME[name].conform(df)))

    def fact_months(self, months: Iterable[tuple[int, int]], others: bool = False) -> DataFrame:
        """The stored fact rows of some (year, month) partitions, or of all ``others``; further folders are not read."""
        chosen = " OR ".join(f"payment_year = {year} AND payment_month = {month}" for year, month in months) or "false"
        if not path_exists(self.spark, self.table_location("fact_transaction")):
            return self.table("fact_transaction")
        stored = self.spark.read.schema(self.stored_schema(FACT_TRANSACTION)).parquet(self.table_location("fact_transaction"))
        return stored.where(f"NOT ({chosen})" if others else chosen).select(*FACT_TRANSACTION.column_names)

    def replace_fact_months(self, new_rows: DataFrame, months: Iterable[tuple[int, int]]) -> None:
        """Rewrite only the given (year, month) partitions of the fact with ``new_rows``.

        ``new_rows`` holds the complete new content of those months (it may read
        the fact; it is staged first).  Months left without rows are cleared.
        """
        self.write_fact_months(self.stage("fact_transaction", FACT_TRANSACTION.conform(new_rows)), months)

    def write_fact_months(self, staged: DataFrame, months: Iterable[tuple[int, int]]) -> None:
        """Like :meth:`replace_fact_months`, for rows that are staged already."""
        self._write("fact_transaction", staged, "overwrite", "dynamic")
        clear_months(self.spark, self.qualified("fact_transaction"), self.with_partitions(staged), months)

    # -- surrogate key high-water marks -------------------------------------
    def _mark_location(self, name: str) -> str:
        return f"{self.location}/_key_marks/{name}"

    def key_start(self, name: str) -> int:
        """The largest key given so far in ``name``: new keys start above it.

        Read from the table's mark (one row); only a table without a mark is
        scanned.  Marks are written before the rows they cover, so after a
        failure a mark can be ahead of the table (a gap in keys), never behind.
        """
        if name not in self._marks:
            at = self._mark_location(name)
            stored = (self.spark.read.schema("max_key bigint").parquet(at) if path_exists(self.spark, at)
                      else self.table(name).agg(F.max(BY_NAME[name].key)))
            self._marks[name] = int(stored.first()[0] or 0)
        return self._marks[name]

    def record_key_max(self, name: str, max_key: int) -> None:
        self.spark.createDataFrame([(int(max_key),)], "max_key bigint").coalesce(1) \
            .write.mode("overwrite").parquet(self._mark_location(name))
        self._marks[name] = int(max_key)

    def store_beside(self, name: str, rows: DataFrame) -> None:
        """Store a table that is not part of the star in the star's folder and namespace."""
        (rows.write.mode("overwrite").format("parquet").option("path", self.table_location(name))
         .saveAsTable(self.qualified(name)))

    def read_beside(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_location(name))

    QUARANTINE = "quarantine_rentals"

    def write_quarantine(self, rows: DataFrame) -> None:
        """Store rentals the fact leaves out, beside the star."""
        self.store_beside(self.QUARANTINE, rows.select("rental_id", "reason"))

    def quarantine(self) -> DataFrame:
        return (self.spark.read.schema("rental_id bigint, reason string")
                .parquet(self.table_location(self.QUARANTINE)))

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """``(table_name, row_count)`` read back from storage."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count")
                 for n in (names or [t.name for t in STAR_TABLES])]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def full_load(spark: SparkSession, src: Mapping[str, DataFrame], warehouse: Warehouse,
              include_password: bool = False, validate: bool = True, quarantine: bool = True) -> DataFrame:
    """Rebuild the star from scratch and return ``(table_name, row_count)``.

    Resets the namespace, builds and checks the four dimensions, writes them,
    builds the fact against the stored dimension keys, checks and writes it,
    then verifies that surrogate keys are unique and every fact key resolves.
    Current rentals the fact leaves out are stored beside the star with the
    reason (``quarantine``).
    A required column holding a null aborts the load before anything is
    written for that table.
    """
    warehouse.reset()
    builders = {"dim_customer": star_build.build_dim_customer, "dim_store": star_build.build_dim_store,
                "dim_staff": lambda s: star_build.build_dim_staff(s, include_password),
                "dim_film": star_build.build_dim_film}

    def load_dimension(spec: StarTable) -> None:
        rows = builders[spec.name](src)
        _require_no_nulls(spec, rows)
        warehouse.overwrite(spec.name, rows)

    # The four dimensions are independent: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        for done in [pool.submit(load_dimension, spec) for spec in DIMENSIONS]:
            done.result()
    stored_dims = warehouse.dimensions()
    if quarantine:
        warehouse.write_quarantine(quarantine_unloaded_rentals(src, stored_dims))
    fact = star_build.build_fact_transaction(src, stored_dims)
    _require_no_nulls(FACT_TRANSACTION, fact)
    warehouse.overwrite("fact_transaction", fact)
    if validate:
        verify_star_keys(warehouse.star())
    counts = warehouse.row_counts()
    # Keys are dense, so each table's largest key is its row count.
    for row in counts.collect():
        warehouse.record_key_max(row["table_name"], row["row_count"])
    return counts


def _require_no_nulls(spec: StarTable, df: DataFrame) -> None:
    bad = [r for r in null_violations(spec, df).collect() if r["violations"] > 0]
    if bad:
        raise StarCheckFailed(f"{spec.name}: nulls in required columns "
                              + ", ".join(f"{r['column_name']}={r['violations']}" for r in bad))


def preview(warehouse: Warehouse, name: str = "fact_transaction", n: int = 5) -> DataFrame:
    """Up to ``n`` stored rows of a table; the limit stops the scan early."""
    return warehouse.table(name).limit(n)


def cascade_delete_customers(warehouse: Warehouse, customer_ids: list[int]) -> DataFrame:
    """Delete customers and every fact row naming them; report rows deleted and remaining."""
    spark = warehouse.spark
    ids = spark.createDataFrame([(int(i),) for i in customer_ids], "customer_id bigint")
    dim = warehouse.table("dim_customer")
    removed_keys = dim.join(ids, "customer_id", "left_semi").select("customer_key")
    removed = removed_keys.count()
    before_dim, before_fact = dim.count(), warehouse.table("fact_transaction").count()
    if removed:
        # Stage the doomed keys: the rewrites below replace the dimension they come from.
        keys = warehouse.stage("deleted_customer_keys", removed_keys)
        warehouse.publish("dim_customer", warehouse.table("dim_customer").join(keys, "customer_key", "left_anti"))
        # Only the months holding the deleted customers' facts are rewritten.
        gone = warehouse.table("fact_transaction").join(keys, "customer_key", "left_semi")
        months = months_of(gone)
        warehouse.replace_fact_months(warehouse.fact_months(months).join(keys, "customer_key", "left_anti"), months)
    after_dim, after_fact = warehouse.table("dim_customer").count(), warehouse.table("fact_transaction").count()
    return spark.createDataFrame(
        [("dim_customer", before_dim - after_dim, after_dim),
         ("fact_transaction", before_fact - after_fact, after_fact)],
        "table_name string, rows_deleted bigint, rows_remaining bigint")


def months_of(fact: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) pairs in which fact rows were paid: one per month, however many rows."""
    rows = Warehouse.with_partitions(fact).select(*PARTITION_COLUMNS).distinct().collect()
    return sorted((int(row[0]), int(row[1])) for row in rows)


def in_months(fact: DataFrame, months: Iterable[tuple[int, int]]) -> DataFrame:
    """Fact rows paid in some (year, month) pairs."""
    chosen = [f"payment_year = {year} AND payment_month = {month}" for year, month in months]
    return Warehouse.with_partitions(fact).where(" OR ".join(chosen) or "false").drop(*PARTITION_COLUMNS)


def clear_months(spark: SparkSession, qualified: str, rows: DataFrame, months: Iterable[tuple[int, int]]) -> None:
    """Empty those of ``months`` that have nothing in ``rows``: a static overwrite with no rows."""
    filled = {(row[0], row[1]) for row in rows.select(*PARTITION_COLUMNS).distinct().collect()}
    emptied = [month for month in months if month not in filled]
    if emptied:
        view = f"_no_fact_rows_{uuid.uuid4().hex[:8]}"
        spark.createDataFrame([], FACT_TRANSACTION.schema).createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in FACT_TRANSACTION.column_names)
        try:
            for year, month in emptied:
                spark.sql(f"INSERT OVERWRITE TABLE {qualified} "
                          f"PARTITION (payment_year={year}, payment_month={month}) SELECT {cols} FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(qualified)


def export_fact_partitioned(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact as Parquet folders by payment year and month.

    If ``path`` holds an earlier export, only months whose rows differ are
    rewritten, and months left without rows are removed.  Surrogate keys of the
    fact are renumbered by every build, so they do not count as a difference.
    Returns one row per folder present afterwards, read back from the files.
    """
    table = Warehouse.stored_schema(FACT_TRANSACTION)
    rows = Warehouse.with_partitions(FACT_TRANSACTION.conform(fact))
    if not path_exists(spark, path):
        (rows.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "rental_id")
         .write.partitionBy(*PARTITION_COLUMNS).parquet(path))
    else:
        stored = spark.read.schema(table).parquet(path)
        months = changed_months(rows, stored)
        if months:
            chosen = " OR ".join(f"payment_year = {year} AND payment_month = {month}" for year, month in months)
            changed = rows.where(chosen)
            (changed.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, "rental_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(path))
            name = f"`reelstar_exports`.`fact_{uuid.uuid4().hex[:12]}`"
            spark.sql("CREATE DATABASE IF NOT EXISTS `reelstar_exports`")
            spark.sql(f"CREATE TABLE {name} ({_ddl(table.fields)}) USING parquet "
                      f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{path}'")
            try:
                spark.catalog.recoverPartitions(name)
                clear_months(spark, name, changed, months)
            finally:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
    exported = spark.read.schema(table).parquet(path)
    return (exported.groupBy(*PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("payment_amount").cast("decimal(15,2)").alias("total_amount")))


def changed_months(rows: DataFrame, stored: DataFrame) -> list[tuple[int, int]]:
    """Months whose fact rows differ, compared by count and a sum of row hashes without the surrogate key."""
    columns = [c for c in FACT_TRANSACTION.column_names if c != "transaction_key"]

    def digest(fact: DataFrame, name: str) -> DataFrame:
        total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        return fact.groupBy(*PARTITION_COLUMNS).agg(F.struct(F.count(F.lit(1)), total).alias(name))

    both = digest(rows, "new").join(digest(stored, "old"), list(PARTITION_COLUMNS), "full_outer")
    return sorted((row[0], row[1]) for row in both.where("NOT (new <=> old)").select(*PARTITION_COLUMNS).collect())


# Expected-result SQL (DuckDB dialect): the stored row counts of a full load, and the
# per-month folders of the exported fact.
def _star_sql() -> str:
    from reelstar.plans.star import STAR_SQL

    return STAR_SQL


FULL_LOAD_STAR_SQL = _star_sql() + "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, count(*) AS row_count FROM {t.name}" for t in STAR_TABLES)

EXPORT_FACT_PARTITIONED_SQL = _star_sql() + """
SELECT CAST(year(payment_date) AS INTEGER) AS payment_year, CAST(month(payment_date) AS INTEGER) AS payment_month,
       count(*) AS row_count, CAST(sum(payment_amount) AS DECIMAL(15,2)) AS total_amount
FROM fact_transaction GROUP BY 1, 2
"""

CASCADE_DELETE_CUSTOMER_SQL = _star_sql() + """
SELECT 'dim_customer' AS table_name,
       count(*) FILTER (WHERE customer_id IN (1)) AS rows_deleted,
       count(*) FILTER (WHERE customer_id NOT IN (1)) AS rows_remaining
FROM dim_customer
UNION ALL
SELECT 'fact_transaction',
       count(*) FILTER (WHERE customer_key IN (SELECT customer_key FROM dim_customer WHERE customer_id IN (1))),
       count(*) FILTER (WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_id IN (1)))
FROM fact_transaction
"""
