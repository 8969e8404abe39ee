"""Daily loads: apply one day's source changes to the stored star.

A driving row (renter, store, staff, film, rental) is *changed on day D* when it
is its id's newest row before D+1 and its ``last_update`` falls on D (midnight
belongs to the day it begins).  Changes are detected from ``last_update``
alone, so late-arriving rows count on the day they were changed.

Two modes:

* **merge** (default, the intended behaviour): a changed dimension row updates
  the stored row of its natural id in place and keeps its surrogate key; new
  ids get keys above every existing key.  A changed rental's fact rows are
  replaced, matched on (rental_id, payment_id, film_key); film keys are stable
  per (film_id, film_category_id), so this is the match on natural ids.  Only
  the fact months that the day touches are rewritten.
* **append** (the legacy job's actual effect): every changed row is added
  under a new key and nothing is updated, so a rerun multiplies facts.

Each step counts its change set first and skips the write when it is empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.functions.columns import day_start
from reelstar.operators.keys import assign_surrogate_keys
from reelstar.plans import star as star_build
from reelstar.plans import totals
from reelstar.plans.star_schema import BY_NAME, DIMENSIONS, FACT_TRANSACTION, StarTable
from reelstar.plans.quality import FACT_REFERENCES, StarCheckFailed, verify_star_keys
from reelstar.plans.warehouse import PARTITION_COLUMNS, Warehouse, full_load, in_months, months_of
from reelstar.session import path_exists
from reelstar.sources.versions import current_versions

Sources = Mapping[str, DataFrame]

#: Driving table, its id column in the table and in the dimension.
DRIVING: dict[str, tuple[str, str, str]] = {
    "dim_customer": ("renter", "customer_id", "customer_id"),
    "dim_store": ("store", "store_id", "store_id"),
    "dim_staff": ("staff", "staff_id", "staff_id"),
    "dim_film": ("film", "film_id", "film_id"),
    "fact_transaction": ("rental", "rental_id", "rental_id"),
}
#: What the fact takes from payments.
PAID_COLUMNS = ("payment_id", "rental_id", "payment_date", "amount")
VERSIONED = {"renter": "customer_id", "rental": "rental_id"}


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def next_day(day: dt.date | str) -> dt.date:
    return as_date(day) + dt.timedelta(days=1)


def changed_on(src: Sources, table: str, day: dt.date | str, until: dt.date | str | None = None) -> DataFrame:
    """Driving rows changed on ``day``: newest before the next midnight, stamped on the day.

    Any row stamped on the day is newer than all earlier ones, so only the day's
    rows are read.  With ``until``, the rows of each day up to and including it.
    """
    lo, hi = day_start(day), day_start(next_day(until or day))
    rows = src[table].where((F.col("last_update") >= lo) & (F.col("last_update") < hi))
    key = VERSIONED.get(table)
    if key is None:
        return rows
    if until is None:
        return current_versions(rows, key)
    columns = rows.columns
    return current_versions(rows.withColumn("_id", F.struct(key, F.to_date("last_update"))), "_id").select(*columns)


def dimension_rows(name: str, src_after: Sources, changed: DataFrame, include_password: bool = False) -> DataFrame:
    if name == "dim_customer":
        return star_build.dim_customer_rows(src_after, renters=changed)
    if name == "dim_store":
        return star_build.dim_store_rows(src_after, stores=changed)
    if name == "dim_staff":
        return star_build.dim_staff_rows(src_after, staff=changed, include_password=include_password)
    return star_build.dim_film_rows(src_after, films=changed)


def changed_dimension_rows(name: str, src: Sources, day, include_password: bool = False) -> DataFrame:
    """What the build query makes from the day's changed driving rows, against the sources of D+1."""
    src_after = star_build.sources_as_of(src, day_start(next_day(day)))
    return dimension_rows(name, src_after, changed_on(src, DRIVING[name][0], day), include_password)


def matching_dimensions(src: Sources) -> dict[str, DataFrame]:
    """Dimension rows with placeholder keys: enough to count what a fact join makes."""
    none = F.lit(None).cast("bigint")
    return {
        "dim_customer": star_build.dim_customer_rows(src).withColumn("customer_key", none),
        "dim_store": star_build.dim_store_rows(src).withColumn("store_key", none),
        "dim_staff": star_build.dim_staff_rows(src).withColumn("staff_key", none),
        "dim_film": star_build.dim_film_rows(src).withColumn("film_key", none),
    }


def count_changes(src: Sources, day) -> DataFrame:
    """Rows each star table would receive from the day's changes (zeros included)."""
    src_after = star_build.sources_as_of(src, day_start(next_day(day)))
    parts = []
    for spec in DIMENSIONS:
        rows = dimension_rows(spec.name, src_after, changed_on(src, DRIVING[spec.name][0], day))
        parts.append(rows.agg(F.count(F.lit(1)).alias("changed_rows"))
                     .select(F.lit(spec.name).alias("table_name"), "changed_rows"))
    # The day's rentals feed both the payment filter and the join: materialise them once.
    rentals = changed_on(src, "rental", day).checkpoint(eager=True)
    fact = star_build.fact_rows(src_after, matching_dimensions(src_after), rentals=rentals)
    parts.append(fact.agg(F.count(F.lit(1)).alias("changed_rows"))
                 .select(F.lit("fact_transaction").alias("table_name"), "changed_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def max_key(df: DataFrame, key: str) -> int:
    """The largest surrogate key stored (0 for an empty table): one scalar."""
    return df.agg(F.max(key)).first()[0] or 0


# ---------------------------------------------------------------------------
# Merge mode


def merge_dimension(target: DataFrame, changes: DataFrame, spec: StarTable, driving_id: str,
                    key_start: int | None = None) -> DataFrame:
    """Upsert ``changes`` (dimension rows without key) into ``target``.

    Rows of ids in ``changes`` are replaced; a row whose natural key is already
    stored keeps its key, others get keys above ``key_start`` (by default the
    largest stored key).
    """
    nk = list(spec.natural_key)
    keyed = changes.join(target.select(*nk, spec.key), nk, "left")
    kept = keyed.where(F.col(spec.key).isNotNull())
    start = max_key(target, spec.key) if key_start is None else key_start
    fresh = assign_surrogate_keys(keyed.where(F.col(spec.key).isNull()).drop(spec.key), spec.key, nk, start=start)
    unchanged = target.join(changes.select(driving_id).distinct(), driving_id, "left_anti")
    return spec.conform(unchanged).unionByName(spec.conform(kept)).unionByName(spec.conform(fresh))


def stage_dimension(store: Warehouse, src: Sources, name: str, day, include_password: bool = False) -> tuple[int, DataFrame | None]:
    """The day's change count and the merged dimension, written aside; no table if nothing changes.

    A store whose manager's row first appears on the day resolves from then on,
    though its own row is older: it is added too, without counting as a change.
    """
    spec = BY_NAME[name]
    changes = changed_dimension_rows(name, src, day, include_password).checkpoint(eager=True)
    n = added = changes.count()
    if name == "dim_store":
        src_after = star_build.sources_as_of(src, day_start(next_day(day)))
        missing = (src_after["store"].join(store.table(name), "store_id", "left_anti")
                   .join(changes, "store_id", "left_anti"))
        changes = changes.unionByName(star_build.dim_store_rows(src_after, stores=missing)).checkpoint(eager=True)
        added = changes.count()
    if not added:
        return n, None
    start = store.key_start(name)
    merged = merge_dimension(store.table(name), changes, spec, DRIVING[name][2], start)
    store.record_key_max(name, start + added)
    return n, store.stage(name, spec.conform(merged))


def refresh_dimension(store: Warehouse, src: Sources, name: str, day, include_password: bool = False) -> int:
    """Merge the day's changes into one stored dimension; returns the change count (0 = skipped)."""
    n, merged = stage_dimension(store, src, name, day, include_password)
    if merged is not None:
        store.overwrite(name, merged)
    return n


def _film_natural(dims: Mapping[str, DataFrame]) -> DataFrame:
    return dims["dim_film"].select("film_key", "film_id", "film_category_id")


class FactMerge(NamedTuple):
    """New content of the months in which changed rentals were paid, written aside."""

    rows_built: int
    rows: DataFrame | None
    months: list[tuple[int, int]]


def stage_rental_facts(store: Warehouse, src: Sources, rentals: DataFrame, dims: Mapping[str, DataFrame]) -> FactMerge:
    """Swap the fact rows of ``rentals`` (their current versions) for freshly built ones, without storing them yet.

    Built against ``dims``.  A row whose (rental_id, payment_id,
    film_key) was stored keeps its transaction_key; new rows get keys above
    the maximum, in any order; stored rows of these rentals not built again are left out.
    Fact rows lie in the months of their payments, so only the months in which
    these rentals were paid are read.
    """
    # Stored aside, their size is known: the ids of a few rentals then go to the payments, not the reverse.
    rentals = store.stage("changed_rentals", rentals)
    changed_ids = rentals.select("rental_id")
    payments = src["payment"].select(*PAID_COLUMNS).join(changed_ids, "rental_id", "left_semi").checkpoint(eager=True)
    months = months_of(payments)
    if not months:
        return FactMerge(0, None, [])
    start = store.key_start("fact_transaction")
    new_rows = assign_surrogate_keys(star_build.fact_rows({**src, "payment": payments}, dims, rentals=rentals), "new_key", [], start=start)
    n = new_rows.count()
    store.record_key_max("fact_transaction", start + n)
    stored = store.fact_months(months)
    match = ["rental_id", "payment_id", "film_key"]
    known = stored.join(changed_ids, "rental_id", "left_semi").select(*match, "transaction_key")
    keyed = new_rows.join(known, match, "left").withColumn("transaction_key", F.coalesce("transaction_key", "new_key"))
    merged = stored.join(changed_ids, "rental_id", "left_anti").unionByName(FACT_TRANSACTION.conform(keyed))
    return FactMerge(n, store.stage("fact_transaction", merged), months)


def replace_rental_facts(store: Warehouse, src: Sources, rentals: DataFrame) -> int:
    """Store the fact rows of ``rentals`` in place of their older ones; returns how many were built."""
    merge = stage_rental_facts(store, src, rentals, store.dimensions())
    if merge.rows is not None:
        store.write_fact_months(merge.rows, merge.months)
    return merge.rows_built


def require_sound_merge(store: Warehouse, dims: Mapping[str, DataFrame], facts: FactMerge) -> None:
    """Refuse a staged merge that repeats a key or leaves a fact without its dimension row.

    ``dims`` holds the merged dimensions. Only the months that the merge rewrites are checked.
    The rest of the fact is read, in one column, only if a dimension row that was stored is gone.
    """
    fact = store.fact_months([]) if facts.rows is None else facts.rows
    verify_star_keys({**store.dimensions(), **dims, "fact_transaction": fact})
    for name, key in FACT_REFERENCES:
        if name in dims:
            gone = store.table(name).join(dims[name], key, "left_anti").select(key)
            if gone.head(1) and store.fact_months(facts.months, others=True).join(gone, key, "left_semi").head(1):
                raise StarCheckFailed(f"stored facts use a {key} that the merge removes from {name}")


#: Days are counted from 1970; stored rows count from the first one on, and rows that nothing replaces to the last.
_ALWAYS, _FOREVER = -(1 << 31), (1 << 31) - 1


def _day_number(day: dt.date | str) -> int:
    return (as_date(day) - dt.date(1970, 1, 1)).days


def _until_next(rows: DataFrame, key: str) -> DataFrame:
    """Add ``until``: the next day on which the same ``key`` has a row."""
    later = Window.partitionBy(key).orderBy("since").rangeBetween(1, Window.unboundedFollowing)
    return rows.withColumn("until", F.coalesce(F.min("since").over(later), F.lit(_FOREVER)))


def _replaced_by(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Stored rows with the days on which they count: up to the first change of their ``key``."""
    first = changes.groupBy(key).agg(F.min("since").alias("until"))
    return (stored.join(first, key, "left").withColumn("since", F.lit(_ALWAYS))
            .withColumn("until", F.coalesce("until", F.lit(_FOREVER))))


def _on(dated: DataFrame, day: int) -> DataFrame:
    return dated.where((F.col("since") <= day) & (F.col("until") > day))


class DatedMerges(NamedTuple):
    """The merges of a range of days, worked out together and written aside.

    ``tables`` holds rows with the days ``since`` to ``until`` (not included) on which they count: the
    dimensions whole, the fact in the months that the range touches. ``built`` counts the changed rows of
    each table and day, ``altered`` names the dimensions that each day alters, ``months`` its fact months.
    ``steady`` is true if no day can break a key, provided that the first one does not.
    """

    tables: dict[str, DataFrame]
    built: dict[tuple[str, int], int]
    altered: set[tuple[str, int]]
    months: dict[int, list[tuple[int, int]]]
    steady: bool


def _dated_stores(store: Warehouse, src: Sources, changed: DataFrame, first: int) -> DataFrame:
    """Store rows since the day on which their manager is known too.

    A store whose manager's row first appears in the range resolves from then on, though its own
    row is older: it is added if it is not stored yet, without counting as a change.
    """
    missing = src["store"].join(store.table("dim_store"), "store_id", "left_anti").join(changed, "store_id", "left_anti")
    stored = store.table("dim_store").select("store_id", F.lit(True).alias("stored")).distinct()
    known = src["staff"].groupBy(F.col("staff_id").alias("store_manager_staff_id")).agg(F.unix_date(F.to_date(F.min("last_update"))).alias("known"))
    own = F.unix_date(F.to_date("store_last_update"))
    return (star_build.dim_store_rows(src, stores=changed.unionByName(missing))
            .join(known, "store_manager_staff_id").join(stored, "store_id", "left")
            .withColumn("counted", (own >= first) & (F.col("known") <= own)).where("counted OR stored IS NULL")
            .withColumn("since", F.greatest(own, "known", F.lit(first))).drop("known", "stored"))


def _dated_dimension(store: Warehouse, src: Sources, name: str, first_day, last_day,
                     include_password: bool) -> tuple[DataFrame, dict[int, tuple[int, int]], bool]:
    """One dimension over the range; for each day its changed rows and all rows it brings; whether keys stay sound."""
    spec, driving_id = BY_NAME[name], DRIVING[name][2]
    natural, table = list(spec.natural_key), store.table(name)
    changed = changed_on(src, DRIVING[name][0], first_day, last_day)
    if name == "dim_store":
        built = _dated_stores(store, src, changed, _day_number(first_day))
    else:
        stamp = f"{name.removeprefix('dim_')}_last_update"
        built = (dimension_rows(name, src, changed, include_password).withColumn("counted", F.lit(True))
                 .withColumn("since", F.unix_date(F.to_date(stamp))))
    built = built.checkpoint(eager=True)
    days = {row.since: (row.counted, row.all) for row in
            built.groupBy("since").agg(F.count_if("counted").alias("counted"), F.count("*").alias("all")).collect()}  # one row a day
    if not days:
        return table.withColumn("since", F.lit(_ALWAYS)).withColumn("until", F.lit(_FOREVER)), days, True
    known = table.select(*natural, spec.key)
    fresh, start = built.select(*natural).distinct().join(known, natural, "left_anti"), store.key_start(name)
    store.record_key_max(name, start + sum(rows for _, rows in days.values()))
    known = known.unionByName(assign_surrogate_keys(fresh, spec.key, natural, start=start).select(*known.columns))
    versions = _until_next(built.drop("counted"), driving_id).join(known, natural)
    times = ["since", "until"]
    dated = store.stage(name, spec.conform_with(_replaced_by(table, built, driving_id), times)
                        .unionByName(spec.conform_with(versions, times)))
    return dated, days, _keys_stay(dated, spec.key)


def _keys_stay(dated: DataFrame, key: str) -> bool:
    """Whether no two rows ever share a key, and every row that ends is followed by one with its key."""
    line = Window.partitionBy(key).orderBy("since", "until")
    after = dated.select(key, "since", "until", F.lead("since").over(line).alias("next"))
    return not after.where(F.col(key).isNull() | (F.col("next") < F.col("until"))
                           | ((F.col("until") < _FOREVER) & ~F.col("next").eqNullSafe(F.col("until")))).head(1)


def dated_merges(store: Warehouse, src: Sources, first_day, last_day, include_password: bool = False) -> DatedMerges:
    """Work out the merges of all days of a range in one pass over the extracts and the stored star.

    A changed rental's fact rows are joined to the dimension rows of its day, and replace the rows that
    the stored star or an earlier day has for it. Rows keep their keys throughout the range.
    """
    src = star_build.sources_as_of(src, day_start(next_day(last_day)))
    # The four dimensions are independent: they are worked out side by side.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        found = list(pool.map(lambda spec: _dated_dimension(store, src, spec.name, first_day, last_day, include_password), DIMENSIONS))
    tables = {spec.name: dated for spec, (dated, _, _) in zip(DIMENSIONS, found)}
    built = {(spec.name, day): counted for spec, (_, days, _) in zip(DIMENSIONS, found) for day, (counted, _) in days.items()}
    altered = {(spec.name, day) for spec, (_, days, _) in zip(DIMENSIONS, found) for day in days}

    rentals = changed_on(src, "rental", first_day, last_day).withColumn("since", F.unix_date(F.to_date("last_update")))
    rentals = store.stage("changed_rentals", _until_next(rentals, "rental_id"))
    payments = store.stage("their_payments", src["payment"].join(rentals, "rental_id", "left_semi"))
    paid = Warehouse.with_partitions(payments).join(rentals, "rental_id").select("since", *PARTITION_COLUMNS).distinct()
    months: dict[int, list[tuple[int, int]]] = {}
    for day, year, month in sorted(tuple(row) for row in paid.collect()):  # one row a day and month
        months.setdefault(day, []).append((year, month))
    if months:
        match = ["rental_id", "payment_id", "film_key"]
        rows = star_build.fact_rows({**src, "payment": payments}, tables, rentals, dated=True).checkpoint(eager=True)
        built |= {("fact_transaction", row.since): row["count"] for row in rows.groupBy("since").count().collect()}  # one row a day
        stored = store.fact_months(sorted({month for touched in months.values() for month in touched}))
        known = stored.join(rentals, "rental_id", "left_semi").select(*match, "transaction_key")
        fresh, start = rows.select(*match).distinct().join(known, match, "left_anti"), store.key_start("fact_transaction")
        store.record_key_max("fact_transaction", start + sum(n for (name, _), n in built.items() if name == "fact_transaction"))
        known = known.unionByName(assign_surrogate_keys(fresh, "transaction_key", match, start=start).select(*known.columns))
        times = ["since", "until"]
        tables["fact_transaction"] = store.stage("fact_transaction", (
            FACT_TRANSACTION.conform_with(_replaced_by(stored, rentals, "rental_id"), times)
            .unionByName(FACT_TRANSACTION.conform_with(rows.join(known, match), times))))
    return DatedMerges(tables, built, altered, months, all(sound for _, _, sound in found))


def daily_refresh(store: Warehouse, src: Sources, day, include_password: bool = False, ensure: bool = True,
                  merges: DatedMerges | None = None, check: bool = True) -> DataFrame:
    """The daily job: customer, store, staff, film, then fact; ``(table_name, changed_rows, action)``.

    The merged tables are worked out first (or taken from ``merges`` of a range that holds the day), the
    fact against the merged dimensions.  The star's tables are replaced after that, if the merge keeps every
    key rule; else an error leaves them as they were.  Stored report totals follow.  Rerunning a day finds
    the same change counts and leaves the tables as they are.
    """
    if ensure:
        store.ensure()
    merges = merges or dated_merges(store, src, day, day, include_password)
    today = _day_number(day)
    merged = {spec.name: spec.conform(_on(merges.tables[spec.name], today)) for spec in DIMENSIONS if (spec.name, today) in merges.altered}
    months = merges.months.get(today, [])
    rows = None
    if months:
        rows = FACT_TRANSACTION.conform(in_months(_on(merges.tables["fact_transaction"], today), months))
    if check and (merged or months):
        require_sound_merge(store, merged, FactMerge(0, rows, months))
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        list(pool.map(lambda name: store.overwrite(name, merged[name]), merged))
    if rows is not None:
        store.write_fact_months(rows, months)
    if totals.are_stored(store):
        totals.update(store, months)
    report = [(spec.name, merges.built.get((spec.name, today), 0)) for spec in (*DIMENSIONS, FACT_TRANSACTION)]
    return store.spark.createDataFrame([(name, int(n), "merged" if n else "skipped") for name, n in report],
                                       "table_name string, changed_rows bigint, action string")


def backfill(store: Warehouse, src: Sources, first_day, last_day) -> DataFrame:
    """Run :func:`daily_refresh` for each day in order, resuming after the last completed day.

    The merges of all days are worked out together; each day then only stores its rows.  After each day
    the report rows are appended to a progress table beside the star; a restarted backfill skips the
    days found there.  The keys of the first day are checked before it is stored, and those of every
    later day too, unless it is certain beforehand that none can break.
    """
    spark = store.spark
    progress_at = store.table_location("_backfill_progress")
    schema = "day date, table_name string, changed_rows bigint"
    done = set()
    if path_exists(spark, progress_at):
        done = {row[0] for row in spark.read.schema(schema).parquet(progress_at).select("day").distinct().collect()}
    store.ensure()
    days = [as_date(first_day) + dt.timedelta(days=i) for i in range((as_date(last_day) - as_date(first_day)).days + 1)]
    todo = [day for day in days if day not in done]
    if todo:
        merges = dated_merges(store, src, todo[0], todo[-1])
        for day in todo:
            rows = daily_refresh(store, src, day, ensure=False, merges=merges, check=day == todo[0] or not merges.steady).collect()
            spark.createDataFrame([(day, r["table_name"], r["changed_rows"]) for r in rows], schema).coalesce(1) \
                .write.mode("append").parquet(progress_at)
    if not path_exists(spark, progress_at):
        return spark.createDataFrame([], schema)
    out = spark.read.schema(schema).parquet(progress_at)
    return out.where((F.col("day") >= F.lit(as_date(first_day))) & (F.col("day") <= F.lit(as_date(last_day))))


# ---------------------------------------------------------------------------
# Append mode (the job as the legacy job ran it)


def append_refresh(store: Warehouse, src: Sources, day) -> DataFrame:
    """Append every changed row under a new key; ``(table_name, rows_added, rows_after)``.

    Fact rows of changed rentals are matched on natural ids against every
    stored dimension row, so repeated dimension rows multiply them.
    """
    store.ensure()
    report = []
    for spec in DIMENSIONS:
        rows = changed_dimension_rows(spec.name, src, day).checkpoint(eager=True)
        added = rows.count()
        if added:
            start = store.key_start(spec.name)
            keyed = assign_surrogate_keys(rows, spec.key, list(spec.natural_key), start=start)
            store.record_key_max(spec.name, start + added)
            store.append(spec.name, keyed)
        report.append((spec.name, added))
    src_after = star_build.sources_as_of(src, day_start(next_day(day)))
    new_rows = star_build.fact_rows(src_after, store.dimensions(), rentals=changed_on(src, "rental", day)) \
        .checkpoint(eager=True)
    added = new_rows.count()
    if added:
        start = store.key_start("fact_transaction")
        keyed = assign_surrogate_keys(new_rows, "transaction_key", ["rental_id", "payment_id", "film_key",
                                                                    "customer_key", "staff_key", "store_key"],
                                      start=start)
        store.record_key_max("fact_transaction", start + added)
        store.append("fact_transaction", keyed)
    report.append(("fact_transaction", added))
    after = {r["table_name"]: r["row_count"] for r in store.row_counts().collect()}
    return store.spark.createDataFrame([(t, int(a), int(after[t])) for t, a in report],
                                       "table_name string, rows_added bigint, rows_after bigint")


# ---------------------------------------------------------------------------
# Checks around a merge


def check_key_updates(src: Sources, day) -> DataFrame:
    """Changed customers whose key the start star's facts still use: the key must not change."""
    start = star_build.star_for_reports(star_build.sources_as_of(src, day_start(day)))
    changed_ids = changed_on(src, "renter", day).select("customer_id")
    dim = start["dim_customer"].select("customer_id", "customer_key").join(changed_ids, "customer_id", "left_semi")
    uses = start["fact_transaction"].groupBy("customer_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    return dim.join(uses, "customer_key").select("customer_id", "customer_key", "fact_rows")


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cols.append((F.hex(c) if f.dataType.simpleString() == "binary" else c.cast("string")).alias(f.name))
    return df.select(*cols)


def star_drift(kept: Mapping[str, DataFrame], rebuilt: Mapping[str, DataFrame]) -> DataFrame:
    """Attribute differences between a merged star and a fresh rebuild, on natural keys.

    One row per (table, natural key, column) that differs, with both values as
    text; a row present on one side only appears once with column ``<row>``.
    Surrogate keys are ignored; fact rows are compared through the natural ids
    of their dimension rows.
    """
    parts = []
    for spec in DIMENSIONS:
        parts.append(_drift_one(spec.name, list(spec.natural_key),
                                kept[spec.name].drop(spec.key), rebuilt[spec.name].drop(spec.key)))
    parts.append(_drift_one("fact_transaction", ["rental_id", "payment_id", "film_id", "film_category_id"],
                            natural_facts(kept), natural_facts(rebuilt)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def natural_facts(star: Mapping[str, DataFrame]) -> DataFrame:
    """The star's facts with the natural ids of their dimension rows in place of surrogate keys."""
    fact = star["fact_transaction"].drop("transaction_key")
    c = star["dim_customer"].select("customer_key", "customer_id")
    s = star["dim_staff"].select("staff_key", "staff_id")
    st = star["dim_store"].select("store_key", "store_id")
    return (fact.join(c, "customer_key").join(s, "staff_key").join(st, "store_key")
            .join(_film_natural(star), "film_key")
            .drop("customer_key", "staff_key", "store_key", "film_key"))


def _drift_one(table: str, keys: list[str], kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    attrs = [c for c in kept.columns if c not in keys]
    a = _as_text(kept.select(*keys, *attrs)).select(*keys, F.struct(*attrs).alias("_a"), F.lit(True).alias("_ha"))
    b = _as_text(rebuilt.select(*keys, *attrs)).select(*keys, F.struct(*attrs).alias("_b"), F.lit(True).alias("_hb"))
    j = a.join(b, keys, "full_outer")
    diffs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_a.{c}").alias("kept_value"),
                 F.col(f"_b.{c}").alias("rebuilt_value"))
        for c in attrs])
    row_only = F.array(F.struct(F.lit("<row>").alias("column_name"),
                                F.when(F.col("_ha"), F.lit("present")).alias("kept_value"),
                                F.when(F.col("_hb"), F.lit("present")).alias("rebuilt_value")))
    chosen = F.when(F.col("_ha").isNull() | F.col("_hb").isNull(), row_only).otherwise(
        F.filter(diffs, lambda d: ~d["kept_value"].eqNullSafe(d["rebuilt_value"])))
    key_text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    return (j.select(F.lit(table).alias("table_name"), key_text.alias("natural_key"),
                     F.explode(chosen).alias("d"))
            .select("table_name", "natural_key", "d.column_name", "d.kept_value", "d.rebuilt_value"))


# ---------------------------------------------------------------------------
# Starting points


def load_star_as_of(spark: SparkSession, src: Sources, store: Warehouse, moment: dt.date | str) -> DataFrame:
    """Full load of the star as it stood just before midnight starting ``moment`` (S(moment))."""
    return full_load(spark, star_build.sources_as_of(src, day_start(moment)), store, quarantine=False)


def load_dimension_as_of(store: Warehouse, src: Sources, name: str, day) -> None:
    """Store one dimension as built from the sources just before ``day``."""
    store.reset()
    src_before = star_build.sources_as_of(src, day_start(day))
    builders = {"dim_customer": star_build.build_dim_customer, "dim_store": star_build.build_dim_store,
                "dim_staff": star_build.build_dim_staff, "dim_film": star_build.build_dim_film}
    store.overwrite(name, builders[name](src_before))



# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the daily loads, built from the star SQL
# with the driving tables cut at a moment and every name suffixed, so two
# stars (before and after the day) can sit in one query.

_DRIVING_TABLES = ("renter", "rental", "store", "staff", "film")
_STAR_CTES = ("cur_renter", "cur_rental", "pay", "geo", "dim_customer", "dim_store", "dim_staff", "dim_film",
              "fact_rows", "fact_transaction")


def star_sql_as_of(moment: str, suffix: str) -> str:
    """The star SQL over the extracts as they stood just before ``moment``; names end in ``suffix``."""
    import re

    body = star_build.STAR_SQL.strip()
    assert body.startswith("WITH")
    body = body[len("WITH"):]
    for name in _STAR_CTES + _DRIVING_TABLES:
        body = re.sub(rf"\b{name}\b", f"{name}{suffix}", body)
    cut = ",\n".join(f"{t}{suffix} AS (SELECT * FROM {t} WHERE last_update < TIMESTAMP '{moment}')"
                     for t in _DRIVING_TABLES)
    return f"WITH {cut},\n{body}"


def _next(day: str) -> str:
    return next_day(day).isoformat()


def count_changes_sql(day: str) -> str:
    after = star_sql_as_of(_next(day), "_n")
    return after + "\n" + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {ts} >= TIMESTAMP '{day}') AS changed_rows "
        f"FROM {name}_n"
        for name, ts in (("dim_customer", "customer_last_update"), ("dim_store", "store_last_update"),
                         ("dim_staff", "staff_last_update"), ("dim_film", "film_last_update"),
                         ("fact_transaction", "rental_last_update")))


_MERGE_SPEC = {
    "dim_customer": ("customer_key", "customer_last_update", ("customer_id",), "customer_id"),
    "dim_store": ("store_key", "store_last_update", ("store_id",), "store_id"),
    "dim_staff": ("staff_key", "staff_last_update", ("staff_id",), "staff_id"),
    "dim_film": ("film_key", "film_last_update", ("film_id", "film_category_id"), "film_id"),
}


def _two_stars(day: str) -> str:
    before = star_sql_as_of(day, "_s")
    after = star_sql_as_of(_next(day), "_n").strip()[len("WITH"):]
    return before.rstrip() + ",\n" + after


def _merged_dimension_ctes(name: str, day: str) -> str:
    key, ts, nk, driving = _MERGE_SPEC[name]
    on = " AND ".join(f"c.{k} = s.{k}" for k in nk)
    return f"""
, {name}_changed AS (SELECT * FROM {name}_n WHERE {ts} >= TIMESTAMP '{day}'),
{name}_merged AS (
  SELECT * FROM {name}_s WHERE {driving} NOT IN (SELECT {driving} FROM {name}_changed)
  UNION ALL
  SELECT s.{key}, c.* EXCLUDE ({key}) FROM {name}_changed c JOIN {name}_s s ON {on}
  UNION ALL
  SELECT (SELECT coalesce(max({key}), 0) FROM {name}_s) + row_number() OVER (ORDER BY {', '.join('c.' + k for k in nk)}),
         c.* EXCLUDE ({key})
  FROM {name}_changed c WHERE NOT EXISTS (SELECT 1 FROM {name}_s s WHERE {on})
)
"""


def refresh_dimension_sql(name: str, day: str) -> str:
    return _two_stars(day) + _merged_dimension_ctes(name, day) + f"SELECT * FROM {name}_merged"


def refresh_fact_sql(day: str) -> str:
    dims = "".join(_merged_dimension_ctes(n, day) for n in _MERGE_SPEC)
    return _two_stars(day) + dims + f"""
, changed_rental AS (SELECT * FROM cur_rental_n WHERE last_update >= TIMESTAMP '{day}'),
new_rows AS (
  SELECT r.rental_id, r.last_update AS rental_last_update, dc.customer_key, ds.staff_key,
         df.film_key, dst.store_key, r.inventory_id, r.rental_date, r.return_date,
         p.payment_id, p.payment_date, p.amount AS payment_amount
  FROM pay_n p
  JOIN changed_rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN dim_customer_merged dc ON r.customer_id = dc.customer_id
  JOIN dim_staff_merged ds ON r.staff_id = ds.staff_id
  JOIN dim_store_merged dst ON i.store_id = dst.store_id
  JOIN dim_film_merged df ON i.film_id = df.film_id
)
SELECT * FROM fact_transaction_s WHERE rental_id NOT IN (SELECT rental_id FROM changed_rental)
UNION ALL
SELECT s.transaction_key, n.* FROM new_rows n JOIN fact_transaction_s s
  ON n.rental_id = s.rental_id AND n.payment_id = s.payment_id AND n.film_key = s.film_key
UNION ALL
SELECT (SELECT coalesce(max(transaction_key), 0) FROM fact_transaction_s)
         + row_number() OVER (ORDER BY n.rental_id, n.payment_id, n.film_key), n.*
FROM new_rows n WHERE NOT EXISTS (
  SELECT 1 FROM fact_transaction_s s
  WHERE n.rental_id = s.rental_id AND n.payment_id = s.payment_id AND n.film_key = s.film_key)
"""


def daily_refresh_sql(day: str) -> str:
    return (f"SELECT table_name, changed_rows, CASE WHEN changed_rows > 0 THEN 'merged' ELSE 'skipped' END AS action "
            f"FROM ({count_changes_sql(day)})")


def check_key_updates_sql(day: str) -> str:
    return star_sql_as_of(day, "_s") + f"""
, changed AS (
  SELECT customer_id FROM (
    SELECT customer_id, last_update,
           row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) AS rn
    FROM renter WHERE last_update < TIMESTAMP '{_next(day)}') WHERE rn = 1 AND last_update >= TIMESTAMP '{day}'
)
SELECT d.customer_id, d.customer_key, count(*) AS fact_rows
FROM dim_customer_s d JOIN fact_transaction_s f ON d.customer_key = f.customer_key
WHERE d.customer_id IN (SELECT customer_id FROM changed)
GROUP BY d.customer_id, d.customer_key
"""


DEFAULT_DAY_TEXT = "2024-06-15"
COUNT_CHANGES_SQL = count_changes_sql(DEFAULT_DAY_TEXT)
DAILY_REFRESH_SQL = daily_refresh_sql(DEFAULT_DAY_TEXT)
REFRESH_DIM_CUSTOMER_SQL = refresh_dimension_sql("dim_customer", DEFAULT_DAY_TEXT)
REFRESH_DIM_STORE_SQL = refresh_dimension_sql("dim_store", DEFAULT_DAY_TEXT)
REFRESH_DIM_STAFF_SQL = refresh_dimension_sql("dim_staff", DEFAULT_DAY_TEXT)
REFRESH_DIM_FILM_SQL = refresh_dimension_sql("dim_film", DEFAULT_DAY_TEXT)
REFRESH_FACT_TRANSACTION_SQL = refresh_fact_sql(DEFAULT_DAY_TEXT)
CHECK_KEY_UPDATES_SQL = check_key_updates_sql(DEFAULT_DAY_TEXT)


def backfill_sql(first_day: str, last_day: str) -> str:
    """Each day's change counts, as the backfill reports them (counts depend on the sources only)."""
    days = []
    d = as_date(first_day)
    while d <= as_date(last_day):
        days.append(d.isoformat())
        d = next_day(d)
    return "\nUNION ALL\n".join(
        f"SELECT DATE '{day}' AS day, table_name, changed_rows FROM ({count_changes_sql(day)})" for day in days)


BACKFILL_DAILY_REFRESHES_SQL = backfill_sql("2024-06-01", "2024-06-30")
