"""Collapsing change extracts to one row per id.

``renter`` and ``rental`` hold one row per change, and a few rows twice.  The
current state of an id is its row with the greatest ``last_update``; rows that
tie on (id, last_update) are exact copies, so any of them will do.

The collapse is a grouped ``max_by`` over the id: partial aggregation on the
map side keeps only the newest row per id and task before the shuffle, so an
id with many versions never sends them all to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_versions(df: DataFrame, key: str, order: str = "last_update") -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` value."""
    cols = [c for c in df.columns if c != key]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return (df.groupBy(key).agg(newest.alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
            .select(*df.columns))


def before(moment: dt.datetime | dt.date | str | Column, column: str = "last_update") -> Column:
    """``column < moment``: the rows a table held just before ``moment``."""
    return F.col(column) < as_timestamp(moment)


def as_timestamp(moment: dt.datetime | dt.date | str | Column) -> Column:
    if isinstance(moment, Column):
        return moment
    if isinstance(moment, dt.datetime):
        return F.lit(moment).cast("timestamp_ntz")
    if isinstance(moment, dt.date):
        return F.lit(dt.datetime.combine(moment, dt.time())).cast("timestamp_ntz")
    return F.lit(str(moment)).cast("timestamp_ntz")


def as_of(df: DataFrame, key: str | None, moment) -> DataFrame:
    """The table as it stood just before ``moment``.

    For a change extract (``key`` given) that is each id's newest row with
    ``last_update`` before ``moment``; for other tables, the rows changed
    before it.
    """
    earlier = df.where(before(moment))
    return current_versions(earlier, key) if key else earlier


def current_renters(renter: DataFrame) -> DataFrame:
    """The current version of every customer account."""
    return current_versions(renter, "customer_id")


def current_rentals(rental: DataFrame) -> DataFrame:
    """The current version of every rental."""
    return current_versions(rental, "rental_id")


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Each payment once: its repeated rows are exact copies."""
    return payment.dropDuplicates(["payment_id"])
