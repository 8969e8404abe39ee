"""Surrogate keys: dense, ordered by the natural key, without one big task.

A global ``row_number()`` funnels every row through one task.  Instead the rows
are range-partitioned and sorted on the natural key, tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in
the partition in the low bits) and checkpointed so the tags cannot change on a
retry.  One small aggregate then counts rows per partition; a running sum over
those counts on the driver (one row per partition, so its size is bounded by
the partition count, not the data) gives each partition its offset, broadcast
back to the rows.  The result equals ``row_number() OVER (ORDER BY natural key)`` and does
not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def assign_surrogate_keys(df: DataFrame, key: str, order_by: list[str] | tuple[str, ...],
                          start: int | Column = 0) -> DataFrame:
    """Add ``key`` = ``start`` + 1, 2, ... in ``order_by`` order (ties must not occur).

    ``start`` continues an existing sequence: pass the largest key already
    given so that new rows land above it.  Without ``order_by`` the rows are
    numbered where they are, in any order, which moves none of them.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    start_col = start if isinstance(start, Column) else F.lit(start)
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    tagged = placed.withColumn("_row_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_tag"), 33)
    # One row per partition: bounded by the partition count, not the data.
    counts = sorted(tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).collect())
    offsets_rows, total = [], 0
    for row in counts:
        offsets_rows.append((row["_part"], total))
        total += row["_rows"]
    offsets = df.sparkSession.createDataFrame(offsets_rows, "_part bigint, _offset bigint")
    keyed = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_row_tag").bitwiseAND(F.lit(_LOW_BITS))
    new_key = (start_col.cast("bigint") + F.col("_offset") + position + F.lit(1)).alias(key)
    return keyed.select(new_key, *[F.col(c) for c in df.columns])
