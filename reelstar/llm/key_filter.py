"""A filter of fixed size that tells which 64-bit keys cannot be in a table.

It only saves work ahead of a join: keys that are absent may pass, present ones
always do. Its size does not depend on the table, so it can go to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 22


def build(keys: DataFrame, key: str | Column, bits: int = BITS) -> np.ndarray:
    """The filter for the non-null values of a long column: ``bits / 8`` bytes."""
    slot = F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(bits))
    words = (keys.select(slot.alias("slot")).where("slot IS NOT NULL")
             .groupBy(F.expr("slot DIV 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("mask"))
             .toPandas())
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy().astype(np.int64).view(np.uint64)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit key, false if it is surely absent."""
    slots = keys.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0
