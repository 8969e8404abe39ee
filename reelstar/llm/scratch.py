"""Intermediate tables in the shared scratch folder, and bounded batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from reelstar.session import scratch_path


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    The table outlives lost executors, later steps do not recompute it, and its
    measured size lets Spark choose between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: int, limit: int = 2_000_000, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each piece holds about ``limit`` bytes of one text column, and at most ``rows`` rows.

    A row is never cut: a longer text makes a piece of its own.
    """
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > limit or row - start == rows:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)
