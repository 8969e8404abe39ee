"""Find benchmark passages in training documents by winnowed word fingerprints.

Every ``window`` consecutive words of a benchmark item are looked for. Of each
such window only the smallest hash of its shorter word grams is kept, on both
sides, so any shared window leaves at least one equal fingerprint. Documents and
items are joined on these fingerprints, and each match is extended to the whole
windows around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import key_filter
from reelstar.llm.scratch import materialise, text_slices
from reelstar.llm.words import ALPHANUMERIC, Words, gram_hashes, hash_words, winnow

WINDOW_WORDS = 13
#: A document counts as contaminated when at least one word in this many is hit.
HIT_SHARE = 20

_SEEDS = "array<struct<gram: bigint, span: int, first: int, windows: array<bigint>>>"


def _winnow(words: Words, span: int, outside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints that catch every ``span`` words: position, gram hash and the windows around it.

    The windows are those that contain the gram, in order of their start; one
    that leaves the text is replaced by ``outside``.
    """
    gram = (span + 2) // 2
    choices = span - gram + 1
    grams, windows = gram_hashes(words, gram), gram_hashes(words, span)
    inside = words.room(span)[:len(windows)]
    chosen = winnow(grams, inside, choices)
    around = chosen[:, None] + np.arange(1 - choices, 1)
    real = (around >= 0) & (around < len(windows))
    around = np.where(real, around, 0)
    text = np.searchsorted(words.bounds, chosen, "right")[:, None]
    real &= np.searchsorted(words.bounds, around, "right") == text
    real &= inside[around] if len(inside) else False
    return chosen, grams[chosen], np.where(real, windows[around] if len(windows) else 0, np.uint64(outside))


def _fingerprints(rows: DataFrame, id_type: str, spans: list[int] | None, window: int,
                  known: np.ndarray | None) -> DataFrame:
    """Word count and fingerprints of every text; items (``spans`` null) use the span that fits them."""
    outside = 1 if spans is None else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            words = hash_words(part.column(1), ALPHANUMERIC)
            counts = np.diff(words.bounds)
            fits = np.minimum(counts, window)
            found = []
            for span in spans if spans is not None else np.unique(fits[fits > 0]).tolist():
                at, grams, windows = _winnow(words, span, outside)
                text = np.searchsorted(words.bounds, at, "right") - 1
                keep = fits[text] == span if known is None else key_filter.may_contain(known, grams)
                found.append((text[keep], at[keep], grams[keep], np.full(keep.sum(), span), windows[keep]))
            text = np.concatenate([np.empty(0, np.int64), *(x[0] for x in found)])
            order = np.argsort(text, kind="stable")
            at, grams, span = (np.concatenate([np.empty(0, np.int64), *(x[i].view(np.int64) for x in found)])[order]
                               for i in (1, 2, 3))
            lists = [row for x in found for row in x[4].view(np.int64).tolist()]
            first = at - words.bounds[text[order]] - (span - (span + 2) // 2)
            seeds = pa.StructArray.from_arrays(
                [pa.array(grams), pa.array(span, pa.int32()), pa.array(first, pa.int32()),
                 pa.array([lists[i] for i in order], pa.list_(pa.int64()))], names=["gram", "span", "first", "windows"])
            offsets = np.searchsorted(text[order], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), seeds)],
                names=["id", "n_words", "seeds"])

    return rows.mapInArrow(run, f"id {id_type}, n_words bigint, seeds {_SEEDS}")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, hit_share: int = HIT_SHARE,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """How much of each document also stands in a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII, compared
    without the case of A-Z. An item shorter than the window is one window; an
    item without words matches nothing. Returns a row for each document id:
    the id, n_words, n_hit (words inside a shared window), item_ids (the items
    with shared windows, sorted as text) and contaminated (n_hit * hit_share >=
    n_words, and n_hit > 0). Null and empty documents have no words and are
    clean; rows that repeat an id and text count once; items without an id
    count as hits but are not listed.
    """
    item_rows = items.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    seeds = materialise(
        _fingerprints(item_rows, "string", None, window, None)
        .select(F.col("id").alias("item_id"), F.explode("seeds").alias("seed"))
        .select("item_id", F.col("seed.gram").alias("gram"), F.col("seed.span").alias("span"),
                F.col("seed.windows").alias("item_windows")).distinct(), "benchmark-fingerprints")
    spans = sorted(row.span for row in seeds.select("span").distinct().collect())
    known = key_filter.build(seeds, "gram")

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Documents without a fingerprint keep a row; its random key spreads them over the join's tasks.
    found = (_fingerprints(rows, id_type, spans, window, known)
             .select("id", "n_words", F.explode_outer("seeds").alias("seed"))
             .select("id", "n_words", F.col("seed.first").alias("first"), F.col("seed.windows").alias("windows"),
                     F.coalesce("seed.gram", F.xxhash64("id")).alias("gram"),
                     F.coalesce("seed.span", F.lit(0)).alias("span")))
    shared = F.filter(F.transform("windows", lambda x, i: F.when(x == F.get("item_windows", i), struct_at(i))),
                      lambda hit: hit.isNotNull())
    matched = (found.join(seeds, ["gram", "span"], "left")
               .withColumn("hits", F.when(F.col("item_windows").isNotNull(), shared))
               .withColumn("hits", F.when(F.size("hits") > 0, F.col("hits"))))
    covered = F.aggregate(
        F.array_sort(F.array_distinct(F.flatten("hits"))),
        F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words")),
        lambda done, hit: F.struct(
            F.greatest(done.reach, hit["at"] + hit["span"]).alias("reach"),
            (done.words + F.greatest(F.lit(0), hit["at"] + hit["span"] - F.greatest(done.reach, hit["at"])))
            .cast("long").alias("words")),
        lambda done: done.words)
    return (matched.groupBy("id")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("hits").alias("hits"),
                 F.array_sort(F.collect_set(F.when(F.col("hits").isNotNull(), F.col("item_id")))).alias("item_ids"))
            .select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"), "item_ids")
            .withColumn("contaminated", F.expr(f"n_hit > 0 AND {int(hit_share)} * n_hit >= n_words")))


def struct_at(offset):
    """The window ``offset`` places after a fingerprint's first one, as its start and length in words."""
    return F.struct((F.col("first") + offset).alias("at"), F.col("span").alias("span"))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    flagged = find_passages(docs, items).where("contaminated").select("doc_id")
    return docs.join(materialise(flagged, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found in it."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
