"""Rank documents for many queries at once by weighted word matches.

Queries of one set share many words. Sums of word scores that several queries
need are found first, as pairs of words, then pairs of such pairs, and so on.
For each batch of documents every shared sum is computed once, and the queries
add up the sums they share.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm import key_filter
from reelstar.llm.scratch import materialise, text_slices
from reelstar.llm.words import ALPHANUMERIC, hash_words

#: About so many queries are planned and scored together.
QUERIES_PER_BLOCK = 500
#: Bytes of running sums held for one batch of documents.
SUM_BYTES = 64_000_000
#: The best documents are first chosen in so many parts.
PARTS = 64


def _word_counts(rows: DataFrame, id_type: str, known: np.ndarray | None) -> DataFrame:
    """Per text: its length in words, and its distinct words (those in the filter ``known``) with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            words = hash_words(part.column(1), ALPHANUMERIC)
            text = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
            keep = slice(None) if known is None else key_filter.may_contain(known, words.hashes)
            text, found = text[keep], words.hashes[keep].view(np.int64)
            order = np.lexsort((found, text))
            text, found = text[order], found[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
            firsts = np.flatnonzero(new)
            offsets = pa.array(np.searchsorted(text[firsts], np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(words.bounds), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(found[firsts])),
                 pa.ListArray.from_arrays(offsets, pa.array(np.diff(firsts, append=len(text)), pa.int64()))],
                names=["id", "n_words", "words", "counts"])

    return rows.mapInArrow(run, f"id {id_type}, n_words bigint, words array<bigint>, counts array<bigint>")


class SharedSums(NamedTuple):
    """How to get the sum of each query's words with few additions.

    Sums 0 to ``words`` - 1 are single words; sum ``words`` + i adds the two
    sums of ``pairs[i]``; query i adds the sums ``parts[i]``.
    """

    words: int
    pairs: list[tuple[int, int]]
    parts: list[list[int]]


def share_sums(queries: Sequence[Sequence[int]], words: int) -> SharedSums:
    """Find sums that several queries need; a word may stand in a query more than once.

    Each query is put in order of how many queries use its words, so common words
    are neighbours in all of them. Neighbours that at least two queries have are
    replaced by their sum, until none are left.
    """
    uses = Counter(word for query in queries for word in set(query))
    rows = [sorted(query, key=lambda word: (-uses[word], word)) for query in queries]
    pairs: list[tuple[int, int]] = []
    while True:
        shared = Counter(pair for row in rows for pair in set(zip(row, row[1:])))
        made: dict[tuple[int, int], int] = {}
        for number, row in enumerate(rows):
            at, shorter = 0, []
            while at < len(row):
                pair = tuple(row[at:at + 2])
                if shared[pair] > 1:
                    shorter.append(made.setdefault(pair, words + len(pairs) + len(made)))
                    at += 2
                else:
                    shorter.append(row[at])
                    at += 1
            rows[number] = shorter
        if not made:
            return SharedSums(words, pairs, rows)
        pairs += made


def total(plan: SharedSums, values: np.ndarray) -> np.ndarray:
    """Each query's sum over its words, given a row of values for each word; exact for integers."""
    sums = np.empty((plan.words + len(plan.pairs), values.shape[1]), values.dtype)
    sums[:plan.words] = values
    for made, (left, right) in enumerate(plan.pairs, plan.words):
        np.add(sums[left], sums[right], out=sums[made])
    return np.stack([sums[parts].sum(0) for parts in plan.parts])


class _Block(NamedTuple):
    """A block of queries with the weights of its words (sorted) and its plan."""

    ids: list
    words: np.ndarray
    weights: np.ndarray
    plan: SharedSums


def _planned(batch: pa.Table) -> pa.Table:
    """One row with the plan of a block of queries."""
    lists, counts = batch["words"].to_pylist(), batch["counts"].to_pylist()
    words = sorted({word for row in lists for word in row})
    number = {word: i for i, word in enumerate(words)}
    plan = share_sums([[number[word] for word, n in zip(*row) for _ in range(n)] for row in zip(lists, counts)], len(words))
    long_lists = pa.list_(pa.list_(pa.int64()))
    return pa.table({"block": pa.array([batch["block"][0].as_py()], pa.int64()),
                     "ids": pa.array([batch["id"].to_pylist()], pa.list_(batch.schema.field("id").type)),
                     "words": pa.array([words], pa.list_(pa.int64())),
                     "pairs": pa.array([plan.pairs], long_lists), "parts": pa.array([plan.parts], long_lists)})


def _blocks(asked: DataFrame, found: DataFrame, n_docs: int, query_type: str) -> Iterator[_Block]:
    """Plan the queries in blocks of bounded size, and weigh their words by how few documents have them."""
    blocks = -(-asked.count() // QUERIES_PER_BLOCK)
    if not blocks or not n_docs:
        return
    plans = materialise(
        asked.withColumn("block", F.pmod(F.xxhash64("id", "words"), F.lit(blocks))).groupBy("block").applyInArrow(
            _planned, f"block bigint, ids array<{query_type}>, words array<bigint>, pairs array<array<bigint>>, parts array<array<bigint>>"),
        "query-plans")
    holders = found.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    holders = materialise(plans.select("block", F.explode("words").alias("word")).join(holders, "word")
                          .groupBy("block").agg(F.collect_list(F.struct("word", "n")).alias("holders")), "word-holders")
    for row in plans.join(holders, "block", "left").toLocalIterator():
        n = dict(row.holders or [])
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n.get(word, 0) + 1))) for word in row.words]
        yield _Block(row.ids, np.array(row.words), np.array(weights), SharedSums(len(row.words), row.pairs, row.parts))


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query; the smaller document wins a tie."""
    order = np.lexsort((doc, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < k]


def _score_block(found: DataFrame, block: _Block, n_docs: int, n_words: int, k: int, query_type: str) -> DataFrame:
    """The best ``k`` documents of each query among those that one task sees."""
    shared = found.sparkSession.sparkContext.broadcast(block)
    size = max(1, SUM_BYTES // (8 * (len(block.words) + len(block.plan.pairs) + len(block.ids) + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        kept = tuple(np.empty(0, np.int64) for _ in range(3))
        for part in (batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size)):
            lists = part.column(2)
            doc = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            words, counts = lists.flatten().to_numpy(), part.column(3).flatten().to_numpy()
            at = np.minimum(np.searchsorted(block.words, words), len(block.words) - 1)
            real = block.words[at] == words
            doc, at, counts = doc[real], at[real], counts[real]
            length = 25 + 75 * part.column(1).to_numpy() * n_docs // n_words
            values = np.zeros((len(block.words), part.num_rows), np.int64)
            values[at, doc] = block.weights[at] * (1_000_000_000 * counts // (1000 * counts + 8 * length[doc]))
            scores = total(block.plan, values)
            lowest = np.zeros(len(block.ids), np.int64)
            full = np.bincount(kept[0], minlength=len(lowest)) >= k
            least = np.full(len(lowest), np.iinfo(np.int64).max)
            np.minimum.at(least, kept[0], kept[2])
            lowest[full] = least[full] - 1
            query, doc = np.nonzero(scores > lowest[:, None])
            kept = tuple(np.concatenate(both) for both in
                         zip(kept, (query, part.column(0).to_numpy()[doc], scores[query, doc])))
            best = _best(*kept, k)
            kept = tuple(column[best] for column in kept)
        ids = pa.array(block.ids).take(pa.array(kept[0]))
        yield pa.RecordBatch.from_arrays([ids, pa.array(kept[1]), pa.array(kept[2])], names=["query", "id", "score"])

    return found.mapInArrow(run, f"query {query_type}, id bigint, score bigint")


def _ranked(rows: DataFrame, within: list[str], k: int) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: the query's id, rank (from 1), the document's id and score.

    Words are runs of letters, digits and characters beyond ASCII, compared
    without the case of A-Z. A rare word weighs more, a repeated one ever less,
    and long documents count down; all scores are whole numbers, and only
    documents above 0 are listed. Equal scores are ranked by the document's id,
    an integer; documents without one are left out. Null and empty documents match nothing, and queries without words
    find nothing. A document row that is repeated is ranked as often; a repeated
    query row counts once, and queries with one id but different texts are ranked each on their own.
    """
    query_type = queries.schema[query_col].dataType.simpleString()
    asked = materialise(
        _word_counts(queries.select(F.col(query_col).alias("id"), F.col(query_text_col).alias("text")).distinct(), query_type, None)
        .where("n_words > 0"), "queries")
    known = key_filter.build(asked.select(F.explode("words").alias("word")), "word")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    found = materialise(_word_counts(texts, "bigint", known).where("n_words > 0"), "document-words")

    n_docs, n_words = found.agg(F.count("*"), F.sum("n_words")).first()
    best = docs.sparkSession.createDataFrame([], f"query {query_type}, id bigint, score bigint")
    for block in _blocks(asked, found, n_docs, query_type):
        best = best.unionByName(materialise(_score_block(found, block, n_docs, n_words, k, query_type), "block-scores"))
    parts = _ranked(best.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS))), ["query", "part"], k)
    return _ranked(parts, ["query"], k).select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
