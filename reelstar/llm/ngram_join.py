"""Group documents whose sets of word n-grams are nearly equal.

A pair with a high Jaccard similarity must share several of its rarest n-grams,
so only a prefix of each document's set, in one global order from rare to
frequent, is compared. Where a prefix would bring many candidates, it is made
longer, and in return a partner must share as many more of its n-grams before
the whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import key_filter
from reelstar.llm.components import connected_components
from reelstar.llm.scratch import materialise, text_slices
from reelstar.llm.words import SPACED, gram_hashes, hash_words, mixed

GRAM_WORDS = 4
PERCENT = 85
#: Counters in the frequency table that orders the n-grams; its size is fixed.
COUNTERS = 1 << 20
_SLICES = 16
#: Matches that a longer prefix may ask for.
MATCHES = (1, 2, 4, 8, 16, 32)
#: Other documents in which a rare n-gram is expected, and the cost of comparing
#: one more prefix n-gram, in n-grams of a whole set that is read to verify a candidate.
RARE_PARTNERS = 0.25
PREFIX_COST = 3
#: Longs of a set's short parity sketch: each n-gram flips one bit, so two sketches
#: differ in no more bits than the sets differ in n-grams. The whole sketch has at
#: least a bit for each n-gram; folded, it gives the short one.
_PARITY = ("p0", "p1", "p2", "p3")


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words; a shorter text is one run."""
    words = hash_words(texts, SPACED)
    counts = np.diff(words.bounds)
    grams = gram_hashes(words, size)
    at = np.flatnonzero(words.room(size)[:len(grams)])
    text, grams = np.searchsorted(words.bounds, at, "right") - 1, grams[at]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            text = np.concatenate([text, short])
            grams = np.concatenate([grams, gram_hashes(words, length)[words.bounds[short]]])
    return text, grams


def _count_grams(docs: DataFrame, size: int) -> np.ndarray:
    """How often n-grams occur in all texts, added up in COUNTERS shared counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            total += np.bincount((shingles(part.column(1), size)[1] >> np.uint64(20)).astype(np.int64) % COUNTERS,
                                 minlength=COUNTERS)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_SLICES)), pa.array([x.tobytes() for x in np.split(total, _SLICES)], pa.binary())],
                names=["slice", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // _SLICES, np.int64)
        for batch in batches:
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())],
                                         names=["slice", "counts"])

    schema = "slice long, counts binary"
    slices = docs.mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    table = np.zeros(COUNTERS, np.int64)
    for row in slices:
        table.reshape(_SLICES, -1)[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return table


def _frequencies(table: np.ndarray) -> np.ndarray:
    """Estimated occurrences that stand out above what rare n-grams put into each counter."""
    usual = np.median(table)
    return np.maximum(0, table - usual - 4 * np.sqrt(usual)).astype(np.float32)


def _profiles(docs: DataFrame, size: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """For each document: its set's size and digest, its prefix, and the matches that the prefix asks for."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            text, grams = shingles(part.column(1), size)
            often = shared.value[(grams >> np.uint64(20)).astype(np.int64) % COUNTERS]
            level = np.ceil(np.log2(1 + often)).astype(np.uint64)
            order = np.lexsort(((level << np.uint64(58)) | (grams >> np.uint64(6)), text))
            text, grams, often = text[order], grams[order], often[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
            text, grams, often = text[new], grams[new], often[new]
            starts = np.searchsorted(text, np.arange(part.num_rows + 1))
            counts = np.diff(starts)
            met = np.concatenate([[0], np.cumsum(often + RARE_PARTNERS, dtype=np.float64)])
            spare, needed = counts - -(-counts * percent // 100), -(-counts * percent // 100)
            matches, least = np.minimum(counts, 1), np.full(len(counts), np.inf)
            for wanted in MATCHES:
                # Whoever shares ``wanted`` n-grams of the prefix is met so many times.
                candidates = (met[np.minimum(starts[:-1] + spare + wanted, starts[1:])] - met[starts[:-1]]) / wanted
                price = PREFIX_COST * (spare + wanted) + candidates * 2 * counts
                better = (price < least) & (wanted <= needed)
                matches[better], least[better] = wanted, price[better]
            prefix = np.arange(len(text)) - starts[text] < (spare + matches)[text]
            ends = np.concatenate([[0], np.cumsum(prefix)])[starts].astype(np.int32)
            sums = [np.concatenate([[0], np.cumsum(values)]).astype(np.uint64)
                    for values in (grams, mixed(grams ^ np.uint64(0x5DEECE66D)))]
            lengths = len(_PARITY) << np.ceil(np.log2(np.maximum(1, counts / (64 * len(_PARITY))))).astype(np.int64)
            begins = np.concatenate([[0], np.cumsum(lengths)])
            slots = 64 * begins[text] + (grams & (64 * lengths[text] - 1).astype(np.uint64)).astype(np.int64)
            odd = np.bincount(slots, minlength=64 * begins[-1]).astype(np.uint8) & 1
            sketch = np.packbits(odd, bitorder="little").view(np.int64)
            parity = np.bitwise_xor.reduceat(sketch.reshape(-1, len(_PARITY)), begins[:-1] // len(_PARITY))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), *(pa.array(column) for column in parity.T.copy()),
                 pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(sketch)),
                 *(pa.array((total[starts[1:]] - total[starts[:-1]]).view(np.int64)) for total in sums),
                 pa.array(matches, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[prefix].view(np.int64)))],
                names=["id", "n_shingles", *_PARITY, "sketch", "digest_a", "digest_b", "matches", "prefix"])

    parities = ", ".join(f"{name} long" for name in _PARITY)
    return docs.mapInArrow(
        run, f"id long, n_shingles long, {parities}, sketch array<long>, digest_a long, digest_b long, matches int, prefix array<long>")


def _may_be_similar(a: str, b: str, percent: int) -> str:
    """False only for sets that differ too much, judged by their sizes and short sketches."""
    differ = " + ".join(f"bit_count({a}{name} ^ {b}{name})" for name in _PARITY)
    return (f"100 * least({a}n, {b}n) >= {percent} * greatest({a}n, {b}n) "
            f"AND (100 + {percent}) * ({differ}) <= (100 - {percent}) * ({a}n + {b}n)")


def _not_too_different(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose whole sketches differ too much.

    A short sketch tells little of a long text, and reading its whole set costs most.
    """
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.struct("n_shingles", "sketch").alias(f"of_{side}")), side)
    # The longer sketch is folded to the length of the shorter one.
    differ = ("aggregate(transform(low.sketch, (x, i) -> bit_count(aggregate(sequence(i, size(high.sketch) - 1, size(low.sketch)), x, "
              "(bits, j) -> bits ^ high.sketch[j]))), 0, (total, bits) -> total + bits)")
    return (pairs.selectExpr("a", "b", "least(of_a, of_b) AS low", "greatest(of_a, of_b) AS high")
            .where(f"(100 + {percent}) * {differ} <= (100 - {percent}) * (low.n_shingles + high.n_shingles)")
            .select("a", "b").distinct())


def _similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter.build(ids, F.xxhash64("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = key_filter.may_contain(wanted.value, batch.column(2).to_numpy())
            for part in text_slices(batch.filter(pa.array(keep)), 1):
                text, grams = shingles(part.column(1), size)
                order = np.lexsort((grams, text))
                text, grams = text[order], grams[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
                offsets = np.searchsorted(text[new], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[new].view(np.int64)))],
                    names=["id", "grams"])

    sets = docs.withColumn("key", F.xxhash64("id")).mapInArrow(run, "id long, grams array<long>")
    sets = materialise(sets.join(ids, "id", "left_semi").dropDuplicates(["id"]), "ngram-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b")
            .withColumn("common", F.size(F.array_intersect("grams_a", "grams_b"))))
    return both.where(f"100 * common >= {percent} * (size(grams_a) + size(grams_b) - common)").select("a", "b")


def group_similar(docs: DataFrame, gram_words: int = GRAM_WORDS, percent: int = PERCENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents linked, directly or through others, by similar sets of word n-grams.

    Words end at ASCII white space and are compared without the case of A-Z. A
    text shorter than ``gram_words`` words is one n-gram; a null text or one
    without words is linked with nothing. Two documents link when ``percent`` of
    the n-grams found in either are in both. Returns a row for each document:
    the id, n_shingles and component_id, the least id of its group (its own if
    it has no links). Ids must be long; rows that repeat an id are one node.

    Equal sets are collapsed before any pairs are made. A first pass compares
    the documents that share an n-gram of their prefixes with the most central
    one of them only; a second one compares all remaining pairs across the
    groups found so far. So links inside a large group of near copies are not
    spelled out, and none between groups is lost.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    full = _profiles(rows, gram_words, percent, _frequencies(_count_grams(rows, gram_words)))
    profiles = materialise(full.drop("matches", "prefix"), "profiles")
    key = ["n_shingles", "digest_a", "digest_b"]
    classes = materialise(profiles.where("n_shingles > 0").groupBy(*key)
                          .agg(F.min("id").alias("id"), *(F.min(name).alias(name) for name in (*_PARITY, "sketch"))), "ngram-classes")

    # Prefix n-grams that several documents have, each with what is needed to compare its documents.
    posts = (full.where("n_shingles > 0").groupBy(*key).agg(F.min(F.struct("id", "matches", "prefix")).alias("first"))
             .select(F.explode("first.prefix").alias("gram"), "first.id", F.col("n_shingles").alias("n"), "first.matches"))
    posts = materialise(posts.selectExpr("*", "count(*) OVER (PARTITION BY gram) AS documents").where("documents > 1")
                        .drop("documents"), "shared-ngrams")
    central = posts.groupBy("id").agg(F.count("*").alias("shared")).join(classes.select("id", *_PARITY), "id")
    posts = materialise(posts.join(central, "id"), "posts")

    # The document that shares most is the likeliest to link with the others of a list.
    hub = f"first_value(struct(id, n, {', '.join(_PARITY)})) OVER (PARTITION BY gram ORDER BY shared DESC, id) AS hub"
    near = (posts.selectExpr("id", "n", *_PARITY, hub).where("id != hub.id").where(_may_be_similar("", "hub.", percent))
            .select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct())
    near = materialise(_not_too_different(near, classes, percent), "near-pairs")
    links = materialise(_similar(near, rows, gram_words, percent), "similar")
    groups = connected_components(links)

    # All other pairs with enough shared n-grams, but only across groups.
    posts = posts.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_grams = posts.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    posts = materialise(posts.join(open_grams.select("gram"), "gram", "left_semi"), "open-ngrams")
    left, right = (posts.select("gram", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "matches", "component", *_PARITY)))
                   for side in "ab")
    across = (left.join(right, (left.gram == right.gram) & F.expr(
        f"a_component != b_component AND a_id < b_id AND {_may_be_similar('a_', 'b_', percent)}"))
        .groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
        .agg(F.count("*").alias("found"), F.min(F.least("a_matches", "b_matches")).alias("matches"))
        .where("found >= matches").select("a", "b"))
    across = materialise(_not_too_different(across, classes, percent), "across-pairs")
    more = _similar(across, rows, gram_words, percent)
    groups = materialise(connected_components(groups.selectExpr("id AS a", "component AS b").unionByName(more)), "groups")

    named = (classes.select(*key, "id").join(groups, "id", "left")
             .select(*key, F.coalesce("component", "id").alias("component_id")))
    return (profiles.select("id", *key).distinct().join(named, key, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def one_of_each_group(docs: DataFrame, gram_words: int = GRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents with the least id of their group, with all their columns."""
    copies = group_similar(docs, gram_words, percent).where("component_id != doc_id").select("doc_id")
    return docs.join(materialise(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document among all documents with nearly the same four-word runs."""
    return group_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
