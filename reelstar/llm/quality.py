"""A text quality classifier learned from trusted texts and unlabelled ones.

There is no list of bad texts to learn from: the unlabelled texts are a mixture
of good and bad ones. The share of good ones among them is estimated first, and
then the non-negative unbiased risk of positive-unlabelled learning is minimised.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.scratch import text_slices
from reelstar.llm.words import SPACED, Words, gram_hashes, hash_words, text_bytes

#: At most this many trusted and as many unlabelled texts are learned from.
SAMPLE_TEXTS = 8_000
#: Kinds of bytes whose pairs are counted; a last kind holds all other bytes.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r\t", b".", b",",
         b"!?", b"'\"`", b"-_", b"|", b"$%&*#@~^+=", b"()[]{}", b"<>/\\", b":;", bytes(range(128, 256)))
FEATURES = (len(KINDS) + 1) ** 2 + 4


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.int64)
    for kind, members in enumerate(KINDS):
        table[list(members)] = kind
    return table


_KIND = _kind_table()


def _distinct_share(words: Words, size: int) -> np.ndarray:
    """For each text, its distinct grams of ``size`` words over all of them (1 without any)."""
    grams = gram_hashes(words, size)
    inside = words.room(size)[:len(grams)]
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[:len(grams)][inside]
    grams = grams[inside]
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    total = np.bincount(text, minlength=len(words.bounds) - 1)
    return np.where(total > 0, np.bincount(text[new], minlength=len(total)) / np.maximum(total, 1), 1)


def features(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each whole text: how its kinds of characters follow each other, and how it repeats."""
    data, offsets = text_bytes(texts)
    kinds, n = _KIND[data], len(KINDS) + 1
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    same = text[1:] == text[:-1]
    pairs = np.bincount((text[1:] * n * n + kinds[:-1] * n + kinds[1:])[same], minlength=len(texts) * n * n)
    pairs = np.sqrt(pairs.reshape(len(texts), n * n) / np.maximum(1, np.diff(offsets) - 1)[:, None])
    words = hash_words(texts, SPACED)
    counts = np.diff(words.bounds)
    again = np.concatenate([[0], np.cumsum(words.hashes[1:] == words.hashes[:-1])])
    last = np.minimum(np.maximum(words.bounds[1:] - 1, words.bounds[:-1]), len(again) - 1)
    repeated = (again[last] - again[np.minimum(words.bounds[:-1], len(again) - 1)]) / np.maximum(1, counts)
    mean = np.log1p(np.diff(offsets) / np.maximum(1, counts))
    return np.column_stack([pairs, repeated, mean, _distinct_share(words, 1), _distinct_share(words, 3)]).astype(np.float32)


class QualityModel(NamedTuple):
    """A linear score over standardised features, and the estimated share of good texts."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; good texts score higher."""
        z = np.clip((rows - self.centre) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def estimate_prior(trusted: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in a mixture, from scores that rank good texts high.

    Where only good texts score, the mixture holds ``prior`` times the share of
    trusted texts found there; elsewhere it holds more. So the lowest ratio over
    all thresholds that leave enough texts is the estimate.
    """
    cuts = np.quantile(trusted, np.linspace(0.02, 0.3, 15))
    ratios = [(mixed >= cut).mean() / max((trusted >= cut).mean(), 1e-9) for cut in cuts]
    return float(np.clip(min(ratios), 0.05, 0.99))


def _descend(trusted: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int, rate: float,
             decay: float, seed: int) -> tuple[np.ndarray, float]:
    """Adam on the logistic risk; without a prior it only tells trusted texts from the mixture."""
    random = np.random.default_rng(seed)
    params = np.zeros(trusted.shape[1] + 1)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        p = trusted[random.integers(0, len(trusted), 1024)]
        u = mixed[random.integers(0, len(mixed), 1024)]
        zp, zu = p @ params[:-1] + params[-1], u @ params[:-1] + params[-1]
        # Derivatives of the loss of calling trusted texts bad, trusted texts good and mixed texts good.
        good, p_bad, u_bad = -_sigmoid(-zp) / len(p), _sigmoid(zp) / len(p), _sigmoid(zu) / len(u)
        if prior is None:
            dp, du = good, u_bad
        elif np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean() >= 0:
            dp, du = prior * (good - p_bad), u_bad
        else:  # the estimated risk on bad texts fell below zero: undo the overfitting
            dp, du = prior * p_bad, -u_bad
        slope = np.append(dp @ p + du @ u + decay * params[:-1], dp.sum() + du.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return params[:-1], float(params[-1])


def fit(trusted: np.ndarray, mixed: np.ndarray, steps: int = 1500, rate: float = 0.01, decay: float = 1e-4,
        seed: int = 7) -> QualityModel:
    """Learn from the features of trusted texts and of an unlabelled mixture.

    Without any text on one side there is nothing to tell apart, and every text
    scores 1.
    """
    if not len(trusted) or not len(mixed):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 50.0, 1.0)
    both = np.concatenate([trusted, mixed]).astype(np.float64)
    centre, scale = both.mean(0), both.std(0) + 0.01
    p, u = (np.clip((rows - centre) / scale, -8, 8) for rows in (trusted, mixed))
    weights, bias = _descend(p, u, None, steps // 3, rate, decay, seed)
    prior = estimate_prior(p @ weights + bias, u @ weights + bias)
    return QualityModel(centre, scale, *_descend(p, u, prior, steps, rate, decay, seed), prior)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _features_of(docs: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([row.tobytes() for row in features(part.column(1))], pa.binary())],
                names=["id", "row"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(run, "id long, row binary").toPandas().sort_values(["id", "row"])
    return np.frombuffer(b"".join(found["row"]), np.float32).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit the classifier on texts whose id is not held out.

    At most ``sample`` trusted texts (label 1) and ``sample`` texts of any kind
    are used, drawn by a hash of their id; no other label is looked at. Null
    texts count as empty ones.
    """
    def drawn(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids.where(~held_out(F.col(id_col))).distinct()
                           .orderBy(F.xxhash64(id_col), id_col).limit(sample))

    known = docs.select(id_col)
    trusted = drawn(labels.where(F.col(label_col) == 1).select(id_col).join(known, id_col, "left_semi"))
    return fit(_features_of(docs.join(trusted, id_col, "left_semi"), id_col, text_col),
               _features_of(docs.join(drawn(known), id_col, "left_semi"), id_col, text_col))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, score (0 to 1) and predicted (1 from 0.5 on) for every row, from its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            scores = shared.value.score(features(part.column(1)).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[id_col, "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double, predicted int")


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows whose text scores 0.5 or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, at)):
            yield part.filter(pa.array(shared.value.score(features(part.column(at)).astype(np.float64)) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with a mark on those whose label was never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
