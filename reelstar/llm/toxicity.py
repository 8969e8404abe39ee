"""A toxicity classifier over words compared by their common subsequences.

Insults are often written with gaps or with characters put in between. So words
are compared by the runs of three characters they have in common, in order but
not always side by side; wider runs count less. A support vector machine on
this kernel is fitted through a few hundred landmark words, and then folded
into one weight for each run, so that long texts are scored without comparing
words with landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.scratch import text_slices
from reelstar.llm.words import text_bytes

#: Words are learned from at most this many toxic and as many clean texts, of at most so many bytes.
WORD_TEXTS, WORD_TEXT_BYTES = 3_000, 5_000
#: How word scores make a text toxic is learned from at most this many labelled texts of any length.
SCORED_TEXTS = 12_000
#: Landmark words of the kernel.
LANDMARKS = 400
#: Three characters lie at most so far apart; each character in between counts as this factor.
SPAN, DECAY = 5, 0.6

_SYMBOLS = 64
_GAPS = [(first, first + second) for first in range(1, SPAN) for second in range(1, SPAN + 1 - first)]


def _symbol_table() -> np.ndarray:
    """For each byte: 0 white space, 1-26 letters, 27 digits, from 32 on characters beyond ASCII, 255 skipped."""
    table = np.full(256, 255, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[48:58] = 27
    table[128:192] = 32 + np.arange(64) % 32
    return table


_SYMBOL = _symbol_table()


class Spelling(NamedTuple):
    """Words of texts as symbols, each word after a 0 and before the next one."""

    symbols: np.ndarray
    begins: np.ndarray  # the 0 ahead of each word
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]


def spell(texts: pa.Array) -> Spelling:
    """Words in lower case without punctuation; letters that stand alone in a row are joined to a word."""
    data, offsets = text_bytes(texts)
    symbols = _SYMBOL[data]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.arange(len(texts))
    symbols, text = np.insert(symbols, offsets[:-1], 0), np.insert(text, offsets[:-1], at)
    keep = symbols != 255
    symbols, text = symbols[keep], text[keep]
    new = np.diff(text, prepend=-1) > 0
    keep = (symbols > 0) | new
    keep[:-1] |= symbols[1:] > 0
    symbols, text, new = np.append(symbols[keep], 0), text[keep], np.append(new[keep], True)
    gap = symbols == 0
    alone = np.zeros(len(gap), bool)
    alone[2:-2] = gap[2:-2] & gap[:-4] & gap[4:] & ~new[2:-2]
    symbols, text = symbols[~alone], text[~alone[:-1]]
    begins = np.flatnonzero((symbols[:-1] == 0) & (symbols[1:] > 0))
    return Spelling(symbols, begins, np.searchsorted(text[begins], np.arange(len(texts) + 1)))


def _runs(spelling: Spelling) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Every run of three symbols within a word: where it starts, its number and its weight."""
    symbols = spelling.symbols.astype(np.int32)
    zeros = np.flatnonzero(symbols == 0)
    end = zeros[np.minimum(np.searchsorted(zeros, np.arange(len(symbols)), "right"), len(zeros) - 1)]
    room = end - np.arange(len(symbols))
    for middle, last in _GAPS:
        start = np.flatnonzero(room >= last)
        yield start, (symbols[start] * _SYMBOLS + symbols[start + middle]) * _SYMBOLS + symbols[start + last], DECAY ** (last - 2)


def _lengths(spelling: Spelling) -> np.ndarray:
    """What the norm of each word in the kernel's space is if no run repeats."""
    size = np.diff(spelling.begins, append=len(spelling.symbols) - 1)
    return np.sqrt(sum(np.maximum(size + 1 - last, 0) * DECAY ** (2 * last - 4) for _, last in _GAPS) + 1e-9)


def word_scores(spelling: Spelling, weights: np.ndarray) -> np.ndarray:
    """For each word, the sum of its runs' weights over its norm."""
    sums = np.zeros(len(spelling.symbols))
    for start, run, weight in _runs(spelling):
        sums[start] += weight * weights[run]
    if not len(spelling.begins):
        return np.empty(0)
    return np.add.reduceat(sums, spelling.begins) / _lengths(spelling)


def _word_list(spelling: Spelling) -> np.ndarray:
    """The symbols of each word as bytes, without the gaps around it."""
    ends = np.append(spelling.begins[1:], len(spelling.symbols) - 1)
    raw = spelling.symbols.astype(np.uint8).tobytes()
    return np.array([raw[a + 1:b].strip(b"\0") for a, b in zip(spelling.begins.tolist(), ends.tolist())], object)


def _spelled(words: list[bytes]) -> Spelling:
    symbols = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
    begins = np.flatnonzero(symbols == 0)[:-1]
    return Spelling(symbols, begins, np.array([0, len(begins)]))


class Kernel:
    """Words as points whose inner products come near the kernel (the Nyström method)."""

    def __init__(self, landmarks: list[bytes]):
        spelling = _spelled(landmarks)
        found = [(np.searchsorted(spelling.begins, start, "right") - 1, run, np.full(len(run), weight))
                 for start, run, weight in _runs(spelling)]
        word, run, weight = (np.concatenate(parts) for parts in zip(*found))
        self.runs, at = np.unique(run, return_inverse=True)
        self.table = np.zeros((len(self.runs) + 1, len(landmarks)), np.float32)
        np.add.at(self.table, (at, word), weight / _lengths(spelling)[word])
        values, vectors = np.linalg.eigh(self.compare(landmarks).astype(np.float64))
        strong = values > 1e-6 * values[-1]
        self.to_points = vectors[:, strong] / np.sqrt(values[strong])

    def compare(self, words: list[bytes]) -> np.ndarray:
        """The kernel of each word with each landmark."""
        spelling = _spelled(words)
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        for start, run, weight in _runs(spelling):
            at = np.searchsorted(self.runs, run)
            at[self.runs[np.minimum(at, len(self.runs) - 1)] != run] = len(self.runs)
            known = at < len(self.runs)
            word = np.searchsorted(spelling.begins, start[known], "right") - 1
            first = np.flatnonzero(np.diff(word, prepend=-1))
            for low in range(0, len(first), 4096):
                piece = first[low:low + 4096]
                high = first[low + 4096] if low + 4096 < len(first) else len(word)
                out[word[piece]] += weight * np.add.reduceat(self.table[at[known][piece[0]:high]], piece - piece[0])
        return out / _lengths(spelling)[:, None]

    def points(self, words: list[bytes]) -> np.ndarray:
        return self.compare(words) @ self.to_points

    def fold(self, direction: np.ndarray) -> np.ndarray:
        """One weight for each run, so that a word's score is its point times ``direction``."""
        weights = np.zeros(_SYMBOLS ** 3, np.float32)
        weights[self.runs] = self.table[:-1] @ (self.to_points @ direction)
        return weights


def _highest(text: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores of each text."""
    order = np.lexsort((-score, text))
    starts = np.flatnonzero(np.diff(text[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order))) < n]


def _separate(points: np.ndarray, toxic: np.ndarray, clean: np.ndarray, cost: float) -> np.ndarray:
    """Direction and bias of a support vector machine with squared hinge loss, by Newton steps.

    A word counts ``toxic`` times as an example of one class and ``clean`` times of the other.
    """
    rows = np.hstack([points, np.ones((len(points), 1))])
    rows, sign = np.vstack([rows, rows]), np.repeat([1.0, -1.0], len(rows))
    times = cost * np.concatenate([toxic, clean])
    found = np.zeros(rows.shape[1])
    for _ in range(30):
        short = (times > 0) & (sign * (rows @ found) < 1)
        pull = rows[short].T * times[short]
        step = np.linalg.solve(pull @ rows[short] + np.eye(len(found)), found - pull @ (sign[short] - rows[short] @ found))
        found = found - step
        if np.abs(step).max() < 1e-4:
            break
    return found


def learn_words(toxic: pa.Array, clean: pa.Array, landmarks: int = LANDMARKS, rounds: int = 4, cost: float = 10.0,
                seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights of runs and a bias: words that make a text toxic score above 0.

    Most words of a toxic text are harmless. So in each round the words of every
    text that look worst so far are taken as examples; of toxic texts only
    such that clean ones hold clearly less often.
    """
    spelling = spell(pa.concat_arrays([toxic.cast(pa.large_string()), clean.cast(pa.large_string())]))
    words, at = np.unique(_word_list(spelling), return_inverse=True)
    pairs = np.unique(np.repeat(np.arange(len(toxic) + len(clean)), np.diff(spelling.bounds)) * len(words) + at)
    text, at = pairs // len(words), pairs % len(words)
    bad = text < len(toxic)
    in_toxic, in_clean = (np.bincount(at[side], minlength=len(words)) + 0.5 for side in (bad, ~bad))
    surplus = np.log(in_toxic / in_clean * (len(clean) + 1) / (len(toxic) + 1)) / np.sqrt(1 / in_toxic + 1 / in_clean)
    order = np.argsort(-surplus, kind="stable")
    chosen = np.union1d(order[:landmarks // 2], np.random.default_rng(seed).permutation(len(words))[:landmarks // 2])
    kernel, every, score = Kernel(list(words[chosen])), _spelled(list(words)), surplus
    for _ in range(rounds):
        worst = _highest(text, score[at], 4)
        accused = worst[bad[worst] & (surplus[at[worst]] > 2)]
        times = [np.bincount(at[side], minlength=len(words)) for side in (accused, worst[~bad[worst]])]
        used = np.flatnonzero(times[0] + times[1])
        found = _separate(kernel.points(list(words[used])), times[0][used], times[1][used], cost)
        weights = kernel.fold(found[:-1])
        score = word_scores(every, weights) + found[-1]
    return weights, float(found[-1])


def evidence(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """For each whole text: its worst word, how many words are bad, and how long it is."""
    spelling = spell(texts)
    scores = np.append(word_scores(spelling, weights) + bias, -2.0)
    count = np.diff(spelling.bounds)
    filled = count > 0
    worst, badness = np.full(len(count), -2.0), np.zeros(len(count))
    if filled.any():
        firsts = spelling.bounds[:-1][filled]
        worst[filled] = np.maximum.reduceat(scores, firsts)
        badness[filled] = np.add.reduceat(np.clip(scores, 0, 1), firsts)
    return np.column_stack([worst, np.clip(worst, -1, 0.2), badness, np.log1p(badness), badness / np.maximum(1, count),
                            np.log1p(count), np.ones(len(count))])


class ToxicityModel(NamedTuple):
    """Weights of runs with the bias of a word's score, and how the evidence of a text adds up."""

    runs: np.ndarray
    bias: float
    evidence: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; toxic texts score higher."""
        if not len(self.evidence):
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(evidence(texts, self.runs, self.bias) @ self.evidence, -50, 50)))


def _logistic(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on the columns of ``rows``, the last of which is constant."""
    scale = np.append(rows[:, :-1].std(0) + 1e-9, 1)
    centre = np.append(rows[:, :-1].mean(0), 0)
    rows, found = (rows - centre) / scale, np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -50, 50)))
        found += np.linalg.solve((rows.T * (chance * (1 - chance) + 1e-9)) @ rows + np.eye(len(found)),
                                 rows.T @ (toxic - chance) - found)
    found = found / scale
    found[-1] -= centre @ found
    return found


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, word_texts: int = WORD_TEXTS, scored_texts: int = SCORED_TEXTS,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the classifier on labelled texts whose id is not held out, drawn by a hash of their id.

    Without toxic or without clean words to learn from, every text scores 0. An
    id with several labels is toxic if one of them is 1; null labels do not count.
    """
    marked = (labels.where(F.col(label_col).isNotNull() & ~held_out(F.col(id_col))).groupBy(F.col(id_col).alias("id"))
              .agg(F.max(label_col).cast("int").alias("toxic")))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def drawn(value: int) -> pa.Array:
        short = texts.where(F.octet_length("text") <= WORD_TEXT_BYTES)
        ids = (marked.where(F.col("toxic") == value).join(short.select("id"), "id", "left_semi").select("id")
               .orderBy(F.xxhash64("id"), "id").limit(word_texts))
        return pa.array(sorted(row.text for row in short.join(F.broadcast(ids), "id").select("text").collect()), pa.large_string())

    toxic, clean = drawn(1), drawn(0)
    if not len(spell(toxic).begins) or not len(spell(clean).begins):
        return ToxicityModel(np.zeros(0), 0.0, np.zeros(0))
    runs, bias = learn_words(toxic, clean)
    shared = docs.sparkSession.sparkContext.broadcast((runs, bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1)):
            rows = [row.tobytes() for row in evidence(part.column(1), *shared.value)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], names=["toxic", "evidence"])

    scored = marked.orderBy(F.xxhash64("id"), "id").limit(scored_texts)
    found = (texts.join(F.broadcast(scored), "id").select("toxic", "text")
             .mapInArrow(run, "toxic int, evidence binary").toPandas().sort_values(["toxic", "evidence"]))
    return ToxicityModel(runs, bias, _logistic(np.frombuffer(b"".join(found["evidence"])).reshape(len(found), -1),
                                               found["toxic"].to_numpy()))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, score (0 to 1) and predicted (1 from ``threshold`` on) for every row, from its whole text.

    Null texts count as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 1, 500_000)):
            scores = shared.value.score(part.column(1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[id_col, "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double, predicted int")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with a mark on those whose label was never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
