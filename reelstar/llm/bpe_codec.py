"""Byte-level BPE encoding to token ids and decoding back to the raw bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.scratch import text_slices

#: Pieces of text that are encoded separately: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 200_000
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, limit: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text only before a space that follows a visible character.

    The split pattern always starts a new piece there, so the parts encode to
    the same ids as the whole. Text without such a place stays in one part.
    """
    start = 0
    while len(text) - start > limit:
        cut = text.rfind(" ", start + 1, start + limit)
        while cut > start and text[cut - 1].isspace():
            cut = text.rfind(" ", start + 1, cut)
        if cut <= start:
            cut = text.find(" ", start + limit)
            while cut > 0 and text[cut - 1].isspace():
                cut = text.find(" ", cut + 1)
            if cut < 0:
                break
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: columns ``id_col`` and ``ids`` (array of int).

    Null and empty texts have no ids. Rows are encoded one by one, so repeated
    rows stay repeated; other columns are left out. ``rank_file`` is read once
    here and sent to the executors, which need no copy of it.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for batch in batches:
            for part in text_slices(batch, 1):
                rows = [np.concatenate([np.asarray(encoding.encode_ordinary(piece), dtype=np.int32)
                                        for piece in safe_parts(text)])
                        for text in part.column(1).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in rows])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_col, "ids"])

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that each row's ``ids`` stand for.

    Bytes rather than text, since a token may end inside a character. Null ids
    decode to no bytes; an id outside the rank file is an error.
    """
    with open(rank_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for batch in batches:
            rows = [encoding.decode_bytes(ids.values.to_pylist()) if ids.is_valid else b""
                    for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode whole texts and report both by their SHA-256.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas), decoded_sha256 (of the decoded bytes).
    """
    return decode(encode(docs, rank_file), rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, to compare two encodings of a corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, RANK_FILE))
