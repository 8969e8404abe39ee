"""Training files of token ids: flat unsigned integers with 64-bit document offsets.

A part of the corpus is three flat little-endian files beside each other:
``.bin`` holds the ids of its documents end to end (16 bits each if the
vocabulary allows, else 32), ``.idx`` the 64-bit offset of each document and of
the end, ``.doc`` the 64-bit document ids. Parts follow each other in the order
of document ids; a part's base is the number of ids in all parts before it.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstar.llm.scratch import text_slices
from reelstar.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: White space as the tokenizer's own splitting knows it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNITS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_SPACE_RUN = re.compile(f" [{_SPACE}]|^[{_SPACE}]| $")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    The tokenizer never joins a visible character with white space after it, so
    words with their leading space encode as they do inside the text. At most
    ``limit`` words are kept in memory.
    """

    def __init__(self, tokenizer: bytes, limit: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.limit = limit
        self.spaced: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def _learn(self, known: dict[str, bytes], words: Iterable[str], prefix: str) -> None:
        new = sorted({word for word in words if word not in known})
        if len(known) + len(new) > self.limit:
            known.clear()
            new = sorted(set(words))
        encoded = self.tokenizer.encode_batch_fast([prefix + word for word in new], add_special_tokens=False)
        known.update((word, np.array(e.ids, self.dtype).tobytes()) for word, e in zip(new, encoded))

    def _joined(self, known: dict[str, bytes], words: list[str], prefix: str) -> bytes:
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            self._learn(known, words, prefix)
            return b"".join(map(known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as flat integers."""
        if _SPACE_RUN.search(text):
            return self._joined(self.plain, _UNITS.findall(text), "")
        first, *rest = text.split(" ")
        return (self._joined(self.plain, [first], "") if first else b"") + self._joined(self.spaced, rest, " ")


@lru_cache(maxsize=2)
def _encoder(tokenizer: bytes) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer)


def write(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID,
          id_col: str = "doc_id", text_col: str = "text") -> list[dict]:
    """Encode every whole text, append ``end_id`` and write the files into ``folder``.

    Documents are written in ascending order of id; repeated ids keep all their
    rows, next to each other. Null and empty texts hold only the end id; an
    empty table makes no files. Returns the manifest: a dict for each part with
    its path, number type, documents, ids and base. A task that is run again
    writes new files, and only files named in the manifest count.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/tokens-{uuid.uuid4().hex}"
        lengths, ids = [], []
        out = None
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{path}.bin")
            for part in text_slices(batch, 1):
                for text in part.column(1).to_pylist():
                    encoded = encoder.encode(text) + end
                    lengths.append(len(encoded) // encoder.dtype.itemsize)
                    out.write(encoded)
                ids.append(part.column(0).to_numpy())
        if out is None:
            return
        out.close()
        ids = np.concatenate(ids).astype("<i8")
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        for suffix, values in ((".idx", offsets), (".doc", ids)):
            with store.open_output_stream(path + suffix) as file:
                file.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({
            "path": [path], "dtype": [encoder.dtype.str], "first_id": [int(ids[0])],
            "n_docs": [len(ids)], "n_ids": [int(offsets[-1])]})

    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))
    parts = sorted((row.asDict() for row in rows.mapInArrow(
        run, "path string, dtype string, first_id long, n_docs long, n_ids long").collect()),
        key=lambda part: part["first_id"])
    bases = accumulate((part["n_ids"] for part in parts), initial=0)
    return [part | {"base": base} for part, base in zip(parts, bases)]


def _flat(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped on a mounted file system, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read(spark: SparkSession, folder: str, manifest: list[dict]) -> DataFrame:
    """Read the files of a manifest back, a row for each document.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the
    end id), ids_crc32 (unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers).
    """
    schema = "path string, dtype string, first_id long, n_docs long, n_ids long, base long"
    parts = spark.createDataFrame([tuple(part[k] for k in ("path", "dtype", "first_id", "n_docs", "n_ids", "base"))
                                   for part in manifest], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for part in (part for batch in batches for part in batch.to_pylist()):
            offsets = _flat(store, part["path"] + ".idx", "<i8")
            ids = _flat(store, part["path"] + ".bin", part["dtype"])
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(_flat(store, part["path"] + ".doc", "<i8"))),
                 pa.array(offsets[:-1] + part["base"]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (parts.repartition(max(1, len(manifest)))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files and report where each lies, as read back from them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = scratch_path(spark, "token-files")
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    return read(spark, folder, write(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, folder))
