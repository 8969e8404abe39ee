"""Web archives: write pages as WARC records with an index, and read chosen records by byte range.

Every record is a gzip member of its own, so it can be read alone. The index
holds each record's file, offset, length, URL and payload digest; a reader picks
index rows first and then fetches only their bytes, neighbours in one read.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.scratch import materialise, text_slices
from reelstar.session import scratch_path

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: Records closer than this are fetched in one read, of about READ_BYTES at most.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Records of one file are read by several tasks, each taking this many bytes.
SPLIT_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "path string, offset long, length long, url string, digest string, page_id long, record_type string"


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode("utf-8") + block + b"\r\n\r\n", 1, mtime=0)


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to)}
        payload = b""
    return _record(fields, http.encode() + payload)


def _repeated_payloads(pages: DataFrame) -> DataFrame:
    """page_id and refers_to for each page whose payload a page with a larger id also has."""
    payloads = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    shared = (payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    return payloads.join(shared, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record for each page (columns page_id, url, html) and return their index.

    The payload is the html in UTF-8; null html is an empty payload, and a null
    url leaves out the record's address. Of equal payloads of at least
    REVISIT_BYTES the page with the largest id is stored in full and the others
    refer to it; shorter ones are all stored. A task that is run again writes a
    new file, and only records in the index count. An empty table gives an
    empty index.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset = None, 0
        for part in (part for batch in batches for part in text_slices(batch, 2)):
            if out is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                path = f"{root}/pages-{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(path, compression=None)
                about = _record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": stamp,
                                 "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                out.write(about)
                offset = len(about)
            index = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in part.columns)):
                payload = html.encode("utf-8")
                digest = hashlib.sha1(payload).hexdigest()
                record = _page_record(page_id, url, payload, digest, refers_to, stamp)
                out.write(record)
                index.append((path, offset, len(record), url, digest, page_id, "response" if refers_to is None else "revisit"))
                offset += len(record)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*index), [
                    pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()])],
                names=["path", "offset", "length", "url", "digest", "page_id", "record_type"])
        if out is not None:
            out.close()

    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = (pages.join(materialise(_repeated_payloads(pages), "repeated-payloads"), "page_id", "left")
            .select("page_id", "url", "html", "refers_to"))
    return materialise(rows.mapInArrow(run, _INDEX), "warc-index")


def _ranges(rows: list[dict]) -> Iterator[tuple[int, int, list[dict]]]:
    """Sorted records of one file as reads: start, end and the records inside."""
    group: list[dict] = []
    for row in rows:
        if group and (row["offset"] - end > GAP_BYTES or row["offset"] + row["length"] - start > READ_BYTES):
            yield start, end, group
            group = []
        if not group:
            start = row["offset"]
        end = row["offset"] + row["length"]
        group.append(row)
    if group:
        yield start, end, group


def _parse(record: bytes) -> tuple[int, int, str, str, int | None, str | None, bytes | None]:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = int(fields["WARC-Record-ID"][len("<urn:page:"):-1])
    if fields["WARC-Type"] == "revisit":
        return page, size, digest, "revisit", int(fields["WARC-Refers-To"][len("<urn:page:"):-1]), fields.get("WARC-Target-URI"), None
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return page, size, digest, "response", None, fields.get("WARC-Target-URI"), payload


def read(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of an index, or of any selection of its rows.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to
    (null for a response), url, and payload (binary; null for a revisit, and
    left out without ``payloads``). A payload that does not match its digest is
    an error.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"] + ["payload"] * payloads
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()] + [pa.binary()] * payloads

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files: dict[str, list[dict]] = {}
            for row in batch.to_pylist():
                files.setdefault(row["path"], []).append(row)
            for path, rows in files.items():
                with store.open_input_file(path) as file:
                    for start, end, group in _ranges(rows):
                        data = file.read_at(end - start, start)
                        found = [_parse(data[row["offset"] - start:row["offset"] - start + row["length"]]) for row in group]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)], names=names)

    stretch = F.expr(f"offset DIV {SPLIT_BYTES}")
    rows = (index.select("path", "offset", "length").repartition("path", stretch)
            .sortWithinPartitions("path", "offset"))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return rows.mapInArrow(run, schema + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and report each record as read back from the archives."""
    folder = scratch_path(spark, "warc")
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    index = write(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read(index, folder, payloads=False).drop("url")
