"""Write pages as WARC archives, sharded the same way on every run, and read them back.

Pages are cut into shards in page_id order and sorted inside them. Each shard is written as
one or more files, rolled by compressed size, with one gzip member per record. Record ids,
dates and digests follow from the content, so a repeated run gives the same bytes. Files
appear under their names only when complete; the returned manifest lists those that count.

Of pages with equal payloads, the one with the smallest page_id is stored as a response, the
others as revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import committed_file, open_folder
from marketlens.llm.shards import ordered_shards, with_shard
from marketlens.operators.joins import materialize

MAX_FILE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 0
RECORD_DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{payload_digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record. A revisit keeps the HTTP head, with the payload's length, but no payload."""
    payload_digest = digest(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    if refers_to is None:
        block += payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, payload_digest),
        "WARC-Date": RECORD_DATE, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
        "Page-ID": "" if page_id is None else page_id,
    }
    if refers_to is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to, payload_digest),
                 "Refers-To-Page-ID": refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, max_bytes: int):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        first = {}
        for batch in batches:
            for row in batch.select(["shard", "page_id", "url", "html", "refers_to", "is_page"]).to_pylist():
                if not row["is_page"]:
                    first = {row["page_id"]: row["refers_to"]}
                    continue
                payload = (row["html"] or "").encode()
                record = warc_record(row["page_id"], row["url"], payload, first.get(row["page_id"]))
                yield row["shard"], gzip.compress(record, 6, mtime=0)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = records(batches)
        pending = next(rows, None)
        shard, part = None, 0
        while pending:
            shard, part = pending[0], part + 1 if pending[0] == shard else 0
            name, count, size = f"pages-{shard:06d}-{part:04d}.warc.gz", 0, 0
            with committed_file(folder, name) as out:
                while pending and pending[0] == shard and (not size or size + len(pending[1]) <= max_bytes):
                    out.write(pending[1])
                    count, size = count + 1, size + len(pending[1])
                    pending = next(rows, None)
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count], "bytes": [size]})
    return write


def write_archives(pages: DataFrame, folder: str, shards: int | None = None,
                   max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Write all pages to ``folder`` and return the manifest (file, records, bytes).

    ``folder`` must exist and be shared by all executors. A null html is an empty payload, a
    null url becomes ``urn:page:<page_id>``. Pages are shuffled once: what a revisit refers
    to travels as a small row that sorts just before its page.
    """
    shards = shards or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    html = F.coalesce("html", F.lit(""))
    keys = (pages.where("page_id is not null").where(F.octet_length(html) >= MIN_REVISIT_BYTES)
            .select("page_id", F.sha1(html.cast("binary")).alias("key")))
    firsts = (keys.groupBy("key").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = keys.join(firsts, "key").where("page_id <> refers_to").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"),
        "refers_to", F.lit(False).alias("is_page"))
    rows = pages.select("*", F.lit(None).cast("long").alias("refers_to"), F.lit(True).alias("is_page"))
    cuts = ordered_shards(pages, "page_id", shards)
    placed = (with_shard(rows.union(revisits), "page_id", cuts)
              .repartitionById(max(1, len(cuts)), F.col("shard").cast("int"))
              .sortWithinPartitions("shard", "page_id", "is_page"))
    return materialize(placed.mapInArrow(_writer(folder, max_file_bytes), MANIFEST))


def _parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha1:{digest(block)}" != head["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield head, block


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw, \
                        gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in _parse(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind = head["WARC-Type"]
                        stored = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        if kind == "response" and (len(payload), digest(payload)) != (length, stored):
                            raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
                        page, first = head["Page-ID"], head.get("Refers-To-Page-ID")
                        rows.append({"page_id": int(page) if page else None, "payload_bytes": length,
                                     "payload_digest": stored, "record_type": kind,
                                     "refers_to": int(first) if first else None})
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives in ``manifest``, with digests checked."""
    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(_reader(folder), RECORDS)
