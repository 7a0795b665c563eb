"""Web archives with an index, written and read by byte ranges.

Each task writes its rows as one archive, every record a gzip member of its
own, and returns the index rows of what it wrote: file, offset, length, URL
and digest.  The index names only archives of tasks that finished, so a task
that is run again leaves at most an archive nobody refers to.  Reading starts
from the index: the wanted records are sorted by place, neighbours are merged
into ranges, and each range is one read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RECORD = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
           ("record_type", pa.string()), ("refers_to", pa.int64())]
_STORED = pa.schema([*_RECORD, ("payload", pa.binary())])
_INDEX = pa.schema([*_RECORD, ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _header_value(value: object) -> str:
    """A value that cannot end its header line."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 else c for c in str(value))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", None if url is None else _header_value(url)),
        ("WARC-Payload-Digest", f"sha1:{base64.b32encode(digest).decode()}"),
        ("X-Payload-Length", len(payload)),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "text/html"),
        ("Content-Length", 0 if revisit else len(payload)),
    ]
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + (b"" if revisit else payload) + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(headers["Content-Length"])]
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        value = headers.get(name, "<urn:page:>").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    return {"page_id": page("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "payload_bytes": int(headers["X-Payload-Length"]),
            "payload_digest": digest.hex(), "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder`` and return their index, one row for each page.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest page_id is stored as a response, and the others as
    revisits that refer to it; rows that repeat that page_id are responses
    too.  Smaller payloads are all stored.  A NULL html is an empty payload.  A
    page without page_id only refers to others.  The index is kept as Parquet
    beside the archives.  ``folder`` must be new, and one every worker reaches.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    large = F.length("html") >= min_revisit_bytes
    digests = pages.where(large).groupBy(F.sha1("html").alias("same")).agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = digests.where("copies > 1 AND first_id IS NOT NULL").select("same", "first_id")
    # Smaller payloads need no partner, so they are written where they are read.
    joined = pages.where(large).withColumn("same", F.sha1("html")).join(repeated, "same", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))
    records = joined.unionByName(pages.where(~large).withColumn("refers_to", F.lit(None).cast("long")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset = None, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(f"{root}/archives")
                    file = f"{root}/archives/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(file, compression=None)
                html = row.pop("html")
                digest = hashlib.sha1(html).digest()
                packer = zlib.compressobj(6, wbits=31)
                member = packer.compress(_record(payload=html, digest=digest, **row)) + packer.flush()
                out.write(member)
                rows.append(row | {"payload_bytes": len(html), "payload_digest": digest.hex(), "file": file, "offset": offset,
                                   "length": len(member), "record_type": "response" if row["refers_to"] is None else "revisit"})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, schema=_INDEX)
        if out is not None:
            out.close()

    records.mapInArrow(write, _ddl(_INDEX)).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, max_gap: int = 65_536, max_range: int = 4_194_304,
                 task_bytes: int = 67_108_864) -> DataFrame:
    """The records that ``index`` lists, read from the archives under ``folder``; one row for each index row.

    Records at most ``max_gap`` bytes apart are read together, up to about
    ``max_range`` bytes at once.  A record listed twice is returned twice.
    The digest of every stored payload is checked.

    The ranges are few and small beside the bytes they stand for, so the number
    of tasks follows from those bytes: about ``task_bytes`` for each task, and
    at least one task for each core.
    """
    stored = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-stored // task_bytes))
    in_file = Window.partitionBy("file").orderBy("offset")
    end = F.lag(F.col("offset") + F.col("length")).over(in_file)
    apart = F.coalesce((F.col("offset") - end > max_gap).cast("int"), F.lit(0))
    ranges = index.select("file", "offset", "length").withColumn("apart", apart).withColumn(
        "part", F.sum("apart").over(in_file)).groupBy("file", "part", F.floor(F.col("offset") / max_range).alias("block")).agg(
        F.min("offset").alias("start"), F.max(F.col("offset") + F.col("length")).alias("end"),
        F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["file"]) as file:
                    data = memoryview(file.read_at(row["end"] - row["start"], row["start"]))
                places = ((r["offset"] - row["start"], r["length"]) for r in row["records"])
                yield pa.RecordBatch.from_pylist([_parse(zlib.decompress(data[at:at + length], wbits=31)) for at, length in places],
                                                 schema=_STORED)

    return ranges.repartition(tasks, "file", "part", "block").mapInArrow(read, _ddl(_STORED))
