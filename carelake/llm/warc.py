"""Web archives: a deterministic sharded WARC writer and its reader.

Records are sorted by page across shards. Each shard is written as a row of files that
roll over at a compressed size; a record is one gzip member with fresh headers and
digests. A file gets its final name when it is complete, and only files in the
manifest, which is written last, belong to the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from carelake.session import new_work_dir, ship_code

#: Shortest payload that a revisit record may stand for.
LEAST_REVISIT_BYTES = 1000
BOUNDARY_SAMPLE = 10_000
PAGE, REFERS_TO, LENGTH, DIGEST = "X-Page-ID", "X-Refers-To-Page-ID", "X-Payload-Length", "WARC-Payload-Digest"
READ_SIZE = 1 << 20


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it; Spark writes file:/path where others take a plain path."""
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri.removeprefix("file:"))


def records(pages: DataFrame) -> DataFrame:
    """One row per page: payload, length, digest, and for revisits the page they refer to.

    Of equal payloads of at least 1000 bytes the one with the largest page_id is the response. Only
    it, and rows that share its page_id, still carry the payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("*", F.length("payload").cast("long").alias("length"), F.sha1("payload").alias("digest"))
    # Written first: Spark then knows its size, and if it is small, leaves the payloads where they are.
    path = new_work_dir(pages.sparkSession, "responses")
    kept = (rows.where(F.col("length") >= LEAST_REVISIT_BYTES).groupBy("digest", "length")
            .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    kept.write.parquet(path)
    kept = pages.sparkSession.read.parquet(path)
    again = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    return (rows.join(kept, ["digest", "length"], "left")
            .select("page_id", "url", "length", "digest", "response", F.when(~again, F.col("payload")).alias("payload")))


def shard_bounds(pages: DataFrame, shards: int) -> list[int]:
    """Page ids that split the pages evenly, from the ids with the smallest hashes: the same in every run."""
    drawn = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(BOUNDARY_SAMPLE)
    ids = sorted(r[0] for r in drawn.collect())
    return sorted({ids[i * len(ids) // shards] for i in range(1, shards)}) if ids else []


def record_bytes(kind: str, page: int | None, url: str | None, length: int, digest: str, refers_to: int | None,
                 payload: bytes, level: int) -> bytes:
    identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{page} {url} {digest} {kind}")
    block = payload if kind == "response" else b""
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{identity}>", "WARC-Date": "1970-01-01T00:00:00Z",
               "WARC-Target-URI": " ".join((url or "").split()), DIGEST: f"sha1:{digest}", LENGTH: length,
               "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}", PAGE: "" if page is None else page}
    if kind == "revisit":
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", REFERS_TO: refers_to}
    headers |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", level, mtime=0)


def write_warc(pages: DataFrame, folder: str, shards: int | None = None, file_bytes: int = 256 << 20, level: int = 3) -> DataFrame:
    """Writes page_id, url and html as WARC files in ``folder``; returns the manifest (file, records, bytes, sha1).

    Equal input and settings give equal files. A null html is an empty payload, null
    page ids come first. ``folder`` must be new and visible to all executors.
    """
    ship_code()
    spark = pages.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(shard_bounds(pages, shards), np.int64)

    @F.pandas_udf("int")
    def shard(page_id):
        return page_id.fillna(-1 << 62).astype("int64").map(lambda x: int(np.searchsorted(bounds, x, "right")))

    ordered = (records(pages).withColumn("shard", shard("page_id")).repartition(shards, "shard")
               .sortWithinPartitions("shard", "page_id", "digest", "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        out = name = temporary = None
        size = count = part = 0
        digest, at, before = None, None, None

        def close() -> pa.RecordBatch:
            out.close()
            store.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([count], pa.int64()),
                                               "bytes": pa.array([size], pa.int64()), "sha1": [digest.hexdigest()]})
        for batch in batches:
            for row in batch.to_pylist():
                if out and (row["shard"] != at or size >= file_bytes):
                    yield close()
                    part, out = part + 1, None
                if row["shard"] != at:
                    at, part = row["shard"], 0
                # Rows that repeat the response's page and payload follow it at once.
                again = row["response"] is not None and (row["page_id"] != row["response"] or before == (row["page_id"], row["digest"]))
                before = (row["page_id"], row["digest"])
                data = record_bytes("revisit" if again else "response", row["page_id"], row["url"], row["length"],
                                    row["digest"], row["response"], row["payload"] or b"", level)
                if not out:
                    name = f"pages-{at:05d}-{part:05d}.warc.gz"
                    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
                    store.create_dir(root, recursive=True)
                    out, digest, size, count = store.open_output_stream(temporary, compression=None), hashlib.sha1(), 0, 0
                out.write(data)
                digest.update(data)
                size, count = size + len(data), count + 1
        if out:
            yield close()

    ordered.mapInArrow(write, "file string, records long, bytes long, sha1 string").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, one at a time."""
    data, unpack, parts = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(READ_SIZE)):
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: page_id, url, record_type, refers_to, payload (null for revisits), payload_bytes, payload_digest.

    Length and digest of a response are taken from the payload that was read; those of a
    revisit from its headers.
    """
    ship_code()
    manifest = spark.read.parquet(f"{folder}/manifest")
    columns = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
               "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], names=list(columns))
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in members(stream):
                        head, _, rest = record.partition(b"\r\n\r\n")
                        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        block = rest[:int(headers["Content-Length"])]
                        response = headers["WARC-Type"] == "response"
                        number = lambda key: int(headers[key]) if headers.get(key) else None
                        rows.append((number(PAGE), headers["WARC-Target-URI"], headers["WARC-Type"], number(REFERS_TO),
                                     block if response else None, len(block) if response else number(LENGTH),
                                     hashlib.sha1(block).hexdigest() if response else headers[DIGEST].removeprefix("sha1:")))
                        held += len(block)
                        if held > 16 << 20 or len(rows) >= 10_000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    schema = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
              "payload_digest string")
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)
