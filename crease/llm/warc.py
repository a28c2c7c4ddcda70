"""Write pages as WARC archives and read them back.

Records are sorted into key ranges whose bounds depend on the keys alone, so
the same table gives the same files on any cluster.  Each record is a gzip
member of its own; a range rolls over to a new file when the compressed size
of the current one would pass the limit.  Payloads that repeat an earlier one
become revisit records without a body.

Tasks write under temporary names and report their files; only the report that
Spark commits for a range decides which temporary file gets the final name, so
lost and repeated tasks leave no file behind that a reader would see.

Rows: a NULL payload is an empty one, a NULL key sorts first and is written
without a key, a NULL address is written as an empty one.  Repeated rows are
all written.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import path_exists, scratch_dir

MIN_REVISIT_BYTES = 100
ROLL_BYTES = 64 << 20
RANGE_BYTES = 64 << 20
BOUNDS_PER_RANGE = 32
_MANIFEST = "range_no int, file string, temporary string, records long, bytes long, sha256 string"
_RECORDS = "key long, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store that a folder's URI names; a bare path is local to every machine alike."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``key``, ``digest`` and ``refers_to`` of the pages whose payload a smaller key has too.

    Only digests and keys are shuffled.  The response of a payload is found by a
    partial aggregate, so a payload shared by a third of all pages is no burden.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    keys = pages.where(F.octet_length(body) >= min_bytes).select(
        F.col(key).cast("long").alias("key"), F.sha2(body, 256).alias("digest"))
    first = (keys.groupBy("digest").agg(F.min("key").alias("refers_to"), F.max("key").alias("last"))
             .where(F.col("last") > F.col("refers_to")).drop("last"))
    return keys.join(first, "digest").where(F.col("key") > F.col("refers_to")).select("key", "digest", "refers_to")


def _range_bounds(pages: DataFrame, key: str, payload: str) -> list:
    """Keys that cut the table into ranges of about ``RANGE_BYTES``, the same on every run.

    The bounds come from the rows whose hashed key falls under a threshold: a
    choice by content, about ``BOUNDS_PER_RANGE`` rows per range.  All rows are
    counted and all are written; only the bounds rest on this choice.
    """
    n, total = pages.agg(F.count(key), F.sum(F.octet_length(payload))).first()
    ranges = int((total or 0) // RANGE_BYTES) + 1
    if ranges == 1:
        return []
    share = min(1.0, ranges * BOUNDS_PER_RANGE / max(1, n))
    picked = (pages.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
              .select(key).distinct().orderBy(key).toArrow().column(0).drop_null().to_pylist())
    return sorted({picked[len(picked) * i // ranges] for i in range(1, ranges)}) if picked else []


def _record(key, url, body: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: headers in a fixed order, then the HTTP block."""
    identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{key}|{url}|{digest}")
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + body
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{identity}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        *([] if key is None else [f"X-Page-Key: {key}"]),
        *([] if refers_to is None else [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"X-Refers-To-Page-Key: {refers_to}"]),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _RollingFile:
    """Files of one range; the next record opens a new file when it would pass the limit."""

    def __init__(self, folder: str, range_no: int, limit: int):
        self.store, self.path = _file_system(folder)
        self.range_no, self.limit, self.part, self.stream, self.done = range_no, limit, 0, None, []

    def write(self, member: bytes) -> None:
        if self.stream and self.size + len(member) > self.limit:
            self.close()
        if not self.stream:
            self.name = f"part-{self.range_no:06d}-{self.part:04d}.warc.gz"
            self.temporary = f".{self.name}.{uuid.uuid4().hex}"
            self.stream = self.store.open_output_stream(f"{self.path}/{self.temporary}", compression=None)
            self.size, self.records, self.digest = 0, 0, hashlib.sha256()
        self.stream.write(member)
        self.digest.update(member)
        self.size += len(member)
        self.records += 1

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.done.append((self.range_no, self.name, self.temporary, self.records, self.size, self.digest.hexdigest()))
            self.stream, self.part = None, self.part + 1


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z", roll_bytes: int = ROLL_BYTES,
                   location: str | None = None) -> str:
    """Write all pages under ``location`` and return it; ``manifest`` in it lists the committed files.

    ``date`` is the capture date of all records, since headers are regenerated.
    """
    spark = pages.sparkSession
    location = location or scratch_dir(spark, "warc")
    spark.createDataFrame([], _MANIFEST).write.parquet(f"{location}/reports/empty")  # makes the folder in any store
    bounds = _range_bounds(pages, key, payload)
    columns = ("key", "digest", "refers_to", "url", "body")
    bodies = pages.select(F.col(key).cast("long").alias("key"), F.lit(None).cast("long").alias("refers_to"),
                          F.col(url).cast("string").alias("url"),
                          F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("body"))
    bodies = bodies.withColumn("digest", F.sha2("body", 256)).select(*columns)
    # A revisit's mark travels as a row without body and sorts just before its page, so
    # bodies are shuffled once and never joined.
    marks = (revisits(pages, key, payload).distinct()
             .withColumns({"url": F.lit(None).cast("string"), "body": F.lit(None).cast("binary")}).select(*columns))
    range_no = "coalesce(size(filter(array({}), b -> b <= key)), 0)".format(", ".join(f"{b}L" for b in bounds))
    rows = (bodies.unionByName(marks)
            .withColumn("range_no", F.expr(range_no) if bounds else F.lit(0))
            .repartitionById(len(bounds) + 1, "range_no")
            .sortWithinPartitions("key", "digest", F.col("body").isNotNull(), "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, mark = None, None
        for batch in batches:
            for own, digest, refers_to, address, body, number in zip(*(c.to_pylist() for c in batch.columns)):
                if body is None:
                    mark = own, digest, refers_to
                    continue
                refers_to = mark[2] if mark and mark[:2] == (own, digest) else None
                out = out or _RollingFile(location, number, roll_bytes)
                out.write(gzip.compress(_record(own, address, body, digest, refers_to, date), 6, mtime=0))
        if out:
            out.close()
            columns = [pa.array(c) for c in zip(*out.done)]
            columns[0] = columns[0].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _MANIFEST.split(", ")])

    rows.mapInArrow(write, _MANIFEST).write.parquet(f"{location}/reports/written")

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(location)
        for batch in batches:
            for final, temporary in zip(batch["file"].to_pylist(), batch["temporary"].to_pylist()):
                # A repeated commit finds the final name in place and nothing to move.
                if store.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                    store.move(f"{path}/{temporary}", f"{path}/{final}")
            yield batch

    written = spark.read.parquet(f"{location}/reports/written")
    written.mapInArrow(commit, _MANIFEST).drop("temporary").write.parquet(f"{location}/manifest")
    return location


class DamagedArchive(ValueError):
    """A record's digest or length does not match its content."""


def parse_record(stream) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers and block, or None at the end."""
    line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchive(f"no record starts with {line[:40]!r}")
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
    block = stream.read(int(headers["Content-Length"]))
    if stream.read(4) != b"\r\n\r\n" or f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["WARC-Block-Digest"]:
        raise DamagedArchive(f"record {headers.get('WARC-Record-ID')} is damaged")
    return headers, block


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """One row per record of the committed files: key, type, what it refers to, and the payload's size and digest.

    Bodies are checked against both digests while they are read.
    """
    if not path_exists(spark, f"{location}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{location} holds no committed archives")
    files = spark.read.parquet(f"{location}/manifest").select("file")
    n_files = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(location)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows = []
                    while record := parse_record(stream):
                        headers, block = record
                        http, _, body = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if headers["WARC-Type"] == "response" and (
                                len(body) != size or hashlib.sha256(body).hexdigest() != digest):
                            raise DamagedArchive(f"payload of {headers['WARC-Record-ID']} is damaged")
                        own, refers_to = headers.get("X-Page-Key"), headers.get("X-Refers-To-Page-Key")
                        rows.append((own and int(own), headers["WARC-Type"], refers_to and int(refers_to), size, digest))
                        if len(rows) == 10_000:
                            yield _batch(rows)
                            rows = []
                    yield _batch(rows)

    return files.repartition(n_files, "file").mapInArrow(read, _RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[x.split()[0] for x in _RECORDS.split(", ")])
