"""Write web pages as WARC records in dictionary-compressed archives, and read them back.

Each task writes the archives of its pages.  It trains a Zstandard dictionary on the first
records of an archive, puts it into a skippable frame at the start, and compresses every
record on its own, so that a reader can jump to any record.

Of pages with the same payload, the one with the smallest id is stored in full (a response);
the others are revisit records that refer to it.  Payloads below ``min_revisit_bytes`` are
always stored.  A null page has an empty payload; null ids come last in that order.

Archives get new names, and the table of archives lists only those of tasks that
succeeded, so what a lost executor left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators.materialize import materialize
from rankmart.session import scratch_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC files label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP headers and leaves out the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url:
        headers.append(("WARC-Target-URI", "".join(url.split())))
    if revisit:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records, or None where they are too few or too small for one."""
    if len(samples) < 16 or sum(map(len, samples)) < 8 * 1024:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(records: Iterator[bytes], folder: str) -> tuple[str, int, int]:
    """Write records to one new archive until it is full; return its path, records and bytes."""
    system, root = FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.warc.zst"
    first, size, count = [], 0, 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    trained = train_dictionary(first)
    packer = zstandard.ZstdCompressor(dict_data=trained) if trained else zstandard.ZstdCompressor()
    with system.open_output_stream(f"{root}/{name}") as out:
        content = trained.as_bytes() if trained else b""
        written = out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
        while first:
            for r in first:
                written += out.write(packer.compress(r))
                count += 1
            first = [r] if written < ARCHIVE_BYTES and (r := next(records, None)) is not None else []
    return f"{folder}/{name}", count, written


def write_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every row of (page_id, url, html); return the table of archives."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    repeated = (pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when((F.octet_length("payload") >= min_revisit_bytes)
                    & (F.col("page_id").isNull() | (F.col("page_id") > F.col("first_id"))), F.col("first_id"))
    marked = pages.join(repeated, "sha1", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page, url, payload, refers_to, date) for batch in batches
                   for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while (r := next(records, None)) is not None:
            rest = records
            path, count, size = write_archive(_chain(r, rest), folder)
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": count, "n_bytes": size}])

    return materialize(marked.mapInArrow(run, "path string, n_records long, n_bytes long"), "archives")


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in an archive."""
    system, name = FileSystem.from_uri(path)
    with system.open_input_stream(name) as f:
        magic, size = (int.from_bytes(f.read(4), "little") for _ in range(2))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary frame")
        content = f.read(size)
        trained = zstandard.ZstdCompressionDict(content) if size else None
        unpacker = zstandard.ZstdDecompressor(dict_data=trained) if trained else zstandard.ZstdDecompressor()
        stream = io.BufferedReader(unpacker.stream_reader(f, read_across_frames=True), 1 << 20)
        while stream.readline():
            headers = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                key, _, value = line.decode().partition(": ")
                headers[key] = value
            block = stream.read(int(headers["Content-Length"]))
            stream.read(4)
            yield headers, block


def _page(value: str) -> int | None:
    return int(value[10:-1]) if value[10:-1] else None


SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def read_pages(archives: DataFrame) -> DataFrame:
    """One row per archived record, its payload checked against the digest; null for revisits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            rows, size = [], 0
            for headers, block in read_records(path):
                http, _, payload = block.partition(b"\r\n\r\n")
                kind, label = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and digest(payload) != label:
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                refers = headers.get("WARC-Refers-To")
                rows.append((_page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"),
                             int(http.rpartition(b": ")[2]), label, kind, _page(refers) if refers else None,
                             payload if kind == "response" else None))
                size += len(payload)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), types)), names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), types)), names=names)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new folder, read the archives and describe every record."""
    archives = write_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), _new_folder(spark))
    return read_pages(archives).drop("payload", "url")


def _new_folder(spark: SparkSession) -> str:
    """A folder for archives on the shared disk, as a URI."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "warc"))
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(folder)
    return system.makeQualified(folder).toUri().toString()
