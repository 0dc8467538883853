"""Deterministic, sharded WARC archives of web pages.

Pages are range-sorted by id into shards whose borders follow from the data's
sizes alone, so a rerun writes the same files byte for byte.  Each shard is
one task: it streams records, one gzip member each, and starts a new file when
the compressed size reaches a limit.  Headers and digests are computed afresh.

A file is written under a temporary name that no other attempt uses.  When all
shards are done, the files named by the winning attempts are renamed and a
manifest lists them; a lost executor or a second attempt leaves nothing that a
reader would see.

Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with
the largest id holds the payload and the others are revisit records that refer
to it.  A null payload is empty.  Null ids sort first; of rows that repeat both
id and payload the first holds the payload and the rest refer to that id.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.session import checkpoint_dir

MIN_REVISIT_BYTES = 1000
#: Payload bytes of a shard, and compressed bytes after which a new file starts.
SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
#: Ids are dealt to shards in blocks of so many.
BLOCK_IDS = 256
CAPTURED = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "shard long, part long, temporary string, name string, records long, bytes long"
_RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, file string")


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _page_of(identifier: str) -> int | None:
    number = identifier.split(":")[2]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                response: int | None = None, revisit: bool = False) -> bytes:
    """One record: the payload's HTTP response, or a revisit of page ``response`` with its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    base32 = base64.b32encode(bytes.fromhex(digest)).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or "about:blank"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {CAPTURED}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{base32}",
            f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {record_id(response, digest)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """A gzip member without a time stamp, so equal records give equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def planned(pages: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every page with its payload, digest and shard, and before each page whose payload recurs a row that
    names the page that holds it.  Payloads move once, to their shard."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    block = F.coalesce(F.floor(F.col("page_id") / BLOCK_IDS), F.lit(-(1 << 60)))
    # one row for each block of ids, so this single ordered pass stays small
    upto = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    borders = (rows.groupBy(block.alias("block")).agg(F.sum(F.length("payload")).alias("size")).select(
        "block", F.floor(F.coalesce(F.sum("size").over(upto), F.lit(0)) / shard_bytes).alias("shard"))
        .groupBy("shard").agg(F.min("block").alias("from")).orderBy("from").toPandas())
    # one number for each shard: eight bytes for every shard_bytes of payload
    starts = borders["from"].tolist() or [0]
    step = math.isqrt(len(starts)) + 1

    def passed(own: Column) -> Column:
        return F.aggregate(own, F.lit(0).cast("long"), lambda n, x: n + (x <= F.col("block")).cast("long"))
    # every step-th border first, then the borders after the last one passed
    digested = (rows.withColumn("digest", F.sha1("payload")).withColumn("block", block)
                .withColumn("shard", (F.greatest(passed(F.array(*map(F.lit, starts[::step]))), F.lit(1)) - 1) * step)
                .withColumn("shard", F.col("shard") + passed(F.slice(
                    F.array(*map(F.lit, starts)), (F.col("shard") + 1).cast("int"), F.lit(step))))).drop("block")
    narrow = digested.filter(F.length("payload") >= MIN_REVISIT_BYTES).select("shard", "page_id", "digest")
    repeated = (narrow.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
                .filter("copies > 1"))
    return digested.withColumn("response", F.lit(None).cast("long")).withColumn("is_page", F.lit(True)).unionByName(
        narrow.join(repeated, "digest").withColumn("is_page", F.lit(False)), allowMissingColumns=True)


class _Files:
    """The files of one shard: rolled by compressed size, each under its own temporary name."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.system, self.folder = FileSystem.from_uri(folder)
        self.shard, self.limit, self.part = shard, file_bytes, 0
        self.stream, self.done = None, []

    def add(self, member: bytes) -> None:
        if self.stream and self.size + len(member) > self.limit:
            self.close()
        if not self.stream:
            self.name = f"pages-{self.shard:06d}-{self.part:04d}.warc.gz"
            self.temporary = f"_writing/{self.name}.{uuid.uuid4().hex}"
            self.stream = self.system.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.size = self.records = 0
        self.stream.write(member)
        self.size += len(member)
        self.records += 1

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.done.append((self.shard, self.part, self.temporary, self.name, self.records, self.size))
            self.stream, self.part = None, self.part + 1


def _table(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


_MANIFEST_NAMES = ["shard", "part", "temporary", "name", "records", "bytes"]
_MANIFEST_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the pages as WARC files into ``folder``, a new folder, and return its manifest."""
    spark = pages.sparkSession
    system, path = FileSystem.from_uri(folder)
    system.create_dir(f"{path}/_writing", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, before, repeated = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if files is None or files.shard != row["shard"]:
                    if files:
                        files.close()
                        yield _table(files.done, _MANIFEST_NAMES, _MANIFEST_TYPES)
                    files, before = _Files(folder, row["shard"], file_bytes), None
                own = (row["page_id"], row["digest"])
                if not row["is_page"]:
                    repeated, response = own, row["response"]
                    continue
                revisit = own == repeated and (row["page_id"] != response or own == before)
                before = own
                files.add(gzip_member(warc_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                                  response if revisit else None, revisit)))
        if files:
            files.close()
            yield _table(files.done, _MANIFEST_NAMES, _MANIFEST_TYPES)

    checkpoint_dir(spark)
    ordered = planned(pages, shard_bytes).repartitionByRange("shard").sortWithinPartitions(
        "shard", "page_id", "digest", "is_page", "url")
    # the checkpoint fixes which attempt's files count before any is renamed
    written = ordered.mapInArrow(write, _MANIFEST).checkpoint()

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if system.get_file_info(f"{path}/{row['temporary']}").type == FileType.File:
                    system.move(f"{path}/{row['temporary']}", f"{path}/{row['name']}")
            yield batch

    written.mapInArrow(rename, _MANIFEST).drop("temporary").write.json(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The committed files of an archive folder."""
    return spark.read.schema("shard long, part long, name string, records long, bytes long").json(f"{folder}/manifest")


def records(stream) -> Iterator[bytes]:
    """The records of a gzip stream, one member at a time."""
    opener, parts, rest = zlib.decompressobj(31), [], b""
    while data := rest or stream.read(1 << 20):
        parts.append(opener.decompress(data))
        rest = b""
        if opener.eof:
            yield b"".join(parts)
            rest, parts, opener = opener.unused_data, [], zlib.decompressobj(31)


def parse_record(record: bytes) -> dict:
    """Headers and payload facts of one record; a payload that differs from its digest raises an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page_of(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"],
            "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all committed files, with payloads checked against their digests."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows = []
                with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for record in records(io.BufferedReader(stream, 1 << 20)):
                        row = parse_record(record) | {"file": name}
                        rows.append(tuple(row[n] for n in names))
                        if len(rows) == 5000:
                            yield _table(rows, names, types)
                            rows = []
                yield _table(rows, names, types)

    files = read_manifest(spark, folder).select("name")
    return files.repartition(max(1, files.count()), "name").mapInArrow(read, _RECORD)
