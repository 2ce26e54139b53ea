"""WARC archives of web pages: the same pages always give the same files.

Records are sorted by address and cut into shards of similar size at borders that depend only on the pages.
Each shard is one task, which writes gzip members and starts a new file whenever the compressed size
reaches a limit.  A payload that occurs again is written once; the other records revisit it.

Tasks write under temporary names and report their files.  Reports of tasks that failed or ran twice are
lost with them, so the manifest has each record once.  Then the files that it lists get their final names.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, stored
from tessera.operators.sizing import broadcast_if_small
from tessera.operators.windows import running_sum_mean
from tessera.session import checkpoint_dir, ship_package

#: Payloads below this size are never replaced by a revisit.
LEAST_REVISIT = 1000
SHARD_BYTES, FILE_BYTES = 1 << 30, 256 << 20
_READ, _BATCH_BYTES = 1 << 20, 8 << 20
#: Bytes unpacked at a time.  Those behind the end of a record are copied for the next record, so they should be few.
_PIECE = 64 << 10

_MANIFEST = "shard int, part int, temporary string, name string, bytes long, records long"
_RECORD = "key string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def folder_of(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it of a local path or an address such as ``s3://`` or ``hdfs://``."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def record_id(key: str, url: str, digest: str, repeat: int = 0) -> str:
    """An id that depends on the record alone; ``repeat`` tells equal rows apart."""
    name = "\0".join([key, url, digest, str(repeat)]).encode()
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(name).digest()[:16], version=5)}>"


def _sha1(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _address(url: str) -> str:
    """``url`` without characters that a header can't hold."""
    return quote(url, safe="".join(map(chr, range(0x21, 0x7F)))) or "about:blank"


def record(kind: str, date: str, fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = {"WARC-Type": kind, "WARC-Date": date} | fields | {
        "WARC-Block-Digest": _sha1(hashlib.sha1(block).hexdigest()), "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


class Roller:
    """Writes records to one file after the other, each up to a limit of compressed bytes."""

    def __init__(self, folder: str, temporary: str, shard: int, limit: int, date: str):
        self.store, self.folder = folder_of(folder)
        self.temporary, self.shard, self.limit, self.date = temporary, shard, limit, date
        self.attempt, self.files, self.out = uuid.uuid4().hex, [], None

    def write(self, data: bytes) -> None:
        if self.out is None:
            part = len(self.files)
            name = f"pages-{self.shard:06}-{part:04}.warc.gz"
            self.files.append({"shard": self.shard, "part": part, "temporary": f"{self.temporary}/{self.attempt}-{name}", "name": name, "bytes": 0, "records": 0})
            self.out = self.store.open_output_stream(f"{self.folder}/{self.files[-1]['temporary']}", compression=None)
            info = {"WARC-Record-ID": record_id(name, "", ""), "WARC-Filename": name, "Content-Type": "application/warc-fields"}
            self._put(record("warcinfo", self.date, info, b"format: WARC File Format 1.1\r\n"))
        self._put(data)
        self.files[-1]["records"] += 1
        if self.files[-1]["bytes"] >= self.limit:
            self.close()

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.files[-1]["bytes"] += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


def _sorted_key(url: Column, key: Column, digest: Column) -> Column:
    return F.concat_ws("\n", F.coalesce(url, F.lit("")), F.coalesce(key, F.lit("")), digest)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record for each of ``pages`` to the new ``folder`` and return the manifest, one row a file.

    The payload is the page in UTF-8; null counts as empty.  Of records with equal payloads of 1,000 bytes or more, that
    with the largest key (then address) is the response and the others revisit it.  Keys and addresses may be
    null or repeat: of equal rows the first is the response.  There are as many shards as the session has shuffle
    partitions, or more if one would exceed ``shard_bytes``.  No pages give no files.
    """
    spark = pages.sparkSession
    ship_package(spark)
    body = F.encode(F.coalesce(pages[html], F.lit("")), "UTF-8")
    rows = pages.select(pages[key].alias("key"), F.coalesce(pages[url], F.lit("")).alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    rows = rows.withColumn("place", _sorted_key(F.col("url"), F.col("key").cast("string"), F.col("digest")))
    size = F.octet_length("payload").cast("long")
    small = stored(rows.select("key", "url", "digest", "place", size.alias("size")), "warc-index")

    found = small.where(F.col("size") >= LEAST_REVISIT).groupBy(F.col("digest").alias("of")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("key", "url")).alias("first")).where("n > 1").select("of", "first")
    # borders between shards, where the running size passes a multiple of an even share
    total = small.agg(F.sum("size")).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(total or 0) // shard_bytes))
    placed = running_sum_mean(small.groupBy("place").agg(F.sum(F.col("size") + 1000).alias("size")), [], ["place"], "size", "end", "mean").checkpoint()
    share = max(1, -(-(placed.agg(F.max("end")).first()[0] or 0) // shards))
    starts = placed.groupBy(F.floor((F.col("end") - 1) / share).alias("shard")).agg(F.min("place").alias("place")).orderBy("shard")
    borders = [r["place"].encode() for r in starts.collect()][1:]  # one short text for each shard
    sent = spark.sparkContext.broadcast(borders)
    shard_of = F.arrow_udf(lambda places: pa.array([bisect_right(sent.value, p.as_py()) for p in places.cast(pa.binary())], pa.int32()), "int")

    joined = rows.join(broadcast_if_small(stored(found, "warc-repeats")), F.col("digest") == F.col("of"), "left")
    again = F.col("first").isNotNull() & ~F.struct("key", "url").eqNullSafe(F.col("first"))
    ready = joined.select(
        F.col("key").cast("string").alias("key"), "url", "digest", "place", size.alias("size"),
        F.when(~again, F.col("payload")).alias("payload"),  # copies travel without their payload
        F.col("first").isNotNull().alias("repeats"), F.col("first.key").cast("string").alias("first_key"), F.col("first.url").alias("first_url"),
        shard_of("place").alias("shard"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, last, repeat = None, None, 0
        for batch in batches:
            for r in batch.to_pylist():
                if out is None or out.shard != r["shard"]:
                    if out is not None:
                        out.close()
                        yield pa.RecordBatch.from_pylist(out.files, schema)
                    out = Roller(folder, temporary, r["shard"], file_bytes, date)
                repeat = repeat + 1 if r["place"] == last else 0
                last = r["place"]
                out.write(_page(r, repeat, date))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(out.files, schema)

    schema = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("temporary", pa.string()), ("name", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())])
    store, path = folder_of(folder)
    temporary = f"_temporary-{uuid.uuid4().hex}"  # this run's own
    store.create_dir(f"{path}/{temporary}")
    written = stored(ready.repartitionById(shards, "shard").sortWithinPartitions("shard", "place").mapInArrow(write, _MANIFEST), "warc-files")
    return _commit(written, folder, temporary)


def _page(r: dict, repeat: int, date: str) -> bytes:
    """The record of one page: a response, or a revisit of the response with the same payload."""
    key = r["key"] or ""
    fields = {"WARC-Record-ID": record_id(key, r["url"], r["digest"], repeat), "WARC-Target-URI": _address(r["url"]), "WARC-Payload-Digest": _sha1(r["digest"])}
    fields |= {} if r["key"] is None else {"X-Page-Key": quote(key)}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {r['size']}\r\n\r\n".encode()
    if r["payload"] is not None and not (repeat and r["repeats"]):
        return record("response", date, fields | {"Content-Type": "application/http; msgtype=response"}, head + r["payload"])
    fields |= {"WARC-Refers-To": record_id(r["first_key"] or "", r["first_url"], r["digest"]), "WARC-Refers-To-Target-URI": _address(r["first_url"]),
               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Content-Type": "application/http; msgtype=response"}
    fields |= {} if r["first_key"] is None else {"X-Refers-To-Key": quote(r["first_key"])}
    return record("revisit", date, fields, head)


def _commit(written: DataFrame, folder: str, temporary: str) -> DataFrame:
    """Give the listed files their final names, then write the manifest, without which the folder counts as unfinished.

    A move that was done before a task was lost isn't done again.
    """
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = folder_of(folder)
        for batch in batches:
            for r in batch.select(["temporary", "name"]).to_pylist():
                old, new = f"{path}/{r['temporary']}", f"{path}/{r['name']}"
                if store.get_file_info(old).type != fs.FileType.NotFound:
                    store.move(old, new)
            yield batch

    written.mapInArrow(move, _MANIFEST).drop("temporary").write.parquet(f"{folder}/_manifest")
    store, path = folder_of(folder)
    store.delete_dir(f"{path}/{temporary}")  # made by this run; holds only what lost tasks left
    return manifest(written.sparkSession, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The archives of ``folder``: shard, part, name, bytes and records of each file."""
    return spark.read.schema("shard int, part int, name string, bytes long, records long").parquet(f"{folder}/_manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in an open file, one at a time."""
    packed = b""
    while packed or (packed := stream.read(_PIECE)):
        opener, parts = zlib.decompressobj(31), []
        while not opener.eof:
            if not packed and not (packed := stream.read(_PIECE)):
                raise ValueError("an archive ends within a record")
            parts.append(opener.decompress(packed))
            packed = opener.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def _parsed(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    """One page from its record; a response's size and digest are those of what the archive holds."""
    head, _, body = block.partition(b"\r\n\r\n")
    size, digest = len(body), hashlib.sha1(body).hexdigest()
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "revisit":
        size, digest = int(head.decode().rsplit("Content-Length: ", 1)[1]), stated
    if digest != stated:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    key, refers_to = (None if (v := fields.get(name)) is None else unquote(v) for name in ("X-Page-Key", "X-Refers-To-Key"))
    return {"key": key, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_bytes": size, "payload_digest": digest,
            "refers_to": refers_to, "payload": body if payloads and fields["WARC-Type"] == "response" else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every page in the archives that the manifest of ``folder`` lists; ``payloads=False`` leaves that column null.

    Fails on a damaged file.  One task reads the files of a shard, record by record.
    """
    ship_package(spark)
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in _RECORD.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = folder_of(folder)
        for name in (n for batch in batches for n in batch["name"].to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None, buffer_size=_READ) as stream:
                for fields, block in records(stream):
                    if fields["WARC-Type"] in ("response", "revisit"):
                        rows.append(_parsed(fields, block, payloads))
                        held += 500 + (len(block) if payloads else 0)
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest(spark, folder)
    tasks = 1 + (files.agg(F.max("shard")).first()[0] or 0)
    return files.repartitionById(tasks, "shard").select("name").mapInArrow(parse, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives in the shared checkpoint folder and read back from them."""
    target = os.path.join(checkpoint_dir(spark), "tessera-llm", "warc", uuid.uuid4().hex)
    pages = read(spark, folder, "pages")
    write_archives(pages, target)
    found = read_archives(spark, target, payloads=False)
    kind = pages.schema["page_id"].dataType
    return found.select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
