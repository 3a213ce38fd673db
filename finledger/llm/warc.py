"""WARC archives with an index that is written along with the records.

Each task writes its records, compressed one by one, to an archive file of its
own and returns a row per record: file, offset, length, URL and digest. Readers
start from that index: they select records, sort them by place, and read
neighbours with one request. Files of failed or repeated task attempts are in no
index, so nobody reads them.

Payloads that occur more than once are stored once. The record with the largest
id of the group is the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.llm.storage import shared_folder, written

INDEX = "record_id string, url string, record_type string, digest string, file string, offset long, length long"
RECORD = (
    "record_id string, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary"
)
#: An archive is closed at this size, and one read request spans at most READ_BYTES unless a record is larger.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
#: Bytes between two records that are cheaper to read than to skip.
GAP_BYTES = 64 << 10
#: Bytes of records that one task reads.
TASK_BYTES = 64 << 20


def _record(row: dict, date: str) -> tuple[bytes, str]:
    """The bytes of one record, uncompressed, and its payload digest."""
    payload = row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    revisit = row["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}"]
    head.append(f"WARC-Record-ID: <urn:record:{row['record_id'] or ''}>")
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:record:{row['refers_to']}>")
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")

    def plain(name: str) -> str | None:
        return fields.get(name, "").removeprefix("<urn:record:").removesuffix(">") or None

    return {
        "record_id": plain("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "payload_bytes": size, "payload_digest": digest, "refers_to": plain("WARC-Refers-To"), "payload": payload if stored else None,
    }


def write_archives(
    pages: DataFrame, id_col: str, url_col: str, payload_col: str, folder: str | None = None, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write a record per row of ``pages`` and return the index of the archives.

    NULL payloads count as empty. Payloads shorter than ``min_revisit_bytes`` are
    always stored. Rows that share the largest id of equal payloads are all
    responses; a group without any id is stored in full. Rows with no URL get a
    record without one. An empty table gives an empty index. Archives go to
    ``folder``, by default a new one in the shared checkpoint folder.
    """
    spark = pages.sparkSession
    folder = (folder or shared_folder(spark, "warc")).rstrip("/")
    folder = folder if re.match(r"\w+:", folder) else f"file://{folder}"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    repeated = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1 AND stored_id IS NOT NULL")
        .drop("n")
    )
    # Written first: the planner then knows its size, and payloads move only if it is large.
    typed = rows.join(written(repeated, "warc-repeated"), "sha1", "left").select(
        F.col("id").cast("string").alias("record_id"),
        "url",
        "payload",
        "sha1",
        F.when(~F.col("id").eqNullSafe(F.col("stored_id")), F.col("stored_id").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name = None, ""
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, offset = store.open_output_stream(f"{path}/{name}", compression=None), 0
                record, digest = _record(row, date)
                packed = gzip.compress(record, 3, mtime=0)
                out.write(packed)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append((row["record_id"], row["url"], kind, digest, f"{folder}/{name}", offset, len(packed)))
                offset += len(packed)
                if offset >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            if index:
                yield _batch(index, INDEX)
        if out is not None:
            out.close()

    return written(typed.mapInArrow(write, INDEX), "warc-index")


def _batch(rows: list, schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.record_batch([pa.array(x, kinds[kind]) for x, (_, kind) in zip(zip(*rows), fields)], [n for n, _ in fields])


def _requests(rows: Iterator[tuple]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (file, offset, length) rows to (file, start, end, records) requests."""
    now = None
    for file, offset, length in rows:
        if now and now[0] == file and offset - now[2] <= GAP_BYTES and offset + length - now[1] <= READ_BYTES:
            now[3].append((offset, length))
            now = (file, now[1], max(now[2], offset + length), now[3])
            continue
        if now:
            yield now
        now = (file, offset, offset + length, [(offset, length)])
    if now:
        yield now


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name, one per row, with their payloads.

    A revisit has no payload of its own, but size and digest of the one it refers
    to. Stored payloads are checked against their digests.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (place for batch in batches for place in zip(*(batch.column(i).to_pylist() for i in range(3))))
        for file, start, end, records in _requests(places):
            store, path = FileSystem.from_uri(file)
            with store.open_input_file(path) as source:
                data = source.read_at(end - start, start)
            found = [_parse(gzip.decompress(data[at - start : at - start + length])) for at, length in records]
            yield _batch([tuple(x.values()) for x in found], RECORD)

    # Tasks follow the size of the records, not of the small index. Few records still keep all cores busy.
    total = index.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, math.ceil(total / TASK_BYTES), min(cores, math.ceil(total / READ_BYTES)))
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD)
