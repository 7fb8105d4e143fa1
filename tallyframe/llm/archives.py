"""Legacy ARC web archives, converted to WARC.

Both formats put records one after another, each with a header that declares
its length. Records are stored as gzip members, so that a reader can start at
any of them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_BYTES = (1 << 24) - 1
RECORD = ("url string, ip string, date string, mime string, record_id string, digest string, payload_bytes long, "
          "head string, packed binary")
WARC_FIELDS = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Target-URI": "url", "WARC-Date": "date",
               "WARC-Payload-Digest": "digest", "WARC-Refers-To": "refers_to"}


def gzip_members(record: bytes) -> list[bytes]:
    """The record as gzip members without their last byte, which is 0 for members of up to 16 MB."""
    parts = [record[k:k + MEMBER_BYTES] for k in range(0, len(record), MEMBER_BYTES)]
    return [gzip.compress(part, 1, mtime=0)[:-1] for part in parts]


def write_members(members: DataFrame, folder: str) -> None:
    """Write the column ``member`` to files in which the members stand back to back.

    Spark's text writer puts out the bytes as they are and ends each row with a
    0, the byte that ``gzip_members`` leaves off; it also commits the files.
    """
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def _open(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and body of each record of an ARC file, version 1 or 2.

    The file's first record names the fields of all header lines, which differ
    between the versions; the last one is always the length. A URL with spaces
    is kept whole. A record cut short by the end of the file is left out.
    """
    stream = _open(content)
    first = stream.readline().split()
    if not first:
        return
    about = stream.read(int(first[-1])).decode("latin-1").splitlines()
    fields = about[1].lower().split()
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        body = stream.read(int(values[-1]))
        if len(body) < int(values[-1]):
            return
        yield dict(zip(fields, values)), body


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and block of each record of a WARC file."""
    stream = _open(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the empty line that ends it, and payload; bodies of other protocols are all payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    head, end, payload = body.partition(b"\r\n\r\n")
    return head + end, payload


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _convert(fields: dict[str, str], body: bytes) -> tuple:
    """What a WARC record needs and an ARC record does not state."""
    head, payload = split_http(body)
    digest = payload_digest(payload)
    when = fields["archive-date"].ljust(14, "0")
    name = uuid.uuid5(uuid.NAMESPACE_URL, " ".join((fields["url"], when, digest, head.decode("latin-1"))))
    date = f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z"
    return (fields["url"], fields["ip-address"], date, fields["content-type"], f"<urn:uuid:{name}>", digest, len(payload),
            head.decode("latin-1"), zlib.compress(payload, 1))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("content")


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ARC files in ``folder``, with WARC identifier, date and payload digest; payloads stay packed."""
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in arc_records(content.as_py()):
                    rows.append(_convert(*record))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=names)

    return _files(spark, folder).mapInArrow(run, RECORD)


def write_warc(records: DataFrame, folder: str, order: Column, least_bytes: int = 0) -> None:
    """Write records as WARC; of equal payloads only the one that is last by ``order`` is stored.

    The others become ``revisit`` records, which keep their HTTP header and
    refer to the stored one. Payloads below ``least_bytes`` are always stored.
    A null ``order`` comes first; among equal ones the greatest record id is stored. No records make no archive.
    """
    records = records.withColumn("order", order)
    stored = records.groupBy("digest").agg(F.max_by("record_id", F.struct("order", "record_id")).alias("original"))
    records = records.join(stored, "digest").withColumn(
        "refers_to", F.when((F.col("record_id") != F.col("original")) & (F.col("payload_bytes") >= least_bytes), F.col("original")))
    columns = ["url", "ip", "date", "mime", "record_id", "digest", "head", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                packed = part.column("packed")
                members = []
                for k, row in enumerate(part.select(columns).to_pylist()):
                    block = row["head"].encode("latin-1") + (b"" if row["refers_to"] else zlib.decompress(packed[k].as_py()))
                    members += gzip_members(_warc_record(row, block))
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    write_members(records.select(*columns, F.when(F.col("refers_to").isNull(), F.col("packed")).alias("packed"))
                  .mapInArrow(run, "member binary"), folder)


def _warc_record(row: dict, block: bytes) -> bytes:
    fields = {"WARC-Type": "revisit" if row["refers_to"] else "response" if row["head"] else "resource",
              "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"], "WARC-Target-URI": row["url"],
              "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": f"sha1:{row['digest']}",
              "Content-Type": "application/http; msgtype=response" if row["head"] else row["mime"],
              "Content-Length": str(len(block))}
    if row["refers_to"]:
        fields |= {"WARC-Refers-To": row["refers_to"],
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Fields, HTTP header and payload size of every record of the WARC files in ``folder``; digests are checked."""
    names = [*WARC_FIELDS.values(), "head", "payload_bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    head, payload = split_http(block)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if "WARC-Refers-To" not in fields and digest != payload_digest(payload):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                    fields["WARC-Payload-Digest"] = digest
                    rows.append([*[fields.get(f) for f in WARC_FIELDS], head.decode("latin-1"), len(payload)])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                        zip(*rows), [pa.string()] * (len(names) - 1) + [pa.int64()])], names=names)

    return _files(spark, folder).mapInArrow(run, ", ".join(f"{n} string" for n in names[:-1]) + ", payload_bytes long")
