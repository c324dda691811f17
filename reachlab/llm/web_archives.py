"""Converter from the legacy ARC format to WARC, and a WARC reader.

An ARC file opens with a version block whose last line names the fields of all
later header lines: version 1 has URL, IP-address, Archive-date, Content-type
and Archive-length, version 2 adds Result-code, Checksum, Location, Offset and
Filename. Each record is such a header line and then as many bytes as its last
length field declares.

The converter gives each record the WARC identifier, timestamp, type and
digests that the ARC line implies. Of records with equal payloads, the first
by a given order stays a response; the others become revisits that name it and
hold no payload. Files are written by Spark's text writer with the blank lines
that end a WARC record as separator, so the executors write them in parallel
and a lost task is written again. The reader cuts them by their declared
lengths, whatever the payloads hold.

Empty payloads are payloads: they are compared like any others. An ARC file
with no record gives no row. A file cut off inside a record raises an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.session import stored

ARC_RECORD = ("url string, ip string, archived_at string, mime string, http_head binary, payload binary, "
              "payload_digest string, block_digest string, record_id string")
_ARC_TYPES = [pa.string()] * 4 + [pa.binary()] * 2 + [pa.string()] * 3
WARC_RECORD = "type string, record_id string, refers_to string, url string, date string, payload_digest string, http_head binary, payload binary"
_WARC_TYPES = [pa.string()] * 6 + [pa.binary()] * 2
#: Records handed on at once, in bytes.
BATCH_BYTES = 8 << 20
#: Records of a WARC file at most; a reader holds one file at a time.
FILE_RECORDS = 10_000


def digest(content: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head with its blank line, and payload; a block without a head is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def parse_arc(content: bytes, path: str = "") -> Iterator[tuple]:
    """Records of one ARC file, without its version block. The path makes the ids of equal records differ."""
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        values = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r").split(" ")
        if values == [""]:
            at = end + 1 if end >= 0 else len(content)
            continue
        length = int(values[-1])
        block = content[end + 1 : end + 1 + length]
        if end < 0 or len(block) < length:
            raise ValueError(f"ARC file ends inside the record of {values[0]}")
        at = end + 1 + length
        if fields is None:  # the version block lists the fields on its second line
            fields = [f.lower() for f in block.decode("utf-8", "replace").splitlines()[1].split(" ")]
            continue
        named = dict(zip(fields, values, strict=True))
        head, payload = split_http(block)
        d = named["archive-date"].ljust(14, "0")
        date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
        block_digest = digest(block)
        identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{named['url']} {d} {block_digest} {path} {at}")
        yield (named["url"], named["ip-address"], date, named["content-type"], head, payload, digest(payload), block_digest,
               f"<urn:uuid:{identity}>")


def parse_warc(content: bytes, path: str = "") -> Iterator[tuple]:
    """Type, id, referred id, address, date, payload digest, HTTP head and payload of each record of one WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = re.sub(r"\r\n[ \t]+", " ", content[at:end].decode("utf-8", "replace")).split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        length = int(fields["content-length"])
        block = content[end + 4 : end + 4 + length]
        if len(block) < length:
            raise ValueError(f"WARC file ends inside record {fields['warc-record-id']}")
        at = end + 8 + length
        yield (fields["warc-type"], fields["warc-record-id"], fields.get("warc-refers-to"), fields.get("warc-target-uri"),
               fields["warc-date"], fields.get("warc-payload-digest", "sha1:").removeprefix("sha1:"), *split_http(block))


def _records(files: DataFrame, parse, ddl: str, types: list[pa.DataType]) -> DataFrame:
    names = [x.split()[0] for x in ddl.split(",")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, path in zip(batch["content"], batch["path"]):
                rows, size = [], 0
                content = content.as_py()
                if content[:2] == b"\x1f\x8b":
                    content = gzip.decompress(content)
                # Only the name counts, so that moved archives keep their ids.
                for row in parse(content, path.as_py().rpartition("/")[2]):
                    rows.append(row)
                    size += sum(len(x) for x in row if x)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    return files.select("path", "content").mapInArrow(cut, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder, compressed or not."""
    return _records(spark.read.format("binaryFile").load(path), parse_arc, ARC_RECORD, _ARC_TYPES)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder, compressed or not."""
    return _records(spark.read.format("binaryFile").load(path), parse_warc, WARC_RECORD, _WARC_TYPES)


def mark_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Add `refers_to`: the id of the first record, by `order`, with an equal payload; null for that record itself.

    Only digests and ids meet by payload, so a page that fills half the
    archives does not gather in one task.
    """
    place = F.struct(order.alias("place"), "record_id")
    narrow = stored(records.select("payload_digest", place.alias("at")), "payloads")
    groups = stored(narrow.groupBy("payload_digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated_payloads")
    revisits = (narrow.join(groups, "payload_digest").where(F.col("at.record_id") != F.col("first.record_id"))
                .select(F.col("at.record_id").alias("record_id"), F.col("first.record_id").alias("refers_to")))
    return records.join(revisits, "record_id", "left")


def write_warc(records: DataFrame, path: str) -> None:
    """Write ARC records, with `refers_to`, as compressed WARC 1.0 files."""
    revisit, http = F.col("refers_to").isNotNull(), F.octet_length("http_head") > 0
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.col("archived_at")),
        ("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha1:"), "block_digest"))),
        ("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", (F.octet_length("http_head") + F.when(revisit, 0).otherwise(F.octet_length("payload"))).cast("string")),
    ]
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *(F.concat(F.lit(f"{n}: "), v) for n, v in fields), F.lit("\r\n"))
    # Binary to string keeps the bytes as they are, UTF-8 or not.
    record = F.concat(head, F.col("http_head").cast("string"),
                      F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    (records.select(record.alias("value")).write.option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", FILE_RECORDS)
     .text(path, compression="gzip", lineSep="\r\n\r\n"))
