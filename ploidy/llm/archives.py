"""Converting legacy ARC archives to WARC.

An ARC file begins with a version block and holds records of one header line and a body of the
length that the line declares. Version 1 lines have five fields; version 2 lines add the result
code, checksum, location, offset and file name before the length. A WARC record needs more than an
ARC record says: an identifier, an ISO timestamp, a type and digests are made from what is there.
Records whose payload another record has as well become revisits of it.

The archives are written by Spark's text sink with the blank lines that end a WARC record as
the separator, so they appear only when a task has been committed.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.session import ship_package
from ploidy.sources.tables import fresh_work_path

# Fields of a record's header line, by version of the archive.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
# Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1_000
# Records in one archive file, which is read back as a whole.
RECORDS_IN_FILE = 2_000
RECORD_END = "\r\n\r\n"


def _line(content: bytes, at: int) -> tuple[bytes, int]:
    end = content.find(b"\n", at)
    end = len(content) if end < 0 else end
    return content[at:end].rstrip(b"\r"), end + 1


def arc_records(content: bytes) -> Iterator[dict[str, str | bytes]]:
    """Header fields and ``body`` of every record of an ARC file, without the version block.

    A length that runs past the end of the file gives the bytes that are there. A line without the
    fields of the file's version raises ValueError.
    """
    first, at = _line(content, 0)
    if not first.startswith(b"filedesc:"):
        raise ValueError("an ARC file begins with a version block")
    version = _line(content, at)[0].split(b" ")[0].decode()
    if version not in ARC_FIELDS:
        raise ValueError(f"ARC version {version!r} is unknown")
    at += int(first.split(b" ")[-1])
    while at < len(content):
        line, start = _line(content, at)
        if not line:  # a line feed ends every record
            at = start
            continue
        values = line.decode("utf-8", "replace").split(" ")
        if len(values) != len(ARC_FIELDS[version]):
            raise ValueError(f"ARC version {version} has no line of {len(values)} fields")
        record = dict(zip(ARC_FIELDS[version], values))
        at = start + int(record["length"])
        yield record | {"body": content[start:at]}


def http_parts(body: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields by lower-case name, the head with its blank line, and the payload."""
    if not body.startswith(b"HTTP/"):
        return {}, b"", body
    head, gap, payload = body.partition(b"\r\n\r\n")
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {n.decode("latin-1").strip().lower(): v.decode("latin-1").strip() for n, _, v in lines}, head + gap, payload


def read_arc(files: DataFrame, key_header: str, content: str = "content") -> DataFrame:
    """One row per record in the ARC files that column ``content`` holds (null: none).

    ``key`` is the number in the HTTP header ``key_header``, by which records are told apart.
    """
    ship_package(files.sparkSession)
    kinds = [("key", pa.int64()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("head", pa.binary()), ("payload", pa.binary()), ("sha1", pa.string())]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = []
                for file in batch.column(0).slice(start, 64).to_pylist():
                    for r in arc_records(file) if file else ():
                        fields, head, payload = http_parts(r["body"])
                        key = fields.get(key_header.lower(), "")
                        rows.append((int(key) if key.lstrip("-").isdigit() else None, r["url"], r["ip"], r["date"], head, payload, hashlib.sha1(payload).hexdigest()))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, (_, k) in enumerate(kinds)], [n for n, _ in kinds])

    return files.select(content).mapInArrow(parse, "key long, url string, ip string, date string, head binary, payload binary, sha1 string")


def _identifier(key: Column) -> Column:
    """A URN made from the record's key; the same key always gives the same one."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat(F.lit("record "), key)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _timestamp(date: Column) -> Column:
    """ISO 8601 from the 14 digits of an ARC date; the epoch where there are none."""
    iso = F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    return F.when(date.rlike(r"^\d{14}$"), iso).otherwise("1970-01-01T00:00:00Z")


def write_warc(records: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``records`` as gzipped WARC 1.1 files at ``path``, which must not exist yet.

    Of records with equal payloads of at least ``revisit_bytes``, the one with the largest key is a
    response and the others revisit it. Records without key are always responses.
    """
    long = F.octet_length("payload") >= revisit_bytes
    copies = records.where(long & F.col("key").isNotNull()).groupBy("sha1").agg(F.max(F.struct("key", "url", "date")).alias("_kept"), F.count(F.lit(1)).alias("_n"))
    # Only digests that occur again: few rows, with no payloads.
    copies = copies.where(F.col("_n") > 1).select(F.col("sha1").alias("_sha1"), F.col("_kept.key").alias("_key"), F.col("_kept.url").alias("_url"), F.col("_kept.date").alias("_date"))
    # Written first, so that Spark knows their size before it decides whether payloads must be shuffled.
    known = fresh_work_path(records.sparkSession, "copies") + "/table"
    copies.write.parquet(known)
    copies = records.sparkSession.read.parquet(known)
    rows = records.join(copies, long & (F.col("sha1") == F.col("_sha1")), "left")
    revisit = F.coalesce(F.col("_key") != F.col("key"), F.lit(False))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    own = F.coalesce(F.col("key").cast("string"), F.concat_ws(" ", "url", "date", "sha1"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _identifier(own)),
        ("WARC-Date", _timestamp(F.col("date"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-IP-Address", F.col("ip")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(block))),
        ("WARC-Refers-To", F.when(revisit, _identifier(F.col("_key").cast("string")))),
        ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("_url"))),
        ("WARC-Refers-To-Date", F.when(revisit, _timestamp(F.col("_date")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Payload-Length", F.octet_length("payload").cast("string")),
        ("Record-Key", F.col("key").cast("string")),
        ("Refers-To-Key", F.when(revisit, F.col("_key").cast("string"))),
        ("Content-Type", F.when(F.octet_length("head") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    record = F.concat(F.concat(lines, F.lit(RECORD_END)).cast("binary"), block)
    rows.select(record.cast("string").alias("value")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_IN_FILE).option("compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        yield fields, content[start:at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Key, type, payload length, payload digest and the key referred to, of every record at ``path``.

    Digests and lengths of responses are taken from the payload itself and must agree with the header.
    """
    ship_package(spark)
    names = ["key", "record_type", "payload_bytes", "payload_digest", "refers_to", "record_id", "url", "date"]
    number = lambda x: None if x is None else int(x)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows = []
                for fields, block in warc_records(gzip.decompress(file.as_py())):
                    digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["Payload-Length"])
                    if fields["WARC-Type"] == "response":
                        payload = http_parts(block)[2]
                        if (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, length):
                            raise ValueError(f"{fields['WARC-Record-ID']}: the payload is damaged")
                    rows.append((number(fields.get("Record-Key")), fields["WARC-Type"], length, digest, number(fields.get("Refers-To-Key")), fields["WARC-Record-ID"], fields.get("WARC-Target-URI"), fields["WARC-Date"]))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, "key long, record_type string, payload_bytes long, payload_digest string, refers_to long, record_id string, url string, date string")
