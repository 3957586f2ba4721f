"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file starts with a version block that names the fields of its record lines; each
record is such a line and as many bytes as it declares. The converter makes up what WARC asks for
beyond that: record ids, ISO timestamps, record types and payload digests. Of records with
the same payload one keeps it, and the others refer to that one.

Archives are read whole by their tasks, so files should stay well under an executor's memory; the
writer keeps to ``file_bytes``.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.session import shared_folder

#: Bytes of records that a task hands over at once.
BATCH_BYTES = 8 << 20
RECORD_DDL = (
    "record_id string, type string, url string, ip string, date string, content_type string,"
    " http_headers binary, payload_bytes long, payload_digest string, payload binary"
)
WARC_DDL = (
    "record_id string, type string, url string, date string, refers_to string, http_headers binary,"
    " payload_bytes long, payload_digest string, payload binary"
)


class ArcRecord(NamedTuple):
    offset: int
    fields: dict[str, str]
    block: bytes


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(data: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file of version 1 or 2, the version block first.

    The version block's third line names the record fields. A URL may hold spaces; the fields after it may not.
    """
    names: list[str] = []
    at = 0
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.index(b"\n", at)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        start = end + 1
        size = int(line.rsplit(" ", 1)[1])
        block = data[start : start + size]
        if len(block) < size:
            raise ValueError(f"ARC record at byte {at} declares {size} bytes, {len(block)} are left")
        if line.startswith("filedesc://"):
            names = block.decode("utf-8", "replace").splitlines()[1].split()
        columns = names if not line.startswith("filedesc://") else ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
        yield ArcRecord(at, dict(zip(columns, line.rsplit(" ", len(columns) - 1))), block)
        at = start + size


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP status and header lines with their closing empty line, and the body; no headers if it is no response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [end for mark in (b"\r\n\r\n", b"\n\n") if (end := block.find(mark) + len(mark)) >= len(mark)]
    return (block[: min(ends)], block[min(ends) :]) if ends else (block, b"")


def iso_date(digits: str) -> str:
    """An ARC date (yyyyMMddHHmmss, or its first digits) as WARC writes it."""
    full = digits + "00000101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def batches(rows: Iterable[tuple], ddl: str) -> Iterator[pd.DataFrame]:
    """Rows that end in a payload, as frames of about BATCH_BYTES."""
    names = [field.split()[0] for field in ddl.split(",")]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 500
        if size >= BATCH_BYTES:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    yield pd.DataFrame(held, columns=names)


def convert_files(with_payload: bool, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """ARC files (path, content) to records with the parts that a WARC record needs."""

    def rows() -> Iterator[tuple]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                for offset, fields, block in arc_records(unpacked(content)):
                    headers, payload = split_http(block)
                    url, content_type = fields["URL"], fields["Content-type"]
                    if url.startswith("filedesc://"):
                        kind, content_type = "warcinfo", "text/plain"
                    elif headers:
                        kind, content_type = "response", "application/http; msgtype=response"
                    else:
                        kind = "response" if url.startswith("dns:") else "resource"
                    yield (
                        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}>", kind, url, fields["IP-address"],
                        iso_date(fields["Archive-date"]), content_type, headers, len(payload),
                        hashlib.sha256(payload).hexdigest(), payload if with_payload else None,
                    )

    return batches(rows(), RECORD_DDL)


def parse_warc(data: bytes) -> Iterator[tuple]:
    """The records of a WARC file, in the columns of WARC_DDL."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4 : end + 4 + int(fields["Content-Length"])]
        headers, payload = split_http(block)
        kind = fields["WARC-Type"]
        digest, size = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"), int(fields.get("X-Payload-Length", len(payload)))
        if kind != "revisit":
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        yield (
            fields["WARC-Record-ID"], kind, fields.get("WARC-Target-URI"), fields["WARC-Date"],
            fields.get("WARC-Refers-To"), headers, size, digest, payload,
        )
        at = end + 4 + len(block) + 4


def read_files(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return batches((row for frame in frames for content in frame["content"] for row in parse_warc(unpacked(content))), WARC_DDL)


def read_arc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all ARC files under ``path``, plain or gzip; without ``with_payload`` the payload is NULL."""
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(partial(convert_files, with_payload), RECORD_DDL)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``. A revisit's size and digest are those of the payload it refers to."""
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read_files, WARC_DDL)


def warc_record(refers_to: Column) -> Column:
    """A record's WARC text, without the two line ends that close it; revisits leave the payload out."""
    block = F.concat("http_headers", F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b"")))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(refers_to.isNull(), F.col("type")).otherwise(F.lit("revisit"))),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")), F.coalesce(line("WARC-Refers-To", refers_to), F.lit("")),
        F.when(refers_to.isNull(), F.lit("")).otherwise(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
    )
    return F.concat(header.cast("binary"), block).cast("string")


def convert_arc(
    spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, revisit_bytes: int = 100, file_bytes: int = 32 << 20
) -> None:
    """Write the records of all ARC files under ``arc_path`` as gzipped WARC files under ``warc_path``.

    Of records with equal payloads of at least ``revisit_bytes`` the first by ``order``, then date and
    record id, keeps the payload; the others become revisits of it. ``order`` is an expression over the
    columns of ``read_arc``. Without ARC files' records the folder gets no records.
    """
    shared_folder(spark)
    rank = F.struct((F.lit(0) if order is None else order).alias("order"), "date", "record_id")
    heads = read_arc(spark, arc_path, with_payload=False).select(
        "record_id", "type", "payload_digest", "payload_bytes", rank.alias("rank")
    ).checkpoint()
    total = heads.agg(F.sum("payload_bytes")).first()[0] or 0
    # With fewer parts than Spark's own number it would shuffle the payloads once more for the join.
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / file_bytes))
    same = heads.where((F.col("payload_bytes") >= revisit_bytes) & (F.col("type") != "warcinfo"))
    firsts = same.groupBy("payload_digest").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = firsts.where("copies > 1").select("payload_digest", F.col("first.record_id").alias("refers_to")).checkpoint()
    revisits = same.join(firsts, "payload_digest").where("record_id <> refers_to").select("record_id", "refers_to")
    records = read_arc(spark, arc_path).repartition(files, "record_id").join(revisits.repartition(files, "record_id"), "record_id", "left")
    records.select(warc_record(F.col("refers_to"))).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(warc_path)
