"""Web archives: writes captures as WARC records and reads them back as whole transactions.

Every capture is a request, a response (or a revisit of an earlier capture with the same payload) and a
metadata record. Request and metadata name the response in WARC-Concurrent-To; joining on it gives one nested
row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.llm.common import read, stage
from kartta.session import work_root

END = "\r\n\r\n"  # closes every record, and parts a record's headers from its content
RECORD = ("record_id string, type string, uri string, date string, concurrent_to string, refers_to string, "
          "payload_digest string, payload_bytes long, payload_found string, content binary")
FILE_BYTES = 64_000_000  # compressed size at which a file is closed; a longer record has a file of its own


def _record(kind: str, record_id: str, uri: str, content: str, **more: str | None) -> str:
    heads = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
             "WARC-Target-URI": uri}
    heads |= {f"WARC-{k.replace('_', '-')}": v for k, v in more.items() if v}
    heads |= {"Content-Type": "application/warc-fields" if kind == "metadata" else "application/http",
              "Content-Length": str(len(content.encode()))}
    return "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in heads.items()) + END + content


def _urn(name: str | None = None) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name) if name else uuid.uuid4()}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _transaction(page: int, url: str | None, html: str | None, sha1: str, holds: bool, refers: bool) -> list[str]:
    """Request, main and metadata record; a payload's holder has an id that follows from the payload."""
    uri = "".join((url or "about:blank").split())
    host, path = urlsplit(uri).netloc if "[" not in uri else "", uri
    digest = "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()
    here = _urn(f"payload:{sha1}" if holds else None)
    payload = html or ""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload.encode())}{END}"
    if refers:
        main = _record("revisit", here, uri, answer, Payload_Digest=digest, Refers_To=f"<{_urn(f'payload:{sha1}')}>",
                       Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    else:
        main = _record("response", here, uri, answer + payload, Payload_Digest=digest)
    return [
        _record("request", _urn(), uri, f"GET {path} HTTP/1.1\r\nHost: {host}{END}", Concurrent_To=f"<{here}>"),
        main,
        _record("metadata", _urn(), uri, f"page_id: {page}\r\n", Concurrent_To=f"<{here}>"),
    ]


def _placed(pages: DataFrame) -> DataFrame:
    """Different rows of ``pages`` with the SHA-1 of their payload, how often they occur and whether they hold it."""
    body = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id is not null").select("page_id", "url", "html", F.sha1(body.cast("binary")).alias("sha1"))
    holders = rows.groupBy("sha1").agg(F.min(F.struct("page_id", "url")).alias("first")).select(
        "first.page_id", "first.url", F.lit(None).cast("string").alias("html"), "sha1")
    # Equal rows travel as one row and a count, so copies of one page never meet in one task. Who holds a payload is a
    # mark that meets its row in the same grouping, so each html travels once.
    return (rows.withColumns({"n": F.lit(1), "holds": F.lit(False)})
            .unionByName(holders.withColumns({"n": F.lit(0), "holds": F.lit(True)})).groupBy("page_id", "url", "sha1")
            .agg(F.first("html", ignorenulls=True).alias("html"), F.sum("n").alias("n"), F.max("holds").alias("holds")))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files, three records for each row, each record gzipped by itself.

    Of rows with the same payload of at least ``min_bytes`` bytes the one with the smallest page_id, and then url,
    holds it, the others revisit that one. A null html is an empty payload; rows without a page_id are not written.
    Rows that share a page_id are captures of their own. Zero bytes may follow a file's last record.
    """
    def build(batches):
        members, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                shared = len((row["html"] or "").encode()) >= min_bytes
                for copy in range(row["n"]):
                    holds = shared and row["holds"] and not copy
                    for record in _transaction(row["page_id"], row["url"], row["html"], row["sha1"], holds, shared and not holds):
                        member = gzip.compress((record + END).encode(), 6, mtime=0)
                        if members and size + len(member) > FILE_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["file"])
                            members, size = [], 0
                        members.append(member)
                        size += len(member)
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["file"])

    # The text writer puts down a value's bytes as they are, one file for each row.
    (_placed(pages).select("page_id", "url", "html", "sha1", "n", "holds").mapInArrow(build, "file binary")
     .select(F.col("file").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def _parse(data: bytes):
    """The records of one WARC file, gzipped or not, as rows of RECORD; size and digest are those of the payload found."""
    stream = gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        heads = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            heads[name.strip().lower()] = value.strip()
        get = lambda k: heads[k].strip("<>") if k in heads else None
        content = stream.read(int(heads.get("content-length", 0)))
        payload = content.partition(END.encode())[2] if get("warc-type") == "response" else None
        yield (get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-date"),
               get("warc-concurrent-to"), get("warc-refers-to"), get("warc-payload-digest"),
               None if payload is None else len(payload), None if payload is None else _digest(payload), content)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in folder ``path``."""
    names = [part.split()[0] for part in RECORD.split(", ")]
    types = [{"content": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string()) for n in names]

    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for row in _parse(data.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: uri, response, request and metadata.

    ``response`` is the response or revisit record; a capture without a request or metadata record has null
    there, and records that name no capture are left out.
    """
    part = lambda kind: records.where(F.col("type") == kind).select(
        F.col("concurrent_to").alias("record_id"), F.struct("record_id", "date", "content").alias(kind))
    main = records.where("type in ('response', 'revisit')").select(
        "record_id", "uri", F.struct("record_id", "type", "date", "refers_to", "payload_digest", "payload_bytes",
                                     "payload_found", "content").alias("response"))
    return main.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left").drop("record_id")


def captured_pages(records: DataFrame) -> DataFrame:
    """Per capture: page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    Size and digest are computed from the payload that was read, for a revisit from the one it refers to.
    """
    page = F.regexp_extract(F.col("metadata.content").cast("string"), r"(?m)^page_id: (-?\d+)", 1).cast("long")
    # Payloads have been measured, so only metadata needs its content from here on.
    light = records.withColumn("content", F.when(F.col("type") == "metadata", F.col("content")))
    captures = transactions(light).select(
        page.alias("page_id"), F.col("response.record_id").alias("id"), F.col("response.type").alias("record_type"),
        "response.refers_to", "response.payload_bytes", "response.payload_found", F.col("uri").alias("url"))
    captures = stage(captures, "captures")
    # The second key gives the join its own shuffle, whose large partitions adaptive execution may split.
    half = lambda c: F.substring(c, 10, 18).alias("half")
    held = captures.where("record_type = 'response'").select(
        F.col("id").alias("refers_to"), half("id"), F.col("page_id").alias("first"), F.col("payload_bytes").alias("bytes"),
        F.col("payload_found").alias("digest"))
    return captures.select("*", half("refers_to")).join(held, ["refers_to", "half"], "left").select(
        "page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("payload_found", "digest").alias("payload_digest"), "record_type", F.col("first").alias("refers_to"), "url")


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every page to archives, reads them back and reports each capture's payload and record."""
    path = f"{work_root(spark)}/kartta/llm/{uuid.uuid4().hex}/archives"
    write_archives(read(spark, base_dir, "pages").select("page_id", "url", "html"), path)
    return captured_pages(read_records(spark, path))
