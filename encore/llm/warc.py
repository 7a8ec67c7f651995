"""Web archives (WARC): writing pages, reading records, assembling captures.

Archives are written and read with Spark's text source, one record per "line" with
the archive's own record end as line separator.  That works on any file system Spark
reaches, streams records of large archives, and writes one gzip file per task.

A capture is one fetch of a page.  It has a response record (or a revisit record when
the same payload is stored elsewhere) and request and metadata records that name it as
concurrent.  :func:`captures` joins them into one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import materialize

_END = "\r\n\r\n"
_NEXT = _END + "WARC/1."  # the end of a record and the start of the next one
_START = b"WARC/1."
RECORD = """type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string,
            date string, http_status int, payload_bytes long, payload_digest string, payload binary"""
_SHOWN = 10_000_000


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest as upper-case base32, as archives write it."""
    digits = F.sha1(data)
    # Ten hexadecimal digits are eight base32 digits; conv counts 0-9, A-V.
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_roles(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages (key, payload, ...) with their digest and the key of the page that holds
    the same payload for them.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest key holds it.  Only keys and digests are shuffled to decide that.  A page
    without a key refers to one that has it, and holds its payload if there is none.
    """
    digests = materialize(pages.where(F.octet_length("payload") >= min_bytes)
                          .select("key", base32_sha1(F.col("payload")).alias("digest")), "page-digests")
    holders = digests.groupBy("digest").agg(
        F.max("key").alias("holder"), F.count("*").alias("copies")).where("copies > 1 and holder is not null")
    revisits = digests.join(holders, "digest") \
        .where(~F.col("key").eqNullSafe(F.col("holder"))) \
        .select(F.coalesce(F.col("key").cast("string"), F.lit("")).alias("name"), "digest", "holder").distinct()
    return pages.withColumns({"name": F.coalesce(F.col("key").cast("string"), F.lit("")),
                              "digest": base32_sha1(F.col("payload"))}).join(revisits, ["name", "digest"], "left")


def _record(kind: str, capture: Column, headers: list[Column], block: Column) -> Column:
    """One record without its end."""
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:capture:"), capture,
                    F.lit(f":{kind}>\r\n"), *headers, F.lit("Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit(_END), block)


def write_pages(pages: DataFrame, path: str, key_col: str = "page_id", url_col: str = "url",
                payload_col: str = "html", date: str = "2000-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write each page as a capture: response or revisit, request, and metadata.

    Record ids name the page's key, so a task that runs again writes the same records.
    NULL payloads are empty; a NULL url is written as an empty target.  Each row gives
    one capture, repeated rows too.
    """
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", "%0A")
    rows = with_roles(pages.select(F.col(key_col).alias("key"), url.alias("url"),
                                   F.coalesce(F.col(payload_col), F.lit("")).alias("payload")), min_bytes)
    name, page = F.col("name"), F.col("payload")
    size = F.octet_length(page).cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size, F.lit(_END))
    common = [F.lit("WARC-Target-URI: "), F.col("url"), F.lit(f"\r\nWARC-Date: {date}\r\n")]
    digest = [F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n")]
    held = [F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                  "WARC-Refers-To: <urn:capture:"), F.col("holder").cast("string"), F.lit(":response>\r\n")]
    http_type = F.lit("Content-Type: application/http; msgtype=response\r\n")
    main = F.when(F.col("holder").isNull(),
                  _record("response", name, [*common, *digest, http_type], F.concat(http, page))) \
        .otherwise(_record("revisit", name, [*common, *digest, *held, http_type], http))
    kind = F.when(F.col("holder").isNull(), "response").otherwise("revisit")
    beside = [*common, F.lit("WARC-Concurrent-To: <urn:capture:"), name, F.lit(":"), kind, F.lit(">\r\n")]
    request = _record("request", name, [*beside, F.lit("Content-Type: application/http; msgtype=request\r\n")],
                      F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + _END)))
    notes = _record("metadata", name, [*beside, F.lit("Content-Type: application/warc-fields\r\n")],
                    F.concat(F.lit("payload-bytes: "), size, F.lit("\r\n")))
    rows.select(F.explode(F.array(main, request, notes)).alias("value")) \
        .write.option("lineSep", _END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


_HEADER = re.compile(rb"([^\r\n:]+):[ \t]*([^\r\n]*)")


def _headers(head: bytes) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for name, value in _HEADER.findall(head):
        found.setdefault(name.decode("latin-1").lower(), []).append(value.decode("utf-8", "replace").strip())
    return found


def parse_record(record: bytes, with_payload: bool = True) -> tuple:
    """One record, from its version line on, as a row of RECORD.

    The payload is what follows the HTTP header, if there is one.  Its size and digest
    are taken from the payload; a revisit has none and states those of the payload it
    refers to.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _headers(head.partition(b"\r\n")[2])

    def one(name: str) -> str | None:
        return fields.get(name, [None])[0]

    block = block[:int(one("content-length") or 0)]
    kind, status, payload, stated = one("warc-type"), None, block, None
    if (one("content-type") or "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        first = http.split(b"\r\n", 1)[0].split()
        status = int(first[1]) if len(first) > 1 and first[0].startswith(b"HTTP/") and first[1].isdigit() else None
        stated = _headers(http.partition(b"\r\n")[2]).get("content-length", [None])[0]
    if kind == "revisit":
        size = int(stated) if stated and stated.isdigit() else None
        digest = (one("warc-payload-digest") or "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (kind, _bare(one("warc-record-id")), [_bare(v) for v in fields.get("warc-concurrent-to", [])],
            _bare(one("warc-refers-to")), one("warc-target-uri"), one("warc-date"), status, size, digest,
            payload if with_payload else None)


def _bare(uri: str | None) -> str | None:
    return uri.strip("<> ") if uri else None


def _record_size(data: bytes) -> int:
    """The length of the record that ``data`` starts with, as its header states it; all of
    ``data`` if the header is cut short or states none."""
    end = data.find(b"\r\n\r\n")
    size = re.search(rb"\r\ncontent-length:[ \t]*([0-9]+)", data[:end if end >= 0 else len(data)], re.I)
    return end + 4 + int(size[1]) if end >= 0 and size else len(data)


def cut_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
    """The records, from their version on, of (file, piece), where a file's pieces are what
    lies between occurrences of a record's end and start.

    A payload may hold such an occurrence, and the source may overlook one behind line
    breaks.  So pieces are joined until a record has its stated length, and what follows a
    record within a piece is cut in the same way.
    """
    parts: list[bytes] = []
    source, missing = None, 0
    for file, piece in pieces:
        if missing > 0 and file == source:
            parts.append(piece)
            missing -= len(piece) + len(_NEXT)
        else:
            if missing > 0:
                yield _NEXT.encode().join(parts)  # its file broke off
            parts, source = [piece], file
            missing = _record_size(piece) - len(piece)
        while missing <= 0 and parts:
            data = _NEXT.encode().join(parts)
            size = _record_size(data)
            if data.strip():
                yield data[:size]
            after = data.find(_START, size)
            parts = [data[after + len(_START):]] if after >= 0 else []
            missing = _record_size(parts[0]) - len(parts[0]) if parts else 0
    if missing > 0:
        yield _NEXT.encode().join(parts)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives under ``path`` as rows of RECORD.

    Archives must be gzip files, which are read in order, or files that are read whole.
    """
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for record in cut_records((f, bytes(p)) for batch in batches for f, p in zip(batch["file"], batch["piece"])):
            rows.append(parse_record(record, with_payload))
            size += len(record) if with_payload else 500
            if size > _SHOWN:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in RECORD.split(",")]
    pieces = spark.read.option("lineSep", _NEXT).text(path) \
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInPandas(parsed, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource record, with its fields, the request
    that fetched it and an array of metadata records.

    Records belong together when one names the other in its concurrent-to field, also
    by way of a third (metadata that names the request, which names the response).
    Records that belong to no capture are left out.
    """
    main = records.where(F.col("type").isin("response", "revisit", "resource"))
    side = records.where(F.col("type").isin("request", "metadata"))
    named = side.select("record_id", F.explode("concurrent_to").alias("other")) \
        .unionByName(main.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("other")))
    heads = main.select(F.col("record_id").alias("other"), F.col("record_id").alias("capture")).distinct()
    direct = named.join(heads, "other").select("record_id", "capture")
    onward = named.join(direct.select(F.col("record_id").alias("other"), "capture"), "other") \
        .select("record_id", "capture")
    owner = direct.unionByName(onward).groupBy("record_id").agg(F.min("capture").alias("capture"))
    fields = F.struct("record_id", "date", "payload_bytes", "payload_digest", "payload")
    beside = side.join(owner, "record_id").groupBy("capture").agg(
        F.min(F.when(F.col("type") == "request", fields)).alias("request"),
        F.collect_list(F.when(F.col("type") == "metadata", fields)).alias("metadata"))
    return main.join(beside.withColumnRenamed("capture", "record_id"), "record_id", "left")
