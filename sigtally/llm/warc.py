"""Web captures as WARC archives: writing them, and putting transactions back together.

A capture is three records: the request, the response (or a revisit, if an earlier
page has the same payload) and metadata. Requests and metadata name the response that
they are concurrent to. Reading collects all records with one such name in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import broadcast_if_small, staged

END = "\r\n"
#: What closes a record and opens the next one.
BORDER = END + END + "WARC/"
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A table of repeated payloads with at most so many rows (about 100 bytes each) is broadcast.
BROADCAST_ROWS = 500_000
#: Captures in one archive file, which is one task's work when it is read.
FILE_RECORDS = 60_000

RECORD = (
    "record_id string, type string, concurrent_to string, target_uri string, date string, "
    "profile string, digest string, payload_bytes bigint, fields map<string,string>, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary ``data`` in upper-case base 32, as archives write it."""
    digits = F.sha1(data)
    # Ten hex digits are eight base-32 ones; conv counts 0-9A-V, base 32 A-Z2-7.
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*lines: tuple[str, Column | str]) -> Column:
    """``Name: value`` lines, without those whose value is null."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(END)) for name, value in lines))


def _new_id() -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))


def _record(kind: Column | str, record_id: Column, block: Column, content_type: str, *lines: tuple[str, Column | str]) -> Column:
    head = _lines(
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        *lines,
        ("Content-Type", content_type),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    return F.concat(F.lit("WARC/1.1" + END), head, F.lit(END), block)


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, broadcast_rows: int = BROADCAST_ROWS) -> None:
    """Write the captures in ``pages`` (``page_id``, ``url``, ``html``) to new gzip
    archives in the folder ``path``.

    The payload is the page's text in UTF-8; a null text is an empty payload. Among
    pages with one payload of at least ``min_revisit_bytes`` bytes, the least
    ``page_id`` is stored as the response, and the others become revisits without a
    payload. Smaller payloads are always stored. Rows that repeat a page id are captures of
    their own; a row without an id is a response unless another page has its payload.
    Line ends within a URL become spaces.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha1(html.cast("binary"))
    firsts = staged(
        pages.where(F.octet_length(html) >= min_revisit_bytes)
        .groupBy(digest.alias("_digest"))
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
        .where("_n > 1 and _first is not null")
        .select("_digest", "_first"),
        "repeated-payloads",
    )
    page = pages.select("page_id", F.regexp_replace("url", "[\r\n]+", " ").alias("url"), html.alias("html"), digest.alias("_digest"))
    page = page.join(broadcast_if_small(firsts, broadcast_rows), "_digest", "left").select(
        "page_id",
        "url",
        "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("first"),
        _new_id().alias("capture"),
    )
    url, capture, revisit = F.col("url"), F.col("capture"), F.col("first").isNotNull()
    about = [("WARC-Target-URI", url), ("WARC-Date", date)]
    beside = [("WARC-Concurrent-To", capture), *about]
    response = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(END + END),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    records = F.array(
        _record("request", _new_id(), F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")), "application/http; msgtype=request", *beside),
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            capture,
            response,
            "application/http; msgtype=response",
            *about,
            ("WARC-Profile", F.when(revisit, UNCHANGED)),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html").cast("binary")))),
        ),
        _record("metadata", _new_id(), _lines(("page-id", F.col("page_id").cast("string")), ("first-page-id", F.col("first").cast("string"))), "application/warc-fields", *beside),
    )
    page.select(F.explode(records).alias("value")).write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", 3 * FILE_RECORDS).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split(END))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def parse_record(data: bytes) -> tuple[dict, bytes] | None:
    """One record's columns from its bytes (after ``WARC/``), and the bytes that follow its
    block; or None if the block is still incomplete."""
    head, _, block = data.partition(b"\r\n\r\n")
    named = _fields(head)
    size = int(named.get("content-length", 0))
    if len(block) < size:
        return None
    block, rest, http = block[:size], block[size:], {}
    if named.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _fields(head)
    fields = _fields(block) if named.get("content-type") == "application/warc-fields" else {}
    record = {
        "record_id": named.get("warc-record-id"),
        "type": named.get("warc-type"),
        "concurrent_to": named.get("warc-concurrent-to"),
        "target_uri": named.get("warc-target-uri"),
        "date": named.get("warc-date"),
        "profile": named.get("warc-profile"),
        "digest": named.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        # A revisit names the length of the payload that it leaves out.
        "payload_bytes": int(http["content-length"]) if http.get("content-length", "").isdigit() else len(block),
        "fields": fields,
        "payload": None if fields else block,
    }
    return record, rest


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``, one per row, as ``RECORD`` says.

    Files are streamed, so a task holds a few records, not a file. Text inside a
    payload that looks like the start of a record is recognised by the length that the
    record's head gives. So are records that arrive joined: the line reader can miss a border
    if line ends stand before it and its buffer ends there. A record cut short by the end of its
    file raises an error, and so does anything but line ends between two records.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, parts = None, []
        for batch in batches:
            found = []
            for at, value in zip(batch["file"], batch["value"], strict=True):
                if parts and at != file:
                    raise ValueError(f"{file} ends within a record")
                file = at
                parts.append(value if parts else value.removeprefix(b"WARC/"))
                while parts and (parsed := parse_record(b"\r\n\r\nWARC/".join(parts))):
                    record, rest = parsed
                    found.append(record)
                    rest = rest.lstrip(b"\r\n")
                    if rest and not rest.startswith(b"WARC/"):
                        raise ValueError(f"{file} has a record that is longer than its head says")
                    parts = [rest.removeprefix(b"WARC/")] if rest else []
            if found:
                yield pd.DataFrame(found)
        if parts:
            raise ValueError(f"{file} ends within a record")

    lines = spark.read.option("lineSep", BORDER).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")).mapInPandas(records, RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``response`` (a response or
    revisit), ``request`` and ``metadata``.

    Records are joined through the id that they are concurrent to. What is missing is
    null, so a request whose response isn't in the archives still has its row. Payloads
    are left out if ``records`` has no such column, which saves shuffling them.
    """
    about = [c for c in records.columns if c not in ("concurrent_to", "fields", "payload")]
    payload = [c for c in records.columns if c == "payload"]
    shaped = {
        "response": (["response", "revisit"], F.struct(*about, *payload)),
        "request": (["request"], F.struct(*about, *payload)),
        "metadata": (["metadata"], F.struct(*about, "fields")),
    }
    own = records.select(
        F.coalesce("concurrent_to", "record_id").alias("capture_id"),
        *(F.when(F.col("type").isin(kinds), value).alias(name) for name, (kinds, value) in shaped.items()),
    )
    return own.groupBy("capture_id").agg(*(F.first(name, ignorenulls=True).alias(name) for name in shaped))
