"""Web archives: writing captures as WARC records and reading them back in byte ranges.

Every record is a gzip member of its own.  A reading task takes a byte range of a file,
looks for the first bytes of a gzip member, and accepts a place if what it decodes to is a
record header.  It owns the records that start in its range and reads the last one to its
end, so that a large archive is read by many tasks and each record exactly once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm.common import look_up
from segmentflow.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
NO_DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:capture:"


def record(capture: object, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit without payload if ``refers_to`` is given, as one gzip member."""
    identity = lambda x: f"<{URN}{'' if pd.isna(x) else int(x)}>"
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {identity(capture)}",
        f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{URN}{refers_to}>"] if refers_to else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    member = gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = NO_DATE) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to files under ``path``.

    Of the rows with equal payloads of at least ``min_revisit_bytes`` bytes, the largest
    page_id is a response and the others revisit it.  A null html is an empty payload; a
    page delivered twice is written twice.  The text writer puts a separator after every
    value: it is the zero byte that ends each member, so the files hold nothing else.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "original")
    )
    joined = look_up(rows, copies, "digest", F.col("page_id"))
    refers = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original").cast("string"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"member": [
                record(page, url, body, size, base64.b32encode(bytes.fromhex(digest)).decode(), to, date)[:-1]
                for page, url, body, size, digest, to in zip(b["page_id"], b["url"], b["payload"], b["size"], b["digest"], b["refers_to"])
            ]})

    ready = joined.select(
        "page_id", "url", F.when(refers.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        F.octet_length("payload").alias("size"), "digest", refers.alias("refers_to"),
    )
    members = ready.mapInPandas(records, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def inflate(file, at: int) -> Iterator[bytes]:
    """Decoded parts of the gzip member at a position; ends with the member."""
    file.seek(at)
    decoder = zlib.decompressobj(31)
    while not decoder.eof:
        data = file.read(1 << 16)
        if not data:
            raise zlib.error("the member is cut off")
        yield decoder.decompress(data)
    file.seek(file.tell() - len(decoder.unused_data))


def member_at(file, at: int) -> bytes | None:
    """The decoded record that starts at a position, or None if none does; leaves the file after it."""
    parts = inflate(file, at)
    try:
        head = b""
        while len(head) < 5 and (part := next(parts, None)) is not None:
            head += part
        if not head.startswith(b"WARC/"):
            return None
        return head + b"".join(parts)
    except zlib.error:
        return None


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """The records that start in ``[start, end)``."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found < 0:
            at += max(1, len(data) - len(MAGIC) + 1)
            if len(data) < len(MAGIC):
                return
            continue
        decoded = member_at(file, at + found)
        if decoded is None:
            at += found + 1
        else:
            at = file.tell()
            yield decoded


def parse(decoded: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and the payload."""
    def fields(head: bytes) -> dict[str, str]:
        return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}

    head, _, rest = decoded.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def read_archives(spark: SparkSession, path: str, range_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """A row per record under ``path``: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and, with ``with_payload``, ``payload``.

    Size and digest are of the full payload, also for revisits, which hold none.  Reads any
    file system that pyarrow opens.  An empty folder gives no rows; a response whose payload
    does not have the digest that its header names raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    tasks = ranges.repartition(max(1, ranges.count()), "path", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for name, length, start in zip(batch["path"], batch["length"], batch["start"]):
                system, inner = fs.FileSystem.from_uri(name.replace("file:///", "file:/").replace("file:/", "file:///"))
                with system.open_input_file(inner) as file:
                    rows, held = [], 0
                    for decoded in records_in(file, start, min(length, start + range_bytes)):
                        warc, http, payload = parse(decoded)
                        kind, digest = warc["warc-type"], warc["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"the payload of {warc['warc-record-id']} in {name} is damaged")
                        number = lambda field: int(n) if (n := warc.get(field, "").strip("<>").removeprefix(URN)) else None
                        row = (number("warc-record-id"), warc["warc-target-uri"], kind, number("warc-refers-to"), int(http["content-length"]), digest)
                        rows.append((*row, payload) if with_payload else row)
                        held += len(payload) if with_payload else 100
                        if held > 32 << 20:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * with_payload
    table = lambda rows: pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return tasks.mapInPandas(read, schema + ", payload binary" * with_payload)


def archive_round_trip(pages: DataFrame, spark: SparkSession) -> DataFrame:
    """Write ``pages`` to new archives in the shared storage and read their records back."""
    path = new_run_dir(spark, "warc")
    write_archives(pages, path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
