"""Web archives: pages written as WARC records and read back as tables of chunks."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.storage import small_side, stored

_VERSION = b"WARC/1.1\r\n"
_BETWEEN = b"\r\n\r\n"
CHUNK = 1 << 20
_BYTES_AT_ONCE = 1 << 22


def payload_digest(sha1: bytes) -> str:
    """Bare base32 form of a SHA-1 digest."""
    return base64.b32encode(sha1).decode()


def chunks_of(payload: bytes, size: int) -> Iterator[bytes]:
    """Pieces of at most ``size`` bytes; none holds the mark between two records, which is cut instead."""
    mark, at = _BETWEEN + _VERSION, 0
    while at < len(payload) or not at:
        found = payload.find(mark, at, at + size)
        end = found + len(_BETWEEN) + 4 if found >= 0 else min(len(payload), at + size)
        yield payload[at:end]
        if not payload:
            return
        at = end


def write_archives(pages: DataFrame, path: str, chunk: int = CHUNK, smallest_revisit: int = 0) -> None:
    """Write a record for every page to compressed WARC files in the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null html is an empty payload. Among pages of
    equal payloads of at least ``smallest_revisit`` bytes the one of the smallest id is the response
    and the others are revisits of it, without a payload of their own; a repeated row revisits its
    first copy, and a null id comes after all others. Payloads over ``chunk`` bytes continue in
    segment records. What is a copy of what is settled on digests alone, so payloads are only moved where
    a page's row is repeated, and many equal pages never meet in a task.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload")).withColumn("place", F.coalesce("page_id", F.lit((1 << 63) - 1)))
    rows = rows.withColumn("size", F.length("payload"))
    same = stored(rows.groupBy("place", "sha1").agg(F.count("*").alias("rows"), F.first("size").alias("size")))
    first = same.where(F.col("size") >= smallest_revisit).groupBy("sha1").agg(F.min("place").alias("first"), F.sum("rows").alias("n"))
    copies = stored(same.drop("size").join(first.where("n > 1").drop("n"), "sha1", "left").where("first is not null or rows > 1"))
    single = rows.join(small_side(copies), ["place", "sha1"], "left").where("coalesce(rows, 1) = 1").withColumn("copy", F.lit(1))
    repeated = rows.join(small_side(copies.where("rows > 1")), ["place", "sha1"])
    repeated = repeated.withColumn("copy", F.row_number().over(Window.partitionBy("place", "sha1").orderBy("url")))
    planned = single.unionByName(repeated).withColumn("revisit", F.expr("first is not null and (place <> first or copy > 1)"))
    planned = planned.withColumn("payload", F.when(~F.col("revisit"), F.col("payload")))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for page in batch.itertuples(index=False):
                for record in _records(page, chunk):
                    waiting.append(record)
                    size += len(record)
                    if size >= _BYTES_AT_ONCE:
                        yield pd.DataFrame({"record": waiting})
                        waiting, size = [], 0
        yield pd.DataFrame({"record": waiting})

    written = planned.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", _BETWEEN.decode()).option("compression", "gzip").text(path)


def _records(page, chunk: int) -> Iterator[bytes]:
    def name(place: int, copy: int) -> str:
        return f"<urn:page:{'' if place == (1 << 63) - 1 else place}:{page.sha1}:{copy}>"

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.size}\r\n\r\n".encode()
    own = name(page.place, page.copy)
    headers = {
        "WARC-Type": "revisit" if page.revisit else "response",
        "WARC-Record-ID": own,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(page.url or "urn:unknown", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(bytes.fromhex(page.sha1)),
        "Content-Type": "application/http; msgtype=response",
    }
    if page.revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = name(int(page.first), 1)
    segments = [b""] if page.revisit else chunks_of(page.payload, chunk)
    for number, segment in enumerate(segments, 1):
        if number > 1:
            headers = {"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{number}>", "WARC-Date": headers["WARC-Date"], "WARC-Segment-Origin-ID": own}
        body = http + segment if number == 1 else segment
        lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"WARC-Segment-Number": number, "Content-Length": len(body)}).items())
        yield _VERSION + lines.encode() + b"\r\n" + body


def read_chunks(spark, path: str) -> DataFrame:
    """The archives in ``path`` as rows of ``record_id``, ``chunk_no`` (from 1), ``headers`` and ``chunk``.

    Spark splits the files at the mark between records, so no record is held together with another and
    a payload only in its chunks.
    """
    lines = spark.read.option("lineSep", (_BETWEEN + _VERSION).decode()).text(path).select(F.col("value").cast("binary").alias("value"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch["value"]:
                head, _, body = value.removeprefix(_VERSION).partition(b"\r\n\r\n")
                headers = dict(re.findall(r"([^\r\n:]+): ([^\r\n]*)", head.decode()))
                body = body[: int(headers["Content-Length"])]
                if headers["WARC-Type"] != "continuation":
                    http, _, body = body.partition(b"\r\n\r\n")
                    headers["Payload-Length"] = re.search(rb"Content-Length: (\d+)", http)[1].decode()
                found.append((headers.get("WARC-Segment-Origin-ID", headers["WARC-Record-ID"]), int(headers["WARC-Segment-Number"]), headers, body))
            yield pd.DataFrame(found, columns=["record_id", "chunk_no", "headers", "chunk"])

    return lines.mapInPandas(parse, "record_id string, chunk_no int, headers map<string,string>, chunk binary")


def read_records(chunks: DataFrame) -> DataFrame:
    """One row per record, with size and digest recomputed from its chunks.

    Chunks come in order and only the running digest is carried from one to the next. A revisit has
    the size and digest that it states. Fails when a response does not match its stated digest.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, headers, size, sha1 = None, {}, 0, hashlib.sha1()

        def done() -> tuple:
            kind, stated = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
            found = (int(headers["Payload-Length"]), stated)
            if kind == "response" and (size, payload_digest(sha1.digest())) != found:
                raise ValueError(f"record {current} does not match its digest")
            page, first = (re.match(r"<urn:page:(-?\d*):", headers.get(k, "<urn:page::"))[1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
            return int(page) if page else None, *found, kind, int(first) if first else None

        for batch in batches:
            rows = []
            for record, number, fields, chunk in zip(batch["record_id"], batch["chunk_no"], batch["headers"], batch["chunk"]):
                if record != current:
                    if current is not None:
                        rows.append(done())
                    current, headers, size, sha1 = record, dict(fields), 0, hashlib.sha1()
                size += len(chunk)
                sha1.update(chunk)
            yield _frame(rows)
        if current is not None:
            yield _frame([done()])

    ordered = chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")
    return ordered.mapInPandas(digest, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})
