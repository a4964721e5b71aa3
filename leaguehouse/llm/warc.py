"""Write pages as WARC archives and read archives back, segmented records included.

Writing: a page becomes a response record with an HTTP response in chunked
transfer framing. Of equal payloads of at least ``REVISIT_BYTES``, the one with
the largest page_id is the response and the others are revisit records that refer
to it. A record longer than ``SEGMENT_BYTES`` is cut: continuation records carry
the rest, so no record and no archive file grows without bound.

Reading: records are cut out of the archives by their lengths. Segments are
grouped by the record they continue, ordered by number, checked against the
total length that the last one states, and joined; then the chunks are undone
and the payload's digest is compared with the stated one. A record with missing
segments, a wrong length or a wrong digest is returned with ``intact`` false.

A null html is an empty payload. Repeated rows are archived and returned as often
as they occur. Rows need a page_id; those without one are left out of archives,
as nothing could refer to them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.session import discard, store, work_dir

REVISIT_BYTES = 1000
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
#: With the segment size this bounds an archive to 64 MB before compression.
RECORDS_PER_FILE = 2000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_ID = "urn:page:"


def to_chunks(payload: bytes) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """Undo chunked transfer framing; chunk extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        if len(body) < end + 2 + size:
            raise ValueError("the last chunk is cut off")
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _record(kind: str, name: str, block: bytes, **more: object) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": "2024-01-01T00:00:00Z"}
    fields |= {k.replace("_", "-"): v for k, v in more.items() if v is not None} | {"Content-Length": len(block)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block


def page_records(page_id: int, url: str | None, payload: bytes, digest: str, response_id: int, segment: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page, without the blank lines that end each."""
    name = f"{_ID}{page_id}"
    said = {"WARC_Target_URI": "".join((url or "").split()) or None, "WARC_Payload_Digest": f"sha1:{digest}"}
    if response_id != page_id:
        return [_record("revisit", name, b"", WARC_Refers_To=f"<{_ID}{response_id}>", WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **said)]
    block = _HTTP + to_chunks(payload)
    if len(block) <= segment:
        return [_record("response", name, block, Content_Type="application/http;msgtype=response", **said)]
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    out = [_record("response", name, parts[0], Content_Type="application/http;msgtype=response", WARC_Segment_Number=1, **said)]
    for k, part in enumerate(parts[1:], 2):
        total = len(block) if k == len(parts) else None
        out.append(_record("continuation", f"{name}:{k}", part, WARC_Segment_Number=k, WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Total_Length=total))
    return out


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as compressed archives into a new folder.

    Spark's text writer puts the records down byte for byte, so the folder can be
    in any store that Spark reaches.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    repeated = pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("n")
    ).where("n > 1").select("digest", "response_id")
    planned = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", F.coalesce("response_id", "page_id").alias("response_id"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ready, size = [], 0
            for i in range(batch.num_rows):
                made = page_records(*(column[i].as_py() for column in batch.columns))
                ready += made
                size += sum(map(len, made))
                if size > 4 << 20 or i + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], names=["record"])
                    ready, size = [], 0

    lines = planned.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one archive, compressed or not."""
    at = 0
    if data[:2] == b"\x1f\x8b":
        members = []
        while data:
            member = zlib.decompressobj(31)
            members.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(members)
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4 : at]


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return from_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body


def _described(block: bytes | None, stated: str | None, whole: bool = True) -> tuple[int | None, str | None, bool]:
    """Payload bytes, payload digest, and whether the record is as it says."""
    try:
        payload = _payload(block or b"")
    except ValueError:
        return None, None, False
    digest = hashlib.sha1(payload).hexdigest()
    return len(payload), digest, whole and stated in (None, f"sha1:{digest}")


_PARSED = "name string, kind string, refers_to string, stated string, segment long, total long, block binary, payload_bytes long, payload_digest string, intact boolean"


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _PARSED.split(", ")]
    types = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    for batch in batches:
        for archive in batch.column("content"):
            rows, size = [], 0
            for headers, block in parse_archive(archive.as_py()):
                name, stated = headers["warc-record-id"].strip("<>"), headers.get("warc-payload-digest")
                kind, segment = headers["warc-type"], headers.get("warc-segment-number")
                if segment:
                    total = headers.get("warc-segment-total-length")
                    origin = headers.get("warc-segment-origin-id", name).strip("<>")
                    rows.append((origin, kind, None, stated, int(segment), int(total) if total else None, block, None, None, None))
                    size += len(block)
                elif kind == "revisit":
                    rows.append((name, kind, headers.get("warc-refers-to", "").strip("<>") or None, stated, None, None, None, None, None, True))
                elif kind == "response":
                    rows.append((name, kind, None, stated, None, None, None, *_described(block, stated)))
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for name, stated, total, copies, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            block = b"".join(p["block"] for p in parts)
            whole = [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and len(block) == total
            rows += [(name, *_described(block, stated, whole))] * copies
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.bool_()), strict=True)],
            names=["name", "payload_bytes", "payload_digest", "intact"],
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit record of the archives in ``folder``.

    Returns name, record_type, refers_to (a name), payload_bytes, payload_digest
    and intact. Those of a revisit are its response's; without that response they
    are null and ``intact`` is false.
    """
    records = store(spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parsed, _PARSED), "warc-records")
    segments = records.where("segment is not null").groupBy("name").agg(
        F.max("stated").alias("stated"), F.max("total").alias("total"), F.count(F.when(F.col("segment") == 1, 1)).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.collect_list(F.struct("segment", "block")))).alias("parts"),
    )
    joined = segments.select("name", "stated", "total", F.greatest("copies", F.lit(1)).alias("copies"), "parts").mapInArrow(
        _joined, "name string, payload_bytes long, payload_digest string, intact boolean"
    )
    responses = records.where("segment is null and kind = 'response'").select("name", "payload_bytes", "payload_digest", "intact").union(joined)
    responses = store(responses, "warc-responses")
    revisits = records.where("kind = 'revisit'").select("name", "refers_to")
    known = responses.groupBy(F.col("name").alias("refers_to")).agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest"), F.min("intact").alias("intact")
    ).join(revisits.select("refers_to").distinct(), "refers_to")
    found = revisits.join(known, "refers_to", "left")
    columns = ["name", "record_type", "refers_to", "payload_bytes", "payload_digest", "intact"]
    out = store(
        responses.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("string")}).select(*columns).union(
            found.withColumns({"record_type": F.lit("revisit"), "intact": F.coalesce("intact", F.lit(False))}).select(*columns)
        ), "warc-read",
    )
    discard(records, responses)
    return out


def archive_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Archive all ``pages`` and return what the archives say of each."""
    folder = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data}/pages.parquet"), folder)

    def page(name: str) -> Column:
        return F.substring(name, len(_ID) + 1, 20).cast("long")

    return read_archives(spark, folder).select(
        page("name").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact"
    )
