"""Web archives (WARC 1.1): writing pages as records, and reading records back whole.

Long records are split into segments, pages with equal content are written once and
revisited, and bodies carry the chunked framing they would have on the wire. The reader
puts segments together by their origin and checks their total length.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.storage import checkpoint_root, written
from halfstar.sources.tables import table_path

#: From this size, equal payloads are written once.
REVISIT_BYTES = 1000
#: Longest block of one record, and of one chunk of a body.
SEGMENT_BYTES, CHUNK_BYTES = 32_768, 8_192

_END = b"\r\n\r\n"


def chunked(body: bytes) -> bytes:
    """A body in chunked transfer framing."""
    parts = []
    for at in range(0, len(body), CHUNK_BYTES):
        part = body[at : at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0", _END])


def unchunked(data: bytes) -> bytes:
    """The body in chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = data.index(b"\r\n", at)
        size = int(data[at:line].split(b";")[0], 16)
        at = line + 2
        if size == 0:
            return b"".join(parts)
        if data[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(data[at : at + size])
        at += size + 2


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response without transfer framing."""
    head, _, body = block.partition(_END)
    coding = [v for k, v in _headers(head) if k == b"transfer-encoding"]
    return unchunked(body) if coding and coding[-1].lower().endswith(b"chunked") else body


def _headers(head: bytes) -> list[tuple[bytes, bytes]]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return [(k.strip().lower(), v.strip()) for k, _, v in pairs]


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _END + block


def page_records(page: int, url: str | None, payload: bytes, response: int | None) -> list[bytes]:
    """The records of a page: a response, in segments if it is long, or a revisit of the
    page ``response`` that has the same payload."""
    digest = hashlib.sha1(payload).hexdigest()
    name = f"urn:page:{page}:{digest}"
    fields: dict[str, object] = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if response is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<urn:page:{response}:{digest}>",
        }
        return [_record(fields, head + b"Content-Length: %d" % len(payload) + _END)]
    block = head + b"Transfer-Encoding: chunked" + _END + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record(fields, block)]
    parts = [block[at : at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        records.append(
            _record(
                {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": f"<{name}:{n}>",
                    "WARC-Date": fields["WARC-Date"],
                    "WARC-Segment-Number": n,
                    "WARC-Segment-Origin-ID": f"<{name}>",
                    "WARC-Segment-Total-Length": len(block) if n == len(parts) else None,
                },
                part,
            )
        )
    return records


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as compressed archives into a new folder.

    Of pages with the same payload of REVISIT_BYTES or more, the one with the largest id is
    a response that the others revisit. A null page has an empty payload; a row without an
    id can't be named in an archive and is left out. Other columns are ignored.
    """
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    )
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    equal = rows.where("digest is not null").groupBy("digest")
    equal = equal.agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(written(equal, "equal-payloads"), "digest", "left")
    rows = rows.withColumn("response", F.when(F.col("response") != F.col("page_id"), F.col("response")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(page_records(*row), pa.binary())], names=["record"])

    out = rows.select("page_id", "url", "payload", "response").mapInArrow(records, "record binary")
    # A record ends in two line breaks, which the writer puts after each row.
    out.select(F.col("record").cast("string")).write.option("lineSep", _END.decode()).option("compression", "gzip").text(folder)


def _inflated(data: bytes) -> bytes:
    """Compressed or plain archives; each record may be compressed by itself."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    while data[:2] == b"\x1f\x8b":
        stream = zlib.decompressobj(31)
        parts.append(stream.decompress(data))
        data = stream.unused_data
    return b"".join(parts)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an archive."""
    data, at = _inflated(data), 0
    while data[at : at + 5] == b"WARC/":
        end = data.index(_END, at)
        fields = {k.decode(): v.decode() for k, v in _headers(data[at:end])}
        start = end + len(_END)
        stop = start + int(fields["content-length"])
        if stop > len(data):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, data[start:stop]
        at = stop + len(_END)


_READ = (
    "record_id string, record_type string, url string, refers_to string, payload_digest string, "
    "segment int, total_length long, block binary"
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The responses and revisits of all archives in ``folder``: ``record_id``, ``record_type``,
    ``url``, ``refers_to`` (a record id), ``payload_digest`` as stated, and ``block``, the whole
    HTTP message.

    Segments are put together by origin and segment number. ``complete`` is false where one is
    missing or the total length is not the stated one.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _READ.split(", ")]
        kinds = [*[pa.string()] * 5, pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for data in batch.column("content").to_pylist():
                rows: list[tuple] = []
                for fields, block in parse_records(data):
                    rows.append(
                        (
                            (fields.get("warc-segment-origin-id") or fields["warc-record-id"]).strip("<>"),
                            fields["warc-type"],
                            fields.get("warc-target-uri"),
                            fields.get("warc-refers-to", "").strip("<>") or None,
                            fields.get("warc-payload-digest"),
                            int(fields.get("warc-segment-number", 0)),
                            int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                            block,
                        )
                    )
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    records = files.mapInArrow(parse, _READ).where(F.col("record_type").isin("response", "revisit", "continuation"))
    first = F.col("record_type") != "continuation"
    segments = F.array_sort(F.collect_set(F.struct("segment", "block")))
    whole = records.groupBy("record_id").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in ("record_type", "url", "refers_to", "payload_digest")],
        F.max("total_length").alias("total_length"),
        segments.alias("segments"),
    )
    block = F.aggregate("segments", F.lit(b""), lambda done, part: F.concat(done, part.getField("block")))
    whole = whole.withColumn("block", F.when(F.size("segments") == 1, F.col("segments")[0]["block"]).otherwise(block))
    last = F.element_at("segments", -1)["segment"]
    unbroken = (last == 0) | ((last == F.size("segments")) & (F.octet_length("block") == F.col("total_length")))
    return whole.withColumn("complete", F.coalesce(unbroken, F.lit(False)) & F.col("record_type").isNotNull()).drop(
        "segments", "total_length"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into archives, read them back, and describe each page's record and
    payload as found there."""
    folder = f"{checkpoint_root(spark)}/halfstar-archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for kind, stated, block, complete in zip(*(c.to_pylist() for c in batch.columns[2:])):
                if not complete:
                    sizes.append(None)
                    digests.append(None)
                elif kind == "revisit":
                    sizes.append(int(dict(_headers(block.partition(_END)[0]))[b"content-length"]))
                    digests.append(stated.partition(":")[2])
                else:
                    payload = http_payload(block)
                    sizes.append(len(payload))
                    digests.append(hashlib.sha1(payload).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), batch.column("record_type")],
                names=["record_id", "refers_to", "payload_bytes", "payload_digest", "record_type"],
            )

    records = read_archives(spark, folder)
    read = records.select("record_id", "refers_to", "record_type", "payload_digest", "block", "complete").mapInArrow(
        payloads, "record_id string, refers_to string, payload_bytes long, payload_digest string, record_type string"
    )
    page = lambda name: F.split(name, ":")[2].cast("long")
    return read.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
