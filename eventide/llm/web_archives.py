"""Web archives (WARC) compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the dictionary its records
are compressed with.  Spark's own text writer stores the frames, so archives
reach any file system that Spark knows and a lost task leaves none behind; its
line separator is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Compressed bytes taken at once, and payload bytes returned at once.
CHUNK_BYTES, BATCH_BYTES = 1 << 17, 4 << 20
FIELDS = {"archive": "string", "position": "long", "type": "string", "record_id": "string", "uri": "string", "date": "string",
          "refers_to": "string", "payload_digest": "string", "payload_bytes": "long", "payload": "binary", "fault": "string"}


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def train_dictionary(pages: DataFrame, size: int = 1 << 16, n_pages: int = 400, longest: int = 1 << 16) -> bytes:
    """A dictionary of ``size`` bytes from at most ``n_pages`` pages of at most ``longest`` characters, chosen by hash.

    Too few or too short pages give none (empty bytes).
    """
    short = pages.where(F.length("html").between(1, longest))
    chosen = short.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(n_pages)
    found = short.join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    samples = [row.html.encode() for row in found.orderBy("page_id").collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if refers_to else payload
    uri = quote(uri, safe="!#$%&'()*+,/:;=?@[]~") if uri else record_id
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}"}
    if refers_to:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return _head("WARC/1.1", fields) + block + b"\r\n\r\n"


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html`` of every row, and as ``refers_to`` the smallest id with the same text if that is another one."""
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("content", F.sha2("html", 256))
    copied = (html.where(F.octet_length("html") >= least_bytes).groupBy("content")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    refers = F.when(F.col("page_id").isNull() | (F.col("first") < F.col("page_id")), F.col("first"))
    return html.join(copied, "content", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"", least_bytes: int = 0) -> None:
    """One record per row of ``pages`` (``page_id, url, html``), an archive per partition, in a new folder.

    Of pages with equal texts of at least ``least_bytes`` bytes in UTF-8, those
    with the smallest id become responses and the others revisits of it; all
    other pages are responses.  A null text is an empty one.  A page without id
    has an empty one, and is a revisit if a page with an id has its text.  A
    page without address is filed under its record id, ``urn:page:<page_id>``;
    white space and other characters that no address may hold are
    percent-encoded.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True).compress
        name = lambda page: f"urn:page:{'' if page is None else page}"
        for batch in batches:
            for first in range(0, len(batch), 256):
                for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.slice(first, 256).columns)):
                    other = None if refers_to is None else name(refers_to)
                    lead.append(pack(_record(name(page), url, html.encode(), other, date)))
                yield pa.RecordBatch.from_arrays([pa.array(lead, pa.binary())], ["frame"])
                lead = []

    written = with_first_copies(pages, least_bytes).mapInArrow(frames, "frame binary")
    written.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).option("compression", "none").text(folder)


def frames_of(data: memoryview) -> Iterator[tuple[int, bytes | None]]:
    """Where each frame with data begins and what it holds; None for one that cannot be read, which ends the archive."""
    known, at = None, 0
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if len(data) - at >= 8 else (0, 0)
        if magic in SKIPPABLE_MAGIC:
            if magic == DICTIONARY_MAGIC and at == 0:
                held = bytes(data[8:8 + size])
                held = zstandard.ZstdDecompressor().decompressobj().decompress(held) if held.startswith(ZSTD_MAGIC) else held
                known = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        begin, parts = at, []
        frame = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
        try:
            while not frame.eof and at < len(data):
                parts.append(frame.decompress(data[at:at + CHUNK_BYTES]))
                at += min(CHUNK_BYTES, len(data) - at)
        except zstandard.ZstdError:
            pass
        if not frame.eof:
            yield begin, None
            return
        at -= len(frame.unused_data)
        yield begin, b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict[str, object]:
    """Fields of one record by the names of ``FIELDS``; ``fault`` names the first rule that it breaks."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields, faults = _fields(head), []
    check = lambda fine, rule: None if fine else faults.append(rule)
    number = lambda text: int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None
    check(re.match(rb"WARC/1\.[01]\r\n", head), "version")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        check(fields.get(name), f"{name} is missing")
    size = number(fields.get("content-length"))
    check(size is not None and len(rest) == size + 4 and rest.endswith(b"\r\n\r\n"), "content-length")
    block = rest[:size] if size is not None else rest
    payload, length, kind = block, len(block), fields.get("warc-type")
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = number(_fields(http).get("content-length"))
        if kind != "revisit":
            check(length in (None, len(payload)), "length of the payload")
            length = len(payload)
    stated = {k: fields.get(f"warc-{k}-digest", "") for k in ("block", "payload")}
    for part, what in ((block, "block"), (payload, "payload")):
        if stated[what].startswith("sha1:") and not (kind == "revisit" and what == "payload"):
            check(stated[what] == f"sha1:{digest(part)}", f"digest of the {what}")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"type": kind, "record_id": bare("warc-record-id"), "uri": bare("warc-target-uri"), "date": fields.get("warc-date"),
            "refers_to": bare("warc-refers-to"), "payload_digest": stated["payload"].removeprefix("sha1:") or digest(payload),
            "payload_bytes": length, "payload": None if kind == "revisit" else payload, "fault": faults[0] if faults else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in a folder, with the columns of ``FIELDS``.

    ``position`` is where the record's frame begins.  ``payload`` is what an
    HTTP answer carries, or the whole block of other records; a revisit has
    none, but the length and digest of the full one.  ``fault`` says what is
    wrong with a record.  An archive that is cut or damaged ends with a row
    that holds only its position and ``fault``.  ``payloads=False`` leaves the
    payloads out after checking them.  An archive is read by one task, which
    holds it in memory compressed.
    """
    names = [name for name in FIELDS if payloads or name != "payload"]
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[FIELDS[name]]) for name in names])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, held = [], 0
                for position, data in frames_of(memoryview(content.as_buffer())):
                    found = {"fault": "unreadable frame"} if data is None else parse_record(data)
                    rows.append({"archive": path, "position": position, **found} if payloads else
                                {"archive": path, "position": position, **found, "payload": None})
                    held += len(data or b"") if payloads else 64
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(records, ", ".join(f"{name} {FIELDS[name]}" for name in names))
