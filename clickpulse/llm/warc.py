"""Web archives (WARC 1.1, one gzip member for each record), written from pages and read in parallel.

A reading task gets a range of bytes, looks for the first bytes that every gzip member has, and takes a place
for a member only if what follows unpacks to the head of a record. Records belong to the range they start in,
so the task reads on behind its range to finish the last one, and archives need no index to be split.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

MAGIC = b"\x1f\x8b\x08"
GZIP = zlib.MAX_WBITS | 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of a file that are fetched at once, and that are scanned or unpacked at once.
FETCHED, SCANNED = 4_000_000, 16_384
#: Bytes of payload that go to Spark in one batch, but for a single larger one.
BATCH = 8_000_000
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def page_urn(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def heading(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items()), "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """A response, or where `original` names a page with the same payload, a revisit that holds only the HTTP head."""
    block = heading("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{page_urn(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or page_urn(page_id)),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        block += payload
    else:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{page_urn(original)}>"}
    return heading("WARC/1.1", fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """pages with the digest of their html, and as `original` the largest page_id of those with the same one."""
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    large = F.octet_length("html") >= least_bytes
    shared = pages.where(large).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    shared = stored(shared, "shared-payloads")
    often = F.col("n") * 1000 > (shared.agg(F.sum("n")).first()[0] or 0)
    # Fewer than 1000 payloads can each have a thousandth of all copies, so these fit into every task.
    found = pages.join(F.broadcast(shared.where(often).select("digest", F.col("original").alias("frequent"))), "digest", "left")
    # Pages that need no second look get keys of their own, which spread them evenly.
    settled = F.col("frequent").isNotNull() | ~large
    key = F.when(settled, F.concat(F.lit("page "), F.coalesce("page_id", F.lit(0)))).otherwise(F.col("digest"))
    rare = shared.where(~often).select(F.col("digest").alias("key"), F.col("original").alias("rare"))
    found = found.withColumn("key", key).join(rare, "key", "left")
    return found.select("page_id", "url", "html", "digest", F.coalesce("frequent", "rare").alias("original"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: datetime | None = None) -> None:
    """Write a record for every page (page_id, url, html) to archives in a new folder.

    Of pages with the same html of at least `least_bytes` bytes, the one with the largest page_id is stored as
    a response and the others as revisits that refer to it. Rows that repeat that page_id with that html are all
    responses. A NULL html is an empty payload, a missing url gives way to the record's own name, and no
    pages give an empty folder. Other columns are ignored.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for page_id, url, html, digest, original in zip(*(column.to_pylist() for column in batch.columns)):
                packer = zlib.compressobj(wbits=GZIP)
                original = None if original == page_id else original
                member = packer.compress(record(page_id, url, html.encode(), digest, original, stamp)) + packer.flush()
                members.append(member.removesuffix(b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    # Spark's text writer ends each row with a separator. A member ends with the high byte of its length, zero
    # below 16 MB; behind a longer one a zero is padding, which readers of gzip skip.
    members = with_originals(pages, least_bytes).mapInArrow(pack, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def member_at(file: io.BufferedReader, offset: int) -> tuple[bytes, int] | None:
    """The content of the record packed at an offset and the offset behind it; None where no whole record is."""
    unpacker, parts, size = zlib.decompressobj(GZIP), [], 0
    file.seek(offset)
    while not unpacker.eof:
        data = file.read(SCANNED)
        offset += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        size += len(parts[-1])
        if not data or (len(parts) == 1 and size >= 5 and not parts[0].startswith(b"WARC/")):
            return None
    content = b"".join(parts)
    return (content, offset - len(unpacker.unused_data)) if content.startswith(b"WARC/") else None


def members(file: io.BufferedReader, begin: int, end: int) -> Iterator[bytes]:
    """The content of every record that starts from begin on and before end."""
    while begin < end:
        file.seek(begin)
        data = file.read(min(SCANNED, end - begin + len(MAGIC) - 1))
        place = data.find(MAGIC)
        if place < 0:
            begin += max(1, len(data) - len(MAGIC) + 1)
        elif found := member_at(file, begin + place):
            content, begin = found
            yield content
        else:
            begin += place + 1


def fields_of(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parsed(content: bytes) -> tuple:
    """The values of RECORD_SCHEMA of one record."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = fields_of(head)
    payload, http = block[: int(fields.get("content-length", len(block)))], {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = fields_of(http_head)
    method, _, digest = fields.get("warc-payload-digest", "").partition(":")
    size = len(payload)
    if fields.get("warc-type") == "revisit":
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        digest, payload = b32decode(digest).hex() if method == "sha1" and len(digest) == 32 else None, None
    else:
        digest = hashlib.sha1(payload).hexdigest()
    ids = [fields[name].strip("<>") if name in fields else None for name in ("warc-record-id", "warc-refers-to")]
    return ids[0], fields.get("warc-type"), fields.get("warc-target-uri"), ids[1], digest, size, payload


def read_archives(spark: SparkSession, folder: str, range_bytes: int = 64_000_000) -> DataFrame:
    """All records of the gzipped archives in a folder, each file read in ranges of `range_bytes`.

    payload_digest is the SHA-1 in lower-case hexadecimal digits and payload_bytes the length of the payload. A
    revisit has no payload; both values then are those that it states for the page it refers to, if it does.
    Payloads are as sent, without undoing an encoding of the transfer. A record must fit into memory. Records that
    are cut short or damaged are left out, and reading goes on behind them; an empty folder gives no rows.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("begin")
    ranges = files.select("path", starts)
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    schema = pa.schema(zip(names, [pa.string()] * 5 + [pa.int64(), pa.binary()]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, begin in (tuple(row.values()) for batch in batches for row in batch.to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_file(place) as raw, io.BufferedReader(raw, FETCHED) as file:
                for content in members(file, begin, min(begin + range_bytes, raw.size())):
                    rows.append(dict(zip(names, parsed(content))))
                    held += len(content)
                    if held > BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORD_SCHEMA)
