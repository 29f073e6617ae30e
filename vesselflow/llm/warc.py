"""Write web pages as WARC archives and read archives in parallel byte ranges.

Every record is a gzip member of its own, so members can be found by their first bytes.
Reading uses this: Spark's line reader splits a file into byte ranges and, with the gzip
magic as its separator, gives each task the pieces behind each magic inside its range.
A task opens each candidate and keeps those that decode to a WARC header. Magic bytes
can also occur by chance inside a member; such a piece belongs to the member before it,
which is put together even when the two lie in different ranges.

Archives must not be named *.gz, or Spark would unpack them as a whole.

Writing keeps one copy of equal payloads: the page with the largest id holds it, the
others are revisit records that refer to it.

Defined results: a missing payload is empty; a missing page id or URL is left out of the
record; equal rows with the largest id are all responses; an empty table gives archives
without records; payloads are kept whole.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.operators.sizing import broadcast_if_small

MAGIC = b"\x1f\x8b\x08"
ID_PREFIX = "urn:page:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()


def member(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record as a gzip member that ends in a zero byte."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(level=6, wbits=31)
    data = packer.compress(head) + packer.compress(block + b"\r\n\r\n") + packer.flush()
    # A member ends in its length, whose last byte is zero below 16 MB; else an empty member follows.
    return data if data[-1] == 0 else data + EMPTY_MEMBER


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 1000) -> None:
    """Write page_id, url and html of each page as a record to archives in a new folder.
    Payloads of at least least_bytes that occur before are not stored again. date: the
    time of capture, in ISO form."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    sizes = rows.select("page_id", F.octet_length("payload").alias("n"), F.sha1("payload").alias("same_digest")).where(F.col("n") >= least_bytes)
    repeated = sizes.groupBy("same_digest").agg(F.count("*").alias("copies"), F.max("page_id").alias("original"))
    repeated = broadcast_if_small(repeated.where("copies > 1").drop("copies").checkpoint())
    rows = rows.withColumns({"digest": F.sha1("payload"), "n": F.octet_length("payload")})
    rows = rows.join(repeated, (F.col("digest") == F.col("same_digest")) & (F.col("n") >= least_bytes), "left")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    rows = rows.select(
        F.col("page_id").cast("string"), F.col("url").cast("string"), "digest", F.col("n").cast("long"), original.cast("string").alias("original"),
        F.when(original.isNull(), F.col("payload")).alias("payload"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield pa.RecordBatch.from_arrays([pa.array([
                    page_record(*row.values(), date) for row in batch.slice(at, 256).to_pylist()], pa.binary())], names=["record"])

    # The text writer writes such strings byte for byte; its separator is each member's last byte.
    packed = rows.mapInArrow(records, "record binary").select(F.expr("substring(record, 1, length(record) - 1)").cast("string"))
    packed.write.option("lineSep", "\0").text(folder)


def page_record(page_id: str | None, url: str | None, digest: str, n: int, original: str | None, payload: bytes | None, date: str) -> bytes:
    """A response record of the page, or a revisit record if it has an original."""
    revisit = original is not None
    return member({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID_PREFIX}{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<{ID_PREFIX}{original}>" if revisit else None,
        "Payload-Length": n,
        "Content-Type": "application/http; msgtype=response",
    }, HTTP % n + (payload or b""))


def parse_record(data: bytes, payloads: bool) -> dict[str, object]:
    """The fields of a record. The digest of a payload that is here is computed from it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.partition(": ")[::2] for line in head.decode(errors="replace").split("\r\n")[1:])
    block = rest[: int(fields.get("Content-Length", 0))]
    payload = block.partition(b"\r\n\r\n")[2]
    kind, stated = fields.get("WARC-Type"), fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    name = lambda field: fields.get(field, "").strip("<>").removeprefix(ID_PREFIX) or None
    whole = kind != "revisit"
    return {
        "record_id": name("WARC-Record-ID"), "record_type": kind, "url": fields.get("WARC-Target-URI"), "refers_to": name("WARC-Refers-To"),
        "payload_bytes": len(payload) if whole else int(fields.get("Payload-Length", 0)),
        "payload_digest": hashlib.sha1(payload).hexdigest() if whole else base64.b32decode(stated).hex(),
        "payload": payload if payloads and whole else None,
    }


RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
PIECE = pa.schema([("file", pa.string()), ("start", pa.int64()), ("place", pa.int64()), ("data", pa.binary())])
FOUND = pa.schema([*RECORD, *PIECE])
FOUND_DDL = (
    "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, "
    "payload binary, file string, start long, place long, data binary"
)


class Members:
    """Puts gzip members together from the pieces behind each magic, in file order."""

    def __init__(self):
        self.unpacker, self.parts, self.pieces = None, [], []

    def add(self, piece: dict[str, object]) -> tuple[bytes | None, list[dict[str, object]]]:
        """The record that the piece completes, if any, and pieces that fit no member here."""
        starts = self.unpacker is None
        unpacker = zlib.decompressobj(wbits=31) if starts else self.unpacker
        try:
            part = unpacker.decompress(MAGIC + piece["data"])
        except zlib.error:
            lost, self.unpacker = [*self.pieces, piece], None
            self.parts, self.pieces = [], []
            return None, lost
        if starts and part[:5] != b"WARC/"[: len(part)]:
            return None, [piece]
        self.unpacker = unpacker
        self.parts.append(part)
        self.pieces.append(piece)
        if not unpacker.eof:
            return None, []
        data, self.unpacker, self.parts, self.pieces = b"".join(self.parts), None, [], []
        return data or None, []


def find_records(batches: Iterator[pa.RecordBatch], payloads: bool, joined: bool) -> Iterator[pa.RecordBatch]:
    """Records of the pieces in the batches, and the pieces whose member lies partly
    elsewhere. joined: ranges of a file follow each other, so members may cross them."""
    range_of, place, members, rows = None, 0, Members(), []
    for batch in batches:
        for piece in batch.to_pylist():
            own_range = (piece["file"], None if joined else piece["start"])
            if own_range != range_of:
                rows += members.pieces
                range_of, place, members = own_range, 0, Members()
                if piece["start"] == 0 and not joined:
                    continue  # what stands before the first magic of a file
            place += 1
            record, lost = members.add(piece if joined else piece | {"place": place})
            rows += lost
            if record is not None:
                rows.append(parse_record(record, payloads))
            if len(rows) >= 256:
                yield pa.RecordBatch.from_pylist(rows, FOUND)
                rows = []
    yield pa.RecordBatch.from_pylist([*rows, *members.pieces], FOUND)


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The records of all archives in a folder: record_id, record_type, url, refers_to,
    payload_bytes, payload_digest (hex SHA-1) and, if asked for, payload."""
    pieces = spark.read.option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(folder)
    pieces = pieces.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("data"))
    found = pieces.mapInArrow(lambda batches: find_records(batches, payloads, False), FOUND_DDL)
    if not payloads:
        found = found.checkpoint()
    loose = found.where("data IS NOT NULL").select("file", "start", "place", "data")
    loose = loose.repartition("file").sortWithinPartitions("file", "start", "place")
    crossing = loose.mapInArrow(lambda batches: find_records(batches, payloads, True), FOUND_DDL)
    records = found.where("data IS NULL").union(crossing.where("data IS NULL"))
    return records.select(*[name for name in RECORD.names if payloads or name != "payload"])
