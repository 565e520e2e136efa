"""Web archives: writing payloads as WARC records and reading them back in sequence.

An archive is a row of gzip members, one per record. The reader inflates them
piece by piece, takes header lines up to the blank one and then exactly as many
bytes as the header announces, and compares what it got with the digests in the
header. It never holds more than a piece of a payload unless payloads are asked
for. A payload that several records share is stored once, as a response; the
others revisit it and keep only the HTTP header, which still tells its length.

Tasks write each archive under a name of its own and report it in a table that
Spark commits. What a lost or repeated task left behind is in no such table, so
no reader sees it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import arrow_schema, saved
from tripcast.session import fresh_path

END, GZIP = b"\r\n", b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_FORM = "<urn:record:{}>"
# Bytes read from an archive, and inflated, at a time.
PIECE = 1 << 18
ARCHIVES = "archive string, records long"
RECORDS = ("archive string, number long, record_id string, id long, record_type string, uri string, payload_bytes long, payload_digest string, "
           "refers_to long, intact boolean, payload binary")


def digest(*pieces: bytes) -> str:
    """Upper-case base32 SHA-1."""
    whole = hashlib.sha1()
    for piece in pieces:
        whole.update(piece)
    return base64.b32encode(whole.digest()).decode()


def record(number: int | None, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, not compressed: a response, or a revisit if it refers to another record."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = payload if refers_to is None else b""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
              "WARC-Record-ID": ID_FORM.format("" if number is None else number),
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(http, body)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(body)}
    if uri:
        # A line break or blank in a crawled address would end the field early.
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in uri)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": ID_FORM.format(refers_to), "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + END + http + body + END + END


def compressed(plain: bytes, level: int = 6) -> bytes:
    """``plain`` as one gzip member."""
    deflate = zlib.compressobj(level, wbits=31)
    return deflate.compress(plain) + deflate.flush()


class Members:
    """The inflated content of one gzip member after another, a piece at a time."""

    def __init__(self, source: BinaryIO):
        self.source, self.raw, self.plain, self.inflate = source, b"", b"", None

    def next(self) -> bool:
        """Leave the current member, whatever is left of it, and go to the next; false at the end of the archive."""
        try:
            while self.inflate and self._more():
                self.plain = b""
        except (EOFError, zlib.error):  # damage behind a record that was given up already
            pass
        self.plain = b""
        while True:
            self.raw = self.raw or self.source.read(PIECE)
            if not self.raw:
                return False
            start = self.raw.find(GZIP)
            if start >= 0:
                self.raw, self.inflate = self.raw[start:], zlib.decompressobj(wbits=31)
                return True
            more = self.source.read(PIECE)
            self.raw = self.raw[-2:] + more if more else b""

    def _more(self) -> bool:
        """Inflate a further piece of the current member; false if there is none."""
        while not self.inflate.eof:
            self.raw = self.raw or self.source.read(PIECE)
            if not self.raw:
                self.inflate = None
                raise EOFError("the archive ends within a record")
            before = self.raw
            try:
                piece = self.inflate.decompress(before, PIECE)
            except zlib.error:
                self.raw, self.inflate = before[1:], None  # the search for the next member goes on behind its start
                raise
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if piece:
                self.plain += piece
                return True
        self.inflate = None
        return False

    def line(self) -> bytes:
        """The next line without its end."""
        while END not in self.plain:
            if not self.inflate or not self._more():
                raise EOFError("a header ends early")
        found, self.plain = self.plain.split(END, 1)
        return found

    def rest(self) -> bool:
        """Whether the member holds more; at its end, its checksum has been compared."""
        return bool(self.plain) or bool(self.inflate and self._more())

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.plain and not (self.inflate and self._more()):
                raise EOFError("a record is shorter than announced")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (x.decode("utf-8", "replace").partition(":") for x in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:record:").removesuffix(">")
    return int(digits) if digits.removeprefix("-").isdigit() else None


def read_record(members: Members, payloads: bool) -> dict:
    """The record at the start of the current member. Digests that its header lacks are not compared."""
    if not members.line().startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    head = _fields(iter(members.line, b""))
    left, block, http = int(head["content-length"]), hashlib.sha1(), []
    if head.get("content-type", "").startswith("application/http"):
        while left > 0 and (not http or http[-1]):
            http.append(members.line())
            left -= len(http[-1]) + len(END)
            block.update(http[-1] + END)
    if left < 0:
        raise ValueError("a record is longer than announced")
    body, size, kept = hashlib.sha1(), 0, []
    for piece in members.take(left):
        block.update(piece)
        body.update(piece)
        size += len(piece)
        if payloads:
            kept.append(piece)
    if b"".join(members.take(4)) != END + END or members.rest():
        raise ValueError("a record is longer than announced")
    revisit, found = head["warc-type"] == "revisit", base64.b32encode(body.digest()).decode()
    announced = _fields(iter(http[1:])).get("content-length") if http else None
    intact = head.get("warc-block-digest") in (None, f"sha1:{base64.b32encode(block.digest()).decode()}") \
        and (revisit or head.get("warc-payload-digest") in (None, f"sha1:{found}"))
    if revisit:
        size = int(announced) if announced else None
        found = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    record_id, refers_to = head.get("warc-record-id"), head.get("warc-refers-to")
    return {"record_id": record_id, "id": _number(record_id), "record_type": head["warc-type"], "uri": head.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": found, "refers_to": _number(refers_to), "intact": intact,
            "payload": b"".join(kept) if payloads and not revisit else None}


def records_of(source: BinaryIO, payloads: bool = False) -> Iterator[dict]:
    """All records of one archive in order.

    A damaged one has ``intact`` false and, if its header is lost too, nulls;
    reading goes on at the next member.
    """
    members = Members(source)
    while True:
        try:
            if not members.next():
                return
            yield read_record(members, payloads)
        except (EOFError, ValueError, KeyError, zlib.error):
            yield {"intact": False}


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def first_of_equals(records: DataFrame, least_bytes: int = 0, common: float = 1e-3) -> DataFrame:
    """``records`` (id, uri, payload) with ``refers_to``: the largest id with the same payload, null where that is its own.

    Payloads under ``least_bytes`` refer to none. A payload's ids meet as
    partial maxima. Records find theirs by a join on the digest. Payloads that
    hold more than a share of ``common`` of all records, of which there are at
    most 1 / ``common``, are joined by broadcast, and their records are dealt
    evenly over the tasks of the other join.
    """
    keyed = records.withColumn("key", F.sha1("payload"))
    groups = saved(keyed.filter(F.length("payload") >= least_bytes).groupBy("key").agg(F.max("id").alias("last"), F.count("*").alias("n"))
                   .filter("n > 1 and last is not null"), "archive-payloads")
    often = F.col("n") > common * records.count()
    hot = F.broadcast(groups.filter(often).select("key", F.col("last").alias("hot")))
    spread = F.when(F.col("hot").isNull(), F.col("key")).otherwise(F.xxhash64("id", "uri").cast("string"))
    last = F.coalesce("hot", "last")
    return keyed.join(hot, "key", "left").withColumn("key", spread).join(groups.filter(~often).select("key", "last"), "key", "left") \
        .select("id", "uri", "payload", F.when(~last.eqNullSafe(F.col("id")), last).alias("refers_to"))


def write_archives(pages: DataFrame, path: str | None = None, least_bytes: int = 0, archive_bytes: int = 128 << 20,
                   date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", uri_col: str = "url", text_col: str = "html") -> DataFrame:
    """Write one record per row into archives in the folder ``path``; returns their paths and numbers of records.

    Null texts are empty payloads. A new archive is begun after
    ``archive_bytes``. Of rows that share payload and largest id, all are
    responses. Rows without an id are written too; they revisit a row with an
    id, or are responses if none has the same payload. No rows, no archives.
    """
    folder = path or fresh_path(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).cast("string").alias("uri"),
                        F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _opened(folder)
        store.create_dir(base, recursive=True)
        out, name, count = None, "", 0
        for row in (row for batch in batches for row in zip(*(batch.column(c) for c in ("id", "uri", "payload", "refers_to")))):
            if out is None:
                name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(f"{base}/{name}", compression=None)
            out.write(compressed(record(*(x.as_py() for x in row), date)))
            count += 1
            if out.tell() >= archive_bytes:
                out.close()
                out = None
                yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": count}], arrow_schema(ARCHIVES))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": count}], arrow_schema(ARCHIVES))

    return saved(first_of_equals(rows, least_bytes).mapInArrow(write, ARCHIVES), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """All records of the archives listed in the column ``archive``, each archive read from start to end by one task.

    Columns: archive, number (place in it), record_id, id, record_type, uri,
    payload_bytes and payload_digest (of the full payload, also for revisits),
    refers_to, intact (framing and digests hold) and, if asked for, payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("archive").to_pylist()):
            store, name = _opened(path)
            held, weight = [], 0
            with store.open_input_stream(name, compression=None) as source:
                for k, found in enumerate(records_of(source, payloads)):
                    held.append({"archive": path, "number": k, **found})
                    weight += 1000 + len(found.get("payload") or b"")
                    if weight > 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, arrow_schema(RECORDS))
                        held, weight = [], 0
            yield pa.RecordBatch.from_pylist(held, arrow_schema(RECORDS))

    files = archives.select("archive")
    read_back = files.repartition(max(1, min(files.count(), 10_000)), "archive").mapInArrow(read, RECORDS)
    return read_back if payloads else read_back.drop("payload")
