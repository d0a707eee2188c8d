"""WARC archives: a writer, and a reader that salvages damaged files.

The writer stores one gzip member per record.  Of pages with equal payloads
one is stored as a response; the others are revisit records that name it and
keep only their HTTP headers.  The reader checks every record; where a check
fails it searches for the next valid gzip member or version line, goes on
from there, and reports the bytes in between as a quarantined gap.  It does
the same inside a gzip member that holds several records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweather.llm.tables import Workspace

VERSION = b"WARC/1.1\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r?\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_START = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000
READ_SCHEMA = (
    "path string, start long, end long, problem string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


# ---------------------------------------------------------------- writing


def write_archives(pages: DataFrame, folder: str, workspace: Workspace, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (record_id, uri, payload as text or binary) as WARC files.

    A null payload counts as empty.  Of equal payloads of at least
    ``min_revisit_bytes`` bytes, the row with the largest record id is stored
    as a response and the others as revisits to it; all shorter ones are
    responses.  Rows that repeat the largest id are all responses.

    Spark's text writer puts the records in place, so the files are committed
    like any table, on any file system.  It ends each record with a NUL: the
    last byte of a gzip member, which is the high byte of the record's length
    and zero below 16 MB; a longer record is followed by an empty member.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select("record_id", "uri", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    stored = (
        rows.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("record_id").alias("response_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    stored = workspace.save(stored, "stored-once")
    rows = rows.join(stored, ["digest", "size"], "left")
    refers_to = F.when(F.col("record_id") != F.col("response_id"), F.col("response_id"))
    kept_payload = F.when(refers_to.isNull(), F.col("payload"))

    @F.pandas_udf("binary")
    def member(ids: pd.Series, uris: pd.Series, refers: pd.Series, digests: pd.Series, sizes: pd.Series, payloads: pd.Series) -> pd.Series:
        return pd.Series([gzip_record(*r)[:-1] for r in zip(ids, uris, refers, digests, sizes, payloads, strict=True)])

    members = rows.select(
        member(F.col("record_id").cast("string"), "uri", refers_to.cast("string"), "digest", "size", kept_payload).cast("string").alias("value")
    )
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def gzip_record(record_id: str, uri: str | None, refers_to: str | None, sha1_hex: str, size: int, payload: bytes | None) -> bytes:
    """One record as gzip bytes that end in a zero byte."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(sha1_hex)).decode()
    headers = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", uri or f"urn:page:{record_id}"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = http if refers_to is not None else http + (payload or b"")
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode()
    packer = zlib.compressobj(wbits=31)
    packed = packer.compress(VERSION + lines + b"\r\n" + block + b"\r\n\r\n") + packer.flush()
    return packed if packed[-1] == 0 else packed + EMPTY_MEMBER


# ---------------------------------------------------------------- reading


class Damaged(ValueError):
    """A record that fails a check."""


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes = field(repr=False)

    @property
    def http_parts(self) -> tuple[bytes, bytes]:
        """HTTP headers and payload, where the block is an HTTP message."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return b"", self.block
        head, _, body = self.block.partition(b"\r\n\r\n")
        return head, body

    def row(self) -> dict:
        head, payload = self.http_parts
        revisit = self.headers["warc-type"] == "revisit"
        full = re.search(rb"(?im)^content-length:\s*(\d+)", head) if revisit else None
        return {
            "record_type": self.headers["warc-type"],
            "record_id": self.headers["warc-record-id"].strip("<>"),
            "target_uri": self.headers.get("warc-target-uri"),
            "refers_to": self.headers["warc-refers-to"].strip("<>") if "warc-refers-to" in self.headers else None,
            "payload_digest": self.headers.get("warc-payload-digest", "").rpartition(":")[2] or None,
            "payload_bytes": int(full[1]) if full else None if revisit else len(payload),
            "payload": None if revisit else payload,
        }


def parse_record(data: bytes, start: int = 0) -> tuple[Record, int]:
    """The record at ``start`` and the position after it; raises Damaged."""
    version = VERSION_LINE.match(data, start)
    if not version:
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", version.end() - 2)
    if head_end < 0:
        raise Damaged("unended headers")
    lines = data[version.end() : head_end].decode("utf-8", "replace").splitlines()
    headers = {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}
    if not {"warc-type", "warc-record-id", "content-length"} <= headers.keys() or not headers["content-length"].isdecimal():
        raise Damaged("missing or bad headers")
    begin = head_end + 4
    end = begin + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("block does not end where its length says")
    record = Record(headers, data[begin:end])
    given = headers.get("warc-payload-digest", "")
    if headers["warc-type"] != "revisit" and given.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(record.http_parts[1]).digest()).decode() != given[5:]:
            raise Damaged("payload does not match its digest")
    return record, end + 4


def unpack_member(data: bytes, start: int) -> tuple[bytes, int | None, str | None]:
    """The content of the gzip member at ``start``, the position after it, and what is wrong.

    A damaged member gives the content before the damage and no position.
    """
    unpacker = zlib.decompressobj(wbits=31)
    content, position = [], start
    while not unpacker.eof and position < len(data):
        before = unpacker.copy()
        try:
            content.append(unpacker.decompress(data[position : position + 65536]))
        except zlib.error:
            # byte by byte, nothing that comes before the damage is lost
            try:
                for i in range(position, len(data)):
                    content.append(before.decompress(data[i : i + 1]))
            except zlib.error:
                pass
            return b"".join(content), None, "gzip member fails its checks"
        position += 65536
    if not unpacker.eof:
        return b"".join(content), None, "unended gzip member"
    return b"".join(content), min(position, len(data)) - len(unpacker.unused_data), None


def read_content(content: bytes) -> tuple[list[Record], list[str]]:
    """The valid records of a member's content, and the problem of each gap between them."""
    records, problems, position = [], [], 0
    while position < len(content):
        try:
            record, position = parse_record(content, position)
            records.append(record)
        except Damaged as e:
            end = next((p for p in VERSION_LINE.finditer(content, position + 1) if _starts_record(content, p.start())), None)
            end = end.start() if end else len(content)
            problems.append(f"{e} (bytes {position} to {end} of the member's content)")
            position = end
    return records, problems


def _starts_record(data: bytes, start: int) -> bool:
    try:
        parse_record(data, start)
    except Damaged:
        return False
    return True


def read_one(data: bytes, start: int) -> tuple[list[Record], list[str], int | None]:
    """Records and problems of the gzip member at ``start``, or the plain record there.

    The position after it is None if damage hides it.  Raises Damaged if
    there is no valid record, unless the member is empty.
    """
    if not data.startswith(GZIP_MAGIC, start):
        record, end = parse_record(data, start)
        return [record], [], end
    content, end, problem = unpack_member(data, start)
    records, problems = read_content(content)
    problems += [problem] if problem else []
    if problems and not records:
        raise Damaged(problem or problems[0])
    return records, problems, end


def salvage(data: bytes) -> Iterator[tuple[int, int, list[Record], str | None]]:
    """(start, end, records, problem) over a whole file: valid stretches and gaps.

    After a failed check, every later gzip header and version line is tried
    until one starts a valid record.  A damaged member that was stored without
    compression shows its version lines in the file too; records that were
    read from it already are passed over.  Gaps inside a gzip member come after its
    valid records, with the member's start and end.
    """
    candidates = re.compile(GZIP_START.pattern + b"|" + VERSION_LINE.pattern)
    position = 0
    while position < len(data):
        try:
            records, problems, end = read_one(data, position)
        except Damaged as e:
            records, problems, end = [], [str(e)], None
        if end is None:
            end = len(data)
            seen = {r.headers["warc-record-id"] for r in records}
            for place in candidates.finditer(data, position + 1):
                try:
                    found, _, _ = read_one(data, place.start())
                except Damaged:
                    continue
                if data.startswith(GZIP_MAGIC, place.start()) or found[0].headers["warc-record-id"] not in seen:
                    end = place.start()
                    break
        if records or not problems:
            yield position, end, records, None
        for problem in problems:
            yield position, end, [], problem
        position = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all WARC files under ``path``, gzipped or plain.

    Records have a null ``problem``.  A gap has the first failed check as its
    problem and null record columns; ``start`` and ``end`` are byte positions
    in the file.  A revisit has no payload; its ``payload_bytes`` is the full
    length given by its HTTP headers.  A file is read whole by one task and
    can have up to 2 GB; empty files give no rows.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for start, end, records, problem in salvage(bytes(data)):
                    place = {"path": path, "start": start, "end": end, "problem": problem}
                    rows += [place | r.row() for r in records] if problem is None else [place]
                    held += end - start
                    if held > 1 << 20:
                        yield _frame(rows, columns)
                        rows, held = [], 0
                yield _frame(rows, columns)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, READ_SCHEMA)


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    frame["payload_bytes"] = frame["payload_bytes"].astype("Int64")
    return frame
