"""Web archives: page captures written as WARC files and read back in byte ranges.

Every record is a gzip member of its own, as WARC readers expect. Files are written and
read with Spark's text source, so any storage that Spark reaches will do. A capture
whose payload another one has too becomes a ``revisit`` record without the payload.

A large archive is read by many tasks. Each scans a byte range of a file for the marker
that gzip members begin with, takes a candidate for a record only if it decodes to a
WARC header, and owns the records that start inside its range. The marker can also occur
by chance within compressed data. Inside a range that does no harm, since a member goes
on until gzip says that it ends. Where a chance marker parts a member at the end of its
range, the next range can't decode the rest, and both pieces are joined in a second pass.
"""

from __future__ import annotations

import base64
import datetime as _dt
import gzip
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.batches import record_batches
from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import table_path

GZIP_MARKER = b"\x1f\x8b\x08"
GZIP_WINDOW = 31
PAGE_URN = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BROADCAST_ROWS = 500_000

RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                           ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload", pa.binary())])
PIECE_SCHEMA = pa.schema([("path", pa.string()), ("start", pa.int64()), ("place", pa.int32()), ("piece", pa.binary())])
_RECORD_COLUMNS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
                   "payload_bytes long, payload binary")


def gzip_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member; header fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, response_id: int | None,
                date: str) -> bytes:
    """The capture of a page: a ``revisit`` of ``response_id`` if there is one, else a ``response`` with the payload."""
    name = f"<{PAGE_URN}{'' if page_id is None else page_id}>"
    revisit = response_id is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record = gzip_record({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name, "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Refers-To": f"<{PAGE_URN}{response_id}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response"}, http.encode() + (b"" if revisit else payload))
    if record[-1]:
        # The last byte is zero for records under 16 MB; the writer relies on it, so a note follows a larger one.
        record += gzip_record({"WARC-Type": "metadata", "WARC-Record-ID": f"<{PAGE_URN}{page_id}:note>", "WARC-Date": date,
                               "WARC-Refers-To": name, "Content-Type": "application/warc-fields"}, b"large: yes\r\n")
    return record


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record to files in ``folder``.

    Of captures with equal payloads of at least ``least_bytes`` the one with the largest
    ``page_id`` is the response, and the others revisit it. A null ``html`` is an empty
    payload. Rows without ``page_id`` are revisits if a row with one has their payload,
    else responses; rows that repeat the response's id are responses too. Other columns
    are ignored. ``date`` is the capture time, by default now.
    """
    date = date or _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    responses = written_once(
        captures.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    few = responses.count() <= BROADCAST_ROWS
    known = captures.join(F.broadcast(responses) if few else responses, "digest", "left").withColumn(
        "response_id", F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "response_id")]
            # The text writer ends every row with a zero byte, which stands for the record's own last one.
            members = [page_record(*(v.as_py() for v in row), date)[:-1] for row in zip(*columns)]
            yield pa.record_batch({"value": pa.array(members, pa.binary())})

    lines = known.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\0").option("compression", "none").text(folder)


def _parsed(member: bytes) -> Iterator[tuple]:
    """The records in a decompressed gzip member, as rows of ``RECORD_SCHEMA``."""
    while member.startswith(b"WARC/"):
        head, _, rest = member.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        length = int(fields["content-length"])
        block, member = rest[:length], rest[length:].lstrip(b"\r\n")
        size = None
        if fields.get("content-type", "").startswith("application/http"):
            http, _, block = block.partition(b"\r\n\r\n")
            sizes = [line for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
            size = int(sizes[0].partition(b":")[2]) if sizes else None
        revisit = fields.get("warc-type") == "revisit"
        yield (fields.get("warc-record-id", "").strip("<>"), fields.get("warc-type"), fields.get("warc-target-uri"),
               fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
               fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               size if revisit else len(block), None if revisit else block)


class _Member:
    """A gzip member being put together from the pieces between markers."""

    def __init__(self) -> None:
        self.stream, self.data, self.raw = zlib.decompressobj(GZIP_WINDOW), [], []

    def add(self, piece: bytes) -> bool:
        """Take the next piece; whether it fits."""
        try:
            self.data.append(self.stream.decompress(piece))
        except zlib.error:
            return False
        self.raw.append(piece)
        return len(self.raw) > 1 or self.data[0].startswith(b"WARC/")


def _range_members(pieces: Iterator[tuple[str, int, bytes]]) -> Iterator[tuple[str, int, int, bytes | None, bytes | None]]:
    """Members that start in each byte range: path, start and place, then the data or, if it's incomplete, the raw piece."""
    here, member, synced, place = None, None, False, 0
    for path, start, piece in pieces:
        if here != (path, start):
            if member:
                yield *here, place, None, b"".join(member.raw)
            here, member, synced, place = (path, start), None, False, 0
            if start == 0:
                # What comes before the first marker of a file.
                if piece:
                    raise ValueError(f"{path} is not made of gzip members")
                synced = True
                continue
        place += 1
        piece = GZIP_MARKER + piece
        fresh = member is None
        member = member or _Member()
        if not member.add(piece):
            if synced or not fresh:
                raise ValueError(f"damaged record in {path}, in the range from byte {start}")
            member = None
            yield path, start, place, None, piece
            continue
        synced = True
        if member.stream.eof:
            yield path, start, place, b"".join(member.data), None
            member = None
    if member:
        yield *here, place, None, b"".join(member.raw)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("path", "start", "piece"))):
            yield tuple(v.as_py() for v in row)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all gzipped WARC files in ``folder``.

    Columns: ``record_id, record_type, url, refers_to, payload_digest, payload_bytes,
    payload``. Of HTTP records the payload is the body. A revisit has a null payload, but
    ``payload_bytes`` as its HTTP header gives it. Damaged files fail the job, and so does an
    uncompressed archive kept inside a record, if a range happens to begin in it.
    """
    scanned = (spark.read.option("lineSep", GZIP_MARKER.decode("latin-1")).option("encoding", "ISO-8859-1").text(folder)
               .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                       F.col("value").cast("binary").alias("piece")))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (data for _, _, _, data, _ in _range_members(_pieces(batches)) if data is not None)
        return record_batches((record for data in members for record in _parsed(data)), RECORD_SCHEMA)

    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((path, start, place, raw) for path, start, place, _, raw in _range_members(_pieces(batches))
                         if raw is not None), PIECE_SCHEMA)

    def joined(pieces: pa.Table) -> pa.Table:
        rows, member = [], None
        for row in pieces.sort_by([("start", "ascending"), ("place", "ascending")]).to_pylist():
            member = member or _Member()
            if not member.add(row["piece"]):
                raise ValueError(f"damaged record in {row['path']}, before byte {row['start']}")
            if member.stream.eof:
                rows, member = rows + list(_parsed(b"".join(member.data))), None
        if member:
            raise ValueError(f"{pieces['path'][0]} ends within a record")
        return pa.Table.from_batches(record_batches(iter(rows), RECORD_SCHEMA), RECORD_SCHEMA)

    rest = scanned.mapInArrow(parted, "path string, start long, place int, piece binary")
    return scanned.mapInArrow(whole, _RECORD_COLUMNS).union(rest.groupBy("path").applyInArrow(joined, _RECORD_COLUMNS))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each page's record is.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``: size and digest are
    those of the full payload, also for revisits.
    """
    folder = f"{new_run_dir(spark, 'pages')}/warc"
    write_pages(spark.read.parquet(table_path(data_dir, "pages")), folder)
    page = [F.regexp_extract(c, f"^{PAGE_URN}(-?[0-9]+)$", 1).try_cast("long").alias(name)
            for c, name in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return read_records(spark, folder).filter(F.col("record_type").isin("response", "revisit")).select(
        page[0], "payload_bytes", "payload_digest", "record_type", page[1])
