"""Web archives (WARC 1.1): writing pages, and reading archives split by byte ranges.

A record is a gzip member of its own, so an archive can be read from the middle. A task gets
a range of bytes, looks for the bytes that start a gzip member, and checks each such
place by decoding it: it is a record if it begins as one. The task returns the records that
start in its range; the last one may end beyond it.

Pages with the same payload are stored once: one is the response, the others are
"revisits" that name it and have no payload.

Files are opened through ``pyarrow.fs``, so archives can lie wherever it can reach (a shared
folder, HDFS, S3 and the like).
"""

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.texts import read_table
from leadflow.sources.workspace import new_run_dir, persist

#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Bytes of a range, as one task reads it.
RANGE_BYTES = 128 << 20
#: So many of the largest groups of equal payloads are sent to all tasks.
LARGEST_GROUPS = 1_000
_BLOCK = 128 << 10
_MAGIC = b"\x1f\x8b\x08"
_FIRST = b"WARC/"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FILES = "path string, bytes long"
_RECORDS = [
    ("path", "string"), ("offset", "long"), ("record_type", "string"), ("record_id", "string"), ("target_uri", "string"),
    ("refers_to", "string"), ("payload_digest", "string"), ("payload_bytes", "long"), ("damaged", "boolean"), ("payload", "binary"),
]
_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
#: Records are returned in batches of about this many bytes.
_BATCH_BYTES = 4 << 20


# -- writing -------------------------------------------------------------------
def with_responses(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest id among the pages with the same payload, for all others.

    ``pages`` has ``id``, ``url``, ``payload`` (binary). Pages that refer to another lose
    their payload; ``payload_bytes`` and ``digest`` (SHA-1) keep what it was. Payloads under
    ``least_bytes`` don't refer to others.

    A common payload may belong to a third of all pages. The largest groups, a fixed
    number, are therefore told to all tasks; every other group is a small share of the pages.
    """
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    groups = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("pages"))
    groups = persist(groups.where("pages > 1"), new_run_dir(pages.sparkSession, "equal-payloads"))
    largest = groups.orderBy(F.desc("pages"), "digest").limit(LARGEST_GROUPS).select("digest", F.col("response").alias("known"))

    def refers(response: str):
        return F.when(F.col("id").isNull() | (F.col("id") < F.col(response)), F.col(response))

    pages = pages.join(F.broadcast(largest), "digest", "left").withColumn("payload", F.when(refers("known").isNull(), F.col("payload")))
    # What is decided gets keys that spread it evenly and match no digest.
    key = F.when(F.col("known").isNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("id", "url").cast("string")))
    rest = groups.select(F.col("digest").alias("key"), "response")
    pages = pages.withColumn("key", key).join(rest, "key", "left").withColumn("response", F.coalesce("known", "response"))
    refers_to = refers("response")
    return pages.select("id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "payload_bytes", "digest", refers_to.alias("refers_to"))


def _record(kind: str, fields: dict, block: bytes) -> bytes:
    """One record as a gzip member. Fields without a value are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in fields.items() if value is not None), f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def _page_name(id) -> str:
    return f"<urn:page:{'' if id is None else id}>"


def _page_record(page: dict, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    fields = {
        "WARC-Record-ID": _page_name(page["id"]),
        "WARC-Date": date,
        # Spaces and control characters would end the field.
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Refers-To": _page_name(page["refers_to"]) if revisit else None,
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return _record("revisit" if revisit else "response", fields, block + (page["payload"] or b""))


def write_archives(df: DataFrame, folder: str, *, id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record for each row into archives in ``folder``; returns their ``path`` and ``bytes``.

    A null payload counts as empty, a null URL is left out. Rows without an id have records with an
    unnumbered name. Of rows that share the largest id of equal payloads, each is a response.

    Only the returned files count: a task that fails may leave an unfinished one, and its
    next try writes another. The list of files is itself written into the folder.
    """
    pages = df.select(F.col(id).alias("id"), F.col(url).alias("url"), F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    about = _record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}, b"software: leadflow\r\nformat: WARC File Format 1.1\r\n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        records = (_page_record(page, date) for batch in batches for page in batch.to_pylist())
        record = next(records, None)
        while record is not None:
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            with system.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(about)
                while record is not None and out.tell() < ARCHIVE_BYTES:
                    out.write(record)
                    record = next(records, None)
                size = out.tell()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return persist(with_responses(pages, least_bytes).mapInArrow(write, _FILES), f"{folder}/files")


# -- reading -------------------------------------------------------------------
class _Bytes:
    """A file from some place on, of which only a block is held."""

    def __init__(self, file, start: int):
        self.file = file
        self.go_to(start)

    def go_to(self, start: int) -> None:
        self.file.seek(start)
        self.start, self.held = start, b""

    def next_member(self, end: int) -> bool:
        """Go to the next place before ``end`` that looks like the start of a gzip member."""
        while True:
            found = self.held.find(_MAGIC)
            skip = found if found >= 0 else max(0, len(self.held) - len(_MAGIC) + 1)
            self.start, self.held = self.start + skip, self.held[skip:]
            if found >= 0 or self.start >= end:
                return self.start < end
            block = self.file.read(_BLOCK)
            if not block:
                return False
            self.held += block

    def member(self) -> tuple[bytes, bool] | None:
        """The content of the member that starts here, and whether it is whole; None if it isn't a record.

        Goes on behind a whole member, else behind the first byte.
        """
        begin, unpack, parts, is_record = self.start, zlib.decompressobj(31), [], False
        while self.held:
            try:
                parts.append(unpack.decompress(self.held))
            except zlib.error:
                break
            if not is_record and (unpack.eof or sum(map(len, parts)) >= len(_FIRST)):
                is_record = b"".join(parts).startswith(_FIRST)
                if not is_record:
                    break
            if unpack.eof:
                self.start, self.held = self.start + len(self.held) - len(unpack.unused_data), unpack.unused_data
                return b"".join(parts), True
            self.start, self.held = self.start + len(self.held), self.file.read(_BLOCK)
        self.go_to(begin + 1)
        return (b"".join(parts), False) if is_record else None


def _fields(head: bytes) -> dict[str, str]:
    """The fields of a header by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parse(content: bytes) -> dict:
    """The columns of a record that come from its content."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields.get("content-length") or 0)
    payload = rest[:size]
    declared = None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        declared = _fields(head).get("content-length")
    revisit = fields.get("warc-type") == "revisit"
    digest = (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": (int(declared) if declared else None) if revisit else len(payload),
        "damaged": len(rest) < size,
        "payload": None if revisit else payload,
    }


def read_range(file, start: int, end: int) -> Iterator[dict]:
    """The records that start in a range of an open archive.

    A record that can't be decoded to its end is ``damaged``; the search goes on behind its start.
    """
    data = _Bytes(file, start)
    while data.next_member(end):
        offset, found = data.start, data.member()
        if found:
            content, whole = found
            record = _parse(content)
            yield record | {"offset": offset, "damaged": record["damaged"] or not whole}


def read_archives(files: DataFrame, *, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """The records of compressed archives (columns ``path`` and ``bytes``), in tasks of ``range_bytes`` each.

    Columns: ``path``, ``offset``, ``record_type``, ``record_id``, ``target_uri``, ``refers_to``, ``payload_digest``
    (base32 SHA-1 of the payload; of revisits as recorded), ``payload_bytes``, ``damaged``, and
    ``payload`` unless ``payloads`` is off. Damaged records keep what could be decoded.

    An archive that lies uncompressed within a record of another is taken for records of its own
    if a range starts within it.
    """
    columns = _RECORDS if payloads else _RECORDS[:-1]
    schema = pa.schema([(name, _TYPES[kind]) for name, kind in columns])
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", starts.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            system, path = fs.FileSystem.from_uri(part["path"])
            with system.open_input_file(path) as file:
                rows, size = [], 0
                for record in read_range(file, part["start"], part["start"] + range_bytes):
                    rows.append(record | {"path": part["path"]})
                    size += 200 + (len(record["payload"] or b"") if payloads else 0)
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in columns))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the table ``pages`` and list the records read back from the archives."""
    files = write_archives(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "archives"))
    records = read_archives(files, payloads=False).where(F.col("record_type") != "warcinfo")

    def page(name: str):
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
