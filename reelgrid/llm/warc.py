"""Web archives (WARC 1.1): write pages, make every record readable by itself, and read records by their place.

Crawlers often deliver an archive as one gzip stream, which can only be read from its start. normalise() inflates
such a file once, writes each record as a gzip member of its own, and notes the members' places in an index
file beside it, so that any record can then be read alone.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm.text import slices, stored
from reelgrid.session import run_folder

ARCHIVES = "archive string, n_records long"
INDEXED = "archive string, index_path string, n_records long"
RECORDS = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
READ_BYTES = 4 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = b"WARC/1.1\r\n"
_GZIP = 16 + zlib.MAX_WBITS


# --- records -------------------------------------------------------------------------------

def _record_id(page_id: str | None) -> str:
    return "<urn:x-page:>" if page_id is None else f"<urn:x-page:id:{quote(page_id, safe='')}>"


def _page_id(record_id: str) -> str | None:
    kind, _, value = record_id.removeprefix("<urn:x-page:").removesuffix(">").partition(":")
    return unquote(value) if kind else None


def record_bytes(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> Iterator[bytes]:
    """A record in pieces. One that refers to another has the HTTP header only, with the full payload's length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = b"" if refers_to else payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(body)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": refers_to}
    yield _VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http
    yield body
    yield b"\r\n\r\n"


def _fields(header: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a line that begins with white space goes on with the one before."""
    lines = header.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


class Inflated:
    """The plain bytes of a gzip file, of one member or many, read once from front to back."""

    def __init__(self, file: BinaryIO):
        self.file, self.inflate, self.plain, self.packed = file, zlib.decompressobj(_GZIP), bytearray(), b""

    def _more(self) -> bool:
        packed = self.packed or self.file.read(CHUNK)
        if self.inflate.eof and packed:
            self.inflate = zlib.decompressobj(_GZIP)
        if not packed:
            if not self.inflate.eof:
                raise EOFError("the gzip stream ends before its end mark")
            return False
        self.plain += self.inflate.decompress(packed, CHUNK)
        self.packed = self.inflate.unused_data or self.inflate.unconsumed_tail
        return True

    def line_end(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; nothing at the end of the file."""
        looked = 0
        while (at := self.plain.find(mark, looked)) < 0:
            looked = max(0, len(self.plain) - len(mark) + 1)
            if not self._more():
                if self.plain.strip():
                    raise EOFError("the archive ends within a record")
                return b""
        out = bytes(self.plain[: at + len(mark)])
        del self.plain[: at + len(mark)]
        return out

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in pieces."""
        while n:
            if not self.plain and not self._more():
                raise EOFError("the archive ends within a record")
            piece = bytes(self.plain[:n])
            del self.plain[:n]
            n -= len(piece)
            if piece:
                yield piece


def _draft(path: str) -> tuple[fs.FileSystem, str, str]:
    """A file's store, name and a name for this attempt: a task that runs twice leaves one whole file."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store, name, f"{name}.{uuid.uuid4().hex}"


def normalise(archive: str, target: str) -> tuple[str, int]:
    """Write the records of a gzipped WARC file to ``target``, each as its own gzip member.

    The file is inflated once and in pieces, so neither it nor a record has to fit in memory. The index
    ``<target>.idx`` has one JSON line per record: its type, id, offset and length. Returns the index's path and the
    number of records.
    """
    source, name = fs.FileSystem.from_uri(archive)
    store, final, draft = _draft(target)
    index, count = f"{draft}.idx", 0
    with source.open_input_stream(name, compression=None) as file, store.open_output_stream(draft) as out, store.open_output_stream(index) as places:
        plain = Inflated(file)
        while header := plain.line_end(b"\r\n\r\n").lstrip(b"\r\n"):
            if not header.startswith(b"WARC/"):
                raise ValueError(f"{archive} has no WARC record where one should begin")
            fields, start, member = _fields(header), out.tell(), zlib.compressobj(6, wbits=_GZIP)
            out.write(member.compress(header))
            for piece in plain.take(int(fields["content-length"])):
                out.write(member.compress(piece))
            if b"".join(plain.take(4)) != b"\r\n\r\n":
                raise ValueError(f"a record in {archive} is longer than it says")
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            place = {"type": fields["warc-type"], "id": fields["warc-record-id"], "offset": start, "length": out.tell() - start}
            places.write(json.dumps(place).encode() + b"\n")
            count += 1
    store.move(draft, final)
    store.move(index, f"{final}.idx")
    return f"{target}.idx", count


def parse_record(member: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields, HTTP header and payload of one record that stands alone in a gzip member."""
    header, _, block = zlib.decompress(member, _GZIP).partition(b"\r\n\r\n")
    fields = _fields(header)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def read_record(archive: str, offset: int, length: int) -> tuple[dict[str, str], bytes, bytes]:
    """One record of a normalised archive, by its place in the index."""
    store, name = fs.FileSystem.from_uri(archive)
    with store.open_input_file(name) as file:
        return parse_record(file.read_at(length, offset))


# --- tables --------------------------------------------------------------------------------

def _one_by_one(archives: DataFrame, schema: str, work: Callable[[dict], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Call ``work`` for each archive, in as many tasks as there are archives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from work(row)

    return archives.repartitionByRange(max(1, archives.count()), "archive").mapInArrow(run, schema)


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a table ``page_id, url, html`` as WARC files under ``path``, each one gzip stream.

    Pages with equal payloads of at least 100 bytes are stored once: the one with the smallest id is a response,
    the others are revisits that refer to it. A file is closed after ``archive_bytes`` of payload. Returns
    ``archive, n_records``.

    Null html is an empty payload, a null url leaves the field out. Pages with a null id are revisits if an equal
    page has an id, else responses; rows that repeat the smallest id are all responses. An empty table writes no file.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    slim = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("page_id").alias("rank"), "url", html.alias("html"))
    slim = slim.withColumn("digest", F.sha2("html", 256))
    groups = slim.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("same"))
    firsts = groups.agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    linked = slim.join(firsts, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("rank").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in slices(batches, "html") for row in part.to_pylist())
        row, number = next(rows, None), 0
        while row:
            target = f"{path}/pages-{TaskContext.get().partitionId():06d}-{number:04d}.warc.gz"
            store, name, draft = _draft(target)
            stream, size, count = zlib.compressobj(1, wbits=_GZIP), 0, 0
            with store.open_output_stream(draft) as out:
                while row and (not count or size < archive_bytes):
                    refers_to = row["refers_to"] and _record_id(row["refers_to"])
                    for piece in record_bytes(row["page_id"], row["url"], row["html"], row["digest"], refers_to, date):
                        out.write(stream.compress(piece))
                    size, count, row = size + len(row["html"]), count + 1, next(rows, None)
                out.write(stream.flush())
            store.move(draft, name)
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([count])], ["archive", "n_records"])

    return stored(linked.mapInArrow(write, ARCHIVES), "archives")


def normalised_archives(archives: DataFrame, path: str) -> DataFrame:
    """Normalise every file of a table with a column ``archive`` into ``path``: ``archive, index_path, n_records``.

    The new names end in a checksum of the old path, so files of one name in different folders stay apart.
    """

    def work(row: dict) -> Iterator[pa.RecordBatch]:
        name = row["archive"].rpartition("/")[2].removesuffix(".warc.gz")
        target = f"{path}/{name}-{hashlib.sha256(row['archive'].encode()).hexdigest()[:12]}.warc.gz"
        index, count = normalise(row["archive"], target)
        yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([index]), pa.array([count])], ["archive", "index_path", "n_records"])

    return stored(_one_by_one(archives.select("archive"), INDEXED, work), "indexed")


def _checked(member: bytes) -> dict:
    """A record as a row; the payload of a response must have the length and digest that the record states."""
    fields, http, payload = parse_record(member)
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    size = int(_fields(http)["content-length"])
    if fields["warc-type"] == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    refers_to = fields.get("warc-refers-to")
    url = fields.get("warc-target-uri")
    return {
        "page_id": _page_id(fields["warc-record-id"]), "url": url, "record_type": fields["warc-type"],
        "refers_to": refers_to and _page_id(refers_to), "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }


def read_archives(indexed: DataFrame) -> DataFrame:
    """Every record of the archives of normalised_archives(), each read by its place in the index.

    Columns: ``page_id, url`` (percent-encoded) ``, record_type, refers_to, payload_bytes, payload_digest, payload``.
    Size and digest are those of the full payload, also for revisits, whose own ``payload`` is empty.
    """
    kinds = pa.schema([
        *[(c, pa.string()) for c in ("page_id", "url", "record_type", "refers_to")],
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])

    def work(row: dict) -> Iterator[pa.RecordBatch]:
        store, name = fs.FileSystem.from_uri(row["archive"])
        places, index = fs.FileSystem.from_uri(row["index_path"])
        rows, size = [], 0
        with store.open_input_file(name) as file, places.open_input_stream(index, compression=None) as lines:
            for line in _lines(lines):
                place = json.loads(line)
                rows.append(_checked(file.read_at(place["length"], place["offset"])))
                size += len(rows[-1]["payload"])
                if size > READ_BYTES or len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)

    return _one_by_one(indexed.select("archive", "index_path"), RECORDS, work)


def _lines(file: BinaryIO) -> Iterator[bytes]:
    rest = b""
    while chunk := file.read(CHUNK):
        *whole, rest = (rest + chunk).split(b"\n")
        yield from whole


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, normalise them, and read all records back."""
    folder = run_folder(pages.sparkSession, "warc")
    indexed = normalised_archives(write_archives(pages, f"{folder}/streams"), f"{folder}/records")
    kind = dict(pages.dtypes)["page_id"]
    return read_archives(indexed).withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """How each page of ``pages`` is stored in the archives."""
    found = archived(spark.read.parquet(f"{root}/pages.parquet"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
