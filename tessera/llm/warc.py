"""Web archives (WARC) with one Zstandard frame per record and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary.  Every record
is a frame of its own, so a reader can start at any of them.  Of pages with equal
payloads one is stored as a response; the others revisit it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.files import read_file, write_file
from tessera.session import work_dir

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that holds a dictionary
DICTIONARY_BYTES = 64 << 10
DICTIONARY_PAGES = 500
ARCHIVE_BYTES = 16 << 20  # of payload
LEAST_REVISITED = 100  # bytes; smaller payloads are always stored

_PAGE = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, payload binary"


class Record(NamedTuple):
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def train_dictionary(payloads: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary, or nothing where there are too few payloads for one."""
    try:
        return zstandard.train_dictionary(size, [p for p in payloads if p]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record_id(page: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}').urn}>"


def _fields(lines: dict[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines.items()).encode() + b"\r\n"


def format_record(page: int | None, url: str | None, digest: str, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit that keeps the HTTP header but not the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http if refers_to is not None else http + payload
    fields: dict[str, object] = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if page is not None:
        fields["WARC-Page-ID"] = page
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    return b"WARC/1.1\r\n" + _fields(fields) + body + b"\r\n\r\n"


def _parsed(text: bytes, first: str) -> dict[str, str]:
    lines = text.decode().split("\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"expected {first}, found {lines[0][:40]!r}")
    return dict(line.split(": ", 1) for line in lines[1:])


def parse_record(data: bytes) -> Record:
    """Read one record and check its lengths and digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _parsed(head, "WARC/1.")
    body, end = rest[: int(fields["Content-Length"])], rest[int(fields["Content-Length"]) :]
    if end != b"\r\n\r\n":
        raise ValueError(f"record {fields['WARC-Record-ID']} does not end where its length says")
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(body).hexdigest()}":
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    head, _, payload = body.partition(b"\r\n\r\n")
    http = _parsed(head, "HTTP/")
    if fields["WARC-Type"] == "response" and (
        len(payload) != int(http["Content-Length"])
        or fields["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}"
    ):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return Record(fields, http, payload)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that begins at ``at`` ends: after its last block and checksum."""
    checked = zstandard.get_frame_parameters(data[at : at + 18]).has_checksum
    at += zstandard.frame_header_size(data[at : at + 18])
    last = False
    while not last:
        block = int.from_bytes(data[at : at + 3], "little")
        last = bool(block & 1)
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    return at + 4 * checked


def read_archive(data: bytes) -> Iterator[Record]:
    """All records of an archive, one frame at a time."""
    view, at, dictionary = memoryview(data), 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        dictionary = zstandard.ZstdCompressionDict(data[8:at]) if at > 8 else None
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(data):
        end = _frame_end(view, at)
        if end > len(data):
            raise ValueError("the archive ends within a record")
        yield parse_record(reader.decompress(view[at:end]))
        at = end


def _archives(folder: str, dictionary: bytes):
    """Write the pages of each partition to archives of bounded size and return their names."""

    def frames(pages: list[tuple]) -> Iterator[bytes]:
        yield struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        for page in pages:
            yield writer.compress(format_record(*page))

    def write(pages: list[tuple], number: int) -> pa.RecordBatch:
        # Named for its place and pages: a task that runs again writes the same files, and no other task does.
        place = [TaskContext.get().partitionId(), number, *((page, digest) for page, _, digest, *_ in pages)]
        name = hashlib.sha256(repr(place).encode()).hexdigest()[:24]
        return pa.record_batch([pa.array([write_file(folder, f"{name}.warc.zst", frames(pages))])], ["archive"])

    def rows(batches):
        held, size, number = [], 0, 0
        for batch in batches:
            for page, url, digest, payload, refers_to in zip(*batch.columns, strict=True):
                held.append((page.as_py(), url.as_py(), digest.as_py(), payload.as_py(), refers_to.as_py()))
                size += len(held[-1][3])
                if size >= ARCHIVE_BYTES:
                    yield write(held, number)
                    held, size, number = [], 0, number + 1
        if held:
            yield write(held, number)

    return rows


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the archives' names.

    Null payloads are empty.  Of equal payloads of at least 100 bytes the one with
    the smallest page_id is stored; where none has a page_id, all are.  Other
    columns are ignored.  A repeated row gives a repeated record, and no rows give no archive.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    sample = rows.select("payload").filter("length(payload) BETWEEN 1 AND 200000").limit(DICTIONARY_PAGES)
    dictionary = train_dictionary([bytes(r["payload"]) for r in sample.toLocalIterator()])
    digests = rows.filter(F.length("payload") >= LEAST_REVISITED).select("page_id", "digest")
    stored = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(stored, "digest").filter("refers_to IS NOT NULL AND page_id IS DISTINCT FROM refers_to")
    revisits = revisits.select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct()
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    found = rows.join(revisits, same, "left").select("page_id", "url", "digest", "payload", "refers_to")
    return found.mapInArrow(_archives(folder, dictionary), "archive string")


def _pages(batches):
    for batch in batches:
        for archive in batch.column(0):
            held, size = [], 0
            for fields, http, payload in read_archive(read_file(archive.as_py())):
                page, refers_to = fields.get("WARC-Page-ID"), fields.get("WARC-Refers-To-Page-ID")
                held.append(
                    {
                        "page_id": int(page) if page else None,
                        "record_type": fields["WARC-Type"],
                        "refers_to": int(refers_to) if refers_to else None,
                        "payload_bytes": int(http["Content-Length"]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        "url": fields["WARC-Target-URI"],
                        "payload": payload if fields["WARC-Type"] == "response" else None,
                    }
                )
                size += len(payload)
                if size >= 1 << 20:
                    yield pa.RecordBatch.from_pylist(held, _schema())
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, _schema())


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _PAGE.split(", "))])


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the files that the first column of ``archives`` names, checked; revisits have no payload."""
    return archives.select(archives.columns[0]).mapInArrow(_pages, _PAGE)


def archived_pages(spark, source: str) -> DataFrame:
    """Archive all pages and read the archives back: size, digest and kind of every record."""
    folder = work_dir(spark, "archives")
    # A task that ran twice may have left archives of its first run; only those of finished tasks are listed.
    write_archives(spark.read.parquet(f"{source}/pages.parquet"), folder).write.parquet(f"{folder}/written")
    archives = spark.read.schema("archive string").parquet(f"{folder}/written")
    return read_archives(archives.repartition(F.col("archive"))).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
