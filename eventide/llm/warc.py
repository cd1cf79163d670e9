"""Web pages written to and read from WARC archives.

An archive is a sequence of records, each a gzip member of its own. Writers put
one or more archives into a shared folder from every task; readers go through
an archive in order and hold one record at a time.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import free_name

#: Archives are closed once they have this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
_CHUNK = 1 << 20
_BATCH_BYTES = 8 << 20
#: Copies of one payload are looked up in this many places.
_SPREAD = 32
_GZIP = 16 + zlib.MAX_WBITS
_PAGE = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVE_SCHEMA = "path string, records long, bytes long"
_RECORD_SCHEMA = (
    "id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string"
)


class ArchiveError(ValueError):
    """An archive that is cut off, or whose content doesn't agree with its lengths or digests."""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path; one without a scheme, or with ``file:``, is on a mounted disk."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


# ------------------------------------------------------------ records


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode("ascii")


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *[f"{name}: {value}" for name, value in fields.items() if value is not None]]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n"


def _member(fields: dict[str, object], block: bytes) -> bytes:
    """One record, compressed by itself."""
    fields = fields | {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    packer = zlib.compressobj(wbits=_GZIP)
    return packer.compress(_head("WARC/1.1", fields)) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _page_uri(id_: str | None) -> str:
    return f"<{_PAGE}{quote(id_ or '', safe='')}>"


def page_record(id_: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of the page ``refers_to``, which has the same payload."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_uri(id_),
        # Characters that would end the line or can't stand in an address are escaped.
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=-._~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _member(fields, http + payload)
    return _member(fields | {"WARC-Refers-To": _page_uri(refers_to), "WARC-Profile": _REVISIT}, http)


@dataclass(frozen=True)
class Record:
    """The header fields of a record, by lower-case name, and its block."""

    fields: dict[str, str]
    block: bytes


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(file: BinaryIO, name: str = "archive") -> Iterator[Record]:
    """The records of an archive in order, unpacked as the file is read.

    The length in a record's header says where its block ends. Blocks are held
    against their digests. An archive that was cut off or changed raises
    :class:`ArchiveError`; so does one whose records aren't compressed singly.
    """
    waiting = file.read(_CHUNK)
    number = 0
    while waiting:
        unpacker, parts = zlib.decompressobj(wbits=_GZIP), []
        while not unpacker.eof:
            if not waiting:
                raise ArchiveError(f"{name}: record {number} is cut off")
            try:
                parts.append(unpacker.decompress(waiting))
            except zlib.error as error:
                raise ArchiveError(f"{name}: record {number} can't be unpacked: {error}") from error
            waiting = unpacker.unused_data or file.read(_CHUNK)
        yield _framed(b"".join(parts), f"{name}: record {number}")
        number += 1


def _framed(content: bytes, place: str) -> Record:
    head, gap, rest = content.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"WARC/"):
        raise ArchiveError(f"{place} has no header")
    fields = _fields(head)
    length = int(fields.get("content-length", -1))
    if length < 0 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"{place} doesn't have the length in its header")
    block = rest[:length]
    _verify(block, fields.get("warc-block-digest"), place)
    return Record(fields, block)


def _verify(content: bytes, digest: str | None, place: str) -> None:
    """Other digests than SHA-1 aren't checked."""
    if digest and digest.startswith("sha1:") and _digest(content) != digest:
        raise ArchiveError(f"{place} doesn't agree with its digest")


def _page_id(uri: str | None) -> str | None:
    uri = (uri or "").strip("<>")
    return unquote(uri[len(_PAGE) :]) or None if uri.startswith(_PAGE) else uri or None


def _page_row(record: Record, place: str) -> tuple:
    fields = record.fields
    head, _, payload = record.block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest")
    if not revisit:
        _verify(payload, digest, place)
    return (
        _page_id(fields.get("warc-record-id")),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        _page_id(fields.get("warc-refers-to")),
        None if revisit else payload,
        int(_fields(head).get("content-length", len(payload))) if revisit else len(payload),
        base64.b32decode(digest[5:]).hex() if digest and digest.startswith("sha1:") else None,
    )


# ------------------------------------------------------------ tables


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_shared_bytes: int = MIN_SHARED_BYTES, archive_bytes: int = ARCHIVE_BYTES, date: dt.datetime | None = None,
) -> DataFrame:
    """Write one record for each page into archives in ``folder``; the table of archives, also stored there.

    Of pages with the same payload of at least ``min_shared_bytes``, the one with
    the largest id is stored whole and the others refer to it. Repeated rows of
    that page are all stored whole, and so are pages without an id if no other
    has their payload. A null payload is empty. Characters
    that can't stand in an address are escaped in it.

    Every attempt at a task writes files of its own, and only those of the
    attempt that succeeded are listed: read the archives in the table, not all
    files of the folder.
    """
    spark = pages.sparkSession
    folder = folder.rstrip("/")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    page = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), text.alias("html"))
    joined = _with_originals(page, min_shared_bytes).select(
        F.col("id").cast("string").alias("id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = _open(folder)
        path, out, records = None, None, 0
        done = []
        for batch in batches:
            for id_, url, html, refers_to in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, records = f"{folder}/{name}", 0
                    out = store.open_output_stream(f"{place}/{name}", compression=None)
                    out.write(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": stamp,
                                       "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                out.write(page_record(id_, url, html.encode("utf-8"), refers_to, stamp))
                records += 1
                if out.tell() >= archive_bytes:
                    done.append((path, records, out.tell()))
                    out.close()
                    out = None
        if out is not None:
            done.append((path, records, out.tell()))
            out.close()
        yield pd.DataFrame(done, columns=["path", "records", "bytes"])

    store, place = _open(folder)
    store.create_dir(place, recursive=True)
    joined.mapInPandas(write, _ARCHIVE_SCHEMA).write.parquet(f"{folder}/archives")
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{folder}/archives")


def _with_originals(pages: DataFrame, min_shared_bytes: int) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id that has the same payload, if it is long enough and another's.

    All copies of a payload have one key, so they are spread over several places.
    """
    payload = F.when(F.octet_length("html") >= min_shared_bytes, F.sha2("html", 256))
    originals = (
        pages.select("id", payload.alias("payload")).where(F.col("payload").isNotNull())
        .groupBy("payload").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").select("payload", "original", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("spread"))
    )
    spread = F.pmod(F.xxhash64("id", "url"), F.lit(_SPREAD)).cast("int")
    found = pages.withColumn("payload", payload).withColumn("spread", spread).join(originals, ["payload", "spread"], "left")
    return found.withColumn("refers_to", F.when(~F.col("original").eqNullSafe(F.col("id")), F.col("original")))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` of every archive in a folder that others have written."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true")
    return files.load(folder).select("path")


def read_pages(archives: DataFrame) -> DataFrame:
    """The responses and revisits in the archives whose ``path`` is given; one task reads an archive.

    ``payload`` is null for a revisit, which only has the length and the digest
    (SHA-1, hex) of the payload it refers to. Records of other kinds are left
    out. A damaged archive makes the job fail.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in _RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                store, place = _open(path)
                rows, size = [], 0
                with store.open_input_stream(place, compression=None) as file:
                    for record in read_records(file, path):
                        if record.fields.get("warc-type") in ("response", "revisit"):
                            rows.append(_page_row(record, path))
                            size += len(record.block)
                        if size >= _BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    paths = archives.select("path").repartition(max(archives.count(), 1), "path")
    return paths.mapInPandas(read, _RECORD_SCHEMA)
