"""WARC archives of web pages: write, normalise, read back.

Crawlers often leave an archive as one gzip stream, which can only be read from
its start. The normaliser inflates such a file once as a stream, rewrites every
record as a gzip member of its own, and writes a sidecar index with the place
of each member, so that readers can jump to any record.

Archives are files in a folder that all executors share. Each task writes its
own files under names that no other attempt uses, and only files that a
finished task reports are read on, so a lost executor leaves no half archives
in the result.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import bound_batches, settle
from tollgate.session import new_work_dir

#: Payloads shorter than this are never replaced by a reference.
MIN_SHARED = 100
_CHUNK = 1 << 20
_GZIP = 16 + zlib.MAX_WBITS
_LEVEL = 1
_ARCHIVE = "archive string, records long"
_RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit carries the HTTP header of the full payload only."""
    number = lambda value: f"<urn:page:{'' if value is None else value}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "")
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: {number(page_id)}", f"WARC-Target-URI: {target}",
              f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        header += [f"WARC-Refers-To: {number(refers_to)}",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    header += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from a stream of inflated bytes; holds one record at a time."""
    held = bytearray()
    size = None
    for chunk in chunks:
        held += chunk
        while True:
            if size is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                size = end + 4 + int(_headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = None
    if held.strip():
        raise ValueError("the archive ends inside a record")


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _inflated(source) -> Iterator[bytes]:
    """The bytes of a gzip file with one or more members, in bounded pieces."""
    unzip = zlib.decompressobj(_GZIP)
    while data := source.read(_CHUNK):
        while data:
            yield unzip.decompress(data, _CHUNK)
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(_GZIP)
    yield unzip.flush()


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write one record per page into archives under ``path``, one gzip stream per task.

    Takes ``page_id``, ``url`` and ``html``; a null html is an empty payload. Of
    pages with equal payloads of at least ``MIN_SHARED`` bytes, the one with the
    smallest id is a response and the others are revisits that refer to it.
    Returns ``archive`` and ``records``.
    """
    bound_batches(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= MIN_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
              .select(F.col("digest").alias("_digest"), "first"))
    shared = settle(shared, "shared-payloads")
    tagged = rows.join(shared, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system = None
        for batch in batches:
            if batch.empty:
                continue
            if system is None:
                system, folder = _open(path)
                system.create_dir(folder, recursive=True)
                name, records = f"crawl-{uuid.uuid4().hex}.warc.gz", 0
                out, squeeze = system.open_output_stream(f"{folder}/{name}", compression=None), zlib.compressobj(_LEVEL, wbits=_GZIP)
            for row in batch.itertuples(index=False):
                page, other = (None if pd.isna(v) else int(v) for v in (row.page_id, row.refers_to))
                out.write(squeeze.compress(record_bytes(page, row.url, row.payload, row.digest, other)))
            records += len(batch)
        if system is not None:
            out.write(squeeze.flush())
            out.close()
            yield pd.DataFrame({"archive": [f"{path}/{name}"], "records": [records]})

    return settle(_exact_ids(tagged).mapInPandas(write, _ARCHIVE), "archives")


def _exact_ids(df: DataFrame) -> DataFrame:
    """Ids as text, since pandas turns a column of longs with nulls into floats."""
    return df.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})


def normalise(archives: DataFrame, path: str) -> DataFrame:
    """Rewrite each archive under ``path`` with a gzip member per record.

    Beside every new archive stands ``<archive>.idx``, a line per record with
    its offset, its length and its record id. Returns ``archive`` and
    ``records``.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                system, source = _open(archive)
                target, folder = _open(path)
                target.create_dir(folder, recursive=True)
                name, offset, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                with (system.open_input_stream(source, compression=None) as monolith,
                      target.open_output_stream(f"{folder}/{name}", compression=None) as out,
                      target.open_output_stream(f"{folder}/{name}.idx", compression=None) as index):
                    for record in split_records(_inflated(monolith)):
                        squeeze = zlib.compressobj(_LEVEL, wbits=_GZIP)
                        member = squeeze.compress(record) + squeeze.flush()
                        out.write(member)
                        key = _headers(record[: record.index(b"\r\n\r\n")])["warc-record-id"]
                        index.write(f"{offset} {len(member)} {key}\n".encode())
                        offset, records = offset + len(member), records + 1
                yield pd.DataFrame({"archive": [f"{path}/{name}"], "records": [records]})

    return settle(_one_each(archives).mapInPandas(rewrite, _ARCHIVE), "archives")


def _one_each(archives: DataFrame) -> DataFrame:
    """Spread the archives over the tasks: the list is short, the files are large."""
    tasks = max(1, min(archives.count(), 4 * archives.sparkSession.sparkContext.defaultParallelism))
    return archives.select("archive").repartition(tasks)


def read_record(record: bytes) -> tuple:
    """The columns of ``read_archives`` for one record; a response's payload is hashed anew."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = _headers(head)
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda value: int(value[10:-1]) if value and value[10:-1] else None
    if fields["warc-type"] == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if f"sha256:{digest}" != fields["warc-payload-digest"]:
            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
    else:
        size, digest = int(_headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    return (page(fields["warc-record-id"]), size, digest, fields["warc-type"], page(fields.get("warc-refers-to")),
            fields["warc-target-uri"], payload)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of normalised archives, found through their index.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type``, ``refers_to`` (of revisits), ``url`` and
    ``payload`` (empty for revisits; null unless ``payloads``).
    """
    names = [c.split()[0] for c in _RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                system, source = _open(archive)
                with system.open_input_stream(f"{source}.idx", compression=None) as f:
                    index = [line.split(b" ", 2) for line in f.read().splitlines()]
                rows, held = [], 0
                with system.open_input_file(source) as members:
                    for offset, length, _ in index:
                        members.seek(int(offset))
                        row = read_record(zlib.decompress(members.read(int(length)), _GZIP))
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(row[-1]) if payloads else 100
                        if held > 8 * _CHUNK:
                            yield _frame(rows, names)
                            rows, held = [], 0
                yield _frame(rows, names)

    return _one_each(archives).mapInPandas(read, _RECORD)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(spark: SparkSession, pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, normalise them and return the list of the new ones.

    Without ``path`` they go to a new folder under the shared working folder.
    An empty table gives no archive.
    """
    path = path or new_work_dir(spark, "warc")
    return normalise(write_archives(pages, f"{path}/crawl"), f"{path}/pages")
