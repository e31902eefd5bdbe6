"""WARC archives written and read as a table of chunks.

A record of any size is a run of rows with the record's id and a chunk number. Every chunk
carries the digest of the payload up to there, so the last one has the whole payload's.
Writing and reading hold a few chunks at a time, however large a record is; only the cell of
the input table that holds a payload is whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.common import prepare, stored
from spokeline.session import new_workspace

CHUNK_BYTES = 1 << 18
#: Shorter payloads are always written out, as a reference would save little.
LEAST_SHARED_BYTES = 1000
# Beyond all ids, which have 64 bits.
_NAMELESS = 1 << 100
RESPONSE, REVISIT = "response", "revisit"

# Largest table of repeated payloads, at about 100 bytes each, that goes to every task.
BROADCAST_LIMIT_BYTES = 32 << 20

CUT = ("record_id long, url string, payload_bytes long, payload_sha1 string, record_type string, refers_to long, "
       "chunk int, data binary, bytes_so_far long, digest_so_far string")
CHUNKS = ("record_id long, chunk int, last boolean, data binary, bytes_so_far long, digest_so_far string, "
          "record_type string, refers_to long")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _record_name(number: int | None) -> str:
    """A name made of the id; one of its own for a record without an id."""
    number = _NAMELESS + (uuid.uuid4().int >> 64) if number is None else number
    return f"<urn:uuid:{uuid.UUID(int=number % (1 << 128))}>"


def _header(fields: dict[str, str | int | None]) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode()


def plan_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 payload_column: str = "html") -> DataFrame:
    """``record_id``, ``url``, ``payload`` (binary, null as empty), its length and
    SHA-1, ``record_type``, and ``refers_to`` for each page.

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more, the row with the largest id is
    the response and the others are revisits that refer to it. All rows that share
    that largest id are responses, and so is a row without an id.

    Copies are found by length and digest alone. Payloads stay where they are unless the
    repeated ones are too many to send their digests to every task.
    """
    rows = (pages.select(F.col(id_column).cast("long").alias("record_id"), F.col(url_column).alias("url"),
                         F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
            .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_sha1": F.sha1("payload")}))
    newest = stored(rows.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_sha1", "payload_bytes")
                    .agg(F.max("record_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_payloads")
    if newest.count() * 100 <= BROADCAST_LIMIT_BYTES:
        newest = F.broadcast(newest)
    again = F.col("newest") != F.col("record_id")
    return (rows.join(newest, ["payload_sha1", "payload_bytes"], "left")
            .select("record_id", "url", "payload", "payload_bytes", "payload_sha1",
                    F.when(again, REVISIT).otherwise(RESPONSE).alias("record_type"),
                    F.when(again, F.col("newest")).alias("refers_to")))


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Chunk rows in batches of a few chunks, or of many small ones."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["data"])
        if size >= 4 * CHUNK_BYTES or len(held) == 1000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def chunk_records(records: DataFrame, size: int = CHUNK_BYTES) -> DataFrame:
    """Records as a chunk table: ``payload`` becomes a row per ``size`` bytes with its
    number, ``chunk``, its ``data``, and the length and SHA-1 of the payload up to its end.
    Empty payloads and those of revisits are one empty row."""
    kept = ["record_id", "url", "payload_bytes", "payload_sha1", "record_type", "refers_to"]
    kinds = pa.schema({"record_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(),
                       "payload_sha1": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                       "chunk": pa.int32(), "data": pa.binary(), "bytes_so_far": pa.int64(), "digest_so_far": pa.string()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            payloads = batch.column("payload")
            for place, row in enumerate(batch.select(kept).to_pylist()):
                # A view of the batch, not a copy.
                payload = memoryview(payloads[place].as_buffer() if row["record_type"] == RESPONSE else b"")
                sha1 = hashlib.sha1()
                for chunk, start in enumerate(range(0, max(1, len(payload)), size)):
                    data = bytes(payload[start:start + size])
                    sha1.update(data)
                    yield row | {"chunk": chunk, "data": data, "bytes_so_far": start + len(data),
                                 "digest_so_far": sha1.hexdigest()}

    return records.select(*kept, "payload").mapInArrow(lambda batches: _batches(cut(batches), kinds), CUT)


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write a chunk table, in which the chunks of a record follow one another, to gzipped
    WARC files in ``folder``, with one member for each record.

    Returns a stored table of the ``path`` and number of ``records`` of each file. A task
    that is run again writes a file of its own, and only files of tasks that succeeded
    are in the table, so lost executors leave no repeated records.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count, out, member = f"{uuid.uuid4().hex}.warc.gz", 0, None, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if out is None:
                store, root = _open(folder)
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{path}", compression=None)
            if not row["chunk"]:
                _finish(member)
                member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)
                member.write(_record_header(row))
                count += 1
            member.write(row["data"])
        if out is not None:
            _finish(member)
            out.close()
            yield pa.record_batch({"path": [path], "records": [count]})

    return stored(chunks.mapInArrow(run, "path string, records long"), "archives")


def _finish(member: gzip.GzipFile | None) -> None:
    if member:
        member.write(b"\r\n\r\n")
        member.close()


def _record_header(row: dict) -> bytes:
    response = row["record_type"] == RESPONSE
    return _header({
        "WARC-Type": row["record_type"], "WARC-Record-ID": _record_name(row["record_id"]),
        "WARC-Target-URI": "".join((row["url"] or "").splitlines()) or None,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_sha1"])).decode(),
        "WARC-Refers-To": None if response else _record_name(row["refers_to"]),
        "WARC-Profile": None if response else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "text/html", "Content-Length": row["payload_bytes"] if response else 0})


def _number(name: str) -> int | None:
    """The id that ``_record_name`` was given."""
    number = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    if number >> 96 == _NAMELESS >> 96:
        return None
    return number - (1 << 128) if number >> 127 else number


def _chunks(archive: gzip.GzipFile, most: int) -> Iterator[dict]:
    """Rows of one archive, read front to back."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = left = int(fields["content-length"])
        sha1, chunk, target = hashlib.sha1(), 0, fields.get("warc-refers-to")
        stated = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        while left or not chunk:
            data = archive.read(min(left, most))
            if left and not data:
                raise EOFError("a WARC record ends early")
            left -= len(data)
            sha1.update(data)
            digest = stated if target else sha1.hexdigest()
            if not left and digest != stated:
                raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
            yield {"record_id": _number(fields["warc-record-id"]), "chunk": chunk, "last": not left,
                   "data": data, "bytes_so_far": size - left, "digest_so_far": digest,
                   "record_type": fields["warc-type"], "refers_to": _number(target) if target else None}
            chunk += 1


def read_chunks(spark: SparkSession, archives: DataFrame, folder: str, size: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives whose ``path`` in ``folder`` is given.

    Columns: ``record_id``, ``chunk`` from 0, ``last``, ``data``, ``bytes_so_far`` and
    ``digest_so_far`` (SHA-1) of the payload up to the chunk's end, ``record_type`` and
    ``refers_to``. An empty payload is one empty chunk. A revisit is too, with the digest
    of the payload that it refers to. A payload that lost its digest raises an error.
    """
    prepare(spark)
    kinds = pa.schema({"record_id": pa.int64(), "chunk": pa.int32(), "last": pa.bool_(), "data": pa.binary(),
                       "bytes_so_far": pa.int64(), "digest_so_far": pa.string(), "record_type": pa.string(),
                       "refers_to": pa.int64()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            with store.open_input_stream(f"{root}/{path}", compression=None, buffer_size=1 << 20) as file, \
                    gzip.GzipFile(fileobj=file) as archive:
                yield from _batches(_chunks(archive, size), kinds)

    # One file is one task's work.
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(run, CHUNKS)


def record_summary(chunks: DataFrame) -> DataFrame:
    """Per record its ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and
    ``refers_to``. A revisit has the size of the response that it refers to."""
    ends = stored(chunks.where("last").select("record_id", "record_type", "refers_to", F.col(
        "bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest")), "records")
    wanted = ends.where("refers_to is not null").select(
        F.col("refers_to").alias("record_id"), "payload_digest").distinct()
    sizes = (ends.where(F.col("record_type") == RESPONSE).join(wanted, ["record_id", "payload_digest"], "left_semi")
             .groupBy(F.col("record_id").alias("refers_to"), "payload_digest")
             .agg(F.max("payload_bytes").alias("full_bytes")))
    return ends.join(sizes, ["refers_to", "payload_digest"], "left").select(
        "record_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")


def archive_and_read(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                     payload_column: str = "html", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write pages to archives in the shared folder and return their chunk table, read back."""
    spark = pages.sparkSession
    prepare(spark)
    folder = new_workspace(spark, "warc")
    records = plan_records(pages, id_column, url_column, payload_column)
    archives = write_archives(chunk_records(records, chunk_bytes), folder)
    return read_chunks(spark, archives, folder, chunk_bytes)
