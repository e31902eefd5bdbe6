"""Helpers the corpus operators share: session settings, stored intermediates and
views of Arrow text columns as numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.session import apply_runtime_conf, new_workspace, shared_root

# Text handed to one numpy step. Working arrays take up to about 30 bytes for
# each byte of text, so this bounds a task's memory; a longer text goes alone.
SLICE_BYTES = 1 << 20

_WHITE_BYTE = re.compile(rb"[\x20\x09-\x0D]")
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# An odd multiplier has an inverse modulo 2**64, which lets one running sum give
# the hash of any span of bytes.
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def prepare(spark: SparkSession) -> None:
    """Settings every operator relies on: shared folder, package on the workers,
    and Arrow batches small enough for documents of any length."""
    apply_runtime_conf(spark)
    shared_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    Later steps then restart from files that every executor can read, however
    many executors are lost.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside_own_row(rows: DataFrame, needed: dict[str, str], added: tuple[str, ...],
                   work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with the columns ``added`` that ``work`` finds.

    ``work`` gets only the ``needed`` columns (its name to the name in ``rows``) and the whole row
    aside as one struct, so no column of ``rows`` can clash with its own. Existing columns with an
    added name, in any case, are replaced.
    """
    aside = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("own_row")
    found = work(rows.select(*[F.col(f"`{source}`").alias(name) for name, source in needed.items()], aside))
    taken = {name.lower() for name in added}
    return found.select(*[F.col("own_row").getField(c).alias(c) for c in rows.columns if c.lower() not in taken], *added)


def fold(key: str, folds: int) -> Column:
    """A row's fold: crc32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that no slice holds more than ``max_bytes`` of text,
    unless a single row does."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def pieces(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a long text before white space, into pieces of ``size`` bytes or a little more."""
    start = 0
    while start < len(text):
        cut = _WHITE_BYTE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def utf8_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows as one array, and each row's start (one more
    entry than rows). A null row is empty."""
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        width = np.int64
    else:
        width = np.int32
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type)
                              or pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=width)[column.offset:column.offset + len(column) + 1]
    rows = rows.astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), rows - rows[0]
    return np.frombuffer(data, dtype=np.uint8)[rows[0]:rows[-1]], rows - rows[0]


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts`` (rows may be empty)."""
    running = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.float64)
    np.cumsum(values, axis=0, out=running[1:])
    return running[starts[1:]] - running[starts[:-1]]


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without white space (space, tab to carriage
    return), and the number of such words before each row (one more entry than rows)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_WHITE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    firsts = rows[:-1][rows[:-1] < rows[1:]]
    begins[firsts] = inside[firsts]
    stops = inside[:-1] & ~inside[1:]
    lasts = firsts[1:] - 1
    stops[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes anywhere."""
    global _powers, _inverses
    if len(_powers) < len(data) + 1:
        size = len(data) + 1
        inverse = pow(_BASE, -1, 1 << 64)
        for base, name in ((_BASE, "_powers"), (inverse, "_inverses")):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=running[1:])
    found = (running[ends] - running[starts]) * _inverses[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def byte_windows(data: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """For each position the next ``width`` bytes (at most 4) of its row as one
    integer, padded with zeros at the row's end."""
    codes = data.astype(np.uint32)
    for step in range(1, width):
        codes[:-step] |= data[step:].astype(np.uint32) << np.uint32(8 * step)
    for left in range(1, width):
        last = rows[1:] - left
        codes[last[last >= rows[:-1]]] &= np.uint32((1 << 8 * left) - 1)
    return codes
