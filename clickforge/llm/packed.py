"""Shuffling many small records as packed arrays.

A row of a few bytes costs far more in Spark's row format than its content, and
the hash joins of this package move one record per word.  Here a task collects
its records, sorts them by key and sends each bucket of keys as one row of
packed columns.  Spark still partitions, shuffles and retries the work; a bucket
is one group of ``applyInArrow``.

Numbers are stored as byte planes (all lowest bytes, then all second bytes, ...)
without the planes that are zero everywhere, and compressed, so numbers take about as
much room as they differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from clickforge.llm.text import mix

#: Records a task gathers before it sends them.
FLUSH = 2_000_000
#: Bytes below which an array isn't worth compressing.
SMALL = 512
_CODEC = pa.Codec("zstd", 1)


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a packed shuffle: one for each shuffle partition on average."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as byte planes (signed ones keep their two's complement)."""
    v = np.ascontiguousarray(values).astype(np.int64 if values.dtype.kind == "i" else np.uint64)
    top = int(v.view(np.uint64).max()) if len(v) else 0
    width = max(1, (top.bit_length() + 7) // 8)
    planes = np.ascontiguousarray(v.view(np.uint8).reshape(-1, 8)[:, :width].T)
    if planes.size < SMALL:
        return bytes([width]) + planes.tobytes()
    return (bytes([width | 128]) + planes.size.to_bytes(8, "little")
            + _CODEC.compress(planes, asbytes=True))


def unpack(data, dtype=np.uint64) -> np.ndarray:
    """The numbers given to ``pack``."""
    flat = np.frombuffer(data, np.uint8)
    width = int(flat[0]) & 127
    planes = flat[1:]
    if flat[0] & 128:
        size = int.from_bytes(flat[1:9].tobytes(), "little")
        planes = np.frombuffer(_CODEC.decompress(flat[9:], size), np.uint8)
    out = np.zeros((len(planes) // width, 8), np.uint8)
    out[:, :width] = planes.reshape(width, -1).T
    return out.view(np.uint64).ravel().astype(dtype, copy=False)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending numbers: the first one, then the packed steps."""
    v = values.astype(np.uint64, copy=False)
    head = v[:1].tobytes() if len(v) else bytes(8)
    return head + pack(np.diff(v) if len(v) else v)


def unpack_sorted(data) -> np.ndarray:
    flat = memoryview(data)
    head = np.frombuffer(flat[:8], np.uint64)
    steps = unpack(flat[8:])
    return np.cumsum(np.concatenate([head, steps]), dtype=np.uint64)


def bucket_slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, start, end) of each bucket of ascending 64-bit keys; equal keys share one."""
    edge = (np.arange(1, buckets, dtype=object) * (1 << 64)) // buckets
    cuts = np.searchsorted(keys, edge.astype(np.uint64), "left")
    bounds = [0, *cuts.tolist(), len(keys)]
    for b in range(buckets):
        if bounds[b] < bounds[b + 1]:
            yield b, bounds[b], bounds[b + 1]


def binary_rows(schema: pa.Schema, rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of packed columns in batches of about 16 MB."""
    part: list[tuple] = []
    size = 0
    for row in rows:
        part.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes))
        if size > 16 << 20:
            yield _batch(schema, part)
            part, size = [], 0
    if part:
        yield _batch(schema, part)


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def column_values(table: pa.Table, name: str, read=unpack, dtype=None) -> np.ndarray:
    """All numbers of a packed column, in row order."""
    parts = [read(x.as_buffer()) for x in table[name] if x.is_valid]
    out = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return out.view(dtype) if dtype is not None else out


def run_starts(keys: np.ndarray) -> np.ndarray:
    """First index of each run of equal values."""
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def key_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that ``bucket_slices`` gives each key."""
    edge = (np.arange(1, buckets, dtype=object) * (1 << 64)) // buckets
    return np.searchsorted(edge.astype(np.uint64), keys, "right").astype(np.int32)


#: Findings about the rows of a table: ids of rows and a number for each.
HITS = pa.schema([("bucket", pa.int32()), ("doc", pa.binary()), ("pos", pa.binary())])
HITS_SQL = "bucket int, doc binary, pos binary"


def row_bucket(docs: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each row id."""
    return (mix(docs.astype(np.int64).view(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def by_row(docs: np.ndarray, pos: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Findings as one packed row for each bucket of rows."""
    b = row_bucket(docs, buckets)
    order = np.lexsort((pos, docs, b))
    docs, pos, b = docs[order], pos[order], b[order]
    cut = np.append(run_starts(b), len(b))
    rows = [(int(b[i]), pack(docs[i:j]), pack(pos[i:j]))
            for i, j in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)]
    yield from binary_rows(HITS, rows)


def findings(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The findings of a bucket, by row."""
    doc, pos = (column_values(table, c, dtype=np.int64) for c in ("doc", "pos"))
    order = np.argsort(doc, kind="stable")
    return doc[order], pos[order]


def of_rows(doc: np.ndarray, pos: np.ndarray,
            ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Findings of the rows with the given ids: (index among the ids, number)."""
    lo, hi = np.searchsorted(doc, ids, "left"), np.searchsorted(doc, ids, "right")
    count = hi - lo
    which = np.repeat(np.arange(len(ids)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(lo, count)
    return which, pos[at]
