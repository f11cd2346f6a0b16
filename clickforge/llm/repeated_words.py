"""Removal of word passages that an earlier document already holds.

Every document is cut into non-overlapping blocks of a few words, which are the
anchors.  Every rolling window of the same length is looked up among the blocks
of all documents.  A passage of ``window`` words always holds a whole block of
each document it occurs in if ``2 * block - 1 <= window``, so no repeat is missed.
Around each hit the exact windows are compared, which extends hits to the full
repeats, and every word of a window that also starts in a document with a smaller
id is removed.

How it scales: windows travel as packed arrays (see :mod:`.packed`).  Copies that
meet in one task are settled there, and one of them represents the others, so a
passage that a third of all documents share is sent once for each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import text as tx
from clickforge.llm.packed import (FLUSH, HITS, HITS_SQL, binary_rows, bucket_count,
                                   bucket_slices, by_row, column_values, findings, of_rows, pack,
                                   pack_sorted, row_bucket, run_starts, unpack_sorted)
from clickforge.workspace import ship_package

LAST_ID = (1 << 63) - 1
PROBES = pa.schema([("bucket", pa.int32()), ("key", pa.binary()), ("doc", pa.binary()),
                     ("pos", pa.binary()), ("found_doc", pa.binary()), ("found_pos", pa.binary())])
PROBES_SQL = ("bucket int, key binary, doc binary, pos binary, found_doc binary, "
               "found_pos binary")
#: Bits of a window's hash that travel with a removal, to tell apart texts that share an id.
_TAIL = np.uint64(0xFFFF)


class Probes:
    """Gathers (key, doc, pos) records of a task and sends them by bucket of key.

    ``settle(key-run starts, docs, pos)`` returns two masks over the sorted records:
    those settled within this task, and those that must still travel.
    """

    def __init__(self, buckets: int, settle: Callable) -> None:
        self.buckets, self.settle = buckets, settle
        self.parts: list[tuple] = []
        self.size = 0

    def add(self, key: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append((key, doc, pos.astype(np.int64)))
        self.size += len(key)
        if self.size >= FLUSH:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        key, doc, pos = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        self.parts, self.size = [], 0
        order = np.argsort(key)
        key, doc, pos = key[order], doc[order], pos[order]
        found, send = self.settle(run_starts(key), doc, pos)
        rows = []
        for b, i, j in bucket_slices(key, self.buckets):
            f, s = found[i:j], send[i:j]
            rows.append((b, pack_sorted(key[i:j][s]) if s.any() else None, pack(doc[i:j][s]),
                         pack(pos[i:j][s]), pack(doc[i:j][f]), pack(pos[i:j][f])))
        yield from binary_rows(PROBES, rows)


def read_probes(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The sorted records of a bucket, and those that were settled before."""
    some = table.filter(table["key"].is_valid())
    key = column_values(some, "key", unpack_sorted)
    doc, pos = (column_values(some, c, dtype=np.int64) for c in ("doc", "pos"))
    order = np.argsort(key)
    return (key[order], doc[order], pos[order],
            column_values(table, "found_doc", dtype=np.int64),
            column_values(table, "found_pos", dtype=np.int64))


def _spread(values: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.append(starts, n)))


def _anchor_rule(block: int) -> Callable:
    """A record is a hit if its words equal a block and occur in two documents."""

    def hits(starts: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> tuple:
        n = len(doc)
        if not n:
            return np.zeros(0, bool), np.zeros(0, bool)
        is_block = pos % block == 0
        several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
        hit = _spread(several & np.logical_or.reduceat(is_block, starts), starts, n)
        first_block = np.zeros(n, bool)  # stands for the settled records of its words
        blocks = np.flatnonzero(hit & is_block)
        run = np.searchsorted(starts, blocks, "right")
        first_block[blocks[run_starts(run)]] = True
        return hit, ~hit | first_block

    return hits


def _earlier_rule(starts: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> tuple:
    """A record is repeated if its window is in a document with a smaller id."""
    n = len(doc)
    if not n:
        return np.zeros(0, bool), np.zeros(0, bool)
    later = doc > _spread(np.minimum.reduceat(doc, starts), starts, n)
    return later, ~later


def _doc_ids(batch) -> np.ndarray:
    ids = batch["doc_id"]
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    return ids.cast(pa.int64()).fill_null(LAST_ID).to_numpy(zero_copy_only=False)


def _cover(n: int, starts: np.ndarray, before: int, after: int) -> np.ndarray:
    """Marks start - before .. start + after of each start, within 0 .. n."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, np.maximum(starts - before, 0), 1)
    np.add.at(edge, np.minimum(starts + after + 1, n), -1)
    return np.cumsum(edge[:-1]) > 0


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = 13) -> DataFrame:
    """Each text without the words that an earlier document already has in a long passage.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    Returns one row for each input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the kept words joined by single spaces.

    A null or empty text has no words.  Repeated rows are handled alike: none of them
    is earlier than the other, as their ids are equal.  A row without an id counts as
    the last document.  An empty table gives an empty result.
    """
    ship_package(spark)
    block = (window + 1) // 2
    buckets = bucket_count(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Probes(buckets, _anchor_rule(block))
        for batch in batches:
            ids = _doc_ids(batch)
            data, offs = tx.text_bytes(batch["text"])
            for a, b in tx.blocks(offs):
                w = tx.words(data[offs[a]:offs[b]], offs[a:b + 1] - offs[a])
                key = tx.windows(w.hash, block)
                at = np.flatnonzero(tx.window_starts(w.first, block)[:len(key)])
                of = w.text_of()[at]
                enough = np.diff(w.first)[of] >= window
                at, of = at[enough], of[enough]
                # 48 bits find the hits; the windows around them are compared in full
                yield from out.add(key[at] & ~_TAIL, ids[a:b][of], at - w.first[of])
        yield from out.flush()

    def match(table: pa.Table) -> pa.Table:
        key, doc, pos, fdoc, fpos = read_probes(table)
        hit, _ = _anchor_rule(block)(run_starts(key), doc, pos)
        return pa.Table.from_batches(
            by_row(np.concatenate([fdoc, doc[hit]]), np.concatenate([fpos, pos[hit]]),
                         buckets), HITS)

    def id_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_bucket(_doc_ids(batch), buckets)), batch["doc_id"], batch["text"]],
                ["bucket", "doc_id", "text"])

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        doc, pos = findings(hits)
        ids, out, sent = _doc_ids(texts), Probes(buckets, _earlier_rule), []
        data, offs = tx.text_bytes(texts["text"])
        for a, b in tx.blocks(offs):
            w = tx.words(data[offs[a]:offs[b]], offs[a:b + 1] - offs[a])
            which, p = of_rows(doc, pos, ids[a:b])
            p = p + w.first[which]
            near = _cover(len(w.hash), p[p < len(w.hash)], window - block, 0)
            key = tx.windows(w.hash, window)
            at = np.flatnonzero((near & tx.window_starts(w.first, window))[:len(key)])
            of = w.text_of()[at]
            place = (at - w.first[of]).astype(np.int64) << 16 | (key[at] & _TAIL).astype(np.int64)
            sent += out.add(key[at], ids[a:b][of], place)
        sent += out.flush()
        return pa.Table.from_batches(sent, PROBES)

    def earlier(table: pa.Table) -> pa.Table:
        key, doc, pos, fdoc, fpos = read_probes(table)
        later, _ = _earlier_rule(run_starts(key), doc, pos)
        return pa.Table.from_batches(
            by_row(np.concatenate([fdoc, doc[later]]), np.concatenate([fpos, pos[later]]),
                         buckets), HITS)

    kept_schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                             ("n_removed", pa.int64()), ("kept", pa.string())])

    def remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        doc, pos = findings(repeats)
        ids, kept, counts = _doc_ids(texts), [], []
        data, offs = tx.text_bytes(texts["text"])
        for a, b in tx.blocks(offs):
            part = data[offs[a]:offs[b]]
            w = tx.words(part, offs[a:b + 1] - offs[a])
            which, place = of_rows(doc, pos, ids[a:b])
            at, tail = (place >> 16) + w.first[which], (place & 0xFFFF).astype(np.uint64)
            key = tx.windows(w.hash, window)
            fits = at + window <= w.first[which + 1]
            at, tail = at[fits], tail[fits]
            gone = _cover(len(w.hash), at[(key[at] & _TAIL) == tail], 0, window - 1)
            removed = np.concatenate([[0], np.cumsum(gone)])
            counts.append(np.stack([np.diff(w.first), np.diff(removed[w.first])]))
            kept += _joined(part, w, gone)
        n = np.concatenate(counts, axis=1) if counts else np.zeros((2, 0), np.int64)
        return pa.Table.from_arrays([texts["doc_id"], pa.array(n[0]), pa.array(n[1]),
                                     pa.array(kept, pa.string())], schema=kept_schema)

    keyed = texts.mapInArrow(id_buckets, "bucket int, doc_id long, text string")
    hits = (texts.mapInArrow(probe, PROBES_SQL).groupBy("bucket").applyInArrow(match, HITS_SQL))
    repeats = (keyed.groupBy("bucket").cogroup(hits.groupBy("bucket"))
               .applyInArrow(extend, PROBES_SQL)
               .groupBy("bucket").applyInArrow(earlier, HITS_SQL))
    return (keyed.groupBy("bucket").cogroup(repeats.groupBy("bucket"))
            .applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))


def _joined(data: np.ndarray, w: tx.Words, gone: np.ndarray) -> Iterator[str]:
    """The kept words of each text, joined by one space."""
    keep = np.flatnonzero(~gone)
    size = w.end[keep] - w.start[keep] + 1
    ends = np.cumsum(size)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    shift = np.repeat(w.start[keep] - (ends - size), size)
    inside = np.ones(len(out), bool)
    inside[ends - 1] = False
    source = np.arange(len(out)) + shift
    out[inside] = data[source[inside]]
    flat = out.tobytes()
    first = np.searchsorted(keep, w.first, "left")
    edge = np.concatenate([[0], ends])[first]
    for i, j in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
        yield flat[i:max(i, j - 1)].decode("utf-8")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removing passages of 13 words seen earlier."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = remove_repeated_passages(spark, docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
