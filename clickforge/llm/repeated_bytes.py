"""Removal of long byte strings that occur more than once, by merged suffix orders.

1. Strings of ``GRAM`` bytes are sampled by their content and counted.  A window of
   ``length`` bytes that holds one that is unique can't be repeated.
2. The remaining windows are cut into pieces by the string of ``GRAM`` bytes in them that has
   the smallest hash, so equal windows of all documents meet in one bucket, whatever
   surrounds them.  All windows of a piece hold that string at different places, so none of
   them is repeated within the piece; a piece that has its hash alone needs no merging.
3. Each task that sends pieces to a bucket is a shard.  Its Burrows-Wheeler transform has as
   letters the blocks of a quarter of ``length``, one for every byte offset, so four letters
   span a window.  The transforms of all shards are merged by refining their interleaving: each
   round distributes it by the letters before its suffixes, and after ``h`` rounds it is in
   the order of the first ``h`` letters.  The bounds between groups of equal prefixes come out of
   the same rounds; after four, each group is a set of equal windows.
4. The repeated intervals go back to their documents, where the covered bytes are removed.

Documents are known by the hash of their text.  A task sends a text once with the ids of all its
copies, so the work and memory don't grow with their number; a text that has a copy loses all its
bytes from ``length`` on, whatever the merge finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import text as tx
from clickforge.llm.packed import (HITS, HITS_SQL, binary_rows, bucket_count, bucket_slices, by_row,
                                   column_values, findings, of_rows, pack, row_bucket, run_starts,
                                   unpack)
from clickforge.llm.repeated_words import PROBES_SQL, Probes, read_probes
from clickforge.workspace import ship_package

#: Bytes of the strings that are sampled; one of ``RATE`` is.
GRAM = 64
RATE = 64
#: Letters that span a window.
DEPTH = 4
_PLACE = np.uint64((1 << 24) - 1)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_PIECES = pa.schema([("bucket", pa.int32()), ("text", pa.binary()), ("size", pa.binary()),
                     ("name", pa.binary()), ("key", pa.binary()), ("piece", pa.binary()), ("row", pa.binary()),
                     ("at", pa.binary())])
_PIECES_SQL = ("bucket int, text binary, size binary, name binary, key binary, piece binary, "
               "row binary, at binary")
#: Bytes of pieces that are merged at once, but for those with one hash.
MERGED = 1 << 20


def _twice(starts: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> tuple:
    """A record is a hit if its string occurs twice; the first record stands for all."""
    n = len(doc)
    several = np.repeat(np.diff(np.append(starts, n)) > 1, np.diff(np.append(starts, n)))
    send = np.zeros(n, bool)
    send[starts] = True
    return several, send


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Hash of the string at every byte (none where a text ends first), and the sampled ones."""
    running = tx.prefix_hash(data)
    n = max(0, len(data) - GRAM + 1)
    at = np.arange(n)
    key = np.full(len(data), _NONE)
    key[:n] = tx.span_hash(running, at, at + GRAM)
    for end in offsets[1:].tolist():
        key[max(0, end - GRAM + 1):end] = _NONE
    # texts shorter than a string have been blanked by the end before them
    return key, np.flatnonzero(key < np.uint64((1 << 64) // RATE)), running


def _text_ids(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = tx.prefix_hash(data)
    return tx.span_hash(running, offsets[:-1], offsets[1:]).view(np.int64)


def _texts_once(table: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """The distinct texts of a bucket and their row ids, in ascending order."""
    some = table.filter(table["text"].is_valid())
    row, once = np.unique(some["row"].to_numpy(), return_index=True)
    return row, some.take(once)


def _found_once(doc: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Findings without those that copies of a text repeat."""
    order = np.lexsort((pos, doc))
    doc, pos = doc[order], pos[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (pos[1:] != pos[:-1])
    return doc[new], pos[new]


def _smallest(key: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and the ``width - 1`` after it."""
    out, done = key.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:len(out) - step] = np.minimum(out[:len(out) - step], out[step:])
        done += step
    return out


def local_order(data: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a shard in the order of their letters, and the letter before each.

    ``first`` bounds the strings of the shard, each of ``length`` bytes or more.  A string of n
    bytes has n + 1 suffixes: one for each byte, and the ends of its sequences of letters.
    """
    step = length // DEPTH
    size = np.diff(first)
    begin = np.concatenate([[0], np.cumsum(size + 1)])
    of = np.repeat(np.arange(len(size), dtype=np.int32), size + 1)
    inner = (np.arange(begin[-1]) - np.repeat(begin[:-1], size + 1)).astype(np.int32)
    letter = np.zeros(begin[-1], np.uint64)
    whole = np.flatnonzero(inner + step <= size[of])
    at = whole - of[whole]
    letter[whole] = tx.span_hash(tx.prefix_hash(data), at, at + step) | np.uint64(1)
    order = np.arange(begin[-1], dtype=np.int32)
    for k in range(DEPTH - 1, -1, -1):
        ahead = order + k * step
        key = np.where(inner[order] + k * step <= size[of[order]],
                       letter[np.minimum(ahead, len(letter) - 1)], np.uint64(0))
        order = order[np.argsort(key, kind="stable")]
    before = np.where(inner[order] >= step, letter[order - step], np.uint64(0))
    return order, before


def merge_orders(before: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards by their transforms alone.

    Returns, for each place of the merged order, its place in the shards laid end to end, and
    the first places of the groups that have their first ``DEPTH`` letters in common.
    """
    shard = np.repeat(np.arange(len(before), dtype=np.int32), [len(b) for b in before])
    letters = np.concatenate(before)
    group = np.zeros(len(shard), np.int32)
    for _ in range(DEPTH):
        here = np.empty_like(letters)
        here[np.argsort(shard, kind="stable")] = letters
        moved = np.argsort(here, kind="stable")
        here, shard, group = here[moved], shard[moved], group[moved]
        ends = int(np.searchsorted(here, 0, "right"))  # suffixes without letters are all equal
        shard[:ends].sort()
        group[:ends] = 0
        new = np.ones(len(here), bool)
        new[1:] = (here[1:] != here[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new, dtype=np.int32)
    return np.argsort(np.argsort(shard, kind="stable"), kind="stable"), run_starts(group)


def repeated_windows(shards: list[tuple[np.ndarray, np.ndarray]], weights: list[np.ndarray],
                     length: int) -> list[np.ndarray]:
    """For each shard, which of its bytes start a window that occurs twice or more.

    A shard is the bytes of its strings and their bounds; ``weights`` says how often each
    string occurs.
    """
    orders = [local_order(data, first, length) for data, first in shards]
    place, starts = merge_orders([before for _, before in orders])
    suffix, weight, owner, valid = [], [], [], []
    for i, ((order, _), (_, first), w) in enumerate(zip(orders, shards, weights, strict=True)):
        size = np.diff(first)
        begin = np.concatenate([[0], np.cumsum(size + 1)])
        of = np.repeat(np.arange(len(size), dtype=np.int32), size + 1)[order]
        suffix.append(order - of)
        weight.append(w.astype(np.int32)[of])
        valid.append(order + np.int32(length) <= (begin[1:] - 1).astype(np.int32)[of])
        owner.append(np.full(len(order), i, np.int32))
    suffix, weight, owner, valid = (np.concatenate(x)[place] for x in (suffix, weight, owner, valid))
    total = np.add.reduceat(np.where(valid, weight, 0), starts, dtype=np.int64)
    twice = valid & np.repeat(total > 1, np.diff(np.append(starts, len(valid))))
    out = []
    for i, (data, _) in enumerate(shards):
        marks = np.zeros(len(data), bool)
        marks[suffix[twice & (owner == i)]] = True
        out.append(marks)
    return out


def _repeated_runs(text: np.ndarray, often: np.ndarray, key: np.ndarray, size: np.ndarray,
                   start: np.ndarray, shard: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of repeated windows in distinct pieces that are ordered by ``key``.

    Returns the piece, the first window and the number of windows of each run, by piece.
    """
    heads = run_starts(key)
    alone = np.zeros(len(key), bool)  # has no other piece to share a window with
    alone[heads[np.diff(np.append(heads, len(key))) == 1]] = True
    whole = np.flatnonzero(alone & (often > 1))
    runs = [(whole, np.zeros(len(whole), np.int64), size[whole] - length + 1)]
    rest = np.flatnonzero(~alone)
    heads = run_starts(key[rest])
    filled = np.cumsum(size[rest])
    cuts, last = [0], 0
    for h in heads[1:].tolist():
        if filled[h - 1] - last >= MERGED:
            cuts.append(h)
            last = filled[h - 1]
    for i, j in zip(cuts, [*cuts[1:], len(rest)], strict=True):
        some = rest[i:j]
        groups = [some[shard[some] == x] for x in np.unique(shard[some])]
        shards = []
        for g in groups:
            first = np.concatenate([[0], np.cumsum(size[g])])
            shards.append((text[np.arange(first[-1]) + np.repeat(start[g] - first[:-1], size[g])],
                           first))
        marks = repeated_windows(shards, [often[g] for g in groups], length) if groups else []
        for g, (_, first), m in zip(groups, shards, marks, strict=True):
            edge = np.diff(np.concatenate([[0], m.astype(np.int8), [0]]))
            begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            of = np.searchsorted(first, begin, "right") - 1
            runs.append((g[of], begin - first[of], end - begin))
    own, begin, windows = (np.concatenate(x) for x in zip(*runs, strict=True))
    order = np.argsort(own, kind="stable")
    return own[order], begin[order], windows[order]


class _Pieces:
    """Gathers the pieces of a task and sends each distinct one once, by bucket."""

    def __init__(self, buckets: int) -> None:
        self.buckets, self.size = buckets, 0
        self.parts: list[tuple] = []

    def add(self, data: np.ndarray, key: np.ndarray, name: np.ndarray, start: np.ndarray,
            size: np.ndarray, row: np.ndarray, at: np.ndarray) -> None:
        _, once = np.unique(name, return_index=True)
        ends = np.cumsum(size[once])
        total = int(ends[-1]) if len(ends) else 0
        text = data[np.arange(total) + np.repeat(start[once] - ends + size[once], size[once])]
        where = np.full(len(name), -1)
        where[once] = ends - size[once] + self.size
        self.parts.append((text, key, name, size, row, at, where))
        self.size += total

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.parts:
            return
        text, key, name, size, row, at, where = (
            np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.lexsort((-where, name, key))  # the copy that has its text comes first
        key, name, size, row, at, where = (x[order] for x in (key, name, size, row, at, where))
        codec, out = pa.Codec("zstd", 1), []
        for b, i, j in bucket_slices(key, self.buckets):
            first = run_starts(name[i:j])
            piece = np.repeat(np.arange(len(first)), np.diff(np.append(first, j - i)))
            some = b"".join(text[w:w + n].tobytes() for w, n in
                            zip(where[i:j][first].tolist(), size[i:j][first].tolist(), strict=True))
            out.append((b, codec.compress(some, asbytes=True), pack(size[i:j][first]),
                        pack(name[i:j][first]), pack(key[i:j][first]), pack(piece), pack(row[i:j]), pack(at[i:j])))
        yield from binary_rows(_PIECES, out)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """Each text without the bytes of every ``length``-byte string that occurs twice or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  All copies of a string
    are removed, also within one text; strings never cross texts and are judged on the
    input.  Returns one row for each input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes.

    A null or empty text has no bytes.  Repeated rows are copies of each other, so they lose
    all text from ``length`` bytes on.  An empty table gives an empty result.
    """
    if length % DEPTH or length < GRAM + RATE:
        raise ValueError(f"length must be a multiple of {DEPTH} and at least {GRAM + RATE}")
    ship_package(spark)
    buckets = bucket_count(spark)
    texts = docs.select("doc_id", "text")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            text = batch["text"].fill_null("")
            data, offs = tx.text_bytes(text)
            rows = [_text_ids(data[offs[a]:offs[b]], offs[a:b + 1] - offs[a])
                    for a, b in tx.blocks(offs)]
            if not rows:
                continue
            row = np.concatenate(rows)
            order = np.argsort(row, kind="stable")
            heads = run_starts(row[order])
            once = order[heads]
            known = np.array([r in sent for r in row[once].tolist()], bool)
            sent.update(row[once].tolist())
            ids = pa.ListArray.from_arrays(pa.array(np.append(heads, len(row)), pa.int32()),
                                           batch["doc_id"].cast(pa.int64()).take(pa.array(order)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_bucket(row[once], buckets)), pa.array(row[once]), ids,
                 text.take(pa.array(once, mask=known))], ["bucket", "row", "doc_ids", "text"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Probes(buckets, _twice)
        for batch in batches:
            data, offs = tx.text_bytes(batch["text"])
            for a, b in tx.blocks(offs):
                first = offs[a:b + 1] - offs[a]
                part = data[offs[a]:offs[b]]
                key, at, _ = _grams(part, first)
                of = np.searchsorted(first, at, "right") - 1
                yield from out.add(tx.mix(key[at]), _text_ids(part, first)[of], at - first[of])
        yield from out.flush()

    def count(table: pa.Table) -> pa.Table:
        key, doc, pos, fdoc, fpos = read_probes(table)
        hit, _ = _twice(run_starts(key), doc, pos)
        found = _found_once(np.concatenate([fdoc, doc[hit]]), np.concatenate([fpos, pos[hit]]))
        return pa.Table.from_batches(by_row(*found, buckets), HITS)

    def cut(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        row, pos = _found_once(*findings(repeated))
        (rows, texts), out = _texts_once(texts), _Pieces(buckets)
        data, offs = tx.text_bytes(texts["text"])
        for a, b in tx.blocks(offs, 1 << 20):
            first = offs[a:b + 1] - offs[a]
            part = data[offs[a]:offs[b]]
            key, at, running = _grams(part, first)
            which, p = of_rows(row, pos, rows[a:b])
            alone = np.zeros(len(part), bool)
            alone[at] = True
            alone[p + first[which]] = False
            spoilt = np.concatenate([[0], np.cumsum(alone)])
            start = np.arange(max(0, len(part) - length + 1))
            of = np.searchsorted(first, start, "right") - 1
            ok = ((start + length <= first[of + 1])
                  & (spoilt[start + length - GRAM + 1] == spoilt[start]))
            start, of = start[ok], of[ok]
            if not len(start):
                continue
            # the first smallest string of a window: its value, then its place
            place = np.arange(len(key), dtype=np.uint64) & _PLACE
            low = _smallest(key & ~_PLACE | place, length - GRAM + 1)[start]
            new = np.ones(len(start), bool)
            new[1:] = (np.diff(start) != 1) | (low[1:] != low[:-1]) | (of[1:] != of[:-1])
            head = np.flatnonzero(new)
            size = np.diff(np.append(head, len(start))) + length - 1
            s = start[head]
            out.add(part, tx.mix(low[head] & ~_PLACE), tx.span_hash(running, s, s + size), s, size,
                    rows[a:b][of[head]], s - first[of[head]])
        return pa.Table.from_batches(out.rows(), _PIECES)

    def merge(table: pa.Table) -> pa.Table:
        texts, parts, places, base = [], [], [], 0
        codec = pa.Codec("zstd", 1)
        for shard, r in enumerate(table.to_pylist()):
            size, count = unpack(r["size"], np.int64), sum(len(p[0]) for p in parts)
            start = np.cumsum(size) - size + base
            base += int(size.sum())
            texts.append(np.frombuffer(codec.decompress(r["text"], int(size.sum())), np.uint8))
            parts.append((unpack(r["name"]), unpack(r["key"]), size, start,
                          np.full(len(size), shard)))
            places.append((unpack(r["piece"], np.int64) + count, unpack(r["row"], np.int64),
                           unpack(r["at"], np.int64)))
        name, key, size, start, shard = (np.concatenate(x) for x in zip(*parts, strict=True))
        piece, row, at = (np.concatenate(x) for x in zip(*places, strict=True))
        _, once, same = np.unique(name, return_index=True, return_inverse=True)
        order = np.argsort(key[once], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        piece, once = rank[same.ravel()[piece]], once[order]
        own, begin, windows = _repeated_runs(
            np.concatenate(texts), np.bincount(piece, minlength=len(once)),
            *(x[once] for x in (key, size, start, shard)), length)
        which, run = of_rows(own, np.arange(len(own)), piece)
        found = (at[which] + begin[run]) << 16 | windows[run]
        return pa.Table.from_batches(by_row(row[which], found, buckets), HITS)

    kept_schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_bytes", pa.int64()),
                             ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                             ("kept", pa.binary())])

    def remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        row, found = _found_once(*findings(repeats))
        rows, once = _texts_once(texts)
        of = np.searchsorted(rows, texts["row"].to_numpy())
        copies = np.bincount(of, weights=pa.compute.list_value_length(texts["doc_ids"]).to_numpy())
        data, offs = tx.text_bytes(once["text"])
        which, run = of_rows(row, found, rows)
        begin = (run >> 16) + offs[which]
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + (run & 0xFFFF) + length - 1, -1)
        copied = np.flatnonzero((copies > 1) & (np.diff(offs) >= length))
        edge[offs[copied]] += 1
        np.add.at(edge, offs[copied + 1], -1)
        gone = np.cumsum(edge)[:-1] > 0
        cut = offs.tolist()
        kept, removed, spans = [], [], []
        for i, j in zip(cut[:-1], cut[1:], strict=True):
            g = gone[i:j]
            removed.append(int(g.sum()))
            spans.append(int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()))
            kept.append(data[i:j][~g].tobytes())
        place = pa.array(of)
        return pa.Table.from_arrays(
            [texts["doc_ids"], *(pa.array(x, t).take(place) for x, t in (
                (np.diff(offs), pa.int64()), (removed, pa.int64()), (spans, pa.int64()),
                (kept, pa.binary())))], schema=kept_schema)

    by_text = texts.mapInArrow(
        keyed, "bucket int, row long, doc_ids array<long>, text string").groupBy("bucket")
    repeated = texts.mapInArrow(sample, PROBES_SQL).groupBy("bucket").applyInArrow(count, HITS_SQL)
    runs = (by_text.cogroup(repeated.groupBy("bucket")).applyInArrow(cut, _PIECES_SQL)
            .groupBy("bucket").applyInArrow(merge, HITS_SQL))
    return by_text.cogroup(runs.groupBy("bucket")).applyInArrow(
        remove, "doc_ids array<long>, n_bytes long, n_removed long, n_spans long, kept binary").select(
        F.explode("doc_ids").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removing repeated strings of 400 bytes."""
    kept = remove_repeated_strings(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
