"""Vectors with one entry per feature slot, for iterative solvers.

A solver over a table of rows needs two kinds of work: passes over the rows that read some
vectors and add up new ones (:meth:`SlotVectors.sweep`), and steps over the slots alone
(:meth:`SlotVectors.each`).  Its state is a set of named vectors.  Two forms do the same:

* :class:`DriverVectors` keeps short vectors on the driver and broadcasts them.
* :class:`RangedVectors` cuts long vectors into ranges of slots that tasks hold.  A task that
  works on rows asks only for the slots its rows use and returns sums for those, so neither a
  task nor the driver ever holds a whole vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.workspace import ensure_checkpoint_dir

# Longest vector that the driver keeps, and the length of a range of a longer one.
RANGE_SLOTS = 1 << 20
# Largest number of doubles (tasks x sums) that the tasks of one step send to the driver; more
# are first added up by other tasks, so that the driver gets each sum once.
_COLLECT_LIMIT = 1 << 16
# Tasks that add up the sums of a step.
_ADDERS = 8
# Partial sums that one task adds up.
_FAN_IN = 64
# Steps after which the state is written to the checkpoint folder.
_STEPS_KEPT = 10


class Part(NamedTuple):
    """Some rows as arrays.

    ``slots`` has a line for each one-hot block (a number beyond all slots: none), ``numbers``
    one for each scalar block; the scalar blocks have the last slots.  The last rows, as many as
    ``own`` is long, also have a value that occurs in no other part; ``own`` is its ascending place
    in ``rare``.
    """

    slots: np.ndarray
    numbers: np.ndarray
    label: np.ndarray
    own: np.ndarray
    rare: np.ndarray


Named = dict[str, np.ndarray]
#: (rows, the vectors asked for) -> (sums for each slot, other sums)
RowWork = Callable[[Part, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: (state, sums for each slot) -> (new state, sums over its slots, a number to take the largest of)
SlotWork = Callable[[Named, np.ndarray], tuple[Named, np.ndarray, float]]


class SlotVectors(Protocol):
    """Named vectors over all slots; states are never changed in place."""

    def start(self):
        """The state of all zeros: ``w``, ``s`` and the ``group`` of each slot."""
        ...

    def sweep(self, state, prepare: Callable[[Named], Named], names: list[str],
              row_work: RowWork, slot_work: SlotWork, sums: int, head: int):
        """Prepare the state, let the rows read ``names``, and work their sums into the state.

        The rows give ``sums`` sums for each slot and ``head`` other ones.  Returns the new
        state, the other sums, the sums over all slots and the largest number.
        """
        ...

    def each(self, state, work: Callable[[Named], tuple[Named, np.ndarray, float]]):
        """Apply ``work`` to the slots: the new state, the sums and the largest number."""
        ...

    def read(self, state, names: list[str], work: Callable[[Part, np.ndarray], object]) -> RDD:
        """What ``work`` makes of each part of the rows and the vectors ``names``."""
        ...

    def table(self, state) -> DataFrame:
        """``slot`` and ``weight`` of the vector ``w``."""
        ...

    def release(self, state) -> None:
        """Forget a state that is no longer needed."""
        ...


def slot_vectors(data: RDD, widths: list[int], range_slots: int | None = None) -> SlotVectors:
    """Vectors for these rows: on the driver up to ``range_slots`` slots, else in ranges.

    ``widths`` has the number of slots of each group.
    """
    limit = range_slots or RANGE_SLOTS
    if sum(widths) <= limit:
        return DriverVectors(data, widths)
    return RangedVectors(data, widths, limit)


def _first_state(widths: list[int], first: int, last: int) -> Named:
    starts = np.cumsum([0, *widths[:-1]])
    # The last group that starts at or before a slot; empty groups before it share its start.
    group = np.searchsorted(starts, np.arange(first, last), "right") - 1
    return {"w": np.zeros(last - first), "s": np.zeros(last - first), "group": group}


class DriverVectors:
    """Vectors that the driver holds."""

    def __init__(self, data: RDD, widths: list[int]):
        self.data, self.widths, self.width = data, widths, sum(widths)

    def start(self) -> Named:
        return _first_state(self.widths, 0, self.width)

    def sweep(self, state, prepare, names, row_work, slot_work, sums, head):
        state = prepare(state)
        sent = self.data.context.broadcast(np.stack([state[name] for name in names]))
        width = self.width

        def add_up(parts: Iterator[Part]) -> Iterator[np.ndarray]:
            total = None
            for part in parts:
                by_slot, others = row_work(part, sent.value)
                both = np.concatenate([by_slot.ravel(), others])
                total = both if total is None else total + both
            if total is not None:
                yield total

        tasks = self.data.mapPartitions(add_up)
        if self.data.getNumPartitions() * (sums * width + head) <= _COLLECT_LIMIT:
            total = np.sum(tasks.collect(), axis=0)
        else:
            pieces = (tasks.flatMap(lambda one: enumerate(np.array_split(one, _ADDERS)))
                      .reduceByKey(np.add, _ADDERS).collect())
            total = np.concatenate([piece for _, piece in sorted(pieces, key=lambda x: x[0])])
        # Each pass has its own copy; the driver would keep them all.
        sent.destroy()
        state, over_slots, peak = slot_work(state, total[:-head].reshape(sums, width))
        return state, total[-head:], over_slots, peak

    def each(self, state, work):
        return work(state)

    def read(self, state, names, work):
        sent = self.data.context.broadcast(np.stack([state[name] for name in names]))
        return self.data.map(lambda part: work(part, sent.value))

    def table(self, state) -> DataFrame:
        spark = SparkSession.active()
        return spark.createDataFrame(pa.table({"slot": np.arange(self.width), "weight": state["w"]}))

    def release(self, state) -> None:
        pass


def _own_partition(key: int) -> int:
    return key


class RangedVectors:
    """Vectors cut into ranges of slots, each a record of an RDD.

    Rows and ranges use one partitioner, so a pass moves only the asked slots and their sums.
    Rows are renumbered once: their slots become places among those that their task uses.
    """

    def __init__(self, data: RDD, widths: list[int], size: int):
        self.widths, self.width, self.size = widths, sum(widths), size
        self.sc = data.context
        ensure_checkpoint_dir(SparkSession.active())
        self.parts = data.getNumPartitions()
        self.ranges = -(-self.width // size)
        self.steps = 0

        width = self.width

        def renumber(index: int, parts: Iterator[Part]) -> Iterator[tuple]:
            held = list(parts)
            used = np.zeros(0, np.int64)
            for p in held:
                slots = np.unique(p.slots)
                used = np.union1d(used, np.append(slots[slots < width],
                                                  np.arange(width - len(p.numbers), width)))
            used = used.astype(np.int64)
            yield index, (used, [p._replace(slots=np.searchsorted(used, p.slots).astype(np.int32))
                                 for p in held])

        self.data = self._placed(data.mapPartitionsWithIndex(renumber)).persist(
            StorageLevel.MEMORY_AND_DISK)
        # The numbering must survive a lost executor, so it isn't computed twice.
        self.data.checkpoint()
        self.data.count()

        def routes(item: tuple) -> Iterator[tuple]:
            index, (used, _) = item
            for k, i, j in _by_range(used, size):
                yield k, (index, (used[i:j] - k * size).astype(np.int32))

        self.routes = self._placed(self.data.flatMap(routes)).persist(StorageLevel.MEMORY_AND_DISK)

    def _placed(self, pairs: RDD) -> RDD:
        return pairs.partitionBy(self.parts, _own_partition)

    def _beside(self, one: RDD, other: RDD, work: Callable[[Iterator], Iterator],
                same_keys: bool = False) -> RDD:
        """Run ``work`` over the records of ``one``, then those of ``other``, of each partition."""
        both = one.union(other)
        if both.getNumPartitions() != self.parts:
            raise RuntimeError("ranges and rows are partitioned differently")
        return both.mapPartitions(work, preservesPartitioning=same_keys)

    def start(self) -> RDD:
        widths, width, size = self.widths, self.width, self.size
        ranges = self.sc.parallelize(range(self.ranges), min(self.ranges, self.parts))
        return self._placed(ranges.map(
            lambda k: (k, _first_state(widths, k * size, min(width, (k + 1) * size)))))

    def _beside_vectors(self, state: RDD, names: list[str], work: Callable[..., Iterator]) -> RDD:
        """Run ``work`` over the rows of each task with the slots they use and the vectors there."""
        size = self.size

        def ask(items: Iterator[tuple]) -> Iterator[tuple]:
            held = {}
            for k, item in items:
                if isinstance(item, dict):
                    held[k] = np.stack([item[name] for name in names])
                else:
                    index, slots = item
                    yield index, (k, held[k][:, slots])

        def use(items: Iterator[tuple]) -> Iterator[tuple]:
            first = next(items, None)
            if first is None:
                return
            index, (used, parts) = first
            vectors = np.zeros((len(names), len(used)))
            for _, (k, values) in items:
                at = int(np.searchsorted(used, k * size))
                vectors[:, at:at + values.shape[1]] = values
            if parts:
                yield from work(index, used, parts, vectors)

        return self._beside(self.data, self._placed(self._beside(state, self.routes, ask)), use)

    def read(self, state, names, work):
        return self._beside_vectors(state, names, lambda index, used, parts, vectors: (
            work(part, vectors) for part in parts))

    def sweep(self, state, prepare, names, row_work, slot_work, sums, head):
        size = self.size
        ready = state.mapValues(prepare)

        def add_up(index: int, used: np.ndarray, parts: list[Part],
                   vectors: np.ndarray) -> Iterator[tuple]:
            by_slot, others = (sum(x) for x in zip(*(row_work(p, vectors) for p in parts),
                                                   strict=True))
            for k, i, j in _by_range(used, size):
                yield (k, index), ((used[i:j] - k * size).astype(np.int32), by_slot[:, i:j], others)
                others = 0.0
            if not len(used):  # rows without any entry still count in the other sums
                yield (0, index), (np.zeros(0, np.int32), by_slot, others)

        partial = self._beside_vectors(ready, names, add_up)
        tasks = self.parts
        while tasks > _FAN_IN:
            tasks = -(-tasks // _FAN_IN)
            partial = (partial.map(lambda x: ((x[0][0], x[0][1] // _FAN_IN), x[1]))
                       .groupByKey(self.parts).mapValues(_joined))
        gathered = self._placed(partial.map(lambda x: (x[0][0], x[1])))

        def finish(items: Iterator[tuple]) -> Iterator[tuple]:
            held, by_slot, others = {}, {}, {}
            for k, item in items:
                if isinstance(item, dict):
                    held[k] = item
                    by_slot[k], others[k] = np.zeros((sums, len(item["w"]))), np.zeros(head)
                else:
                    slots, values, more = item
                    by_slot[k][:, slots] += values
                    others[k] += more
            for k, item in held.items():
                new, total, peak = slot_work(item, by_slot[k])
                yield k, {**new, "_total": np.concatenate([others[k], total]), "_peak": peak}

        state, total, peak = self._settled(
            self._beside(ready, gathered, finish, same_keys=True))
        return state, total[:head], total[head:], peak

    def each(self, state, work):
        def step(item: Named) -> Named:
            new, total, peak = work({k: v for k, v in item.items() if k[0] != "_"})
            return {**new, "_total": total, "_peak": peak}

        return self._settled(state.mapValues(step))

    def _settled(self, state: RDD) -> tuple[RDD, np.ndarray, float]:
        """Compute the state and keep it; the sums and the largest number over all ranges."""
        state.persist(StorageLevel.MEMORY_AND_DISK)
        self.steps += 1
        if self.steps % _STEPS_KEPT == 0:
            state.checkpoint()
        total, peak = state.map(lambda x: (x[1]["_total"], x[1]["_peak"])).treeReduce(
            lambda a, b: (a[0] + b[0], max(a[1], b[1])))
        return state, total, peak

    def table(self, state) -> DataFrame:
        size = self.size
        rows = state.map(lambda x: (x[0] * size, x[1]["w"].tolist()))
        ranges = SparkSession.active().createDataFrame(rows, "first long, weights array<double>")
        return ranges.select("first", F.posexplode("weights").alias("place", "weight")).select(
            (F.col("first") + F.col("place")).alias("slot"), "weight")

    def release(self, state) -> None:
        state.unpersist()


def _by_range(slots: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """(range, start, end) of the ascending slots that lie in each range."""
    keys, first = np.unique(slots // size, return_index=True)
    yield from zip(keys.tolist(), first.tolist(), [*first[1:].tolist(), len(slots)], strict=True)


def _joined(items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partial sums of one range added up."""
    slots, values, others = zip(*items, strict=True)
    used, place = np.unique(np.concatenate(slots), return_inverse=True)
    total = np.stack([np.bincount(place, weights=row, minlength=len(used))
                      for row in np.concatenate(values, axis=1)])
    return used, total, sum(others)
