"""Distributed truncated-Newton solver for L2-regularised logistic regression.

Objective, over n rows with labels y in {0, 1}:

    f(w, b) = (1/n) sum(ln(1 + e^m) - y m) + (reg / 2) |w|^2,   m = w.x + b

The intercept b is not penalised.  Each outer iteration solves the Newton
system H s = -g approximately with conjugate gradients, then backtracks
along s until the objective drops enough (Armijo).  The preconditioner is
an exact solve for the intercept, the scalar slots and the most frequent
values of each block, with one direction for all other values of a block, plus
the Hessian diagonal for those others.  A rare value hardly moves the loss
beyond its penalty, so the badly conditioned directions lie among the frequent
ones, the numbers, and whole blocks shifted against the intercept.  That system
is scaled first, as a number may be 1e11 where others are 1.  The inner solve is never
more accurate than the stopping tolerance needs.  Convergence is quadratic
near the optimum, so the fit reaches a gradient of ``gtol`` (max-norm) in a
handful of outer iterations, even when features differ in scale by orders
of magnitude, which slows a quasi-Newton method down.

A category with very many values, such as a user id, is not part of that search.
A row has one of its values, so the best weight of a value, given all other
weights, depends on the rows with that value only.  These rows are brought
together once; each pass then finds the weights where the rows are, and the
search minimises the objective over the other weights.  Its Newton systems are
the exact ones of that smaller problem.  The most frequent values take part in
the search, as their rows are spread over all tasks.

The training rows are packed once into a few large arrays per task and
cached.  The solver's vectors have one entry for each slot of the search
and are kept by :mod:`clickforge.operators.slot_vectors`: a short one
on the driver, a long one as ranges of slots held by the tasks, so there is
no limit to the width.  The iterations below only see sums over the slots.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.slot_vectors import Part, SlotVectors, slot_vectors
from clickforge.workspace import ensure_checkpoint_dir, join_path, ship_package

_log = logging.getLogger(__name__)

# Largest relative residual accepted from the inner conjugate-gradient solve.
_FORCING_CAP = 0.1

# Values of the widest category whose weights take part in the search.  A rarer value has less
# than this share of the rows, so its rows fit in one part.
COMMON_VALUES = 1024
# Most frequent values of each category that the preconditioner solves for exactly.
_LEADING_VALUES = 24
# Rare values whose part of that system is summed up at a time.
_RARE_VALUES = 4096
# Rows packed together.
_PART_ROWS = 1 << 18

PACKED_SCHEMA = "slots binary, numbers binary, label binary, own binary, rare binary"
_PACKED = pa.schema([(name, pa.binary()) for name in Part._fields])


@dataclass(frozen=True)
class Block:
    """Consecutive slots fed by one column.

    A one-hot block has ``width`` slots and its column holds an index (``width`` or more:
    no slot); a scalar block has one slot and its column holds the value.
    """

    column: str
    width: int
    one_hot: bool


@dataclass(frozen=True)
class Layout:
    """The slots of the search: all blocks, but only ``common`` values of block ``wide``."""

    blocks: list[Block]
    wide: int | None
    common: int

    @classmethod
    def of(cls, blocks: list[Block], reg: float, common: int = COMMON_VALUES) -> Layout:
        """Leave the rarer values of the widest category out of the search.

        Without a penalty the best weight of a value can be infinite, so all take part.
        """
        if any(b.one_hot for b in blocks[sum(b.one_hot for b in blocks):]):
            raise ValueError("one-hot blocks come before scalar ones")
        wide = max((i for i, b in enumerate(blocks) if b.one_hot),
                   key=lambda i: blocks[i].width, default=None)
        if wide is None or reg <= 0 or blocks[wide].width <= common:
            wide = None
        return cls(blocks, wide, common)

    @property
    def widths(self) -> list[int]:
        return [self.common if i == self.wide else b.width for i, b in enumerate(self.blocks)]

    @property
    def group_widths(self) -> list[int]:
        """The slots cut into groups: a slot each for the most frequent values, then the others."""
        return [n for width in self.widths for n in (
            *[1] * min(width, _LEADING_VALUES), max(0, width - _LEADING_VALUES)) if n]

    def all_slots(self, weights: DataFrame) -> DataFrame:
        """Weights of the search by their slot in the whole feature vector."""
        if self.wide is None:
            return weights
        end = sum(self.widths[:self.wide + 1])
        left_out = self.blocks[self.wide].width - self.common
        return weights.withColumn("slot", F.col("slot") + F.when(
            F.col("slot") >= end, F.lit(left_out)).otherwise(F.lit(0)))


def pack(df: DataFrame, layout: Layout, label_col: str, partitions: int | None = None,
         part_rows: int = _PART_ROWS) -> DataFrame:
    """All rows as arrays, one packed row for each part of about ``part_rows`` rows.

    Rows with the same rarer value of the wide block come into one part.
    """
    blocks, wide, common = layout.blocks, layout.wide, layout.common
    widths, width = layout.widths, sum(layout.widths)
    one_hot = sum(b.one_hot for b in blocks)
    starts = np.cumsum([0, *widths])
    slot_type = _slot_type(widths)
    first_rare = int(starts[wide]) + common if wide is not None else 0

    def packed(rows: pa.Table) -> pa.RecordBatch:
        columns = [rows.column(i).to_numpy() for i in range(len(blocks) + 1)]
        slots = np.empty((one_hot, len(rows)), slot_type)
        for i in range(one_hot):
            slots[i] = np.where(columns[i] < widths[i], starts[i] + columns[i], width)
        numbers = np.array(columns[one_hot:-1], "<f8").reshape(-1, len(rows))
        values = rows.column("rare").to_numpy()
        rare, own = np.unique(values[values >= 0], return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
            slots, numbers, columns[-1].astype("<f8"), own.astype("<i4"),
            (first_rare - common + rare).astype("<i8"))], schema=_PACKED)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= part_rows:
                rows = pa.Table.from_batches(held)
                values = rows.column("rare").to_numpy()
                # The rows of the last value may go on in the next batch.
                end = int(np.searchsorted(values, values[-1])) if values[-1] >= 0 else size
                if end:
                    yield packed(rows.slice(0, end))
                held, size = rows.slice(end).to_batches(), size - end
        if size:
            yield packed(pa.Table.from_batches(held))

    columns = [F.col(b.column).cast("long" if b.one_hot else "double").alias(f"c{i}")
               for i, b in enumerate(blocks)]
    df = df.select(*columns, F.col(label_col).cast("double").alias("y"))
    if wide is None:
        df = df.withColumn("rare", F.lit(-1).cast("long"))
    else:
        # Negative numbers spread the other rows over all tasks.
        value = F.col(f"c{wide}")
        df = (df.withColumn("rare", F.when((value >= common) & (value < blocks[wide].width), value)
                            .otherwise(-1 - F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40))))
              .repartition(partitions or df.sparkSession.sparkContext.defaultParallelism, "rare")
              .sortWithinPartitions("rare"))
    return df.mapInArrow(parts, PACKED_SCHEMA)


def _slot_type(widths: list[int]) -> str:
    """Slots take four bytes each where they fit."""
    return "<i4" if sum(widths) < (1 << 31) - 1 else "<i8"


def unpacked(packed: DataFrame, layout: Layout) -> RDD:
    """The packed rows as tuples of numpy arrays, the state that an iterative solver caches."""
    types = (_slot_type(layout.widths), "<f8", "<f8", "<i4", "<i8")
    one_hot = sum(b.one_hot for b in layout.blocks)
    scalars = len(layout.blocks) - one_hot

    def arrays(row) -> Part:
        part = Part(*(np.frombuffer(x, t).copy() for x, t in zip(row, types, strict=True)))
        rows = len(part.label)
        return part._replace(slots=part.slots.reshape(one_hot, rows),
                             numbers=part.numbers.reshape(scalars, rows))

    return packed.rdd.map(arrays)


@dataclass
class LogisticFit:
    """The fitted weights (``slot``, ``weight``) and what the solver reported.

    A slot without a row has the weight 0 and may be missing.
    """

    weights: DataFrame
    intercept: float
    objective: float
    max_abs_gradient: float
    iterations: int
    rows: int


def _along(part: Part, vector: np.ndarray) -> np.ndarray:
    """The product of each row with a vector over the slots."""
    scalars = vector[len(vector) - len(part.numbers):]
    ended, product = np.append(vector, 0.0), np.zeros(part.numbers.shape[1])
    for slots in part.slots:
        product += ended.take(slots)
    return product + scalars @ part.numbers


def _by_slot(part: Part, rows: np.ndarray, width: int, power: int = 1) -> np.ndarray:
    """For each slot, the sum over all rows of their number times the slot's value to ``power``."""
    sums = np.bincount(part.slots.ravel(), weights=np.tile(rows, len(part.slots)),
                       minlength=width + 1)[:width]
    sums[width - len(part.numbers):] = part.numbers ** power @ rows
    return sums


def _probability(m: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-m))


def own_weights(part: Part, m: np.ndarray, penalty: float) -> np.ndarray:
    """The best weight of each value in ``part.rare``, given the rows' margins without it.

    Newton's method for all values at once, each kept between bounds that close in on its root.
    """
    size, own = len(part.rare), part.own
    m, y = m[len(m) - len(own):], part.label[len(m) - len(own):]
    u = np.zeros(size)
    high = np.bincount(own, minlength=size) / penalty
    low, last = -high, 2 * high
    for _ in range(200 if size else 0):
        p = _probability(m + u[own])
        slope = np.bincount(own, weights=p - y, minlength=size) + penalty * u
        curve = np.bincount(own, weights=p * (1.0 - p), minlength=size) + penalty
        low, high = np.where(slope <= 0, u, low), np.where(slope >= 0, u, high)
        new = u - slope / curve
        step = np.abs(new - u)
        # Steps that don't get shorter, or leave the bounds, give way to halving.
        halve = (step > 1e-7) & ((step > last / 2) | (new < low) | (new > high))
        new = np.where(halve, (low + high) / 2, new)
        last, u = np.abs(new - u), new
        # The error after a step is below the square of the step.
        if step.max() <= 1e-7:
            break
    return u


def _margins(part: Part, w: np.ndarray, b: float, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The margin of each row, and the weights of the part's rarer values."""
    m = _along(part, w) + b
    u = own_weights(part, m, penalty)
    m[len(m) - len(part.own):] += u[part.own]
    return m, u


def _between_groups(part: Part, group: np.ndarray, k: int, d: np.ndarray, penalty: float) -> np.ndarray:
    """The Hessian between the groups of slots and the intercept, the last of ``k``, for the part's rows.

    ``group`` has the group of each slot, ``d`` the curvature of each row.  The weights of the
    rarer values follow every move.
    """
    # The numbers have the last groups before the intercept; k stands for no slot.
    of_slot = np.append(group, k).astype(np.int64)
    groups = [of_slot.take(slots) for slots in part.slots]
    numbers = np.concatenate([part.numbers, np.ones((1, len(d)))])
    first = k - len(numbers)
    total = np.zeros((k + 1, k + 1))
    for i, one in enumerate(groups):
        for other in groups[:i]:
            both = np.bincount(one * (k + 1) + other, weights=d,
                               minlength=(k + 1) ** 2).reshape(k + 1, k + 1)
            total += both + both.T
        total[np.arange(k + 1), np.arange(k + 1)] += np.bincount(one, weights=d, minlength=k + 1)
        for at, number in enumerate(numbers, first):
            sums = np.bincount(one, weights=d * number, minlength=k + 1)
            total[at] += sums
            total[:, at] += sums
    total[first:k, first:k] += (numbers * d) @ numbers.T
    total = total[:k, :k]
    last = len(d) - len(part.own)
    for start in range(0, len(part.rare), _RARE_VALUES):
        size = min(_RARE_VALUES, len(part.rare) - start)
        i, j = np.searchsorted(part.own, [start, start + size])
        own, rows = part.own[i:j].astype(np.int64) - start, slice(last + i, last + j)
        shared = np.zeros(size * (k + 1))
        for one in groups:
            shared += np.bincount(own * (k + 1) + one[rows], weights=d[rows], minlength=len(shared))
        shared = shared.reshape(size, k + 1)
        for at, number in enumerate(numbers, first):
            shared[:, at] += np.bincount(own, weights=(d * number)[rows], minlength=size)
        shared = shared[:, :k] / np.sqrt(shared[:, k - 1:k] + penalty)
        total -= shared.T @ shared
    return total


class _Newton:
    """The steps of the solver, each one pass over the rows or over the slots."""

    def __init__(self, vectors: SlotVectors, group_widths: list[int], rows: int, reg: float):
        self.vectors, self.rows, self.reg, self.k = vectors, rows, reg, len(group_widths) + 1
        self.single = np.array(group_widths) == 1

    def evaluate(self, state, b: float, step: float):
        """Move by ``step`` times the direction ``s``; objective and gradient there.

        Returns the new state with its gradient ``g`` and Hessian diagonal, and the sums that
        the next Newton system needs.
        """
        k, reg, n, single = self.k, self.reg, self.rows, self.single

        def move(x: dict) -> dict:
            return {"w": x["w"] + step * x["s"], "group": x["group"]}

        def row_work(part: Part, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            m, u = _margins(part, vectors[0], b, n * reg)
            p = _probability(m)
            r, d = p - part.label, p * (1.0 - p)
            width = vectors.shape[1]
            sums = np.stack([_by_slot(part, r, width), _by_slot(part, d, width, 2)])
            loss = (np.logaddexp(0.0, m) - part.label * m).sum() + 0.5 * n * reg * (u @ u)
            coarse = _between_groups(part, vectors[1], k, d, n * reg)
            return sums, np.concatenate([[r.sum(), loss], coarse.ravel()])

        def slot_work(x: dict, sums: np.ndarray) -> tuple[dict, np.ndarray, float]:
            g = sums[0] / n + reg * x["w"]
            diagonal = sums[1] / n + reg
            # A slot that no row uses has no curvature without a penalty, and no gradient.
            diagonal[diagonal <= 0] = 1.0
            # A group of one slot is solved for exactly.
            diagonal[single[x["group"]]] = np.inf
            zero = np.zeros_like(g)
            out = {**x, "g": g, "diagonal": diagonal, "s": zero, "r": -g, "d": zero}
            size = np.bincount(x["group"], minlength=k - 1)
            return (out, np.concatenate([[x["w"] @ x["w"], g @ g, g @ (g / diagonal)],
                                         np.bincount(x["group"], weights=-g, minlength=k - 1), size]),
                    float(np.abs(g).max(initial=0.0)))

        state, head, sums, peak = self.vectors.sweep(state, move, ["w", "group"], row_work, slot_work,
                                                     2, 2 + k * k)
        coarse = head[2:].reshape(k, k) / n
        coarse[np.arange(k - 1), np.arange(k - 1)] += reg * sums[2 + k:]
        gb = head[0] / n
        return _Point(state, b, head[1] / n + 0.5 * reg * sums[0], gb, sums[1] + gb * gb,
                      max(peak, abs(gb)), coarse, sums[2], sums[3:2 + k])

    def direct(self, shift: np.ndarray, beta: float):
        """The next search direction: preconditioned residual plus ``beta`` times the last one."""
        return lambda x: {**x, "d": x["r"] / x["diagonal"] + shift[x["group"]] + beta * x["d"]}

    def multiply(self, state, b: float, prepare, db: float):
        """Hessian times the direction (``d``, ``db``)."""
        reg, n = self.reg, self.rows

        def row_work(part: Part, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            m, u = _margins(part, vectors[0], b, n * reg)
            p = _probability(m)
            d = p * (1.0 - p)
            along = _along(part, vectors[1]) + db
            if len(u):
                # The weights of the rarer values follow the direction.
                own, last = part.own, len(m) - len(part.own)
                follow = (np.bincount(own, weights=(d * along)[last:])
                          / (np.bincount(own, weights=d[last:]) + n * reg))
                along[last:] -= follow[own]
            return _by_slot(part, d * along, vectors.shape[1])[None], np.array([d @ along])

        def slot_work(x: dict, sums: np.ndarray) -> tuple[dict, np.ndarray, float]:
            h = sums[0] / n + reg * x["d"]
            return {**x, "h": h}, np.array([x["d"] @ h]), 0.0

        state, head, sums, _ = self.vectors.sweep(state, prepare, ["w", "d"], row_work, slot_work, 1, 1)
        return state, head[0] / n, sums[0]

    def advance(self, state, alpha: float):
        """Add ``alpha`` directions to the solution ``s`` and update the residual."""
        k = self.k

        def work(x: dict) -> tuple[dict, np.ndarray, float]:
            s, r = x["s"] + alpha * x["d"], x["r"] - alpha * x["h"]
            return ({**x, "s": s, "r": r}, np.concatenate([
                [x["g"] @ s, r @ r, r @ (r / x["diagonal"])],
                np.bincount(x["group"], weights=r, minlength=k - 1)]), 0.0)

        state, sums, _ = self.vectors.each(state, work)
        return state, sums[0], sums[1], sums[2], sums[3:]


@dataclass
class _Point:
    """A point of the search with what is known there."""

    state: object
    b: float
    objective: float
    gb: float
    gradient_square: float
    gradient_peak: float
    coarse: np.ndarray
    scaled_square: float
    group_sums: np.ndarray


def _inverse(coarse: np.ndarray) -> np.ndarray:
    """The inverse of the system between groups, without directions that leave the loss as it is."""
    scale = np.sqrt(np.maximum(np.diag(coarse), 0.0))
    scale = np.divide(1.0, scale, out=np.zeros_like(scale), where=scale > 0)
    values, directions = np.linalg.eigh(scale[:, None] * coarse * scale)
    kept = values > 1e-13 * values[-1]
    directions = scale[:, None] * directions[:, kept]
    return directions / values[kept] @ directions.T


def _newton_step(newton: _Newton, at: _Point, gtol: float, cg_max: int):
    """Solve H s = -g by preconditioned conjugate gradients; (state with s, s_b, slope)."""
    norm = math.sqrt(at.gradient_square)
    # Superlinear convergence, but never more accurate than the stopping tolerance needs.
    eta = max(min(_FORCING_CAP, math.sqrt(norm)), 0.3 * gtol / norm)
    state, sb, slope = at.state, 0.0, 0.0
    rb, db, beta, rz = -at.gb, 0.0, 0.0, 0.0
    scaled, group_sums = at.scaled_square, at.group_sums
    inverse = _inverse(at.coarse)
    for turn in range(cg_max):
        shift = inverse @ np.append(group_sums, rb)
        zb = shift[-1]
        last, rz = rz, scaled + float(group_sums @ shift[:-1]) + rb * zb
        beta = rz / last if turn else 0.0
        db = zb + beta * db
        following, hb, curved = newton.multiply(state, at.b, newton.direct(shift[:-1], beta), db)
        curved += db * hb
        if curved <= 0 and turn:
            newton.vectors.release(following)
            break
        # Without curvature along the first direction, try that direction itself.
        alpha = rz / curved if curved > 0 else 1.0
        advanced, slope, square, scaled, group_sums = newton.advance(following, alpha)
        newton.vectors.release(following)
        if turn:
            newton.vectors.release(state)
        state = advanced
        sb += alpha * db
        rb -= alpha * hb
        if curved <= 0 or math.sqrt(square + rb * rb) <= eta * norm:
            break
    return state, sb, slope + at.gb * sb


def _rare_weights(vectors: SlotVectors, at: _Point, penalty: float) -> DataFrame:
    """``slot`` and ``weight`` of the values that did not take part in the search."""
    b = at.b

    def weights(part: Part, w: np.ndarray) -> tuple[list, list]:
        return part.rare.tolist(), _margins(part, w[0], b, penalty)[1].tolist()

    spark = SparkSession.active()
    parts = spark.createDataFrame(vectors.read(at.state, ["w"], weights),
                                  "slot array<long>, weight array<double>")
    folder = join_path(ensure_checkpoint_dir(spark), f"rare-weights-{uuid.uuid4().hex}")
    (parts.select(F.explode(F.arrays_zip("slot", "weight")).alias("one")).select("one.*")
     .write.parquet(folder))
    return spark.read.parquet(folder)


def fit_logistic(data: RDD, layout: Layout, reg: float, max_iter: int = 100,
                 gtol: float = 1e-8, cg_max: int = 250, range_slots: int | None = None) -> LogisticFit:
    """Minimise the objective; ``data`` comes from :func:`unpacked` (cache it first).

    Vectors of more than ``range_slots`` slots are spread over the tasks.
    """
    vectors = slot_vectors(data, layout.group_widths, range_slots)
    n, positives = data.aggregate(
        (0, 0), lambda sums, part: (sums[0] + len(part.label), sums[1] + int(part.label.sum())),
        lambda one, other: (one[0] + other[0], one[1] + other[1]))
    if n == 0:
        raise ValueError("no training rows")
    state = vectors.start()
    if positives in (0, n):
        # One class only: the infimum is reached at w = 0 and b = -inf or +inf.
        return LogisticFit(layout.all_slots(vectors.table(state)), math.copysign(math.inf, positives / n - 0.5),
                           0.0, 0.0, 0, n)
    newton = _Newton(vectors, layout.group_widths, n, reg)
    at = newton.evaluate(state, math.log(positives / (n - positives)), 0.0)
    turns = 0
    while turns < max_iter and at.gradient_peak > gtol:
        turns += 1
        state, sb, slope = _newton_step(newton, at, gtol, cg_max)
        step, better = 1.0, None
        for _ in range(30):
            trial = newton.evaluate(state, at.b + step * sb, step)
            drop = trial.objective - at.objective
            if drop <= 1e-4 * step * slope or abs(drop) <= 1e-15 * max(1.0, abs(at.objective)):
                better = trial
                break
            vectors.release(trial.state)
            step *= 0.5
        _log.debug("newton %d: |g|max=%.3e step=%.3g", turns, at.gradient_peak, step)
        vectors.release(state)
        if better is None:
            break
        vectors.release(at.state)
        at = better
    weights = layout.all_slots(vectors.table(at.state))
    if layout.wide is not None:
        weights = weights.unionByName(_rare_weights(vectors, at, n * reg))
    return LogisticFit(weights, float(at.b), float(at.objective), float(at.gradient_peak), turns, n)


def train_logistic(df: DataFrame, blocks: list[Block], label_col: str, reg: float,
                   max_iter: int = 100, gtol: float = 1e-8, range_slots: int | None = None,
                   common_values: int = COMMON_VALUES, partitions: int | None = None) -> LogisticFit:
    """Pack, cache, fit and release."""
    ship_package(df.sparkSession)
    layout = Layout.of(blocks, reg, common_values)
    data = unpacked(pack(df, layout, label_col, partitions), layout).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_logistic(data, layout, reg, max_iter, gtol, range_slots=range_slots)
    finally:
        data.unpersist()
