"""Language identification by the nearest centroid.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and normalised.  Each
language has a few centroids, found by clustering its texts, so that a language with
several kinds of text is not reduced to their mean.  The language of the centroid with the
largest cosine wins; a text that is far from all texts of that centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import text as tx
from clickforge.workspace import ship_package

UNKNOWN = "und"
#: Length of a vector.
DIMENSIONS = 4096
#: Texts for each language, about, that its centroids are fitted on.
SAMPLE = 1000
#: Centroids for each language.
CENTROIDS = 3

_LETTER = np.full(256, 32, np.uint32)  # A-Z as a-z, other ASCII characters as spaces
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed trigrams, one row for each text of a block."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, DIMENSIONS), np.float32)
    c = _LETTER[data]
    gram = (c[:-2] << np.uint32(16)) + (c[1:-1] << np.uint32(8)) + c[2:]
    slot = (gram * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    of = np.repeat(np.arange(n), np.diff(offsets))
    ok = (of[:-2] == of[2:]) & (gram != 0x202020)
    counts = np.bincount((of[:-2] * DIMENSIONS + slot)[ok], minlength=n * DIMENSIONS)
    return counts.reshape(n, DIMENSIONS).astype(np.float32)


def _vectors(column: pa.Array, weight: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Normalised vectors and trigram numbers of the texts, a few hundred at a time."""
    data, offs = tx.text_bytes(column)
    for a, b in tx.blocks(offs, texts=512):
        counts = trigram_counts(data[offs[a]:offs[b]], offs[a:b + 1] - offs[a])
        v = np.sqrt(counts) * weight
        yield (v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9),
               counts.sum(axis=1))


def _expected(size: np.ndarray) -> np.ndarray:
    """How near texts of so many trigrams come to their centroid, relative to long ones."""
    return np.sqrt(size / (size + 300))


def _cluster(v: np.ndarray, k: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centroids on the unit sphere, and the cosine below which a text is foreign to each."""
    picked = [0]
    while len(picked) < min(k, len(v)):  # the text farthest from those picked so far
        picked.append(int((v @ v[picked].T).max(axis=1).argmin()))
    c = v[picked]
    for _ in range(rounds):
        near = (v @ c.T).argmax(axis=1)
        c = np.stack([v[near == i].sum(axis=0) if (near == i).any() else c[i]
                      for i in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
    near = (v @ c.T).argmax(axis=1)
    cosine = (v * c[near]).sum(axis=1)
    typical = [np.median(cosine[near == i]) if (near == i).any() else 1.0 for i in range(len(c))]
    return c, np.asarray(typical)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


@dataclass
class LanguageModel:
    """Centroids of the languages, to be applied with ``predict``."""

    weight: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray  # smallest cosine that is accepted, by centroid

    def predict(self, docs: DataFrame, *keep: str) -> DataFrame:
        """Adds ``lang_pred``, ``score`` (the cosine) and ``accepted`` to the columns ``keep``.

        ``lang_pred`` is ``und`` and the score 0 if the text is null or has no letter, or if no
        language has been learnt.  A text without three characters in a row is not accepted.
        Repeated rows get equal results.
        """
        judged = self._judged(docs, keep)
        return judged.select(*self._columns(judged, keep), "lang_pred", "score", "accepted")

    def known(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` in a learnt language, with all their columns."""
        judged = self._judged(docs, docs.columns).where("accepted")
        return judged.select(*self._columns(judged, docs.columns))

    @staticmethod
    def _columns(judged: DataFrame, names: Sequence[str]) -> list[Column]:
        return [judged[f"kept_{i}"].alias(name) for i, name in enumerate(names)]

    def _judged(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` as ``kept_0``, ``kept_1`` and so on, whatever they are called."""
        names = [f"kept_{i}" for i in range(len(keep))]
        kept = docs.select(*[docs[c].alias(n) for c, n in zip(keep, names, strict=True)],
                           F.when(_has_letter(), F.col("text")).alias("judged"))
        if not self.languages:
            return kept.select(*names, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                               F.lit(False).alias("accepted"))
        shared = docs.sparkSession.sparkContext.broadcast(self)
        schema = kept.drop("judged").schema.add("lang_pred", "string").add("score", "double")

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m = shared.value
            known = np.asarray([*m.languages, UNKNOWN], object)
            for batch in batches:
                texts = batch["judged"]
                parts = [(near.argmax(axis=1), near.max(axis=1), _expected(size)) for near, size in
                         ((v @ m.centroids.T, size) for v, size in _vectors(texts, m.weight))]
                if not parts:
                    continue
                which, score, expected = (np.concatenate(x) for x in zip(*parts, strict=True))
                none = texts.is_null().to_numpy(zero_copy_only=False)
                accepted = ~none & (score > 0) & (score >= m.least[which] * expected)
                which, score = np.where(none, len(m.languages), which), np.where(none, 0, score)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in names), pa.array(known[which], pa.string()),
                     pa.array(np.clip(score, 0, 1).astype(np.float64)), pa.array(accepted)],
                    [*names, "lang_pred", "score", "accepted"])

        return kept.mapInArrow(classify, schema.add("accepted", "boolean"))


def fit_languages(spark: SparkSession, docs: DataFrame, sample: int = SAMPLE,
                  centroids: int = CENTROIDS, reach: float = 0.3) -> LanguageModel:
    """Learn the languages named in ``lang`` from ``text``.

    Document frequencies cover all texts.  The centroids are fitted on about ``sample``
    different texts of each language, chosen by a hash of the text, or on all if there are fewer.
    A text is accepted if its cosine is at least ``reach`` times the usual one of its centroid for
    texts of its length.  Rows with a null in ``lang`` or without a letter are ignored; if none are
    left, the model knows no language.
    """
    ship_package(spark)
    rows = docs.select("text", "lang").where(F.col("lang").isNotNull() & _has_letter())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            total[-1] += len(batch)
            for v, _ in _vectors(batch["text"], np.ones(DIMENSIONS, np.float32)):
                total[:-1] += (v > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)],
                                         ["slot", "n"])

    sums = dict(rows.mapInArrow(frequencies, "slot long, n long").groupBy("slot")
                .agg(F.sum("n")).collect())
    if not sums.get(DIMENSIONS):
        return LanguageModel(np.zeros(DIMENSIONS, np.float32), [],
                             np.zeros((0, DIMENSIONS), np.float32), np.zeros(0))
    found = np.array([sums[i] for i in range(DIMENSIONS)], np.float64)
    weight = np.log((1 + sums[DIMENSIONS]) / (1 + found)).astype(np.float32) + np.float32(0.01)

    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("size"))
    chosen = (rows.join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("size") < sample * (1 << 30))
              .select("lang", "text").distinct())

    def cluster(table: pa.Table) -> pa.Table:
        v = np.concatenate([v for v, _ in _vectors(table["text"], weight)])
        c, typical = _cluster(v, centroids)
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(c), pa.string()),
                         "centroid": pa.array(list(c.astype(np.float32)), pa.list_(pa.float32())),
                         "least": pa.array(typical * reach, pa.float64())})

    fitted = (chosen.groupBy("lang")
              .applyInArrow(cluster, "lang string, centroid array<float>, least double")
              .orderBy("lang").collect())
    return LanguageModel(weight, [r[0] for r in fitted], np.array([r[1] for r in fitted], np.float32),
                         np.array([r[2] for r in fitted]))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(spark, docs.where(~_held_out()))
    return model.predict(docs, "doc_id").select("doc_id", _held_out().alias("held_out"),
                                                "lang_pred", "score", "accepted")
