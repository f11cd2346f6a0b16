"""Frequency-ranked category vocabularies, fitted and applied at scale.

``CategoryVocabulary`` replaces a per-column string indexer.  One pass over the
table counts every (block, value) pair with a map-side partial aggregation,
so a hot value (a shared device, a top ad) collapses to one row per task
before the shuffle.  Indexes are assigned by a distributed global sort
(:func:`ordered_positions`), so the vocabulary of an unbounded column such as
the user id never passes through the driver or a single task.

Index rules: the most frequent value gets 0; equal counts are ordered by the
value's text in ascending code-point (UTF-8 byte) order, so ``'10'`` comes
before ``'2'``.  Null and the empty string are not values.  With ``k``
values in a block, null, empty and unseen values all get index ``k``, and
the output column carries nominal metadata of ``k + 1`` values so that
``OneHotEncoder(dropLast=True)`` gives a block of width ``k``: one slot per
known value and all zeros for the extra bucket.

The fitted model holds the vocabulary as a DataFrame.  Applying it is a
broadcast hash join per block against one shared table, keyed by (block,
value), so the plan broadcasts once.  It holds all values of the blocks with
up to ``broadcastLimit`` values.  Of a larger block (its size is known from the
fit) it has the ``HOT_VALUES`` most frequent ones only, and the rest is looked up
with a shuffle join; that rest holds no hot value by construction, so the join is
free of skew, and the broadcast table does not grow with a user id.

A vocabulary may also hold a ``weight`` for each value.  The lookup then adds
the weight of each category (0 if unknown) beside its index, which is how a
linear model of any width is applied: no task needs all weights.
"""

from __future__ import annotations

import json
import uuid

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickforge.functions.columns import category_text, known_category
from clickforge.operators.ranking import ordered_positions
from clickforge.workspace import ensure_checkpoint_dir, own_folder, remove_own_folder

VOCABULARY_COLUMNS = ["block", "value", "count", "index"]
DEFAULT_BROADCAST_LIMIT = 100_000
# Values of a larger block that would crowd one task of a shuffle join: a rarer value has less than
# this share of the rows.
HOT_VALUES = 4096
# Longer values are looked up by a digest, which bounds the bytes of the broadcast table.
_LONGEST_KEY = 64
# Separator of block name and value in the joint lookup key.
_KEY_SEP = "\u0000"


def nominal_metadata(name: str, num_values: int) -> dict:
    """ML attribute metadata of a nominal column with ``num_values`` values."""
    return {"ml_attr": {"type": "nominal", "num_vals": int(num_values), "name": name}}


def _short_key(value: Column) -> Column:
    """The value, or a digest of a long one behind a NUL."""
    return F.when(F.octet_length(value) <= _LONGEST_KEY, value).otherwise(
        F.concat(F.lit(_KEY_SEP), F.sha2(value, 256)))


def _lookup_text(df: DataFrame, block: str) -> tuple[Column, Column]:
    """The known category of ``block`` as text, and as :func:`_short_key` has it.

    Only text can be empty or long.  Ten lookups share one generated method, which the JVM
    compiles only while it is short, so numbers take the shorter form.
    """
    if isinstance(df.schema[block].dataType, StringType):
        return known_category(block), _short_key(known_category(block))
    return category_text(block), category_text(block)


def count_values(df: DataFrame, blocks: list[str]) -> DataFrame:
    """(block, value, count) for every known value of every block, in one pass."""
    entries = F.array(*[
        F.struct(F.lit(b).alias("block"), known_category(b).alias("value")) for b in blocks])
    exploded = df.select(F.explode(entries).alias("_e")).select("_e.block", "_e.value")
    return (exploded.where(F.col("value").isNotNull())
                    .groupBy("block", "value")
                    .agg(F.count(F.lit(1)).alias("count")))


def rank_values(counts: DataFrame, folder: str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Add each value's index within its block: count descending, then text."""
    ranked, sizes = ordered_positions(counts, ["block"],
                                      [F.col("count").desc(), F.col("value").asc()], "index",
                                      folder=folder)
    return ranked, {g[0]: n for g, n in sizes.items()}


def fit_vocabulary(df: DataFrame, blocks: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Fit the vocabularies of ``blocks`` (columns of ``df``).

    Returns the vocabulary (block, value, count, index), read from a table
    written once under the checkpoint folder, and the size of each block.  A
    block with no known value is an error that names it.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    run = uuid.uuid4().hex
    sorted_folder = own_folder(f"{base}/vocabulary-sorted-{run}")
    folder = f"{base}/vocabulary-{run}"
    ranked, sizes = rank_values(count_values(df, blocks), folder=sorted_folder)
    ranked.select(*VOCABULARY_COLUMNS).write.parquet(folder)
    # The sorted copy was only needed to number the values; this fit made it.
    remove_own_folder(spark, sorted_folder)
    vocab = spark.read.parquet(folder)
    empty = [b for b in blocks if sizes.get(b, 0) == 0]
    if empty:
        raise ValueError(
            f"categorical column(s) {empty} have no non-null, non-empty value to index")
    return vocab, {b: sizes[b] for b in blocks}


class _VocabularyParams(HasInputCols, HasOutputCols):
    broadcastLimit = Param(Params._dummy(), "broadcastLimit",
                           "largest number of values of a block looked up by broadcast join",
                           typeConverter=TypeConverters.toInt)

    weightCols = Param(Params._dummy(), "weightCols",
                       "output columns for the weights of the categories; none by default",
                       typeConverter=TypeConverters.toListString)

    def getBroadcastLimit(self) -> int:
        return self.getOrDefault(self.broadcastLimit)

    def getWeightCols(self) -> list[str]:
        return self.getOrDefault(self.weightCols)


class CategoryVocabulary(Estimator, _VocabularyParams, MLReadable, MLWritable):
    """Estimator that fits a frequency-ranked vocabulary for each input column."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None,
                 broadcastLimit=DEFAULT_BROADCAST_LIMIT):
        super().__init__()
        self._setDefault(broadcastLimit=DEFAULT_BROADCAST_LIMIT, weightCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryVocabularyModel":
        blocks = self.getInputCols()
        missing = [b for b in blocks if b not in dataset.columns]
        if missing:
            raise ValueError(f"CategoryVocabulary: input column(s) {missing} not found")
        vocab, sizes = fit_vocabulary(dataset, blocks)
        model = CategoryVocabularyModel(inputCols=blocks, outputCols=self.getOutputCols(),
                                        broadcastLimit=self.getBroadcastLimit())
        model._attach(vocab, sizes)
        return self._copyValues(model)

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls):
        return DefaultParamsReader(cls)


class CategoryVocabularyModel(Model, _VocabularyParams, MLReadable, MLWritable):
    """Fitted vocabularies; replaces each category by its index (``k`` if unknown)."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None,
                 broadcastLimit=DEFAULT_BROADCAST_LIMIT):
        super().__init__()
        self._setDefault(broadcastLimit=DEFAULT_BROADCAST_LIMIT, weightCols=[])
        self._set(**self._input_kwargs)
        self._vocabulary: DataFrame | None = None
        self._sizes: dict[str, int] = {}

    def _attach(self, vocabulary: DataFrame, sizes: dict[str, int]) -> None:
        self._vocabulary = vocabulary
        self._sizes = dict(sizes)

    def weighted(self, vocabulary: DataFrame, columns: list[str]) -> "CategoryVocabularyModel":
        """The same vocabularies with a ``weight`` for each value, added as ``columns``."""
        model = self.copy()
        model._attach(vocabulary, self._sizes)
        return model._set(weightCols=columns)

    @property
    def vocabulary(self) -> DataFrame:
        """(block, value, count, index) for every known value, and its weight if it has one."""
        if self._vocabulary is None:
            raise ValueError("vocabulary model has no data")
        return self._vocabulary

    @property
    def sizes(self) -> dict[str, int]:
        """Number of known values of each block, in input order."""
        return {b: self._sizes[b] for b in self.getInputCols()}

    def copy(self, extra=None):
        that = super().copy(extra)
        that._attach(self._vocabulary, self._sizes)
        return that

    def _broadcast_values(self, block: str) -> int:
        """How many of the most frequent values of ``block`` are looked up by broadcast join."""
        k, limit = self._sizes[block], self.getBroadcastLimit()
        return k if k <= limit else min(limit, HOT_VALUES)

    def _head(self) -> DataFrame:
        """The values that are looked up by broadcast join, one joint key each.

        All blocks look up this one table through the key ``block + NUL +
        value`` (block names hold no NUL, so keys never collide).  Because the
        key is not a plain column equality, Catalyst infers no per-block
        filter, every block's broadcast side is the same plan, and Spark
        broadcasts it once for all blocks.
        """
        v = self.vocabulary
        for block in self.getInputCols():
            if self._broadcast_values(block) < self._sizes[block]:
                v = v.where((F.col("block") != F.lit(block))
                            | (F.col("index") < F.lit(self._broadcast_values(block))))
        return F.broadcast(v.select(
            F.concat(F.col("block"), F.lit(_KEY_SEP), _short_key(F.col("value"))).alias("_vjoin"),
            F.col("index").alias("_vhead"),
            *([F.col("weight").alias("_vweight")] if self.getWeightCols() else [])))

    def _lookup(self, df: DataFrame, head: DataFrame, block: str, out: str,
                weight_out: str | None) -> DataFrame:
        k = self._sizes[block]
        first = self._broadcast_values(block)
        meta = nominal_metadata(out, k + 1)
        value, short = _lookup_text(df, block)
        df = df.withColumn("_vjoin", F.concat(F.lit(block + _KEY_SEP), short))
        df = df.join(head, on="_vjoin", how="left")
        found, weight = F.col("_vhead"), F.col("_vweight")
        if k > first:
            tail = self.vocabulary.where(
                (F.col("block") == F.lit(block)) & (F.col("index") >= F.lit(first))).select(
                F.col("value").alias("_vtail_key"), F.lit(0).cast("long").alias("_vspread"),
                F.col("index").alias("_vtail"),
                *([F.col("weight").alias("_vtail_weight")] if weight_out else []))
            originals = [F.col(c) for c in df.columns if not c.startswith("_v")]
            need = F.col("_vhead").isNull() & value.isNotNull()
            df = df.withColumns({
                "_vtail_key": F.when(need, value),
                "_vspread": F.when(need, F.lit(0).cast("long")).otherwise(
                    F.xxhash64(*originals)),
            })
            df = df.join(tail, on=["_vtail_key", "_vspread"], how="left")
            found = F.coalesce(F.col("_vhead"), F.col("_vtail"))
            weight = F.coalesce(F.col("_vweight"), F.col("_vtail_weight"))
            df = df.drop("_vtail_key", "_vspread")
        added = {out: F.coalesce(found, F.lit(k)).cast("double").alias(out, metadata=meta)}
        if weight_out:
            added[weight_out] = F.coalesce(weight, F.lit(0.0))
        return df.withColumns(added).drop("_vjoin", "_vhead", "_vtail", "_vweight",
                                          "_vtail_weight")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset
        head = self._head()
        blocks = self.getInputCols()
        weights = self.getWeightCols() or [None] * len(blocks)
        for block, out, weight_out in zip(blocks, self.getOutputCols(), weights, strict=True):
            if block not in df.columns:
                raise ValueError(f"CategoryVocabularyModel: input column {block!r} not found")
            df = self._lookup(df, head, block, out, weight_out)
        return df

    def write(self) -> MLWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls):
        return _VocabularyReader(cls)


class _VocabularyWriter(MLWriter):
    def __init__(self, instance: CategoryVocabularyModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(
            self.instance, path, self.sparkSession,
            extraMetadata={"sizes": json.dumps(self.instance.sizes)})
        self.instance.vocabulary.write.parquet(path.rstrip("/") + "/data")


class _VocabularyReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> CategoryVocabularyModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self.cls()
        instance._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(instance, metadata)
        vocab = self.sparkSession.read.parquet(path.rstrip("/") + "/data")
        instance._attach(vocab, json.loads(metadata["sizes"]))
        return instance
