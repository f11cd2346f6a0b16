"""Saveable ML stages that apply the column functions.

Each stage is a plain projection: it adds (or renames) columns with native
Spark expressions and never triggers a job.  All of them save only their
parameters, so a fitted pipeline that contains them can be written with
``PipelineModel.write()`` and read back with ``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.functions import columns as C


def _require_columns(df: DataFrame, names, stage: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{stage}: input column(s) {missing} not found in {df.columns}")


def _paired(inputs, outputs, stage: str):
    inputs, outputs = list(inputs or []), list(outputs or [])
    if len(inputs) != len(outputs):
        raise ValueError(
            f"{stage}: {len(inputs)} input column(s) but {len(outputs)} output column(s)")
    return list(zip(inputs, outputs))


def _apply_pairs(df: DataFrame, pairs, fn) -> DataFrame:
    """Add fn(input) as output for each pair.

    Independent pairs go into one ``withColumns`` projection.  When a pair
    reads the output of an earlier pair, the pairs are applied in turn so the
    later one sees the earlier result.
    """
    outputs = set()
    chained = False
    for src, _ in pairs:
        if src in outputs:
            chained = True
        outputs.add(_)
    if not chained:
        return df.withColumns({dst: fn(src) for src, dst in pairs})
    for src, dst in pairs:
        df = df.withColumn(dst, fn(src))
    return df


class CrossText(Transformer, HasInputCols, HasOutputCol,
                DefaultParamsReadable, DefaultParamsWritable):
    """Crosses two columns into one text category (see :func:`cross_text`)."""

    separator = Param(Params._dummy(), "separator",
                      "text between the two values; empty by default",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=None, separator=""):
        super().__init__()
        self._setDefault(separator="")
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCols=None, outputCol=None, separator=""):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols() if self.isDefined(self.inputCols) else []
        if len(cols) != 2:
            raise ValueError(f"CrossText needs exactly two input columns, got {cols}")
        _require_columns(dataset, cols, "CrossText")
        out = self.getOutputCol()
        return dataset.withColumn(
            out, C.cross_text(cols[0], cols[1], self.getOrDefault(self.separator)))


class PresenceFlags(Transformer, HasInputCols, HasOutputCols,
                    DefaultParamsReadable, DefaultParamsWritable):
    """Adds a 1.0/0.0 presence flag for each input column."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = _paired(self.getInputCols(), self.getOutputCols(), "PresenceFlags")
        _require_columns(dataset, [s for s, _ in pairs if s not in {d for _, d in pairs}],
                         "PresenceFlags")
        return _apply_pairs(dataset, pairs, C.presence_flag)


class LogScale(Transformer, HasInputCols, HasOutputCols,
               DefaultParamsReadable, DefaultParamsWritable):
    """Adds ln(x + 1) for each numeric input column."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = _paired(self.getInputCols(), self.getOutputCols(), "LogScale")
        produced = {d for _, d in pairs}
        raw = [s for s, _ in pairs if s not in produced]
        _require_columns(dataset, raw, "LogScale")
        for name in raw:
            dtype = dataset.schema[name].dataType
            if not isinstance(dtype, T.NumericType):
                raise TypeError(f"LogScale: column {name} is {dtype.simpleString()}, not numeric")
        return _apply_pairs(dataset, pairs, C.log_plus_one)


class ToDouble(Transformer, HasInputCols, HasOutputCols,
               DefaultParamsReadable, DefaultParamsWritable):
    """Casts numeric columns to double so that a mean fill is never truncated."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = _paired(self.getInputCols(), self.getOutputCols(), "ToDouble")
        _require_columns(dataset, [s for s, _ in pairs], "ToDouble")
        for name, _ in pairs:
            dtype = dataset.schema[name].dataType
            if not isinstance(dtype, T.NumericType):
                raise TypeError(f"ToDouble: column {name} is {dtype.simpleString()}, not numeric")
        return _apply_pairs(dataset, pairs, lambda c: dataset[c].cast("double"))


class EmptyToNull(Transformer, HasInputCols, HasOutputCols,
                  DefaultParamsReadable, DefaultParamsWritable):
    """Turns exact empty strings into null so that they count as missing."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = _paired(self.getInputCols(), self.getOutputCols(), "EmptyToNull")
        _require_columns(dataset, [s for s, _ in pairs], "EmptyToNull")
        return _apply_pairs(dataset, pairs, C.empty_to_null)


class LinearScore(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the margin, probability and predicted class of a binary linear model.

    The margin is the intercept plus ``termCols``, columns that are already weighted, plus
    ``inputCols`` times ``weights``.  The predicted class is 1.0 where the probability is above
    one half.
    """

    termCols = Param(Params._dummy(), "termCols", "columns that are added as they are",
                     typeConverter=TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "weight of each input column",
                    typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "added to every margin",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, termCols=None, inputCols=None, weights=None, intercept=0.0):
        super().__init__()
        self._setDefault(termCols=[], inputCols=[], weights=[], intercept=0.0)
        self._set(**self._input_kwargs)

    def getWeights(self) -> list[float]:
        return self.getOrDefault(self.weights)

    def getIntercept(self) -> float:
        return self.getOrDefault(self.intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = self.getOrDefault(self.termCols)
        _require_columns(dataset, [*terms, *self.getInputCols()], "LinearScore")
        margin = F.lit(self.getIntercept())
        for name in terms:
            margin = margin + F.col(name)
        for name, weight in zip(self.getInputCols(), self.getWeights(), strict=True):
            margin = margin + F.col(name) * F.lit(weight)
        scored = dataset.withColumn("margin", margin)
        scored = scored.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


class RenameColumn(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Renames a column, replacing any column that already has the target name.

    The target is dropped first, so the renamed column keeps the source's
    place among the others.  Renaming a column to its own name changes
    nothing; a missing source is an error and removes nothing.
    """

    inputCol = Param(Params._dummy(), "inputCol", "column to rename",
                     typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "new name of the column",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol="input", outputCol="output"):
        super().__init__()
        self._setDefault(inputCol="input", outputCol="output")
        self._set(**self._input_kwargs)

    def getInputCol(self) -> str:
        return self.getOrDefault(self.inputCol)

    def getOutputCol(self) -> str:
        return self.getOrDefault(self.outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return rename_overwrite(dataset, self.getInputCol(), self.getOutputCol())


def rename_overwrite(df: DataFrame, source: str, target: str) -> DataFrame:
    """DataFrame form of :class:`RenameColumn`."""
    if source not in df.columns:
        raise ValueError(f"rename: source column {source!r} not found in {df.columns}")
    if source == target:
        return df
    return df.select([df[c].alias(target) if c == source else df[c]
                      for c in df.columns if c != target])
