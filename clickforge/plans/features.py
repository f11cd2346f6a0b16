"""Expand a :class:`FeatureSpec` into ML stages, and describe the fitted vector.

The stages, in order:

1. ``PresenceFlags``, ``ToDouble`` and ``LogScale`` projections;
2. Spark's ``Imputer`` with the mean over present values (null and NaN are
   missing), applied after the log, so values <= -1 are filled as missing;
3. ``CrossText`` for each cross (text of both members, null spelled out);
4. ``CategoryVocabulary`` over the categorical columns and crosses;
5. Spark's ``OneHotEncoder`` (one slot per known value, all zeros otherwise);
6. Spark's ``VectorAssembler`` into one sparse ``features`` vector.

Everything is a projection or a join except the two fits (vocabulary and
means), each one aggregate pass.  Widths are known right after the
vocabulary fit, so :func:`block_widths` sizes the model before any solver
runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, ImputerModel, OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.stages import CrossText, LogScale, PresenceFlags, ToDouble
from clickforge.operators.vocabulary import (
    DEFAULT_BROADCAST_LIMIT,
    CategoryVocabulary,
    CategoryVocabularyModel,
)
from clickforge.plans.spec import FeatureSpec

FEATURES_COL = "features"


def index_col(block: str) -> str:
    return f"{block}__index"


def weight_col(block: str) -> str:
    return f"{block}__weight"


def onehot_col(block: str) -> str:
    return f"{block}__onehot"


def present_col(col: str) -> str:
    return f"{col}__present"


def double_col(col: str) -> str:
    return f"{col}__double"


def log_col(col: str) -> str:
    return f"{col}__log"


def filled_col(col: str, kind: str) -> str:
    return f"{col}__log_filled" if kind == "log_numeric" else f"{col}__filled"


def cross_stages(spec: FeatureSpec) -> list:
    return [CrossText(inputCols=[c.left, c.right], outputCol=c.name) for c in spec.crosses]


def category_stages(spec: FeatureSpec, blocks: list[str] | None = None,
                    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                    encode: bool = True) -> list:
    """Vocabulary (and, with ``encode``, one-hot) stages for the given blocks."""
    blocks = spec.one_hot_blocks if blocks is None else blocks
    if not blocks:
        return []
    stages: list = [CategoryVocabulary(inputCols=blocks,
                                       outputCols=[index_col(b) for b in blocks],
                                       broadcastLimit=broadcast_limit)]
    if encode:
        stages.append(OneHotEncoder(inputCols=[index_col(b) for b in blocks],
                                    outputCols=[onehot_col(b) for b in blocks],
                                    dropLast=True, handleInvalid="error"))
    return stages


def numeric_stages(spec: FeatureSpec) -> list:
    """Presence flags, casts, logs and the mean fill, in that order."""
    stages: list = []
    if spec.presence:
        stages.append(PresenceFlags(inputCols=list(spec.presence),
                                    outputCols=[present_col(c) for c in spec.presence]))
    impute_in, impute_out = [], []
    if spec.numeric:
        stages.append(ToDouble(inputCols=list(spec.numeric),
                               outputCols=[double_col(c) for c in spec.numeric]))
        impute_in += [double_col(c) for c in spec.numeric]
        impute_out += [filled_col(c, "numeric") for c in spec.numeric]
    if spec.log_numeric:
        stages.append(LogScale(inputCols=list(spec.log_numeric),
                               outputCols=[log_col(c) for c in spec.log_numeric]))
        impute_in += [log_col(c) for c in spec.log_numeric]
        impute_out += [filled_col(c, "log_numeric") for c in spec.log_numeric]
    if impute_in:
        stages.append(Imputer(inputCols=impute_in, outputCols=impute_out, strategy="mean"))
    return stages


def scalar_columns(spec: FeatureSpec) -> list[str]:
    """Columns of the scalar blocks, in vector order."""
    return ([present_col(c) for c in spec.presence]
            + [filled_col(c, "numeric") for c in spec.numeric]
            + [filled_col(c, "log_numeric") for c in spec.log_numeric])


def assembled_columns(spec: FeatureSpec) -> list[str]:
    """Assembler inputs, in vector order."""
    return [onehot_col(b) for b in spec.one_hot_blocks] + scalar_columns(spec)


def feature_stages(spec: FeatureSpec, features_col: str = FEATURES_COL,
                   broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, assemble: bool = True) -> list:
    """Unfitted stages that turn raw rows into the feature vector.

    Without ``assemble`` they stop at the category indexes and filled numbers, from which the
    classifier is trained: a vector column needs a description of every slot on the driver.
    """
    spec.require_valid()
    assembled = assembled_columns(spec)
    if not assembled:
        raise ValueError("feature spec has no feature column")
    # The numbers come first, so that the pass for their means runs through no lookup join.
    stages = [*numeric_stages(spec), *cross_stages(spec),
              *category_stages(spec, broadcast_limit=broadcast_limit, encode=assemble)]
    if assemble:
        stages.append(VectorAssembler(inputCols=assembled, outputCol=features_col,
                                      handleInvalid="error"))
    return stages


def fit_features(df: DataFrame, spec: FeatureSpec, **kwargs) -> PipelineModel:
    """Fit the feature stages on the training rows."""
    return Pipeline(stages=feature_stages(spec, **kwargs)).fit(df)


def vocabulary_stage(model: PipelineModel) -> CategoryVocabularyModel | None:
    for st in _flat_stages(model):
        if isinstance(st, CategoryVocabularyModel):
            return st
    return None


def imputer_stage(model: PipelineModel) -> ImputerModel | None:
    for st in _flat_stages(model):
        if isinstance(st, ImputerModel):
            return st
    return None


def _flat_stages(model):
    for st in getattr(model, "stages", []):
        if isinstance(st, PipelineModel):
            yield from _flat_stages(st)
        else:
            yield st


def block_widths_list(spec: FeatureSpec, sizes: dict[str, int]) -> list[tuple[str, int, int, str]]:
    """(block, width, offset, kind) for every block, in vector order."""
    out, offset = [], 0
    for b in spec.one_hot_blocks:
        out.append((b, int(sizes[b]), offset, "one_hot"))
        offset += int(sizes[b])
    for col, kind in spec.scalar_blocks:
        out.append((col, 1, offset, kind))
        offset += 1
    return out


def vector_width(spec: FeatureSpec, sizes: dict[str, int]) -> int:
    return sum(w for _, w, _, _ in block_widths_list(spec, sizes))


def block_widths(spark: SparkSession, spec: FeatureSpec, sizes: dict[str, int]) -> DataFrame:
    """One row per block: block, width, offset."""
    rows = [(b, w, o) for b, w, o, _ in block_widths_list(spec, sizes)]
    return spark.createDataFrame(rows, "block string, width int, offset int")


def slot_of_value(spec: FeatureSpec, sizes: dict[str, int]):
    """Slot of a vocabulary row: the offset of its ``block`` plus its ``index``."""
    offsets = F.create_map(*[F.lit(x) for b, _, off, kind in block_widths_list(spec, sizes)
                             if kind == "one_hot" for x in (b, off)])
    return (offsets[F.col("block")] + F.col("index")).cast("long")


def slot_type(width: int) -> str:
    """Slots are ints unless the vector is too wide for them."""
    return "int" if width < 1 << 31 else "long"


def vector_layout(spark: SparkSession, spec: FeatureSpec,
                  vocab: CategoryVocabularyModel | None) -> DataFrame:
    """One row per slot: slot, block, value, kind.

    One-hot slots come from the distributed vocabulary (slot = block offset +
    index); the scalar slots are appended after them.
    """
    sizes = vocab.sizes if vocab is not None else {}
    widths = block_widths_list(spec, sizes)
    scalars = spark.createDataFrame(
        [(o, b, None, k) for b, _, o, k in widths if k != "one_hot"],
        "slot int, block string, value string, kind string")
    if vocab is None:
        return scalars
    onehot = vocab.vocabulary.select(
        slot_of_value(spec, sizes).cast(slot_type(vector_width(spec, sizes))).alias("slot"),
        F.col("block"), F.col("value"), F.lit("one_hot").alias("kind"))
    return onehot.unionByName(scalars)


def sparse_entries(df: DataFrame, features_col: str = FEATURES_COL,
                   keep: list[str] | None = None) -> DataFrame:
    """Explode a vector column into (keep..., slot, value) rows of non-zero slots.

    Works on the vector's own storage (indices and values of a sparse vector,
    or the values of a dense one) without densifying.
    """
    keep = keep or []
    v = F.unwrap_udt(F.col(features_col))
    pairs = F.when(
        v["type"] == F.lit(0),
        F.transform(v["indices"], lambda i, j: F.struct(i.alias("i"), v["values"][j].alias("x"))),
    ).otherwise(
        F.transform(v["values"], lambda x, i: F.struct(i.alias("i"), x.alias("x"))))
    out = df.select(*keep, F.explode(pairs).alias("_e"))
    return (out.select(*keep, F.col("_e.i").cast("int").alias("slot"),
                       F.col("_e.x").alias("value"))
               .where(F.col("value") != F.lit(0.0)))
