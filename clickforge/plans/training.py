"""Fit, score and inspect the L2-regularised logistic click model.

The model minimises, over the training rows,

    mean(ln(1 + e^m) - y * m) + (reg_param / 2) * |w|^2,   m = w.x + b,

with the penalty on w in the original feature scale and none on b.  The
distributed Newton solver of :mod:`clickforge.operators.logistic` solves it
to a gradient of ``gtol`` within ``max_iter`` outer iterations.

The weight of a category is stored beside it in the vocabulary, so a row is
scored by the lookups that find its categories.  Neither fitting nor scoring
holds all weights in one place, whatever the width of the feature vector.

The objective and its gradient are recomputed at the fitted point with
DataFrame aggregations (:func:`objective_and_gradient`), so a fit can be
shown to have reached the optimum.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.columns import is_binary_label
from clickforge.operators.logistic import COMMON_VALUES, Block, LogisticFit, train_logistic
from clickforge.operators.stages import LinearScore
from clickforge.plans import features as feat
from clickforge.plans.spec import FeatureSpec
from clickforge.workspace import ensure_checkpoint_dir, join_path


@dataclass(frozen=True)
class SolverSettings:
    """Settings of the logistic regression solver."""

    max_iter: int = 100
    reg_param: float = 0.001
    standardization: bool = False
    gtol: float = 1e-7
    # Longest solver vector that the driver keeps; the default suits a driver of a few GB.
    range_slots: int | None = None
    # Values of the widest category that every task needs; rarer ones are fitted beside their rows.
    common_values: int = COMMON_VALUES


@dataclass
class Trained:
    """A fitted pipeline and what the solver reported."""

    model: PipelineModel
    fit: LogisticFit
    width: int


def checked_labels(df: DataFrame, label: str) -> DataFrame:
    """Fail the job, when the label is read, on a null label or one other than 0/1."""
    bad = F.raise_error(F.concat(
        F.lit(f"label column {label!r} must be 0 or 1, found "),
        F.coalesce(F.col(label).cast("string"), F.lit("null"))))
    return df.withColumn(label, F.when(is_binary_label(label), F.col(label).cast("double"))
                         .otherwise(bad))


def binary_rows(df: DataFrame, label: str) -> DataFrame:
    """Rows whose label is exactly 0.0 or 1.0; other rows are left out.

    A plain IN predicate (null and NaN fail it), so the Parquet scan can skip
    row groups with it.
    """
    return df.where(F.col(label).isin(0.0, 1.0))


def train(df: DataFrame, spec: FeatureSpec, settings: SolverSettings = SolverSettings(),
          **feature_kwargs) -> Trained:
    """Fit feature stages and classifier on ``df``.

    ``df`` must already hold only usable labels (see :func:`checked_labels`
    and :func:`binary_rows`).
    """
    features = feat.fit_features(df, spec, assemble=False, **feature_kwargs)
    return fit_classifier(features, df, spec, settings)


def _vector_blocks(spec: FeatureSpec, sizes: dict[str, int]) -> list[Block]:
    """The blocks of the feature vector with the columns that feed them."""
    return ([Block(feat.index_col(b), sizes[b], True) for b in spec.one_hot_blocks]
            + [Block(c, 1, False) for c in feat.scalar_columns(spec)])


def fit_classifier(features: PipelineModel, df: DataFrame, spec: FeatureSpec,
                   settings: SolverSettings) -> Trained:
    """Fit only the classifier on top of already fitted feature stages."""
    if settings.standardization:
        raise ValueError("a penalty on standardised coefficients is not supported")
    vocab = feat.vocabulary_stage(features)
    blocks = _vector_blocks(spec, vocab.sizes if vocab else {})
    # Every solver pass runs one task per partition: a small input read as a couple of file
    # splits is spread over all cores (large inputs have more splits than cores).  The raw rows
    # are counted and moved, as they need no join yet.  Parts come in multiples of the cores, so that
    # no core waits at the end of a pass.
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < cores:
        df = df.repartition(cores)
    fit = train_logistic(features.transform(df), blocks, spec.label, settings.reg_param,
                         settings.max_iter, settings.gtol, settings.range_slots,
                         settings.common_values, -(-splits // cores) * cores)
    return Trained(_scoring_pipeline(features, spec, fit), fit, sum(b.width for b in blocks))


def _scoring_pipeline(features: PipelineModel, spec: FeatureSpec, fit: LogisticFit) -> PipelineModel:
    """The feature stages with the weights in their vocabulary, and the final score."""
    spark = fit.weights.sparkSession
    vocab = feat.vocabulary_stage(features)
    sizes = vocab.sizes if vocab else {}
    first_scalar = sum(sizes.values())
    scalars = {slot: weight for slot, weight in
               fit.weights.where(F.col("slot") >= first_scalar).collect()}
    stages = list(features.stages)
    terms = []
    if vocab:
        folder = join_path(ensure_checkpoint_dir(spark), f"weights-{uuid.uuid4().hex}")
        (vocab.vocabulary.drop("weight")
         .withColumn("slot", feat.slot_of_value(spec, sizes))
         .join(fit.weights, "slot", "left").drop("slot").fillna(0.0, ["weight"])
         .write.parquet(folder))
        terms = [feat.weight_col(b) for b in spec.one_hot_blocks]
        stages[stages.index(vocab)] = vocab.weighted(spark.read.parquet(folder), terms)
    columns = feat.scalar_columns(spec)
    stages.append(LinearScore(
        termCols=terms, inputCols=columns, intercept=fit.intercept,
        weights=[scalars[first_scalar + i] for i in range(len(columns))]))
    return PipelineModel(stages=stages)


def score_stage(model: PipelineModel) -> LinearScore:
    st = model.stages[-1]
    if not isinstance(st, LinearScore):
        raise ValueError("pipeline does not end with a linear score")
    return st


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` with margin, probability (positive class) and prediction.

    ``keep`` lists the input columns to carry along (all by default).
    """
    keep = list(df.columns) if keep is None else keep
    return model.transform(df).select(*keep, "margin", "probability", "prediction")


def described_coefficients(spark: SparkSession, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """slot, block, value, coefficient; the intercept is slot -1, block 'intercept'."""
    vocab, last = feat.vocabulary_stage(model), score_stage(model)
    first = sum(vocab.sizes.values()) if vocab else 0
    scalars = [(first + i, block, None, weight) for i, ((block, _), weight) in
               enumerate(zip(spec.scalar_blocks, last.getWeights(), strict=True))]
    rows = spark.createDataFrame([*scalars, (-1, "intercept", None, last.getIntercept())],
                                 "slot long, block string, value string, coefficient double")
    if vocab:
        rows = vocab.vocabulary.select(
            feat.slot_of_value(spec, vocab.sizes).alias("slot"), "block", "value",
            F.col("weight").alias("coefficient")).unionByName(rows)
    return rows.withColumn("slot", F.col("slot").cast(feat.slot_type(first + len(scalars))))


def coefficient_table(spark: SparkSession, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """(slot, coefficient) for every slot, plus slot -1 for the intercept."""
    return described_coefficients(spark, model, spec).select("slot", "coefficient")


def _softplus(m):
    return F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))


def row_loss(margin: str, label: str):
    """Log loss of a row, ln(1 + e^m) - y m, finite for every margin."""
    return _softplus(F.col(margin)) - F.col(label) * F.col(margin)


def objective_and_gradient(spark: SparkSession, model: PipelineModel, df: DataFrame,
                           spec: FeatureSpec, reg_param: float) -> dict:
    """Penalised mean objective and the largest |gradient| component at the model.

    Distributed: margins come from scoring, the per-slot gradient sums from
    exploding the entries of each row and summing by slot.
    """
    vocab = feat.vocabulary_stage(model)
    blocks = _vector_blocks(spec, vocab.sizes if vocab else {})
    scored = model.transform(df).withColumn("_y", F.col(spec.label)).withColumn(
        "_r", F.col("probability") - F.col("_y"))
    totals = scored.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(row_loss("margin", "_y")).alias("loss"),
                        F.sum("_r").alias("r")).first()
    n = int(totals["n"])
    entries, first = [], 0
    for b in blocks:
        place = F.when(F.col(b.column) < b.width, F.col(b.column)) if b.one_hot else F.lit(0)
        entries.append(F.struct(
            (F.lit(first) + place).cast("long").alias("slot"),
            (F.col("_r") * (F.lit(1.0) if b.one_hot else F.col(b.column))).alias("g")))
        first += b.width
    grads = (scored.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
             .where("slot is not null").groupBy("slot").agg((F.sum("g") / F.lit(n)).alias("g")))
    coefs = coefficient_table(spark, model, spec).where(F.col("slot") >= 0)
    largest, squares = (coefs.join(grads, on="slot", how="left").agg(
        F.max(F.abs(F.coalesce(F.col("g"), F.lit(0.0)) + F.lit(reg_param) * F.col("coefficient"))),
        F.sum(F.col("coefficient") * F.col("coefficient"))).first())
    return {"rows": n, "width": first,
            "objective": float(totals["loss"]) / n + 0.5 * reg_param * (squares or 0.0),
            "max_abs_gradient": max(largest or 0.0, abs(float(totals["r"]) / n))}
