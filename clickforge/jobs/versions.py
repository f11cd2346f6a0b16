"""Configuration-driven training, saving, loading and scoring of model versions.

A model version (``model_versions``) names its training table, its saved
model path and its solver settings; ``feature_roles`` gives its feature
roles.  Training saves the fitted feature stages and classifier as one
pipeline under the version's path (see :mod:`clickforge.plans.persistence`),
and scoring loads that pipeline and never refits.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.jobs import common
from clickforge.operators.stages import LinearScore
from clickforge.plans import features as feat
from clickforge.plans import persistence, training
from clickforge.plans.spec import check_roles, role_rows
from clickforge.sources import tables

_log = logging.getLogger(__name__)

SUMMARY_SCHEMA = ("model_version string, model_path string, train_rows bigint, "
                  "width int, objective double")


def train_version(spark: SparkSession, folder: str, name: str,
                  source: str | DataFrame | None = None,
                  model_path: str | None = None) -> tuple[training.Trained, str]:
    """Fit version ``name`` and save it; returns the fit and the path.

    ``source`` and ``model_path`` replace the version's own table and path.
    """
    common.start(spark)
    cfg = common.version(spark, folder, name)
    spec = common.spec(spark, folder, name)
    spec.require_valid()
    source = cfg.train_table if source is None else source
    rows = common.training_table(spark, folder, source, spec)
    trained = training.train(rows, spec, cfg.settings())
    path = common.model_location(spark, folder, model_path or cfg.model_path)
    persistence.save_model(spark, trained.model, path, info={
        "model_version": name, "train_rows": trained.fit.rows, "width": trained.width,
        "objective": trained.fit.objective,
        "source": source if isinstance(source, str) else "table"})
    return trained, path


def _coefficients(spark, trained, spec) -> DataFrame:
    return training.described_coefficients(spark, trained.model, spec)


def train_click_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train v1 from the raw CSV lines, save it, and list its coefficients."""
    trained, _ = train_version(spark, folder, "v1")
    return _coefficients(spark, trained, common.spec(spark, folder, "v1"))


def train_model_version(spark: SparkSession, folder: str, name: str = "v1") -> DataFrame:
    """Train any configured version, save it, and list its coefficients."""
    trained, _ = train_version(spark, folder, name)
    coefs = _coefficients(spark, trained, common.spec(spark, folder, name))
    return coefs.select(F.lit(name).alias("model_version"), "slot", "block", "value",
                        "coefficient")


def train_from_source(spark: SparkSession, folder: str, source: str | DataFrame,
                      model_path: str = "models/from_source") -> DataFrame:
    """Train v1 from any table or CSV folder, save it under its own path, list its coefficients."""
    trained, _ = train_version(spark, folder, "v1", source, model_path)
    return _coefficients(spark, trained, common.spec(spark, folder, "v1"))


def _usable_rows(spark: SparkSession, folder: str, cfg: common.VersionConfig) -> int | None:
    """Training rows of a version that could not be trained; null if they cannot be read."""
    try:
        rows = common.source_table(spark, folder, cfg.train_table)
        return (rows if cfg.train_table == "train_csv_lines"
                else training.binary_rows(rows, "label")).count()
    except Exception:
        _log.exception("cannot read the training table of version %s", cfg.model_version)
        return None


def train_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Train every configured version; one summary row each, written to a table.

    The versions are fitted side by side.  A version that fails is reported
    with null width and objective and does not stop the others.
    """
    common.start(spark)

    def one(cfg):
        def task():
            try:
                trained, _ = train_version(spark, folder, cfg.model_version)
                return (cfg.model_version, cfg.model_path, trained.fit.rows, trained.width,
                        trained.fit.objective)
            except Exception:  # a broken version must not stop the others
                _log.exception("version %s failed", cfg.model_version)
                return (cfg.model_version, cfg.model_path, _usable_rows(spark, folder, cfg),
                        None, None)
        return task

    out = common.in_parallel([one(cfg) for cfg in common.versions(spark, folder)])
    summary = spark.createDataFrame(out, SUMMARY_SCHEMA)
    target = common.model_location(spark, folder, "summaries/train_all_versions")
    summary.coalesce(1).write.mode("append").parquet(target)
    return summary


def role_spec_check(spark: SparkSession, folder: str, name: str = "v1") -> DataFrame:
    """Every problem of a version's roles against its training table's schema and data."""
    cfg = common.version(spark, folder, name)
    rows = role_rows(tables.feature_roles(spark, folder), name)
    table = common.source_table(spark, folder, cfg.train_table)
    problems = check_roles(rows, table) if rows else [(None, "label", "no_label")]
    return spark.createDataFrame(
        [(name, c, r, p) for c, r, p in problems],
        "model_version string, column_name string, role string, problem string")


def saved_v1(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved v1 model of this folder; an error if none has been saved."""
    cfg = common.version(spark, folder, "v1")
    return persistence.load_model(spark, common.model_location(spark, folder, cfg.model_path))


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request with the loaded v1 model: probability and predicted class."""
    common.start(spark)
    model = saved_v1(spark, folder)
    scored = training.score(model, tables.requests(spark, folder), keep=["request_id"])
    return scored.select("request_id", "probability", "prediction")


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save v1 twice to its path, reload it, and compare the scores bit for bit.

    The first scores are written to a table with their requests.  A new
    session loads the model and scores that table, so every request row is
    compared with itself, repeated request ids included.
    """
    trained, path = train_version(spark, folder, "v1")
    persistence.save_model(spark, trained.model, path, info={"model_version": "v1"})
    requests = tables.requests(spark, folder)
    before = training.score(trained.model, requests, keep=requests.columns).withColumnRenamed(
        "probability", "probability_before").drop("margin", "prediction")
    scored = common.model_location(spark, folder, f"tables/scored/{persistence.new_run_id()}")
    before.write.parquet(scored)
    fresh = spark.newSession()
    after = training.score(persistence.load_model(fresh, path), fresh.read.parquet(scored), keep=["request_id", "probability_before"])
    return after.select("request_id", "probability_before",
                        F.col("probability").alias("probability_after"),
                        F.coalesce(F.col("probability_before") == F.col("probability"),
                                   F.lit(False)).alias("equal"))


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Train v1 from its CSV lines, save it as the current model and list the saves.

    Each row is one committed save at the v1 path; the newest is the model
    that loading returns.
    """
    _, path = train_version(spark, folder, "v1")
    return persistence.commit_log(spark, path)


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the current v1 model and list its stages."""
    model = saved_v1(spark, folder)
    rows = []
    for i, st in enumerate(model.stages):
        detail = ""
        if hasattr(st, "sizes"):
            detail = json.dumps(st.sizes)
        elif isinstance(st, LinearScore):
            detail = json.dumps({"intercept": st.getIntercept(),
                                 **dict(zip(st.getInputCols(), st.getWeights(), strict=True))})
        elif st.hasParam("inputCols") and st.isDefined(st.getParam("inputCols")):
            detail = json.dumps(st.getOrDefault(st.getParam("inputCols")))
        rows.append((i, type(st).__name__, st.uid, detail))
    return spark.createDataFrame(rows, "position int, stage string, uid string, detail string")


def model_vocabulary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabularies held by the saved v1 model: block, value, index."""
    vocab = feat.vocabulary_stage(saved_v1(spark, folder))
    return vocab.vocabulary.select("block", "value", "index")


def model_means_export(spark: SparkSession, folder: str) -> DataFrame:
    """Fill values held by the saved v1 model for its numeric and log columns."""
    spec = common.spec(spark, folder, "v1")
    imputer = feat.imputer_stage(saved_v1(spark, folder))
    surrogates = imputer.surrogateDF
    names = ([(feat.double_col(c), c) for c in spec.numeric]
             + [(feat.log_col(c), c) for c in spec.log_numeric])
    return surrogates.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(col).alias("fill_value"))
        for col, name in names])).alias("_e")).select("_e.*")
