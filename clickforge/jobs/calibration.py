"""Correcting a saved model's probabilities by the clicks that followed.

A click model that ranks well can still be too high or too low, and bids need true rates.  The
correction is the never-decreasing function of the probability that fits the observed labels best
(isotonic regression).  It is saved beside the model, so later requests get it without a new fit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.jobs import common
from clickforge.jobs.served import with_click_label
from clickforge.jobs.versions import saved_v1
from clickforge.plans import persistence, training
from clickforge.sources import tables
from clickforge.workspace import ensure_checkpoint_dir

FIT_DAY = "2026-11-15"
CALIBRATION_PATH = "models/v1-calibration"


def fit_calibration(scored: DataFrame) -> PipelineModel:
    """The correction learnt from ``probability`` and ``label`` of some rows.

    Rows are first reduced to one for each probability, weighted by its count.  Tasks then pool
    neighbours that are out of order, so Spark's driver sees only the steps of the function, whose
    number grows far more slowly than the rows.  Without any row there is nothing to learn: an error.
    """
    points = scored.groupBy("probability").agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    if points.isEmpty():
        raise ValueError("no labelled scores to calibrate with")
    steps = IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="weight",
                               predictionCol="calibrated_probability").fit(points)
    return PipelineModel(stages=[steps])


def calibrate_scores(spark: SparkSession, folder: str, fit_day: str = FIT_DAY) -> DataFrame:
    """Every request with the saved v1 model's probability and its corrected one.

    The correction is learnt from the requests of ``fit_day`` and their clicks, then saved.
    Between two learnt probabilities it is linear; outside them it keeps the nearest value.
    """
    common.start(spark)
    ensure_checkpoint_dir(spark)
    labelled = with_click_label(tables.requests(spark, folder),
                                tables.read_table(spark, folder, "request_clicks"))
    scored = training.score(saved_v1(spark, folder), labelled,
                            keep=["request_id", "event_ts", "label"]).drop("margin", "prediction").checkpoint()
    place = common.model_location(spark, folder, CALIBRATION_PATH)
    persistence.save_model(spark, fit_calibration(common.split_by_day(scored, fit_day, fit_day)),
                           place, info={"fit_day": fit_day})
    return apply_calibration(spark, folder, scored)


def apply_calibration(spark: SparkSession, folder: str, scored: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` to scores of the v1 model by the saved correction."""
    place = common.model_location(spark, folder, CALIBRATION_PATH)
    return persistence.load_model(spark, place).transform(scored)
