"""Jobs that fit the v1 click model on the impression log and inspect it."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.jobs import common
from clickforge.operators.metrics import auc_summary, binned_auc, exact_auc
from clickforge.plans import features as feat
from clickforge.plans import training
from clickforge.sources import tables


def logreg_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of every slot of the v1 model; slot -1 is the intercept."""
    trained = common.fit_v1_on_impressions(spark, folder)
    return training.coefficient_table(spark, trained.model, common.spec(spark, folder, "v1"))


def logreg_score(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, click probability and predicted class of every training row."""
    trained = common.fit_v1_on_impressions(spark, folder)
    rows = common.training_impressions(spark, folder)
    return training.score(trained.model, rows, keep=["imp_id", "label"])


def training_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the v1 model on its own training rows."""
    trained = common.fit_v1_on_impressions(spark, folder)
    scored = training.score(trained.model, common.training_impressions(spark, folder),
                            keep=["label"])
    auc, positives, negatives = auc_summary(scored)
    return spark.createDataFrame([(positives + negatives, positives, auc)],
                                 "rows bigint, positives bigint, auc double")


def approx_training_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Training ROC AUC from scores rounded to a fine grid, within a proven error."""
    trained = common.fit_v1_on_impressions(spark, folder)
    scored = training.score(trained.model, common.training_impressions(spark, folder),
                            keep=["label"])
    counts = scored.agg(F.count(F.lit(1)).alias("rows"),
                        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("pos")).first()
    bins = 100_000
    auc, bound = binned_auc(scored, bins=bins)
    while auc is not None and bound > 0.005 and bins < 10 ** 8:
        bins *= 10
        auc, bound = binned_auc(scored, bins=bins)
    if auc is not None and bound > 0.005:  # many clicks and non-clicks share single scores
        auc = exact_auc(scored)
    return spark.createDataFrame([(int(counts["rows"]), int(counts["pos"] or 0), auc)],
                                 "rows bigint, positives bigint, approx_auc double")


def fit_optimality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Objective and largest gradient component at the fitted v1 model."""
    cfg = common.version(spark, folder, "v1")
    spec = common.spec(spark, folder, "v1")
    trained = common.fit_v1_on_impressions(spark, folder)
    check = training.objective_and_gradient(
        spark, trained.model, common.training_impressions(spark, folder), spec, cfg.reg_param)
    return spark.createDataFrame(
        [(check["rows"], check["width"], check["objective"], check["max_abs_gradient"])],
        "rows bigint, width int, objective double, max_abs_gradient double")


def top_coefficients(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The slots with the largest absolute coefficients and what they stand for."""
    spec = common.spec(spark, folder, "v1")
    trained = common.fit_v1_on_impressions(spark, folder)
    described = training.described_coefficients(spark, trained.model, spec)
    ranked = (described.where(F.col("slot") >= 0)
                       .orderBy(F.abs("coefficient").desc(), F.col("slot").asc())
                       .limit(top))
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("slot").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "slot", "block", "value", "coefficient")


def site_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """The v3 one-column site model: fitted click probability per site."""
    common.start(spark)
    cfg = common.version(spark, folder, "v3")
    spec = common.spec(spark, folder, "v3")
    rows = common.training_impressions(spark, folder)
    # The rates are exact at the optimum, so solve this small model tightly.
    settings = dataclasses.replace(cfg.settings(), gtol=1e-12)
    trained = training.train(rows, spec, settings)
    site = spec.categorical[0]
    stats = rows.groupBy(site).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("long").alias("clicks"))
    scored = training.score(trained.model, stats, keep=[site, "rows", "clicks"])
    return scored.select(F.col(site).alias("site_id"), "rows", "clicks", "probability")


def prediction_rate_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted click rate of the requests of each site (v1 model)."""
    trained = common.fit_v1_on_impressions(spark, folder)
    scored = training.score(trained.model, tables.requests(spark, folder), keep=["site_id"])
    return scored.groupBy("site_id").agg(F.count(F.lit(1)).alias("requests"),
                                         F.avg("probability").alias("mean_probability"))


# Reference SQL (DuckDB): at the optimum of the unpenalised one-block site
# model, each site's probability is its observed click rate.
SITE_CLICK_RATE_SQL = """SELECT site_id, count(*) AS rows,
  CAST(sum(CASE WHEN label = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  sum(CASE WHEN label = 1.0 THEN 1 ELSE 0 END) / count(*) AS probability
FROM ad_impressions WHERE label IN (0.0, 1.0) GROUP BY site_id"""
