"""Streaming jobs over the impression log and the request stream.

Each job reads its table as a stream with the declared schema, keeps its
progress under the folder's output root, and returns the table it
maintains, read back as a batch DataFrame.  Running a job again resumes
from its saved progress: rows already processed are neither lost nor
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions import columns as C
from clickforge.jobs import common
from clickforge.jobs.monitoring import validation_status
from clickforge.jobs.versions import saved_v1
from clickforge.plans import persistence, training
from clickforge.sources import tables
from clickforge.streaming import runner
from clickforge.streaming.keyed_table import KeyedTable
from clickforge.workspace import dataset_root, join_path, own_folder, remove_own_folder


def _paths(spark, folder, name):
    return runner.stream_paths(dataset_root(spark, folder), name)


def stream_ingest_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Append the impression stream, exactly once per delivered row, to a training table."""
    common.start(spark)
    out, ckpt = _paths(spark, folder, "ingest_impressions")
    src = runner.source_stream(spark, tables.table_path(folder, "ad_impressions"),
                               tables.IMPRESSIONS_SCHEMA)
    runner.append_exactly_once(src, out, ckpt)
    return spark.read.schema(tables.IMPRESSIONS_SCHEMA).parquet(out)


def stream_quarantine_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Route the impression stream into a training table and a quarantine table.

    Two file-sink streams read the same source, each exactly once with its
    own progress: valid rows go to the training table, rows with an
    unusable label (with the reason) to the quarantine table.
    """
    common.start(spark)
    base = dataset_root(spark, folder)
    good_out, good_ckpt = runner.stream_paths(base, "validated_training")
    bad_out, bad_ckpt = runner.stream_paths(base, "validated_quarantine")
    path = tables.table_path(folder, "ad_impressions")
    src = validation_status(runner.source_stream(spark, path, tables.IMPRESSIONS_SCHEMA))
    runner.append_exactly_once(
        src.where(F.col("status") == "valid").drop("status", "reason"), good_out, good_ckpt)
    src = validation_status(runner.source_stream(spark, path, tables.IMPRESSIONS_SCHEMA))
    runner.append_exactly_once(
        src.where(F.col("status") == "quarantined").drop("status"), bad_out, bad_ckpt)
    good = spark.read.parquet(good_out).select(
        "imp_id", "ingest_ts", F.lit("valid").alias("status"),
        F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(bad_out).select(
        "imp_id", "ingest_ts", F.lit("quarantined").alias("status"), "reason")
    return good.unionByName(bad)


def stream_hourly_ctr(spark: SparkSession, folder: str, lateness_hours: int = 2) -> DataFrame:
    """Impressions, clicks and too-late rows per hour of event time, over the stream.

    A row is too late when it was ingested more than ``lateness_hours``
    after its hour ended; it counts in ``late_rows`` only.  The flag depends
    on the row's own timestamps, and no watermark drops rows, so the result
    does not depend on batch boundaries or arrival order.  The state is one
    row per hour.  Changed hours are appended per micro-batch and the newest
    version of each hour is read back.
    """
    common.start(spark)
    out, ckpt = _paths(spark, folder, "hourly_ctr")
    src = runner.source_stream(spark, tables.table_path(folder, "ad_impressions"),
                               tables.IMPRESSIONS_SCHEMA)
    start = C.hour_start("event_ts")
    limit = start + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
    rows = (src.where(C.is_binary_label("label"))
               .select(start.alias("window_start"), F.col("label"),
                       (F.col("ingest_ts") > limit).alias("late")))
    agg = rows.groupBy("window_start").agg(
        F.sum(F.when(~F.col("late"), 1).otherwise(0)).cast("long").alias("impressions"),
        F.sum(F.when(~F.col("late") & (F.col("label") == 1.0), 1).otherwise(0)).cast("long")
         .alias("clicks"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late_rows"))
    runner.upsert_log(agg, out, ckpt, mode="update")
    log = runner.read_or_empty(spark, out, "window_start timestamp_ntz, impressions bigint, "
                                           "clicks bigint, late_rows bigint, _batch bigint")
    return runner.latest_by_key(log, ["window_start"])


def stream_unseen_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of the request stream: requests, unseen ads and missing users.

    Known ads are the ads of the training rows, written to a table once per
    run.  Each micro-batch is counted by hour and ad before it meets that
    table, so a popular ad is one row per hour in the join.  The counts of all
    batches are summed when read; every row counts however late it arrives.
    """
    common.start(spark)
    out, ckpt = _paths(spark, folder, "unseen_counts")
    ads = own_folder(join_path(dataset_root(spark, folder), "known-ads", persistence.new_run_id()))
    (common.training_impressions(spark, folder).select("ad_id").distinct()
     .withColumn("known", F.lit(True)).write.parquet(ads))

    def count(batch: DataFrame) -> DataFrame:
        per_ad = batch.groupBy(C.hour_start("event_ts").alias("window_start"), "ad_id").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(C.known_category("uid").isNull()).alias("missing"))
        unseen = F.when(F.col("known").isNull(), F.col("requests")).otherwise(F.lit(0))
        return (per_ad.join(batch.sparkSession.read.parquet(ads), "ad_id", "left")
                .groupBy("window_start").agg(
                    F.sum("requests").alias("requests"), F.sum(unseen).alias("unseen_ad_rows"),
                    F.sum("missing").alias("missing_uid_rows")))

    src = runner.source_stream(spark, tables.table_path(folder, "score_requests"),
                               tables.REQUESTS_SCHEMA)
    runner.upsert_log(src, out, ckpt, mode="append", reduce=count)
    remove_own_folder(spark, ads)
    log = runner.read_or_empty(spark, out, "window_start timestamp_ntz, requests bigint, "
                                           "unseen_ad_rows bigint, missing_uid_rows bigint, "
                                           "_batch bigint")
    # A batch that was tried twice has written its hours twice.
    return (log.dropDuplicates(["window_start", "_batch"]).groupBy("window_start")
            .agg(*[F.sum(c).alias(c) for c in ("requests", "unseen_ad_rows", "missing_uid_rows")]))


SCORES = ("request_id long, event_ts timestamp_ntz, ingest_ts timestamp_ntz, "
          "probability double, prediction double")


def score_request_stream(spark: SparkSession, folder: str, compact_every: int = 8,
                         bytes_per_batch: int = runner.BATCH_BYTES) -> KeyedTable:
    """Score new requests with the saved v1 model into a table of current scores.

    The model is loaded once per run and never refitted.  The table keeps, per request, the
    copy with the latest ingest time (then the highest probability, then the latest event time)
    and is compacted every ``compact_every`` batches.
    """
    common.start(spark)
    out, ckpt = _paths(spark, folder, "score_requests")
    model = saved_v1(spark, folder)
    scores = KeyedTable(spark, out, SCORES, "request_id", ["ingest_ts", "probability", "event_ts"])

    def score(batch: DataFrame, number: int) -> None:
        scores.add(training.score(model, batch, ["request_id", "event_ts", "ingest_ts"])
                   .drop("margin"), number)
        if (number + 1) % compact_every == 0:
            scores.compact()

    (runner.source_stream(spark, tables.table_path(folder, "score_requests"),
                          tables.REQUESTS_SCHEMA, bytes_per_batch)
     .writeStream.foreachBatch(score).option("checkpointLocation", ckpt)
     .trigger(availableNow=True).start().awaitTermination())
    return scores


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request stream; one current score per request."""
    return score_request_stream(spark, folder).latest()


def stream_score_requests_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request stream, compact once more and read the compacted table alone."""
    scores = score_request_stream(spark, folder)
    scores.compact()
    return scores.compacted()


# Reference SQL (DuckDB) of the jobs above, over views named after the tables.

ALL_IMPRESSIONS_SQL = "SELECT * FROM ad_impressions"

HOURLY_CLICKS_SQL = """WITH r AS (
  SELECT date_trunc('hour', event_ts) AS window_start, label,
         ingest_ts > date_trunc('hour', event_ts) + INTERVAL 3 HOUR AS late
  FROM ad_impressions WHERE label IN (0.0, 1.0))
SELECT window_start,
  CAST(sum(CASE WHEN NOT late THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(sum(CASE WHEN NOT late AND label = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM r GROUP BY window_start"""

HOURLY_REQUEST_DRIFT_SQL = """WITH known AS (
  SELECT DISTINCT ad_id FROM ad_impressions WHERE label IN (0.0, 1.0))
SELECT date_trunc('hour', event_ts) AS window_start, count(*) AS requests,
  CAST(sum(CASE WHEN k.ad_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unseen_ad_rows,
  CAST(sum(CASE WHEN NULLIF(uid, '') IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_uid_rows
FROM score_requests s LEFT JOIN known k ON k.ad_id = s.ad_id
GROUP BY 1"""
