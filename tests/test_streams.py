"""Streams resume from saved progress without losing or doubling rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from clickforge.jobs import streams
from clickforge.plans import training
from tests.conftest import bag, duckdb_rows

CONFIG_TABLES = ["feature_roles", "model_versions", "train_csv_lines"]


def _split_copy(spark, source, table, parts, key):
    """A fresh folder whose ``table`` is a directory of ``parts`` Parquet files.

    The other tables are copied as they are.  Returns (folder, [file paths]).
    """
    folder = tempfile.mkdtemp(prefix="clickforge-stream-")
    for name in CONFIG_TABLES + ["ad_impressions", "score_requests"]:
        if name != table:
            shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    staging = tempfile.mkdtemp(prefix="clickforge-parts-")
    paths = []
    for i in range(parts):
        out = os.path.join(staging, f"chunk-{i}")
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(out)
        [name] = [f for f in os.listdir(out) if f.endswith(".parquet")]
        path = os.path.join(staging, f"part-{i:05d}.parquet")
        shutil.copy(os.path.join(out, name), path)
        paths.append(path)
    os.makedirs(os.path.join(folder, f"{table}.parquet"))
    return folder, paths


def _deliver(folder, table, path):
    shutil.copy(path, os.path.join(folder, f"{table}.parquet", os.path.basename(path)))


def test_ingest_resumes_without_loss_or_doubling(spark, small):
    folder, parts = _split_copy(spark, small, "ad_impressions", 2, "imp_id")
    _deliver(folder, "ad_impressions", parts[0])
    first = streams.stream_ingest_impressions(spark, folder).count()
    _deliver(folder, "ad_impressions", parts[1])
    table = streams.stream_ingest_impressions(spark, folder)
    again = streams.stream_ingest_impressions(spark, folder)
    source = spark.read.parquet(os.path.join(small, "ad_impressions.parquet"))
    assert 0 < first < table.count()
    assert bag(table.collect()) == bag(source.collect())
    assert again.count() == source.count()


def test_hourly_counts_do_not_depend_on_batches(spark, small):
    folder, parts = _split_copy(spark, small, "ad_impressions", 3, "imp_id")
    for p in parts:
        _deliver(folder, "ad_impressions", p)
        streams.stream_hourly_ctr(spark, folder)
    got = streams.stream_hourly_ctr(spark, folder).collect()
    assert bag(got) == bag(duckdb_rows(small, streams.HOURLY_CLICKS_SQL))
    quarantine = streams.stream_quarantine_impressions(spark, folder).collect()
    assert len(quarantine) == spark.read.parquet(
        os.path.join(small, "ad_impressions.parquet")).count()


def test_request_scores_keep_the_latest_copy(spark, small):
    from clickforge.jobs import versions

    folder, parts = _split_copy(spark, small, "score_requests", 2, "request_id")
    versions.train_click_model(spark, folder)
    _deliver(folder, "score_requests", parts[0])
    streams.stream_score_requests(spark, folder)
    _deliver(folder, "score_requests", parts[1])
    table = streams.stream_score_requests(spark, folder).toPandas()
    assert table.request_id.is_unique
    requests = spark.read.parquet(os.path.join(small, "score_requests.parquet"))
    scored = training.score(versions.saved_v1(spark, folder), requests,
                            keep=["request_id", "ingest_ts"]).toPandas()
    assert set(table.request_id) == set(scored.request_id)
    best = (scored.sort_values(["request_id", "ingest_ts", "probability"])
                  .groupby("request_id").tail(1).set_index("request_id"))
    merged = table.set_index("request_id").join(best, rsuffix="_expected")
    assert (merged.ingest_ts == merged.ingest_ts_expected).all()
    assert ((merged.probability - merged.probability_expected).abs() < 1e-12).all()
    assert ((merged.probability > 0.5) == (merged.prediction == 1.0)).all()


def test_compaction_changes_no_score_even_when_it_stops(spark, small, monkeypatch):
    from clickforge.jobs import versions
    from clickforge.streaming.keyed_table import KeyedTable

    folder, parts = _split_copy(spark, small, "score_requests", 6, "ingest_ts")
    versions.train_click_model(spark, folder)
    _deliver(folder, "score_requests", parts[0])
    _deliver(folder, "score_requests", parts[1])
    first = streams.score_request_stream(spark, folder, compact_every=1, bytes_per_batch=1)
    assert bag(first.latest().collect()) == bag(first.compacted().collect())
    for p in parts[2:]:
        _deliver(folder, "score_requests", p)
    switch = KeyedTable._switch

    def stop(self, version, path, last_batch):
        if last_batch == 3:
            raise RuntimeError("stopped before the switch")
        switch(self, version, path, last_batch)

    monkeypatch.setattr(KeyedTable, "_switch", stop)
    with pytest.raises(Exception, match="stopped before the switch"):
        streams.score_request_stream(spark, folder, compact_every=2, bytes_per_batch=1)
    monkeypatch.undo()
    scores = streams.score_request_stream(spark, folder, compact_every=4, bytes_per_batch=1)
    before = scores.latest().collect()
    scores.compact()
    scores.compact()
    assert bag(scores.compacted().collect()) == bag(before) == bag(scores.latest().collect())
    whole = KeyedTable(spark, f"{folder}/whole", streams.SCORES, "request_id", scores.rank)
    model = versions.saved_v1(spark, folder)
    requests = spark.read.parquet(os.path.join(small, "score_requests.parquet"))
    whole.add(training.score(model, requests, ["request_id", "event_ts", "ingest_ts"])
              .drop("margin"), 0)
    assert bag(whole.latest().collect()) == bag(before)
    assert len(before) == requests.select("request_id").distinct().count()
