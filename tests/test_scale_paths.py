"""The paths taken only at large scale give the same results as the small-scale ones."""

from __future__ import annotations

import dataclasses
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickforge.jobs import common
from clickforge.operators import logistic
from clickforge.operators.logistic import Block, Layout, Part, own_weights, pack, unpacked
from clickforge.operators.vocabulary import HOT_VALUES, CategoryVocabulary
from clickforge.plans import features as feat
from clickforge.plans import training
from tests.conftest import bag


def test_shuffle_lookup_of_large_vocabularies_matches_broadcast(spark, small):
    """With a broadcast limit of 50, most blocks look up their rarer values by shuffle join."""
    spec = common.spec(spark, small, "v1")
    rows = common.training_impressions(spark, small)
    default = feat.fit_features(rows, spec)
    split = feat.fit_features(rows, spec, broadcast_limit=50)
    sizes = feat.vocabulary_stage(split).sizes
    assert max(sizes.values()) > 50
    requests = spark.read.parquet(f"{small}/score_requests.parquet")
    for df, key in [(rows, "imp_id"), (requests, "request_id")]:
        a = feat.sparse_entries(default.transform(df), keep=[key]).collect()
        b = feat.sparse_entries(split.transform(df), keep=[key]).collect()
        assert bag(a) == bag(b)
        assert split.transform(df).count() == df.count()


def test_broadcast_table_does_not_grow_with_the_users(spark):
    users = spark.range(6000).select(F.col("id").cast("string").alias("uid"))
    model = CategoryVocabulary(inputCols=["uid"], outputCols=["i"], broadcastLimit=5000).fit(users)
    assert model._head().count() == HOT_VALUES
    assert model.transform(users).select("i").distinct().count() == 6000


def test_lookups_stay_short_enough_for_the_jvm_to_compile(spark, small):
    """HotSpot interprets methods of more than 8,000 bytes, which is many times slower."""
    spec = common.spec(spark, small, "v1")
    rows = common.training_impressions(spark, small)
    features = feat.fit_features(rows, spec, assemble=False)
    blocks = training._vector_blocks(spec, feat.vocabulary_stage(features).sizes)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = pack(features.transform(rows), Layout.of(blocks, 0.001, common=10), "label")
        code = spark._jvm.PythonSQLUtils.explainString(plan._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_scores_are_the_same_by_shuffle_and_broadcast_lookup(spark, small):
    """Rarer categories take their weights through a shuffle join as well."""
    spec = common.spec(spark, small)
    rows = common.training_impressions(spark, small)
    requests = spark.read.parquet(f"{small}/score_requests.parquet")
    model = training.train(rows, spec).model
    vocabulary = feat.vocabulary_stage(model)
    assert max(vocabulary.sizes.values()) > 50
    expected = training.score(model, requests, ["request_id"]).collect()
    vocabulary._set(broadcastLimit=50)
    assert bag(training.score(model, requests, ["request_id"]).collect()) == bag(expected)


def test_search_does_not_widen_with_the_users():
    """Only common users take part in the search, so what each pass adds up stays short."""
    blocks = [Block("uid", 5_000_000, True), Block("hour", 24, True), Block("n1", 1, False)]
    assert sum(Layout.of(blocks, reg=0.001).widths) < 2_000


def test_fit_is_the_same_with_rare_users_beside_their_rows(spark, small):
    spec = common.spec(spark, small)
    rows = common.training_impressions(spark, small)
    settings = dataclasses.replace(common.version(spark, small, "v1").settings(), gtol=1e-9)
    tables = []
    for cut in ({"common_values": 10 ** 9}, {"common_values": 50},
                {"common_values": 50, "range_slots": 400}):
        trained = training.train(rows, spec, dataclasses.replace(settings, **cut))
        assert trained.fit.max_abs_gradient <= 1e-9
        tables.append(training.coefficient_table(spark, trained.model, spec).toPandas()
                      .sort_values("slot"))
    for table in tables[1:]:
        assert list(table.slot) == list(tables[0].slot)
        assert np.allclose(table.coefficient, tables[0].coefficient, atol=2e-6)


def test_rows_of_a_rare_value_stay_in_one_part(spark):
    """Values 0 and 1 are common; parts end between the others, however many rows they have."""
    rows = [(v, float(v), v % 2) for v in range(40) for _ in range(60 if v in (0, 7) else 5)]
    layout = Layout.of([Block("v", 39, True), Block("x", 1, False)], 0.1, common=2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        parts = unpacked(pack(spark.createDataFrame(rows, "v long, x double, y long"), layout, "y", 2,
                              part_rows=20), layout).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(parts) > 4
    assert sorted(x for p in parts for x in p.numbers[0]) == sorted(x for _, x, _ in rows)
    rare = [v for p in parts for v in p.rare]
    assert sorted(rare) == list(range(2, 39))
    for p in parts:
        assert list(p.rare[p.own]) == list(p.numbers[0][len(p.label) - len(p.own):])


@pytest.mark.parametrize("penalty", [1e-3, 1.0, 1e4])
def test_own_weights_are_the_best_ones(penalty):
    """Also where all labels of a value agree, or where the margins are extreme."""
    own = np.repeat(np.arange(4), [1, 50, 3, 400])
    label = np.concatenate([[1.0], np.zeros(50), [0.0, 1.0, 1.0], np.arange(400) % 9 == 0])
    margin = np.concatenate([[-30.0], np.full(50, 25.0), [-300.0, 5.0, 40.0], np.linspace(-8, 8, 400)])
    part = Part(np.zeros((0, 454)), np.zeros((0, 454)), label, own, np.arange(4))
    u = own_weights(part, margin, penalty)
    left = np.bincount(own, weights=1 / (1 + np.exp(-margin - u[own])) - label) + penalty * u
    assert np.abs(left).max() < 1e-9


def test_extreme_numbers_do_not_add_passes(spark, small, monkeypatch):
    """Each multiplication is a pass over all rows; some numbers of the CSV lines are 99,999,999,999."""
    passes = []
    multiply = logistic._Newton.multiply
    monkeypatch.setattr(logistic._Newton, "multiply",
                        lambda *args: passes.append(1) or multiply(*args))
    spec = common.spec(spark, small)
    rows = common.training_table(spark, small, "train_csv_lines", spec)
    extreme = rows.limit(3).withColumn("n1", F.lit(99_999_999_999.0))
    fit = training.train(rows.unionByName(extreme), spec, common.version(spark, small, "v1").settings()).fit
    assert fit.max_abs_gradient <= 1e-7
    assert len(passes) <= 6 * fit.iterations
