"""Edge cases of the column functions, stages, vocabulary and fill stages."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler

from clickforge.functions import columns as C
from clickforge.operators.stages import (
    CrossText,
    EmptyToNull,
    LogScale,
    PresenceFlags,
    RenameColumn,
    rename_overwrite,
)
from clickforge.operators.vocabulary import CategoryVocabulary
from clickforge.plans import features as feat
from clickforge.plans.spec import Cross, FeatureSpec


def test_cross_text_spells_nulls_and_keeps_collisions(spark):
    df = spark.createDataFrame([(7, None), (7, 77), (77, 7), (None, None), (-3, 0)],
                               "a int, b int")
    out = CrossText(inputCols=["a", "b"], outputCol="x").transform(df)
    assert [r.x for r in out.collect()] == ["7null", "777", "777", "nullnull", "-30"]


@pytest.mark.parametrize("cols", [["a"], ["a", "b", "a"]])
def test_cross_text_needs_exactly_two_inputs(spark, cols):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        CrossText(inputCols=cols, outputCol="x").transform(df)


def test_presence_flag_counts_only_null_as_absent(spark):
    df = spark.createDataFrame([(0.0, ""), (float("nan"), "x"), (None, None)],
                               "x double, s string")
    out = PresenceFlags(inputCols=["x", "s"], outputCols=["xf", "sf"]).transform(df).collect()
    assert [(r.xf, r.sf) for r in out] == [(1.0, 1.0), (1.0, 1.0), (0.0, 0.0)]


def test_unequal_input_and_output_lists_are_an_error(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    with pytest.raises(ValueError):
        PresenceFlags(inputCols=["x", "y"], outputCols=["a"]).transform(df)
    with pytest.raises(ValueError):
        LogScale(inputCols=["x"], outputCols=["a", "b"]).transform(df)


def test_log_scale_domain_and_precision(spark):
    values = [-2.0, -1.0, 0.0, 1e-20, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r.y for r in LogScale(inputCols=["x"], outputCols=["y"]).transform(df).collect()]
    assert out[0] is None and out[1] is None and out[4] is None
    assert out[2] == 0.0 and out[3] == 0.0
    assert math.isnan(out[5]) and out[6] == math.inf


def test_log_scale_widens_integers_without_overflow(spark):
    df = spark.createDataFrame([(2147483647,)], "x int")
    out = LogScale(inputCols=["x"], outputCols=["y"]).transform(df).first().y
    assert out == pytest.approx(21.487563, abs=1e-6)


def test_log_scale_pairs_apply_in_turn(spark):
    df = spark.createDataFrame([(3.0,)], "x double")
    out = LogScale(inputCols=["x", "y"], outputCols=["y", "z"]).transform(df).first()
    assert out.z == pytest.approx(math.log(math.log(4.0) + 1.0))


def test_log_scale_rejects_text(spark):
    df = spark.createDataFrame([("1",)], "x string")
    with pytest.raises(TypeError):
        LogScale(inputCols=["x"], outputCols=["y"]).transform(df)


def test_rename_overwrite_keeps_place_and_values(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = RenameColumn(inputCol="a", outputCol="b").transform(df)
    assert out.columns == ["b", "c"] and out.first().b == 1
    assert rename_overwrite(df, "a", "a").columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        rename_overwrite(df, "z", "b")
    assert RenameColumn().getInputCol() == "input" and RenameColumn().getOutputCol() == "output"


def test_empty_to_null_keeps_padding(spark):
    df = spark.createDataFrame([("",), (" ",), ("a ",), (None,), ("A",)], "u string")
    out = [r.v for r in EmptyToNull(inputCols=["u"], outputCols=["v"]).transform(df).collect()]
    assert out == [None, " ", "a ", None, "A"]


def _vocab_model(spark, values, dtype="int", **kwargs):
    df = spark.createDataFrame([(v,) for v in values], f"a {dtype}")
    return df, CategoryVocabulary(inputCols=["a"], outputCols=["i"], **kwargs).fit(df)


def test_vocabulary_orders_by_count_then_text(spark):
    _, m = _vocab_model(spark, [5, 5, 2, 10, None])
    rows = m.vocabulary.orderBy("index").collect()
    assert [r.value for r in rows] == ["5", "10", "2"]
    assert m.sizes == {"a": 3}


def test_vocabulary_index_sends_null_and_unseen_to_extra_bucket(spark):
    _, m = _vocab_model(spark, [5, 5, 2, 10, None])
    new = spark.createDataFrame([(5,), (10,), (2,), (None,), (99,)], "a int")
    out = m.transform(new)
    assert [r.i for r in out.collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_one_hot_block_has_one_slot_per_known_value(spark):
    df = spark.createDataFrame([(v,) for v in [5, 5, 2, 10, None]], "a int")
    spec = FeatureSpec(label=None, categorical=("a",))
    enc = Pipeline(stages=feat.category_stages(spec)).fit(df)
    new = spark.createDataFrame([(5,), (10,), (2,), (None,), (99,)], "a int")
    vecs = [r["a__onehot"] for r in enc.transform(new).collect()]
    assert all(v.size == 3 for v in vecs)
    assert [list(v.indices) for v in vecs] == [[0], [1], [2], [], []]


def test_constant_column_gives_width_one(spark):
    _, m = _vocab_model(spark, [1, 1])
    assert m.sizes == {"a": 1}


def test_empty_string_is_not_a_category(spark):
    df = spark.createDataFrame([("",), ("a",)], "a string")
    spec = FeatureSpec(label=None, categorical=("a",))
    model = Pipeline(stages=feat.category_stages(spec)).fit(df)
    vecs = [r["a__onehot"] for r in model.transform(df).collect()]
    assert [v.size for v in vecs] == [1, 1]
    assert [list(v.indices) for v in vecs] == [[], [0]]


def test_all_null_category_is_an_error_naming_the_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "a int")
    with pytest.raises(ValueError, match="'a'"):
        CategoryVocabulary(inputCols=["a"], outputCols=["i"]).fit(df)


def test_head_and_tail_lookup_match_broadcast_lookup(spark):
    values = [i % 37 for i in range(500)] + [1000 + i for i in range(60)] + [None, 7]
    df, full = _vocab_model(spark, values)
    _, split = _vocab_model(spark, values, broadcastLimit=5)
    new = spark.createDataFrame([(v,) for v in values + [5000, None]], "a int")
    a = sorted((r.a, r.i) for r in full.transform(new).collect() if r.a is not None)
    b = sorted((r.a, r.i) for r in split.transform(new).collect() if r.a is not None)
    assert a == b
    assert split.transform(new).count() == new.count()


def test_mean_fill_treats_null_and_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),)], "x double")
    m = Imputer(inputCols=["x"], outputCols=["y"], strategy="mean").fit(df)
    assert [r.y for r in m.transform(df).collect()] == [1.0, 2.0, 1.5, 1.5]


def test_mean_fill_of_all_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    with pytest.raises(Exception):
        Imputer(inputCols=["x"], outputCols=["y"]).fit(df).transform(df).collect()


def test_log_then_fill_uses_mean_of_logs(spark):
    df = spark.createDataFrame([(0.0,), (3.0,), (None,), (-1.0,)], "x double")
    spec = FeatureSpec(label=None, log_numeric=("x",))
    model = Pipeline(stages=feat.numeric_stages(spec)).fit(df)
    out = [r["x__log_filled"] for r in model.transform(df).collect()]
    assert out == pytest.approx([0.0, math.log(4.0), math.log(2.0), math.log(2.0)])


def test_assembler_rejects_missing_scalars(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 1.0)], "a double, b double")
    asm = VectorAssembler(inputCols=["a", "b"], outputCol="f", handleInvalid="error")
    with pytest.raises(Exception):
        asm.transform(df).collect()


def test_presence_role_on_two_columns_gives_two_flags(spark):
    df = spark.createDataFrame([(1, None), (None, 2)], "x int, y int")
    spec = FeatureSpec(label=None, presence=("x", "y"))
    out = Pipeline(stages=feat.numeric_stages(spec)).fit(df).transform(df).collect()
    assert [(r["x__present"], r["y__present"]) for r in out] == [(1.0, 0.0), (0.0, 1.0)]


def test_cross_and_category_vector_layout(spark):
    df = spark.createDataFrame([(1, 11, 1.0), (11, 1, 0.0), (None, 5, 1.0)],
                               "a int, b int, label double")
    spec = FeatureSpec(categorical=("a",), crosses=(Cross("ab", "a", "b"),))
    model = feat.fit_features(df, spec)
    assert feat.vocabulary_stage(model).sizes == {"a": 2, "ab": 2}
    layout = feat.vector_layout(spark, spec, feat.vocabulary_stage(model)).orderBy("slot")
    assert [(r.slot, r.block, r.value) for r in layout.collect()] == [
        (0, "a", "1"), (1, "a", "11"), (2, "ab", "111"), (3, "ab", "null5")]


def test_known_category_is_text_without_empty(spark):
    df = spark.createDataFrame([(1, ""), (None, "x")], "a int, s string")
    out = df.select(C.known_category("a").alias("a"), C.known_category("s").alias("s")).collect()
    assert [(r.a, r.s) for r in out] == [("1", None), (None, "x")]


def test_binary_label_test(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 0.5, -1.0, 2.0, None, float("nan")]],
                               "label double")
    flags = [r.ok for r in df.select(C.is_binary_label("label").alias("ok")).collect()]
    assert flags == [True, True, False, False, False, False, False]


def test_filter_on_label_reaches_the_scan(spark, small):
    from clickforge.jobs import common
    rows = common.training_impressions(spark, small).select("imp_id")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "label" in plan
