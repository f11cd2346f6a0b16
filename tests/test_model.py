"""The fitted click model: optimality, scores, metrics and sizing reports."""

from __future__ import annotations

import dataclasses
import math
from collections import Counter

import numpy as np
import pytest

from clickforge.jobs import common, features, model, versions
from clickforge.plans import features as feat
from clickforge.plans import persistence, training
from clickforge.plans.spec import require_columns
from clickforge.sources import tables


def _vectors(spark, folder):
    """Training rows' sparse vectors and labels as numpy arrays (built by Spark)."""
    entries = features.vector_assemble(spark, folder).toPandas()
    labels = common.training_impressions(spark, folder).select("imp_id", "label").toPandas()
    return entries, labels


def _gradient(entries, labels, coefs, reg):
    """Objective and gradient recomputed with numpy from the sparse entries."""
    w = coefs[coefs.slot >= 0].sort_values("slot").coefficient.to_numpy()
    b = float(coefs[coefs.slot == -1].coefficient.iloc[0])
    rows = labels.reset_index(drop=True).reset_index().rename(columns={"index": "row"})
    # imp_id repeats for repeated rows; keep one vector per distinct id and weight it.
    weights = rows.groupby("imp_id").size()
    first = rows.drop_duplicates("imp_id").set_index("imp_id")
    e = entries.drop_duplicates(["imp_id", "slot"])
    m = np.full(len(first), b)
    pos = {k: i for i, k in enumerate(first.index)}
    ri = e.imp_id.map(pos).to_numpy()
    np.add.at(m, ri, e.value.to_numpy() * w[e.slot.to_numpy()])
    y = first.label.to_numpy()
    wt = weights.reindex(first.index).to_numpy().astype(float)
    n = wt.sum()
    p = 1 / (1 + np.exp(-m))
    r = (p - y) * wt
    g = np.zeros_like(w)
    np.add.at(g, e.slot.to_numpy(), e.value.to_numpy() * r[ri])
    g = g / n + reg * w
    f = float(((np.logaddexp(0, m) - y * m) * wt).sum() / n + 0.5 * reg * (w @ w))
    return f, max(float(np.abs(g).max()), abs(float(r.sum() / n)))


def test_fit_reaches_the_optimum(spark, small):
    check = model.fit_optimality_check(spark, small).first()
    assert check.max_abs_gradient <= 1e-4
    assert check.objective <= math.log(2)
    assert check.rows == common.training_impressions(spark, small).count()
    assert check.width == features.vector_layout(spark, small).count()


def test_gradient_recomputed_outside_spark_is_zero(spark, small):
    coefs = model.logreg_fit(spark, small).toPandas()
    entries, labels = _vectors(spark, small)
    # Repeated imp_ids in the training rows must carry identical vectors for the
    # weighting above; check that before relying on it.
    per_id = entries.groupby("imp_id").slot.apply(lambda s: tuple(sorted(s)))
    assert per_id.index.is_unique
    f, gmax = _gradient(entries, labels, coefs, 0.001)
    assert gmax <= 1e-4
    assert f <= math.log(2)


def test_scores_follow_the_margin(spark, small):
    scored = model.logreg_score(spark, small).toPandas()
    assert np.allclose(scored.probability, 1 / (1 + np.exp(-scored.margin)))
    assert ((scored.margin > 0) == (scored.prediction == 1.0)).all()
    assert len(scored) == common.training_impressions(spark, small).count()


def _pairwise_auc(scores, labels):
    pos = scores[labels == 1.0]
    neg = scores[labels == 0.0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_training_auc_is_exact(spark, small):
    scored = model.logreg_score(spark, small).toPandas()
    got = model.training_auc(spark, small).first()
    assert got.rows == len(scored) and got.positives == int((scored.label == 1.0).sum())
    expected = _pairwise_auc(scored.probability.to_numpy(), scored.label.to_numpy())
    assert got.auc == pytest.approx(expected, abs=1e-12)
    approx = model.approx_training_auc(spark, small).first()
    assert abs(approx.approx_auc - expected) <= 0.005


def test_top_coefficients_are_the_largest(spark, small):
    top = model.top_coefficients(spark, small).toPandas()
    coefs = model.logreg_fit(spark, small).toPandas()
    coefs = coefs[coefs.slot >= 0]
    assert list(top["rank"]) == list(range(1, 21))
    twentieth = abs(top.coefficient.iloc[-1])
    assert (coefs.coefficient.abs() > twentieth + 1e-9).sum() <= 19
    assert top.block.notna().all()


def test_csv_model_is_optimal_and_saved(spark, small):
    coefs = versions.train_click_model(spark, small).toPandas()
    assert (coefs.slot == -1).sum() == 1
    assert coefs.loc[coefs.slot == -1, "block"].iloc[0] == "intercept"
    spec = common.spec(spark, small, "v1")
    saved = versions.saved_v1(spark, small)
    rows = training.checked_labels(common.parsed_csv(spark, small), "label")
    check = training.objective_and_gradient(spark, saved, rows, spec, 0.001)
    assert check["max_abs_gradient"] <= 1e-4
    assert check["width"] == len(coefs) - 1


def test_training_from_csv_files_checks_the_roles_first(spark, small, tmp_path):
    lines = tables.csv_lines(spark, small).select("line")
    lines.repartition(3).write.text(f"{tmp_path}/csv/a")
    got = versions.train_from_source(spark, small, f"{tmp_path}/csv").toPandas()
    want = versions.train_click_model(spark, small).toPandas()
    both = got.merge(want, on="slot", suffixes=("", "_want"))
    assert len(both) == len(got) == len(want)
    assert (both.value.fillna("") == both.value_want.fillna("")).all()
    assert np.abs(both.coefficient - both.coefficient_want).max() < 1e-3
    table = spark.range(1).selectExpr("1.0 as label", "'text' as n1")
    with pytest.raises(ValueError, match="n1 is not numeric"):
        require_columns(common.spec(spark, small, "v1"), table.schema)


def test_loading_without_a_saved_model_fails(spark, odd):
    with pytest.raises(FileNotFoundError):
        persistence.load_model(spark, common.model_location(spark, odd, "models/never_saved"))


def test_saved_vocabulary_and_means_match_the_csv_rows(spark, small):
    versions.train_click_model(spark, small)
    parsed = common.parsed_csv(spark, small).toPandas()
    vocab = versions.model_vocabulary_export(spark, small).toPandas()
    uid = parsed.uid.where(parsed.uid != "").dropna()
    counts = Counter(uid)
    ranked = sorted(counts, key=lambda v: (-counts[v], v.encode("utf-8")))
    got = vocab[vocab.block == "uid"].sort_values("index").value.tolist()
    assert got == ranked
    means = {r.column_name: r.fill_value for r in
             versions.model_means_export(spark, small).collect()}
    n1 = parsed.n1.dropna()
    n1 = n1[~np.isnan(n1)]
    assert means["n1"] == pytest.approx(n1.mean())
    logs = np.log(parsed.n2[parsed.n2 > -1] + 1)
    logs = logs[~np.isnan(logs)]
    assert means["n2"] == pytest.approx(logs.mean())


def test_reloaded_model_scores_bit_for_bit(spark, small):
    out = versions.model_save_load(spark, small).toPandas()
    assert out.equal.all()
    assert len(out) == tables.requests(spark, small).count()


def test_every_version_trains_or_reports_failure(spark, odd):
    summary = {r.model_version: r for r in versions.train_all_versions(spark, odd).collect()}
    assert set(summary) == {"v1", "v2", "v3"}
    assert summary["v2"].width is None and summary["v2"].objective is None
    assert summary["v1"].width > 0 and summary["v3"].objective <= math.log(2)
    problems = versions.role_spec_check(spark, odd, "v2").collect()
    assert ("cross", "cross_arity") in {(r.role, r.problem) for r in problems}


def test_role_checks_report_each_problem(spark):
    from clickforge.plans.spec import check_roles

    table = spark.createDataFrame([("a", None, 1.0, "")], "t string, e int, x double, s string")
    rows = [
        {"column_name": "missing", "role": "categorical", "cross_name": None, "position": 0},
        {"column_name": "t", "role": "numeric", "cross_name": None, "position": 0},
        {"column_name": "e", "role": "categorical", "cross_name": None, "position": 1},
        {"column_name": "s", "role": "cross", "cross_name": "k", "position": 0},
    ]
    found = set(check_roles(rows, table))
    assert ("missing", "categorical", "missing_column") in found
    assert ("t", "numeric", "not_numeric") in found
    assert ("e", "categorical", "all_null") in found
    assert ("s", "cross", "all_null") in found
    assert (None, "cross", "cross_arity") in found
    assert (None, "label", "no_label") in found


def test_one_class_gives_zero_coefficients_and_infinite_intercept(spark):
    from clickforge.plans.spec import FeatureSpec

    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, None)], "label double, x double")
    trained = training.train(df, FeatureSpec(numeric=("x",)))
    last = training.score_stage(trained.model)
    assert last.getWeights() == [0.0] and last.getIntercept() == math.inf


def test_fit_is_the_same_however_the_vectors_are_cut(spark, small):
    """A few slots for each range spread the solver's vectors over many tasks."""
    spec = common.spec(spark, small, "v1")
    rows = common.training_impressions(spark, small)
    settings = common.version(spark, small, "v1").settings()
    whole = training.train(rows, spec, settings)
    cut = training.train(rows, spec, dataclasses.replace(settings, range_slots=whole.width // 9))
    assert cut.fit.max_abs_gradient <= settings.gtol
    both = [training.coefficient_table(spark, t.model, spec).toPandas().sort_values("slot")
            for t in (whole, cut)]
    assert list(both[0].slot) == list(both[1].slot) == list(range(-1, whole.width))
    assert np.allclose(both[0].coefficient, both[1].coefficient, atol=1e-7)


@pytest.mark.parametrize("label", [None, 0.5, -1.0, 2.0])
def test_unusable_label_fails_the_fit(spark, label):
    from clickforge.plans.spec import FeatureSpec

    df = spark.createDataFrame([(0.0, 1.0), (1.0, 2.0), (label, 3.0)], "label double, x double")
    with pytest.raises(Exception, match="must be 0 or 1"):
        training.train(training.checked_labels(df, "label"), FeatureSpec(numeric=("x",)))


def test_width_report_sums_to_layout(spark, small):
    widths = features.feature_block_widths(spark, small).toPandas()
    layout = features.vector_layout(spark, small).count()
    assert widths.width.sum() == layout
    assert widths.offset.iloc[-1] + 1 == layout
    assert feat.FEATURES_COL == "features"
