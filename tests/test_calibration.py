"""The correction of probabilities against the least-squares definition."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickforge.jobs import calibration, common
from clickforge.plans import persistence


def best_steps(points):
    """Sorted distinct probabilities and the best never-decreasing value of each (min-max formula)."""
    x = sorted({p for p, _ in points})
    total = np.cumsum([0] + [sum(y for p, y in points if p == v) for v in x])
    count = np.cumsum([0] + [sum(p == v for p, _ in points) for v in x])
    n = len(x)
    return x, [max(min((total[b] - total[a]) / (count[b] - count[a]) for b in range(i + 1, n + 1))
                   for a in range(i + 1)) for i in range(n)]


def test_calibration_is_the_best_rising_function(spark, small):
    rng = random.Random(4)
    points = [(round(rng.random(), 2), float(rng.random() < 0.4)) for _ in range(300)]
    fitted = calibration.fit_calibration(
        spark.createDataFrame(points, "probability double, label double").repartition(4))
    persistence.save_model(spark, fitted, common.model_location(spark, small, calibration.CALIBRATION_PATH))
    x, y = best_steps(points)
    asked = [-1.0, 0.0, 2.0, *x, *((a + b) / 2 for a, b in zip(x[:-1], x[1:], strict=True))]
    rows = calibration.apply_calibration(
        spark, small, spark.createDataFrame([(p,) for p in asked], "probability double")).collect()
    got = {r.probability: r.calibrated_probability for r in rows}
    assert [got[p] for p in asked] == pytest.approx(np.interp(asked, x, y).tolist())
    assert sum(got[p] for p, _ in points) == pytest.approx(sum(y for _, y in points))


def test_calibration_needs_labelled_scores(spark):
    with pytest.raises(ValueError, match="no labelled scores"):
        calibration.fit_calibration(spark.createDataFrame([], "probability double, label double"))
