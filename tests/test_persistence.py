"""A saved model loads in a process that did not fit it and scores the same."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pandas as pd
import pytest

from clickforge.jobs import versions
from clickforge.plans import persistence

SCORER = """
import sys
from pyspark.sql import SparkSession
from clickforge.jobs import versions
folder, root, ckpt, out = sys.argv[1:5]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.clickforge.output.root", root).config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
versions.score_with_saved_model(spark, folder).toPandas().to_parquet(out)
spark.stop()
"""


def test_fresh_process_scores_like_the_fitting_process(spark, small):
    versions.train_click_model(spark, small)
    here = versions.score_with_saved_model(spark, small).toPandas()
    out = os.path.join(tempfile.mkdtemp(prefix="clickforge-score-"), "scores.parquet")
    root = spark.conf.get("spark.clickforge.output.root")
    env = dict(os.environ)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = repo + os.pathsep + env.get("PYTHONPATH", "")
    subprocess.run([sys.executable, "-c", SCORER, small, root,
                    spark.conf.get("spark.checkpoint.dir"), out],
                   check=True, env=env, timeout=600)
    there = pd.read_parquet(out)
    a = here.sort_values(["request_id", "probability"]).reset_index(drop=True)
    b = there.sort_values(["request_id", "probability"]).reset_index(drop=True)
    assert (a.probability.to_numpy() == b.probability.to_numpy()).all()
    assert (a.prediction.to_numpy() == b.prediction.to_numpy()).all()


def test_a_later_save_replaces_the_current_model(spark, small):
    from clickforge.jobs import common

    cfg = common.version(spark, small, "v1")
    path = common.model_location(spark, small, cfg.model_path)
    versions.train_click_model(spark, small)
    first = persistence.current_run(spark, path)
    versions.train_click_model(spark, small)
    second = persistence.current_run(spark, path)
    assert first["run_id"] < second["run_id"]
    assert persistence.load_model(spark, path) is not None


def test_saves_leave_the_current_model_and_the_one_before(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from clickforge.operators.stages import RenameColumn

    path = f"{tmp_path}/model"
    for name in "abc":
        model = PipelineModel(stages=[RenameColumn(inputCol="x", outputCol=name)])
        persistence.save_model(spark, model, path)
    assert len(os.listdir(f"{path}/runs")) == 2
    assert persistence.load_model(spark, path).stages[0].getOutputCol() == "c"
    assert persistence.commit_log(spark, path).count() == 3
    assert persistence.replaced_runs(spark, path).count() == 1


def test_runs_of_another_process_are_listed_and_stay(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from clickforge import workspace
    from clickforge.operators.stages import RenameColumn

    path = f"{tmp_path}/model"
    model = PipelineModel(stages=[RenameColumn(inputCol="x", outputCol="y")])
    first = persistence.save_model(spark, model, path)
    workspace._OWN_FOLDERS.discard(first)  # as if an earlier process had saved it
    for _ in range(2):
        persistence.save_model(spark, model, path)
    assert os.path.isdir(first)
    assert [r.run_path for r in persistence.replaced_runs(spark, path).collect()] == [first]
    with pytest.raises(ValueError, match="not created by this process"):
        workspace.remove_own_folder(spark, first)
