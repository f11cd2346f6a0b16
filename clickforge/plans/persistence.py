"""Save and load fitted models under a model path, replacing the current one.

Each save writes the whole pipeline to a new folder
``<model_path>/runs/<run id>`` and, once that write has finished, appends one
record to ``<model_path>/commits``.  Loading reads the newest committed run.
So a later save replaces the model seen at the path, and a save that stops
half way (a lost driver, a killed job) leaves the previous model in place:
the path always resolves to one complete model.

After the commit, replaced runs are removed, all but the newest of them, which
stays for a rollback and for readers that have just opened it.  A process
removes only runs that it saved itself; :func:`replaced_runs` lists those
that earlier processes left, for whoever owns the storage.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clickforge.workspace import is_own_folder, join_path, own_folder, remove_own_folder

#: Committed runs that stay at a path: the current one and the one before it.
KEPT_RUNS = 2
COMMIT_SCHEMA = "run_id string, run_path string, committed_at_ms long, info string"


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def save_model(spark: SparkSession, model: PipelineModel, model_path: str,
               info: dict | None = None) -> str:
    """Write ``model`` as the current model at ``model_path``; returns its run folder."""
    run_id = new_run_id()
    run_path = own_folder(join_path(model_path, "runs", run_id))
    model.write().save(run_path)
    record = spark.createDataFrame(
        [(run_id, run_path, int(time.time() * 1000), json.dumps(info or {}))], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(join_path(model_path, "commits"))
    for row in replaced_runs(spark, model_path).select("run_path").toLocalIterator():
        if is_own_folder(row["run_path"]):
            remove_own_folder(spark, row["run_path"])
    return run_path


def replaced_runs(spark: SparkSession, model_path: str) -> DataFrame:
    """Committed runs that newer ones have replaced, without the one kept for a rollback."""
    commits = commit_log(spark, model_path)
    kept = commits.orderBy(F.col("run_id").desc()).limit(KEPT_RUNS).select("run_id")
    return commits.join(kept, "run_id", "left_anti")


def current_run(spark: SparkSession, model_path: str) -> dict | None:
    """The newest committed run at ``model_path``, or None when there is none."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(join_path(model_path, "commits"))
        row = commits.orderBy(F.col("run_id").desc()).limit(1).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not row:
        return None
    r = row[0]
    return {"run_id": r["run_id"], "run_path": r["run_path"],
            "info": json.loads(r["info"] or "{}")}


def commit_log(spark: SparkSession, model_path: str) -> DataFrame:
    """Every committed save at ``model_path``: run_id, run_path, committed_at_ms, info."""
    return spark.read.schema(COMMIT_SCHEMA).json(join_path(model_path, "commits"))


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load the current model at ``model_path``."""
    run = current_run(spark, model_path)
    if run is None:
        raise FileNotFoundError(f"no committed model at {model_path}")
    return PipelineModel.load(run["run_path"])
