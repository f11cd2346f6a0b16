"""Shared steps of the jobs: configuration, training rows and fitted models.

Every job takes a Spark session and the folder that holds the tables.  Model
versions and feature roles come from the ``model_versions`` and
``feature_roles`` configuration tables; outputs (saved models, stream
progress, written tables) go under :func:`clickforge.workspace.dataset_root`
for that folder.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.plans import features as feat
from clickforge.plans import training
from clickforge.plans.spec import FeatureSpec, require_columns, spec_for_version
from clickforge.sources import csv as csv_source
from clickforge.sources import tables
from clickforge.workspace import dataset_root, join_path, ship_package

TRAIN_START = "2026-11-01"
TRAIN_END = "2026-11-12"
HOLDOUT_START = "2026-11-13"
HOLDOUT_END = "2026-11-14"


@dataclass(frozen=True)
class VersionConfig:
    """One row of ``model_versions``."""

    model_version: str
    model_name: str
    train_table: str
    model_path: str
    max_iter: int
    reg_param: float
    standardization: bool

    def settings(self) -> training.SolverSettings:
        return training.SolverSettings(max_iter=self.max_iter, reg_param=self.reg_param,
                                       standardization=self.standardization)


def start(spark: SparkSession) -> None:
    """Per-session setup every job needs: workers can import this package."""
    ship_package(spark)


def versions(spark: SparkSession, folder: str) -> list[VersionConfig]:
    """All configured versions (a configuration table of a few rows)."""
    rows = tables.model_versions(spark, folder).orderBy("model_version").collect()
    return [VersionConfig(r["model_version"], r["model_name"], r["train_table"],
                          r["model_path"], int(r["max_iter"]), float(r["reg_param"]),
                          bool(r["standardization"])) for r in rows]


def version(spark: SparkSession, folder: str, name: str) -> VersionConfig:
    for v in versions(spark, folder):
        if v.model_version == name:
            return v
    raise ValueError(f"model version {name!r} is not configured")


def spec(spark: SparkSession, folder: str, name: str = "v1") -> FeatureSpec:
    """Feature roles of a version, read from ``feature_roles``."""
    return spec_for_version(tables.feature_roles(spark, folder), name)


def model_location(spark: SparkSession, folder: str, relative: str) -> str:
    """Where a model with a relative path is stored for this input folder."""
    return join_path(dataset_root(spark, folder), relative)


def training_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions whose label is 0.0 or 1.0, repeated rows each counting."""
    return training.binary_rows(tables.impressions(spark, folder), "label")


def parsed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The typed rows of the CSV training lines (empty lines give no row)."""
    return csv_source.parse_lines(tables.csv_lines(spark, folder))


def source_table(spark: SparkSession, folder: str, source: str | DataFrame) -> DataFrame:
    """Typed rows of a training source.

    ``source`` is a table, read from anywhere, or the name of one in ``folder``; with a slash in
    it, it is the path or URI of a folder of headerless CSV files.
    """
    if isinstance(source, DataFrame):
        return source
    if "/" in source:
        return csv_source.read_csv_files(spark, source)
    if source == "train_csv_lines":
        return parsed_csv(spark, folder)
    return tables.read_table(spark, folder, source)


def training_table(spark: SparkSession, folder: str, source: str | DataFrame, spec: FeatureSpec) -> DataFrame:
    """Training rows of a source whose schema suits the roles.

    CSV must have a label of 0 or 1 in every row (another one fails the job); of other tables,
    the rows that have one are used.
    """
    table = source_table(spark, folder, source)
    require_columns(spec, table.schema)
    if isinstance(source, str) and ("/" in source or source == "train_csv_lines"):
        return training.checked_labels(table, spec.label)
    return training.binary_rows(table, spec.label)


def event_day(col: str = "event_ts"):
    return F.to_date(F.col(col))


def split_by_day(df: DataFrame, first: str, last: str, col: str = "event_ts") -> DataFrame:
    """Rows whose event day lies in [first, last].

    Written as a half-open timestamp range, so the scan can use it.
    """
    lo = dt.date.fromisoformat(first).isoformat() + " 00:00:00"
    hi = (dt.date.fromisoformat(last) + dt.timedelta(days=1)).isoformat() + " 00:00:00"
    ts = F.col(col)
    # String literals cast to timestamp_ntz: no session time zone is involved.
    return df.where((ts >= F.lit(lo).cast("timestamp_ntz"))
                    & (ts < F.lit(hi).cast("timestamp_ntz")))


def fit_v1_on_impressions(spark: SparkSession, folder: str,
                          rows: DataFrame | None = None,
                          settings: training.SolverSettings | None = None) -> training.Trained:
    """The v1 click model fitted on impression rows (default: all training rows)."""
    start(spark)
    cfg = version(spark, folder, "v1")
    s = spec(spark, folder, "v1")
    rows = training_impressions(spark, folder) if rows is None else rows
    return training.train(rows, s, settings or cfg.settings())


def v1_features(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> PipelineModel:
    """The v1 feature stages fitted on impression rows (default: all training rows)."""
    start(spark)
    s = spec(spark, folder, "v1")
    rows = training_impressions(spark, folder) if rows is None else rows
    return feat.fit_features(rows, s)


def in_parallel(tasks, workers: int = 4) -> list:
    """Run independent Spark jobs from a few driver threads; results in task order.

    Independent fits are many small jobs each; submitting several at once
    lets the scheduler fill the executors that one fit leaves idle.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda task: task(), tasks))
