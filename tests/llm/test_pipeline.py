"""The pipeline and language identification on odd tables.  All texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickforge.llm import language


@pytest.mark.parametrize("rows", ["all", "none"])
def test_pipeline_on_an_odd_table(spark, odd, tmp_path, rows):
    """Nulls, repeated rows, and extra columns named like results."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name in ("score", "accepted", "lang_pred", "ids", "digest", "component_id"):
        docs = docs.withColumn(name, F.lit("x"))
    docs = docs if rows == "all" else docs.limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{odd}/benchmark.parquet", f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
    kept = out.toPandas()
    assert (len(kept) > 100) == (rows == "all")
    assert (kept.n_tokens == kept.ids.map(len)).all()
