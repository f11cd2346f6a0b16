"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it has kept and returns those that go on,
with the columns of ``documents``; the last one returns tokens.  ``run`` writes the result of
every stage as Parquet, so a stopped run loses one stage at most and each stage starts from
plain files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import benchmark_overlap, byte_bpe, language, personal_data
from clickforge.llm.similar_sets import SetJoin
from clickforge.workspace import output_root, own_folder, remove_own_folder

#: Rank file of the tokens, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those without letters or far from all languages go."""
    return language.fit_languages(spark, docs).known(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Repeated rows become one.  Documents without an id stay if no document with an id is in
    their group.
    """
    groups = SetJoin().groups(spark, docs)
    first = (groups.where("n_shingles = 0 or component_id <=> doc_id")
             .select(F.col("doc_id").alias("first_id")).distinct())
    return (docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = (benchmark_overlap.find_benchmark_overlaps(spark, docs, items)
             .select(F.col("doc_id").alias("found_id")).distinct())
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the names of kinds in place of personal data."""
    masked = personal_data.mask_personal_data(spark, docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in \
        docs.columns else masked


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its id, language and source.

    The ids are decoded again; it is an error if they don't give the text back.
    """
    tokens = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    texts = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    ids = byte_bpe.encode_texts(spark, texts, tokens, "doc_id", "lang", "source", "digest", decoded=True)
    intact = F.sha2("decoded", 256) == F.col("digest")
    return ids.select("doc_id", "lang", "source", F.when(intact, F.col("ids")).otherwise(
        F.raise_error(F.lit("tokens do not decode to their text"))).alias("ids"),
        F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("known language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the tokens."""
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        path = own_folder(f"{folder}/{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            remove_own_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
