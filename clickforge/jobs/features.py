"""Jobs that build and inspect the click-model features.

Each function takes the session and the folder holding the tables, and
returns a DataFrame (lazy unless a fit is involved).  Stages are fitted on
the training rows (impressions labelled 0.0 or 1.0, repeated rows each
counting) and, where a job scores requests, applied to ``score_requests``
exactly as a saved model would apply them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.functions import columns as C
from clickforge.jobs import common, sqlparts
from clickforge.operators.stages import EmptyToNull, LogScale, PresenceFlags, rename_overwrite
from clickforge.operators.vocabulary import fit_vocabulary
from clickforge.plans import features as feat
from clickforge.sources import csv as csv_source
from clickforge.sources import tables


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the headerless CSV training lines, bad fields as null."""
    return common.parsed_csv(spark, folder)


def csv_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the permissive CSV parse pads, truncates or nulls, with the problem."""
    return csv_source.line_problems(tables.csv_lines(spark, folder))


def concat_cross(spark: SparkSession, folder: str) -> DataFrame:
    """The v1 crosses of every impression (no separator, null spelled out)."""
    spec = common.spec(spark, folder, "v1")
    imp = tables.impressions(spark, folder)
    return imp.select("imp_id", *[C.cross_text(c.left, c.right).alias(c.name)
                                  for c in spec.crosses])


def not_null_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Presence flags of the v2 presence columns, one flag per column."""
    spec = common.spec(spark, folder, "v2")
    cols = list(spec.presence)
    stage = PresenceFlags(inputCols=cols, outputCols=[f"{c}_present" for c in cols])
    imp = tables.impressions(spark, folder)
    return stage.transform(imp).select("imp_id", *[f"{c}_present" for c in cols])


def log_scale(spark: SparkSession, folder: str) -> DataFrame:
    """ln(x + 1) of the v2 log-scaled columns."""
    spec = common.spec(spark, folder, "v2")
    cols = list(spec.log_numeric)
    stage = LogScale(inputCols=cols, outputCols=[f"{c}_log" for c in cols])
    imp = tables.impressions(spark, folder)
    return stage.transform(imp).select("imp_id", *[f"{c}_log" for c in cols])


def rename_overwrite_n1_to_n2(spark: SparkSession, folder: str) -> DataFrame:
    """The impressions with n1 renamed to n2, replacing the old n2 in place."""
    return rename_overwrite(tables.impressions(spark, folder), "n1", "n2")


def empty_category_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The v1 categorical text columns with exact empty strings turned into null."""
    spec = common.spec(spark, folder, "v1")
    imp = tables.impressions(spark, folder)
    text_cols = [c for c in spec.categorical if isinstance(imp.schema[c].dataType, T.StringType)]
    stage = EmptyToNull(inputCols=text_cols, outputCols=[f"{c}_clean" for c in text_cols])
    return stage.transform(imp).select("imp_id", *[f"{c}_clean" for c in text_cols])


def _with_crosses(df: DataFrame, spec) -> DataFrame:
    for st in feat.cross_stages(spec):
        df = st.transform(df)
    return df


def vocabulary_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of every v1 block over all impressions: value, count, index."""
    common.start(spark)
    spec = common.spec(spark, folder, "v1")
    rows = _with_crosses(tables.impressions(spark, folder), spec)
    vocab, _ = fit_vocabulary(rows, spec.one_hot_blocks)
    return vocab.select("block", "value", "count", "index")


def _category_model(spark, folder, spec, encode=True):
    common.start(spark)
    rows = common.training_impressions(spark, folder)
    stages = [*feat.cross_stages(spec), *feat.category_stages(spec, encode=encode)]
    return Pipeline(stages=stages).fit(rows)


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's index in every v1 vocabulary (k for null, empty or unseen)."""
    spec = common.spec(spark, folder, "v1")
    model = _category_model(spark, folder, spec, encode=False)
    out = model.transform(tables.requests(spark, folder))
    return out.select("request_id", *[F.col(feat.index_col(b)).alias(f"{b}_index")
                                      for b in spec.one_hot_blocks])


def _onehot_rows(df: DataFrame, key: str, blocks: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(b).alias("block"),
                                 F.unwrap_udt(F.col(feat.onehot_col(b))).alias("v"))
                        for b in blocks])
    exploded = df.select(key, F.explode(entries).alias("_e"))
    return exploded.select(
        key, F.col("_e.block").alias("block"),
        F.col("_e.v.indices").alias("_i"), F.col("_e.v.size").alias("width"))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Known request categories as (block, slot, width) of their one-hot vectors."""
    spec = common.spec(spark, folder, "v1")
    model = _category_model(spark, folder, spec)
    out = model.transform(tables.requests(spark, folder))
    rows = _onehot_rows(out, "request_id", spec.one_hot_blocks)
    return rows.select("request_id", "block", F.explode("_i").alias("slot"),
                       F.col("width").cast("int").alias("width"))


def mean_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Training mean of each numeric and log-scaled v1 column, with its count."""
    spec = common.spec(spark, folder, "v1")
    rows = common.training_impressions(spark, folder)
    items = ([(c, F.col(c)) for c in spec.numeric]
             + [(c, C.log_plus_one(c)) for c in spec.log_numeric])
    aggs = []
    for name, expr in items:
        present = C.present_number(expr)
        aggs += [F.avg(present).alias(f"m_{name}"), F.count(present).alias(f"n_{name}")]
    r = rows.agg(*aggs).first()
    empty = [name for name, _ in items if r[f"n_{name}"] == 0]
    if empty:
        raise ValueError(f"column(s) {empty} have no present value to average")
    return spark.createDataFrame(
        [(name, float(r[f"m_{name}"]), int(r[f"n_{name}"])) for name, _ in items],
        "column_name string, mean double, present_rows bigint")


def _numeric_model(spark, folder, spec):
    common.start(spark)
    rows = common.training_impressions(spark, folder)
    return Pipeline(stages=feat.numeric_stages(spec)).fit(rows)


def mean_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Requests' numeric and log-scaled values, missing ones filled with training means."""
    spec = common.spec(spark, folder, "v1")
    model = _numeric_model(spark, folder, spec)
    out = model.transform(tables.requests(spark, folder))
    return out.select("request_id",
                      *[F.col(feat.filled_col(c, "numeric")).alias(f"{c}_filled")
                        for c in spec.numeric],
                      *[F.col(feat.filled_col(c, "log_numeric")).alias(f"{c}_filled")
                        for c in spec.log_numeric])


def numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows' numeric values filled with the mean, logs filled with the mean log."""
    spec = common.spec(spark, folder, "v1")
    model = _numeric_model(spark, folder, spec)
    out = model.transform(common.training_impressions(spark, folder))
    return out.select("imp_id",
                      *[F.col(feat.filled_col(c, "numeric")).alias(f"{c}_processed")
                        for c in spec.numeric],
                      *[F.col(feat.filled_col(c, "log_numeric")).alias(f"{c}_processed")
                        for c in spec.log_numeric])


def categorical_features(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slots of the plain v1 categorical columns on the training rows."""
    spec = common.spec(spark, folder, "v1")
    common.start(spark)
    rows = common.training_impressions(spark, folder)
    blocks = list(spec.categorical)
    model = Pipeline(stages=feat.category_stages(spec, blocks=blocks)).fit(rows)
    out = _onehot_rows(model.transform(rows), "imp_id", blocks)
    return out.select("imp_id", "block", F.explode("_i").alias("slot"),
                      F.col("width").cast("int").alias("width"))


def crossed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cross text, slot and width of every v1 cross on the training rows."""
    spec = common.spec(spark, folder, "v1")
    common.start(spark)
    rows = common.training_impressions(spark, folder)
    blocks = [c.name for c in spec.crosses]
    stages = [*feat.cross_stages(spec), *feat.category_stages(spec, blocks=blocks)]
    out = Pipeline(stages=stages).fit(rows).transform(rows)
    entries = F.array(*[F.struct(F.lit(b).alias("block"), F.col(b).alias("value"),
                                 F.unwrap_udt(F.col(feat.onehot_col(b))).alias("v"))
                        for b in blocks])
    ex = out.select("imp_id", F.explode(entries).alias("_e"))
    return ex.select("imp_id", F.col("_e.block").alias("block"), F.col("_e.value").alias("value"),
                     F.get(F.col("_e.v.indices"), 0).alias("slot"),
                     F.col("_e.v.size").cast("int").alias("width"))


def vector_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero slots of every training row's assembled v1 feature vector."""
    model = common.v1_features(spark, folder)
    rows = common.training_impressions(spark, folder)
    return feat.sparse_entries(model.transform(rows), keep=["imp_id"])


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero slots of every request's v1 feature vector (stages fitted on training rows)."""
    model = common.v1_features(spark, folder)
    out = model.transform(tables.requests(spark, folder))
    return feat.sparse_entries(out, keep=["request_id"])


def vector_layout(spark: SparkSession, folder: str) -> DataFrame:
    """What every slot of the fitted v1 vector stands for."""
    spec = common.spec(spark, folder, "v1")
    model = _category_model(spark, folder, spec, encode=False)
    return feat.vector_layout(spark, spec, feat.vocabulary_stage(model))


def feature_block_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Width and first slot of every block of the fitted v1 vector."""
    spec = common.spec(spark, folder, "v1")
    model = _category_model(spark, folder, spec, encode=False)
    return feat.block_widths(spark, spec, feat.vocabulary_stage(model).sizes)


# Reference SQL (DuckDB) of the jobs above, over views named after the tables.

CROSS_TEXT_SQL = (f"SELECT imp_id, {sqlparts.cross('campaign_id', 'ad_id')} AS ca, "
                  f"{sqlparts.cross('c1', 'c2')} AS cc FROM ad_impressions")

PRESENCE_FLAGS_SQL = ("SELECT imp_id, CAST(c3 IS NOT NULL AS DOUBLE) AS c3_present, "
                      "CAST(c2 IS NOT NULL AS DOUBLE) AS c2_present FROM ad_impressions")

LOG_PLUS_ONE_SQL = ("SELECT imp_id, CASE WHEN n1 + 1.0 > 0 THEN ln(n1 + 1.0) END AS n1_log, "
                    "CASE WHEN n2 + 1.0 > 0 THEN ln(n2 + 1.0) END AS n2_log FROM ad_impressions")

N1_RENAMED_TO_N2_SQL = ("SELECT imp_id, event_ts, ingest_ts, label, uid, hour, advertiser_id, "
                        "campaign_id, ad_id, site_id, c1, c2, n1 AS n2, c3 FROM ad_impressions")

UID_EMPTY_TO_NULL_SQL = "SELECT imp_id, NULLIF(uid, '') AS uid_clean FROM ad_impressions"

ALL_ROWS_VOCABULARY_SQL = sqlparts.vocabulary("ad_impressions")


def _request_indexes_sql() -> str:
    joins, cols = [], []
    for i, (b, e) in enumerate(sqlparts.block_exprs(alias="r.")):
        joins.append(f"LEFT JOIN vocab v{i} ON v{i}.block = '{b}' AND v{i}.value = {e}")
        cols.append(f"CAST(coalesce(v{i}.index, (SELECT count(*) FROM vocab WHERE block = '{b}'))"
                    f" AS DOUBLE) AS {b}_index")
    return (f"WITH {sqlparts.training_layout_ctes()},\n"
            f"req AS (SELECT * FROM score_requests)\n"
            f"SELECT r.request_id, {', '.join(cols)}\nFROM req r\n" + "\n".join(joins))


REQUEST_CATEGORY_INDEX_SQL = _request_indexes_sql()

REQUEST_ONE_HOT_SLOTS_SQL = (
    f"WITH idx AS ({REQUEST_CATEGORY_INDEX_SQL}),\n"
    f"tv AS ({sqlparts.vocabulary(f'({sqlparts.TRAINING_ROWS})')}),\n"
    f"k AS (SELECT block, count(*) AS k FROM tv GROUP BY block)\n"
    + "\nUNION ALL\n".join(
        f"SELECT request_id, '{b}' AS block, CAST({b}_index AS INTEGER) AS slot, "
        f"CAST((SELECT k FROM k WHERE block = '{b}') AS INTEGER) AS width FROM idx "
        f"WHERE {b}_index < (SELECT k FROM k WHERE block = '{b}')"
        for b, _ in sqlparts.block_exprs()))

TRAINING_MEANS_SQL = sqlparts.numeric_means(f"({sqlparts.TRAINING_ROWS})")

REQUEST_FILLED_NUMBERS_SQL = (
    f"WITH tr AS ({sqlparts.TRAINING_ROWS}), means AS ({sqlparts.numeric_means('tr')})\n"
    f"SELECT request_id, {sqlparts.filled('n1', 'numeric')} AS n1_filled, "
    f"{sqlparts.filled('n2', 'log_numeric')} AS n2_filled FROM score_requests")

TRAINING_FILLED_NUMBERS_SQL = (
    f"WITH tr AS ({sqlparts.TRAINING_ROWS}), means AS ({sqlparts.numeric_means('tr')})\n"
    f"SELECT imp_id, {sqlparts.filled('n1', 'numeric')} AS n1_processed, "
    f"{sqlparts.filled('n2', 'log_numeric')} AS n2_processed FROM tr")

TRAINING_CATEGORICAL_SLOTS_SQL = (
    f"WITH {sqlparts.training_layout_ctes()}\n"
    f"SELECT bv.key AS imp_id, bv.block, vo.index AS slot, wd.width\n"
    f"FROM ({sqlparts.block_values('tr', 'imp_id')}) bv\n"
    f"JOIN vocab vo ON vo.block = bv.block AND vo.value = bv.value\n"
    f"JOIN widths wd ON wd.block = bv.block\n"
    f"WHERE bv.block IN ({', '.join(repr(c) for c in sqlparts.CLICK_V1.categorical)})")

TRAINING_CROSS_SLOTS_SQL = (
    f"WITH {sqlparts.training_layout_ctes()}\n"
    f"SELECT bv.key AS imp_id, bv.block, bv.value, vo.index AS slot, wd.width\n"
    f"FROM ({sqlparts.block_values('tr', 'imp_id')}) bv\n"
    f"JOIN vocab vo ON vo.block = bv.block AND vo.value = bv.value\n"
    f"JOIN widths wd ON wd.block = bv.block\n"
    f"WHERE bv.block IN ({', '.join(repr(c.name) for c in sqlparts.CLICK_V1.crosses)})")

TRAINING_SPARSE_VECTORS_SQL = (
    f"WITH {sqlparts.training_layout_ctes()}, means AS ({sqlparts.numeric_means('tr')})\n"
    f"SELECT key AS imp_id, slot, value FROM ({sqlparts.sparse_vectors('tr', 'imp_id')}) s")

REQUEST_SPARSE_VECTORS_SQL = (
    f"WITH {sqlparts.training_layout_ctes()}, means AS ({sqlparts.numeric_means('tr')})\n"
    f"SELECT key AS request_id, slot, value "
    f"FROM ({sqlparts.sparse_vectors('score_requests', 'request_id')}) s")

TRAINING_VECTOR_LAYOUT_SQL = (
    f"WITH {sqlparts.training_layout_ctes()}\n"
    f"SELECT CAST(wd.\"offset\" + vo.index AS INTEGER) AS slot, vo.block, vo.value, "
    f"'one_hot' AS kind FROM vocab vo JOIN widths wd ON wd.block = vo.block "
    f"AND wd.kind = 'one_hot'\n"
    f"UNION ALL SELECT \"offset\", block, NULL, kind FROM widths WHERE kind <> 'one_hot'")

TRAINING_BLOCK_WIDTHS_SQL = (
    f"WITH {sqlparts.training_layout_ctes()}\n"
    f"SELECT block, width, \"offset\" FROM widths")
