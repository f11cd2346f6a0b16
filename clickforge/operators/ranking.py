"""Global ordering primitives that never gather a whole group in one task.

A ``Window.partitionBy(group).orderBy(...)`` puts every row of a group into a
single task.  That is fine for a block with 24 hours, but not for a user
vocabulary that grows with the data.  The functions here order rows with a
range-partitioned shuffle and stitch the partitions together with a small
table of per-partition offsets, whose size is bounded by the number of
shuffle partitions (plus the number of groups), not by the data.
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.workspace import ensure_checkpoint_dir

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def ordered_positions(df: DataFrame, group_cols: list[str], order: list[Column],
                      out_col: str = "index",
                      folder: str | None = None) -> tuple[DataFrame, dict[tuple, int]]:
    """Add the 0-based position of each row within its group, in ``order``.

    Rows are range-partitioned on (group, order) and sorted within each
    partition; ``monotonically_increasing_id`` then encodes (partition,
    position).  The tagged rows are written once as a table under the
    checkpoint folder, which fixes the ids; a small job then counts rows per
    (partition, group), and the offsets are applied with a broadcast join.
    ``order`` must break all ties, so that the result is deterministic.

    Returns the indexed rows and the number of rows of every group.  The
    offset table has at most (partitions + groups) rows; callers use few
    groups (such as feature blocks).  The tagged rows go to ``folder`` (a new
    folder under the checkpoint folder by default); the result reads them.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark)
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    folder = folder or f"{base.rstrip('/')}/ordered-{uuid.uuid4().hex}"
    (df.repartitionByRange(*keys)
       .sortWithinPartitions(*keys)
       .withColumn("_rid", F.monotonically_increasing_id())
       .write.parquet(folder))
    tagged = spark.read.parquet(folder)
    pid = F.shiftright(F.col("_rid"), _POSITION_BITS)
    pos = F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))
    stats = (tagged.groupBy(pid.alias("_pid"), *group_cols)
                   .agg(F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_first"))
                   .collect())
    running: dict[tuple, int] = {}
    offsets = []
    for r in sorted(stats, key=lambda r: r["_pid"]):
        g = tuple(r[c] for c in group_cols)
        offsets.append((int(r["_pid"]), *g, int(r["_first"]), running.get(g, 0)))
        running[g] = running.get(g, 0) + int(r["_n"])
    schema = T.StructType(
        [T.StructField("_pid", T.LongType())]
        + [T.StructField(c, tagged.schema[c].dataType) for c in group_cols]
        + [T.StructField("_first", T.LongType()), T.StructField("_offset", T.LongType())])
    table = spark.createDataFrame(offsets, schema)
    joined = (tagged.withColumn("_pid", pid)
                    .join(F.broadcast(table), on=["_pid", *group_cols], how="inner"))
    out = (joined.withColumn(out_col, (F.col("_offset") + pos - F.col("_first")).cast("int"))
                 .drop("_rid", "_pid", "_first", "_offset"))
    return out, running


def bucket_bounds(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Quantile boundaries of a numeric column, as Bucketizer splits."""
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(col, probs, min(0.001, 0.25 / buckets)) if buckets > 1 else []
    inner = sorted({float(q) for q in qs if q is not None and q == q})
    return [float("-inf"), *inner, float("inf")]


def prefix_sums(df: DataFrame, order_col: str, sum_cols: list[str],
                buckets: int = 64, by: tuple[str, ...] = ()) -> DataFrame:
    """For rows with distinct ``order_col`` values, add ``<c>_before`` for each
    column in ``sum_cols``: the sum of that column over rows with a smaller
    order value.  With ``by`` (columns without nulls, of few values), order
    values are distinct and sums run within each of their groups.

    Rows are split into quantile buckets of the order column; a window runs
    within each bucket and per-bucket totals (``buckets`` rows) give the
    offsets.  No task ever holds more than about one bucket.
    """
    splits = bucket_bounds(df, order_col, buckets)
    if len(splits) == 2:
        bucketed = df.withColumn("_bucket", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket",
                              handleInvalid="keep").transform(df)
    totals = bucketed.groupBy("_bucket", *by).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wb = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *by, *[
        F.coalesce(F.sum(f"_t_{c}").over(wb), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    wi = (Window.partitionBy("_bucket", *by).orderBy(order_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    inner = bucketed.select("*", *[
        F.coalesce(F.sum(c).over(wi), F.lit(0)).alias(f"_i_{c}") for c in sum_cols])
    out = inner.join(F.broadcast(offsets), on=["_bucket", *by], how="inner")
    return out.select(*df.columns, *[
        (F.col(f"_o_{c}") + F.col(f"_i_{c}")).alias(f"{c}_before") for c in sum_cols])
