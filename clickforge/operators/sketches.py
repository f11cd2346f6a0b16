"""Heavy hitters of categorical blocks with a bounded error.

Spark's frequent-items sketch keeps a fixed number of counters for each block, in every task and
in the merged result, however many distinct values a block has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(entries: DataFrame, most: int = 400, counters: int = 10_000) -> DataFrame:
    """(block, value, count) of up to ``most`` leading values of each block of (block, value) rows.

    The counts differ from the exact ones by less than 4 / ``counters`` of a block's rows.
    """
    top = F.expr(f"approx_top_k(value, {most}, {counters})")
    return (entries.where("value is not null").groupBy("block").agg(top.alias("top"))
            .select("block", F.explode("top").alias("e"))
            .select("block", F.col("e.item").alias("value"), F.col("e.count").alias("count")))
