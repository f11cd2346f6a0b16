"""Quality rules whose thresholds follow each source and language.

Fixed cut-offs that suit prose in one language remove good texts in another.  Here every
measure has the range that is usual for its language and source, taken from quantile
sketches that tasks build for their rows and Spark merges, and texts far outside it are
dropped.  Everything is expressed in DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.workspace import ensure_checkpoint_dir

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 8
#: Measures with the least distance from the usual range at which a text is dropped.
MEASURES = {"symbol_share": 0.05, "mean_word": 1.5, "dup_line_share": 0.3}
#: Interquartile ranges beyond the quartiles that are still usual.
REACH = 5.0


def _without(text: str, characters: str) -> Column:
    return F.translate(text, characters, "")


def _paired(values: str, step: int) -> Column:
    """Hash of each value with the one ``step`` places after it."""
    later = F.slice(values, step + 1, F.greatest(F.size(values) - step, F.lit(0)))
    both = F.zip_with(values, later, lambda a, b: F.xxhash64(a, b))
    return F.slice(both, 1, F.greatest(F.size(values) - step, F.lit(0)))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use (null text: no words).

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in
    windows of eight that occur twice or more in the text, the first time included).
    """
    lines = F.filter(F.split("__text", "\n"), lambda x: F.length(F.translate(x, _SPACE, "")) > 0)
    out = (docs.withColumn("__text", F.coalesce("text", F.lit("")))
           .withColumn("__lines", lines)
           .withColumn("__words", F.transform(
               F.array_remove(F.split("__text", r"[\x20\x09-\x0D]+"), ""), lambda x: F.xxhash64(x)))
           .withColumn("__w2", _paired("__words", 1)).withColumn("__w4", _paired("__w2", 2))
           .withColumn("__w8", _paired("__w4", 4)))
    # windows by hash, so that equal ones are neighbours; needed only if some are equal
    by_hash = F.when(F.size(F.array_distinct("__w8")) < F.size("__w8"), F.array_sort(
        F.transform("__w8", lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    out = out.withColumn("__sorted", by_hash)
    last = F.size("__sorted") - 1
    repeated = F.filter("__sorted", lambda x, i: (
        ((i > 0) & (F.get("__sorted", i - 1)["h"] == x["h"]))
        | ((i < last) & (F.get("__sorted", i + 1)["h"] == x["h"]))))
    out = out.withColumn("__at", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    steps = F.zip_with("__at", F.slice("__at", 2, F.greatest(F.size("__at") - 1, F.lit(0))),
                       lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0), lambda total, x: total + x)
    return out.select(
        *docs.columns,
        F.size("__words").cast("long").alias("n_words"),
        F.length(_without("__text", _SPACE)).cast("long").alias("word_chars"),
        (F.length("__text") - F.length(_without("__text", _SYMBOLS))).cast("long")
        .alias("n_symbols"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _usual_ranges(rows: DataFrame, by: list[str]) -> DataFrame:
    """Lower and upper bound of each measure for every group."""
    sketches = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                     *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    bounds = []
    for measure, slack in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        beyond = REACH * (high - low) + slack
        bounds += [(low - beyond).alias(f"{measure}_low"), (high + beyond).alias(f"{measure}_high")]
    return sketches.select(*by, "n_rows", *bounds)


def _with_ranges(rows: DataFrame, ranges: DataFrame, by: list[str], total: int) -> DataFrame:
    """``rows`` with the ranges of their groups, without one task for a large group.

    A group is large with more than an even share of the ``total`` rows for a shuffle partition.
    There are fewer such groups than partitions, so their ranges are broadcast.
    """
    share = total / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = F.broadcast(ranges.where(F.col("n_rows") > share))
    return rows.join(large, by).unionByName(
        rows.join(large, by, "left_anti")
        .join(ranges.where(F.col("n_rows") <= share), by, "left"))


def judge_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of ``measured``, ``base_failed`` and ``kept`` for each row.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``.  A text fails outright with
    fewer than 20 words, or with over 30 % of its words in repeated windows.  Of the others,
    those are kept whose measures lie in the usual range of their language and source.  Rows
    with a null there form groups of their own.  Repeated rows get equal results.
    """
    ensure_checkpoint_dir(spark)
    rows = measured(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"),
                                F.coalesce("source", F.lit("")).alias("source")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.drop("text").withColumns({
        "base_failed": failed,
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "mean_word": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}).checkpoint()
    by = ["lang", "source"]
    ranges = _usual_ranges(rows.where("not base_failed"), by).checkpoint()
    total = ranges.agg(F.sum("n_rows")).first()[0] or 0
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return (_with_ranges(rows, ranges, by, total)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"))
