"""Typed parsing of headerless CSV training data.

The training file has no header; its 12 fields are bound to the declared
schema by position and never inferred.  Parsing is permissive, as Spark's
CSV reader is: an empty field or one that is not a valid literal of its
type becomes null, a short line is padded with nulls, fields past the
twelfth are dropped, and no row is lost.  Quoted fields lose their quotes and
text is kept exactly (no trimming).

The same parser (Spark's ``from_csv``) runs over a table of raw lines, and
:func:`read_csv_files` reads actual CSV files; both give the same rows.
:func:`line_problems` reports what the permissive parse would silently
repair, so bad input stays visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.sources.tables import FEATURE_FIELDS

TRAIN_SCHEMA = T.StructType([T.StructField("label", T.DoubleType()), *FEATURE_FIELDS])

CSV_OPTIONS = {"mode": "PERMISSIVE", "sep": ",", "quote": '"', "escape": '"',
               "nullValue": "", "nanValue": "NaN"}

# Splits on commas that are outside double quotes.
_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def parse_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                schema: T.StructType = TRAIN_SCHEMA) -> DataFrame:
    """One typed row per non-empty line: ``keep`` columns, then the schema's fields."""
    keep = ["line_id"] if keep is None else keep
    parsed = F.from_csv(F.col(line_col), _ddl(schema), CSV_OPTIONS)
    return (lines.where(F.col(line_col) != F.lit(""))
                 .select(*keep, parsed.alias("_r"))
                 .select(*keep, *[F.col(f"_r.`{f.name}`").alias(f.name) for f in schema.fields]))


def read_csv_files(spark: SparkSession, path: str,
                   schema: T.StructType = TRAIN_SCHEMA) -> DataFrame:
    """Read all headerless CSV files below ``path`` (any Hadoop URI) against ``schema``."""
    reader = (spark.read.schema(schema).option("header", "false")
              .option("recursiveFileLookup", "true"))
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def line_problems(lines: DataFrame, line_col: str = "line",
                  keep: list[str] | None = None,
                  schema: T.StructType = TRAIN_SCHEMA) -> DataFrame:
    """One row per line and problem: ``keep`` columns and ``problem``.

    Problems: 'empty_line' (and nothing else for that line), 'short_line'
    (fewer fields than the schema), 'extra_fields' (more) and 'bad_value'
    (a non-empty field among the declared ones that parses to null).
    """
    keep = ["line_id", "file_name", "line_no"] if keep is None else keep
    n = len(schema.fields)
    fields = F.split(F.col(line_col), _FIELD_SPLIT, -1)
    parsed = F.from_csv(F.col(line_col), _ddl(schema), CSV_OPTIONS)
    df = lines.select(*keep, F.col(line_col).alias("_line"), fields.alias("_f"),
                      parsed.alias("_r"))
    bad_checks = []
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, T.StringType):
            continue
        raw = F.get(F.col("_f"), i)
        text = F.regexp_replace(raw, r'^"(.*)"$', "$1")
        bad_checks.append(raw.isNotNull() & (text != F.lit(""))
                          & F.col(f"_r.`{f.name}`").isNull())
    bad = F.lit(False)
    for c in bad_checks:
        bad = bad | F.coalesce(c, F.lit(False))
    empty = F.col("_line") == F.lit("")
    count = F.size(F.col("_f"))
    problems = F.array_compact(F.array(
        F.when(empty, F.lit("empty_line")),
        F.when(~empty & (count < F.lit(n)), F.lit("short_line")),
        F.when(~empty & (count > F.lit(n)), F.lit("extra_fields")),
        F.when(~empty & bad, F.lit("bad_value")),
    ))
    return df.select(*keep, F.explode(problems).alias("problem"))
