"""Pieces of reference SQL (DuckDB dialect) for the v1 feature layout.

The reference SQL states, without Spark, what several jobs return; tests
run it in DuckDB over the same tables and compare.  These helpers write the
repeated parts (block values, vocabularies, block offsets) once, from the
same v1 layout the jobs read from ``feature_roles``.
"""

from __future__ import annotations

from clickforge.plans.spec import CLICK_V1

TRAINING_ROWS = "SELECT * FROM ad_impressions WHERE label IN (0.0, 1.0)"


def text(col: str) -> str:
    """A category as text, null when null or empty (vocabulary rules)."""
    return f"NULLIF(CAST({col} AS VARCHAR), '')"


def cross(left: str, right: str) -> str:
    """A cross text: both sides as text, null spelled 'null', no separator."""
    return (f"(coalesce(CAST({left} AS VARCHAR), 'null') || "
            f"coalesce(CAST({right} AS VARCHAR), 'null'))")


def block_exprs(spec=CLICK_V1, alias: str = "") -> list[tuple[str, str]]:
    """(block, SQL value expression) of every one-hot block, in vector order.

    ``alias`` prefixes the column references (such as ``"r."``).
    """
    return ([(c, text(alias + c)) for c in spec.categorical]
            + [(c.name, cross(alias + c.left, alias + c.right)) for c in spec.crosses])


def block_values(source: str, key: str, spec=CLICK_V1) -> str:
    """(key, block, value) rows of every block of every source row."""
    return "\n  UNION ALL ".join(
        f"SELECT {key} AS key, '{b}' AS block, {e} AS value FROM {source}"
        for b, e in block_exprs(spec))


def vocabulary(source: str, spec=CLICK_V1) -> str:
    """(block, value, count, index) over a source relation."""
    return f"""SELECT block, value, count,
    CAST(row_number() OVER (PARTITION BY block ORDER BY count DESC, value) - 1 AS INTEGER)
      AS index
  FROM (SELECT block, value, count(*) AS count
        FROM ({block_values(source, 'NULL', spec)}) v
        WHERE value IS NOT NULL GROUP BY block, value) c"""


def block_order(spec=CLICK_V1) -> str:
    """(block, ord, kind) of every block in vector order."""
    rows = [(b, "one_hot") for b in spec.one_hot_blocks] + spec.scalar_blocks
    return " UNION ALL ".join(
        f"SELECT '{b}' AS block, {i} AS ord, '{k}' AS kind" for i, (b, k) in enumerate(rows))


def training_layout_ctes(spec=CLICK_V1) -> str:
    """CTEs tr (training rows), vocab, widths (block, width, offset) fitted on tr."""
    return f"""tr AS ({TRAINING_ROWS}),
vocab AS ({vocabulary('tr', spec)}),
blocks AS ({block_order(spec)}),
w AS (SELECT b.block, b.ord, b.kind,
        CASE WHEN b.kind = 'one_hot' THEN (SELECT count(*) FROM vocab v WHERE v.block = b.block)
             ELSE 1 END AS width
      FROM blocks b),
widths AS (SELECT block, ord, kind, CAST(width AS INTEGER) AS width,
             CAST(coalesce(sum(width) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING
                                           AND 1 PRECEDING), 0) AS INTEGER) AS "offset"
           FROM w)"""


def numeric_means(source: str, spec=CLICK_V1) -> str:
    """(column_name, mean, present_rows) of the numeric and log columns over a source."""
    parts = []
    for c in spec.numeric:
        parts.append(f"SELECT '{c}' AS column_name, {c} AS x FROM {source}")
    for c in spec.log_numeric:
        parts.append(f"SELECT '{c}' AS column_name, "
                     f"CASE WHEN {c} + 1.0 > 0 THEN ln({c} + 1.0) END AS x FROM {source}")
    union = " UNION ALL ".join(parts)
    return f"""SELECT column_name, avg(x) AS mean, count(x) AS present_rows
  FROM ({union}) u WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY column_name"""


def filled(col: str, kind: str, means: str = "means") -> str:
    """A numeric or log value with null/NaN replaced by its training mean."""
    x = col if kind == "numeric" else f"CASE WHEN {col} + 1.0 > 0 THEN ln({col} + 1.0) END"
    return (f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, "
            f"(SELECT mean FROM {means} WHERE column_name = '{col}'))")


def sparse_vectors(source: str, key: str, spec=CLICK_V1) -> str:
    """(key, slot, value) of the non-zero slots of every source row's vector.

    Needs the CTEs of :func:`training_layout_ctes` and a ``means`` CTE.
    """
    onehot = f"""SELECT bv.key, wd."offset" + vo.index AS slot, 1.0 AS value
  FROM ({block_values(source, key, spec)}) bv
  JOIN vocab vo ON vo.block = bv.block AND vo.value = bv.value
  JOIN widths wd ON wd.block = bv.block"""
    scalars = []
    for col, kind in spec.scalar_blocks:
        if kind == "presence":
            val = f"CAST({col} IS NOT NULL AS DOUBLE)"
        else:
            val = filled(col, kind)
        scalars.append(
            f"SELECT {key} AS key, (SELECT \"offset\" FROM widths WHERE block = '{col}' "
            f"AND kind = '{kind}') AS slot, {val} AS value FROM {source}")
    body = " UNION ALL ".join([onehot, *scalars])
    return f"SELECT key, CAST(slot AS INTEGER) AS slot, value FROM ({body}) s WHERE value <> 0"
