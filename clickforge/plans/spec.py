"""Feature roles: which columns are categories, crosses, flags and numbers.

A :class:`FeatureSpec` is a small, frozen description of a model version.  It
is read from the ``feature_roles`` configuration table (a few dozen rows),
checked against the schema and data of the training table, and expanded
into pipeline stages by :mod:`clickforge.plans.features`.

Vector order: one-hot blocks of the categorical columns by position, then of
the crosses by position, then the presence flags, the numeric columns and the
log-scaled columns, each by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.functions.columns import known_category

ROLES = ("label", "categorical", "cross", "presence", "numeric", "log_numeric")


@dataclass(frozen=True)
class Cross:
    """A crossed feature: the text of ``left`` followed by the text of ``right``."""

    name: str
    left: str
    right: str


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns of one model version."""

    label: str | None = "label"
    categorical: tuple[str, ...] = ()
    crosses: tuple[Cross, ...] = ()
    presence: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    log_numeric: tuple[str, ...] = ()
    problems: tuple[tuple[str | None, str, str], ...] = field(default=(), compare=False)

    @property
    def one_hot_blocks(self) -> list[str]:
        """Names of the one-hot blocks, in vector order."""
        return list(self.categorical) + [c.name for c in self.crosses]

    @property
    def scalar_blocks(self) -> list[tuple[str, str]]:
        """(column, kind) of the width-1 blocks after the one-hot blocks."""
        return ([(c, "presence") for c in self.presence]
                + [(c, "numeric") for c in self.numeric]
                + [(c, "log_numeric") for c in self.log_numeric])

    def input_columns(self) -> list[str]:
        """Raw columns the features read, without duplicates, in first-use order."""
        cols: list[str] = []
        for c in [*self.categorical, *[x for cr in self.crosses for x in (cr.left, cr.right)],
                  *self.presence, *self.numeric, *self.log_numeric]:
            if c not in cols:
                cols.append(c)
        return cols

    def require_valid(self) -> None:
        """Raise when the roles themselves are inconsistent (see :attr:`problems`)."""
        if self.problems:
            raise ValueError(f"invalid feature roles: {list(self.problems)}")


# Version v1 of the click model, the default layout of ``feature_roles``.
CLICK_V1 = FeatureSpec(
    label="label",
    categorical=("uid", "hour", "advertiser_id", "campaign_id", "ad_id", "site_id", "c1", "c2"),
    crosses=(Cross("ca", "campaign_id", "ad_id"), Cross("cc", "c1", "c2")),
    presence=("c3",),
    numeric=("n1",),
    log_numeric=("n2",),
)


def spec_from_rows(rows) -> FeatureSpec:
    """Build a spec from role rows (column_name, role, cross_name, position).

    A repeated row states the same role again and counts once.  Inconsistent
    roles (a cross without exactly two columns, an unknown role, no label)
    are recorded in ``problems`` as (column, role, problem).
    """
    by_role: dict[str, list[tuple[int, str]]] = {r: [] for r in ROLES}
    crosses: dict[str | None, list[tuple[int, str]]] = {}
    problems: list[tuple[str | None, str, str]] = []
    unique = {}
    for r in rows:
        unique.setdefault((r["column_name"], r["role"], r["cross_name"], r["position"]), r)
    for r in unique.values():
        role = r["role"]
        if role == "cross":
            crosses.setdefault(r["cross_name"], []).append((int(r["position"]), r["column_name"]))
        elif role in by_role:
            by_role[role].append((int(r["position"]), r["column_name"]))
        else:
            problems.append((r["column_name"], role, "unknown_role"))
    cross_list: list[tuple[int, Cross]] = []
    for name, members in crosses.items():
        members.sort()
        if name is None or len(members) != 2:
            problems.append((None, "cross", "cross_arity"))
            continue
        cross_list.append((members[0][0], Cross(name, members[0][1], members[1][1])))
    cross_list.sort(key=lambda t: t[0])
    labels = [c for _, c in sorted(by_role["label"])]
    if not labels:
        problems.append((None, "label", "no_label"))

    def ordered(role):
        return tuple(c for _, c in sorted(by_role[role]))

    return FeatureSpec(
        label=labels[0] if labels else None,
        categorical=ordered("categorical"),
        crosses=tuple(c for _, c in cross_list),
        presence=ordered("presence"),
        numeric=ordered("numeric"),
        log_numeric=ordered("log_numeric"),
        problems=tuple(problems),
    )


def require_columns(spec: FeatureSpec, schema: T.StructType) -> None:
    """Fail, before any row is read, on a role whose column is missing or of the wrong type."""
    types = {f.name: f.dataType for f in schema.fields}
    numbers = [spec.label, *spec.numeric, *spec.log_numeric]
    members = [c for cross in spec.crosses for c in (cross.left, cross.right)]
    wrong = [f"{c} is missing" for c in dict.fromkeys(
        [*numbers, *spec.categorical, *members, *spec.presence]) if c not in types]
    wrong += [f"{c} is not numeric" for c in dict.fromkeys(numbers)
              if c in types and not isinstance(types[c], T.NumericType)]
    if wrong:
        raise ValueError(f"feature roles do not fit the table: {', '.join(wrong)}")


def role_rows(roles: DataFrame, version: str) -> list:
    """The role rows of one version (a configuration table of a few dozen rows)."""
    return (roles.where(F.col("model_version") == F.lit(version))
                 .select("column_name", "role", "cross_name", "position")
                 .distinct()
                 .collect())


def spec_for_version(roles: DataFrame, version: str) -> FeatureSpec:
    """Spec of ``version`` from the feature_roles table."""
    rows = role_rows(roles, version)
    if not rows:
        raise ValueError(f"no feature roles for model version {version!r}")
    return spec_from_rows(rows)


def check_roles(rows, table: DataFrame) -> list[tuple[str | None, str, str]]:
    """Every problem of the role rows against the table's schema and data.

    Returns (column_name, role, problem) tuples: missing_column, not_numeric,
    all_null, cross_arity, no_label.  The data check is one aggregate pass
    over the categorical and cross columns that exist.
    """
    rows = list({(r["column_name"], r["role"], r["cross_name"], r["position"]): r
                 for r in rows}.values())
    spec = spec_from_rows(rows)
    problems: list[tuple[str | None, str, str]] = [
        p for p in spec.problems if p[2] in ("cross_arity", "no_label")]
    schema = {f.name: f.dataType for f in table.schema.fields}
    categorical_like: list[tuple[str, str]] = []
    seen = set()
    for r in rows:
        name, role = r["column_name"], r["role"]
        if name not in schema:
            problems.append((name, role, "missing_column"))
            continue
        if role in ("numeric", "log_numeric", "label") and not isinstance(
                schema[name], T.NumericType):
            problems.append((name, role, "not_numeric"))
        if role in ("categorical", "cross") and (name, role) not in seen:
            seen.add((name, role))
            categorical_like.append((name, role))
    if categorical_like:
        names = sorted({n for n, _ in categorical_like})
        counts = table.agg(*[F.count(known_category(n)).alias(n) for n in names]).first()
        for name, role in categorical_like:
            if counts[name] == 0:
                problems.append((name, role, "all_null"))
    return problems
