"""Finding credentials in texts with one automaton for all rules.

A rule is a head, after which a run of tail characters follows.  The heads, each with the
first tail character, are compiled into one automaton (see :mod:`.automaton`) that reads
every text once.  Where a head ends, the match is extended to the end of its run, and its
start is found by the reversed head.  Matches of a rule do not overlap: the leftmost counts,
and one whose run is too short is dropped with the text that it covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from clickforge.llm import text as tx
from clickforge.llm.automaton import Automaton, Scanner
from clickforge.workspace import ship_package


#: Spans of a text: what they are, and where.
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType())
                  .add("end", LongType()))


@dataclass(frozen=True)
class SecretRule:
    """``least`` counts the characters of the run after the head."""

    name: str
    head: str
    tail: str
    least: int
    ignore_case: bool = False


#: Assigned passwords and tokens, cloud access keys and long hexadecimal values.
ASSIGNED, ACCESS_KEY, HEX_VALUE = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
               "[A-Za-z0-9+/_.=-]", 6, ignore_case=True),
    SecretRule("access", "AKIA", "[A-Z0-9]", 16),
    SecretRule("hex", "[0-9a-f]{23}", "[0-9a-f]", 1))
#: Tokens with a known prefix, signed web tokens and private keys in text form.
RULES = (ASSIGNED, ACCESS_KEY, HEX_VALUE,
         SecretRule("prefixed", "(ghp|gho|ghs|ghu|glpat|xoxb|xoxp)[_-]", "[A-Za-z0-9_-]", 20),
         SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8}[A-Za-z0-9_-]*\.eyJ", "[A-Za-z0-9_.-]", 16),
         SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY----", "-", 1))


class CompiledRules:
    """The automata of ``rules``, built once and sent to the tasks."""

    def __init__(self, rules: tuple[SecretRule, ...] = RULES) -> None:
        self.rules = rules
        self.all = Automaton([(r.head + r.tail, r.ignore_case) for r in rules])
        self.heads = [Automaton([(r.head, r.ignore_case)], anywhere=False, backwards=True)
                      for r in rules]
        self.tails = [Automaton([(r.tail + "+", False)], anywhere=False) for r in rules]


class SecretScanner:
    """Finds the spans of the rules in one text at a time."""

    def __init__(self, compiled: CompiledRules) -> None:
        self.rules, self.heads, self.tails = compiled.rules, compiled.heads, compiled.tails
        self.scanner = Scanner(compiled.all)

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) in bytes, by start and then by rule."""
        found, done = [], [0] * len(self.rules)
        for at, rules in self.scanner.ends_in(data):
            for r in rules:
                if at < done[r]:
                    continue
                start = at - self.heads[r].longest(data, at - 1, -1)
                if start < done[r]:
                    continue
                done[r] = at + self.tails[r].longest(data, at)
                if done[r] - at >= self.rules[r].least:
                    found.append((start, r, done[r]))
        return sorted(found)


def character_offsets(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans with offsets in code points instead of bytes."""
    cuts, last, count = {}, 0, 0
    for cut in sorted({x for s, _, e in spans for x in (s, e)}):
        count += len(data[last:cut].decode("utf-8", "replace"))
        cuts[cut], last = count, cut
    return [(cuts[s], r, cuts[e]) for s, r, e in spans]


def find_secrets(spark: SparkSession, docs: DataFrame, *keep: str,
                 rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``secrets``: its ``kind``, ``start`` and ``end``.

    Offsets count code points of ``text``; the end is exclusive.  Spans are ordered by start
    and then by rule.  Null and empty texts have none; repeated rows get equal results.
    """
    ship_package(spark)
    kept = docs.select(*keep, F.col("text").alias("__text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    names = [r.name for r in rules]
    compiled = CompiledRules(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(compiled)
        for batch in batches:
            data, offs = tx.text_bytes(batch["__text"])
            flat, cut, out = memoryview(data), offs.tolist(), []
            for a, b in zip(cut[:-1], cut[1:], strict=True):
                one = bytes(flat[a:b])
                spans = scanner.spans(one)
                out.append([{"kind": names[r], "start": s, "end": e}
                            for s, r, e in character_offsets(one, spans)] if spans else [])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(out, pa.list_(span))], [*keep, "secrets"])

    schema = kept.drop("__text").schema.add("secrets", SPANS)
    return kept.mapInArrow(scan, schema)


def span_text(spans: str, kinds: tuple[str, ...] = ()):
    """``kind:start:end`` of an array of spans, joined by commas; ``kinds`` selects some."""
    chosen = F.filter(spans, lambda x: x["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def span_count(spans: str, kind: str):
    """How many of an array of spans are of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with counts and a digest of the three main kinds."""
    found = find_secrets(spark, spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    main = tuple(r.name for r in (ASSIGNED, ACCESS_KEY, HEX_VALUE))
    counts = [span_count("secrets", k).alias(f"n_{k}") for k in main]
    return found.select("doc_id", *counts,
                        F.sha2(span_text("secrets", main), 256).alias("base_sha256"),
                        span_text("secrets").alias("spans"))
