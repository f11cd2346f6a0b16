"""Finding and masking personal data around cheap anchors.

One Aho-Corasick pass finds the few characters that every kind of personal data must hold:
the at-sign of an e-mail address, the plus and digit of a phone number, a dot between
digits, two digits with at most a space or hyphen between them, the scheme mark of an
address on the web and the letters that introduce a bank account.  Only there does a small parser for that kind expand to the
left and right and validate what it finds.  Matches of a kind do not overlap: the leftmost
counts, and one that fails validation is dropped with the text that it covers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.secrets import SPANS, span_count, span_text
from clickforge.workspace import ship_package

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "login")
BASE_KINDS = KINDS[:4]
_DIGITS = "0123456789"
_LABELS = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
#: How far after the start of its cue an account may begin, and its greatest length.
_ACCOUNT_WITHIN, _ACCOUNT_LENGTH = 48, 64
_LOGIN = re.compile(r"://([^\s/:@]+:[^\s/@]+)@")

Span = tuple[int, int]
#: A parser takes the text, the index of an anchor and the end of the last match of its kind.
#: It returns where the search for that kind goes on, and the valid spans before that.
Parser = Callable[[str, int, int], tuple[int, list[Span]]]


def luhn(number: str) -> bool:
    """The check digit of payment cards."""
    total = sum(map(int, number[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])) % 10 == 0


def _walk_left(text: str, at: int, least: int, allowed: str) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


_LOCAL_CHARACTERS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _email(text: str, at: int, done: int) -> tuple[int, list[Span]]:
    start = _walk_left(text, at, done, _LOCAL_CHARACTERS)
    domain = _LABELS.match(text, at + 1)
    if start == at or not domain:
        return done, []
    return domain.end(), [(start, domain.end())]


def _ip(text: str, at: int, done: int) -> tuple[int, list[Span]]:
    """All addresses in a chain of numbers joined by dots, four numbers at a time."""
    start = _walk_left(text, at, done, _DIGITS)
    while start - 1 > done and text[start - 1] == "." and text[start - 2] in _DIGITS:
        start = _walk_left(text, start - 1, done, _DIGITS)
    chain = _NUMBERS.match(text, start)
    if not chain:
        return done, []
    numbers, found = chain[0].split("."), []
    for i in range(0, len(numbers) - 3, 4):
        four = numbers[i:i + 4]
        end = start + len(".".join(four))
        if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) <= 255 for x in four):
            found.append((start, end))
        start = end + 1
    return chain.end(), found


def _card(text: str, at: int, done: int) -> tuple[int, list[Span]]:
    start = _walk_left(text, at, done, _DIGITS)
    while start - 1 > done and text[start - 1] in " -" and text[start - 2] in _DIGITS:
        start = _walk_left(text, start - 1, done, _DIGITS)
    groups = _GROUPS.match(text, start)
    if not groups:
        return done, []
    number = groups[0].replace(" ", "").replace("-", "")
    return groups.end(), [groups.span()] if 16 <= len(number) <= 19 and luhn(number) else []


def _phone(text: str, at: int, done: int) -> tuple[int, list[Span]]:
    found = _PHONE.match(text, at)
    if not found:
        return done, []
    return found.end(), [found.span()] if 8 <= sum(c in _DIGITS for c in found[0]) <= 15 else []


def _iban(text: str, at: int, done: int) -> tuple[int, list[Span]]:
    """The account number after its cue, by its check digits."""
    found = _ACCOUNT.search(text, at, at + _ACCOUNT_WITHIN + _ACCOUNT_LENGTH)
    if not found or found.start() >= at + _ACCOUNT_WITHIN:
        return done, []
    for end in range(found.end(), found.start() + 14, -1):
        number = text[found.start():end].replace(" ", "")
        if text[end - 1] != " " and int("".join(
                str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return end, [(found.start(), end)]
    return found.end(), []


def _login(text: str, at: int, done: int) -> tuple[int, list[Span]]:
    """The user name and password within the address of a server."""
    found = _LOGIN.match(text, at)
    return (found.end(), [found.span(1)]) if found else (done, [])


def _anchors() -> ahocorasick.Automaton:
    """Each anchor with the kinds it may belong to and the length of its text."""
    cues: dict[str, list[tuple[str, Parser]]] = {"@": [("email", _email)], "://": [("login", _login)]}
    for d in _DIGITS:
        cues[f".{d}"] = [("ip", _ip)]
        cues[f"+{d}"] = [("phone", _phone)]
        for e in _DIGITS:
            for between in ("", " ", "-"):
                cues[d + between + e] = [("card", _card)]
    for cue in ("IBAN", "Iban", "iban"):
        cues[cue] = [("iban", _iban)]
    out = ahocorasick.Automaton()
    for cue, parsers in cues.items():
        out.add_word(cue, (len(cue), [(KINDS.index(k), p) for k, p in parsers]))
    out.make_automaton()
    return out


class PersonalDataFinder:
    """Finds personal data in one text at a time."""

    def __init__(self) -> None:
        self.anchors = _anchors()

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(kind, start, end) in code points, by kind and then by start."""
        found, done = [], [0] * len(KINDS)
        for last, (length, parsers) in self.anchors.iter(text):
            at = last - length + 1
            for kind, parse in parsers:
                if at >= done[kind]:
                    done[kind], spans = parse(text, at, done[kind])
                    found += [(kind, s, e) for s, e in spans]
        return sorted(found)

    def masked(self, text: str) -> str:
        """The text with the name of its kind in place of each span."""
        out, last = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e in self.spans(text)):
            if start >= last:
                out += [text[last:start], f"<{KINDS[kind]}>"]
            elif end <= last:
                continue
            last = max(last, end)
        return "".join([*out, text[last:]])


def find_personal_data(spark: SparkSession, docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``personal``: its ``kind``, ``start`` and ``end``.

    Offsets count code points of ``text``; the end is exclusive.  Spans are ordered by kind
    and then by start.  Null and empty texts have none; repeated rows get equal results.
    """
    ship_package(spark)
    kept = docs.select(*keep, F.col("text").alias("__text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PersonalDataFinder()
        for batch in batches:
            out = [[{"kind": KINDS[k], "start": s, "end": e}
                    for k, s, e in finder.spans(text.as_py() or "")] for text in batch["__text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(out, pa.list_(span))], [*keep, "personal"])

    schema = kept.drop("__text").schema.add("personal", SPANS)
    return kept.mapInArrow(scan, schema)


def mask_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``<email>``, ``<phone>`` and so on in place of personal data in ``text``.

    Null texts stay null; all other columns stay as they are.
    """
    ship_package(spark)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PersonalDataFinder()
        for batch in batches:
            texts = pa.array([finder.masked(t.as_py()) if t.is_valid else None
                              for t in batch["text"]], batch["text"].type)
            at = batch.schema.get_field_index("text")
            yield pa.RecordBatch.from_arrays(
                [texts if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with counts and a digest of the four main kinds."""
    found = find_personal_data(spark, spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    counts = [span_count("personal", k).alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(span_text("personal", BASE_KINDS), 256).alias("base_sha256"),
                        span_text("personal").alias("spans"))
