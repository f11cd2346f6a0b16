"""Periodic runs, collocations and packed sequences against plain versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np

from clickforge.llm import packing, periodic_runs
from clickforge.llm.collocations import FILTER_BITS, Collocations, marked_counts, phrase_words

SCHEMA = "doc_id long, text string, lang string, start long, length long, piece long"


def plain_runs(w: list[str]) -> list[tuple[int, int, int]]:
    """All runs by comparing the words at every distance."""
    out = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            run = w[i:j + q]
            if len(run) >= max(6, 4 * q) and not any(
                    run[p:] == run[:len(run) - p] for p in range(1, q)):
                out.append((i, len(run), q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def periodic_texts() -> list[str]:
    rng, out = random.Random(3), []
    for _ in range(150):
        w = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(0, 70))
        if len(w) > 3 and rng.random() < 0.7:
            p, a = rng.randint(1, len(w) // 3), rng.randrange(len(w))
            w = [w[i] if i < a else w[a + (i - a) % p] for i in range(len(w))]
        out.append(rng.choice([" ", "\n ", "\t"]).join(w))
    return out


def plain_collocations(rows, support):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            for k in range(1, 6):
                count[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        hidden = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if a >= f[p[i:i + k]]}
        for p, a in frequent.items():
            if p not in hidden:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                out.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], total[lang], score))
    return out


def test_collocations(spark):
    rng = random.Random(8)
    words = ["New", "york", "city", "é漢", "of", "the", "a\x00b", "x-y", "\xa0"]
    rows = [(None, None), ("en", ""), (None, "the city, the city"), ("und", "THE city\vof")]
    for lang in ("en", "de", None):
        for _ in range(60):
            text = "".join(rng.choice(words) + rng.choices([" ", "  ", "\t", ". ", "\n"], (9, 1, 1, 1, 1))[0]
                           for _ in range(rng.randint(1, 60)))
            rows.append((lang, text + "new York city hall"))
    rows += rows[-3:]
    df = spark.createDataFrame([(i, t, lang, 1, 2, 3) for i, (lang, t) in enumerate(rows)],
                               SCHEMA).repartition(5)
    for support in (7, 40):
        got = Collocations(support).scored(df).collect()
        want = plain_collocations(rows, support)
        assert len(want) > 10 and {tuple(r) for r in got} == want and len(got) == len(want)
    assert Collocations().scored(df.limit(0)).count() == 0


def test_phrases_are_counted_one_length_at_a_time():
    data = np.frombuffer(b" ".join(b"w%d" % (i * i % 997) for i in range(20_000)), np.uint8)
    words = phrase_words(data, np.array([0, len(data)]), np.zeros(1, np.int16), np.ones(1, np.uint64))
    every_phrase = np.full(FILTER_BITS // 8, 255, np.uint8)
    tracemalloc.start()
    try:
        occurrences, most = [], 0
        for _, number in marked_counts(words, every_phrase):
            occurrences.append(int(number.sum()))
            most = max(most, tracemalloc.get_traced_memory()[0])
    finally:
        tracemalloc.stop()
    assert occurrences == [20_000 - i for i in range(5)]
    # Two lengths, the last one and the one at hand: their places, hashes and counts.
    assert most < 20_000 * 8 * 10


def test_packing_plan_fills_every_sequence_in_order():
    rng = np.random.default_rng(1)
    for _ in range(60):
        capacity = int(rng.integers(5, 60))
        counts = np.zeros(capacity + 1, np.int64)
        chosen = rng.integers(1, capacity + 1, 8)
        counts[chosen] = rng.integers(1, 50, 8)
        plan, filled = packing.plan_packing(counts, capacity), defaultdict(list)
        for n in range(1, capacity + 1):
            for s, o in zip(*plan.places(np.full(counts[n], n), np.arange(counts[n])), strict=True):
                filled[int(s)].append((int(o), n))
        assert sorted(filled) == list(range(plan.sequences))
        assert sum(map(len, filled.values())) == counts.sum()
        for pieces in filled.values():
            ends = np.cumsum([0, *[n for _, n in sorted(pieces)]])
            assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= capacity


def test_two_smaller_pieces_fill_a_gap_more_tightly():
    counts = np.zeros(13, np.int64)
    counts[[7, 4, 3, 2]] = 1, 3, 1, 1  # 7 + 4 leaves a gap; 7 + 3 + 2 and 4 + 4 + 4 are full
    assert packing.plan_packing(counts, 12).sequences == 2
