"""Collocations against counts by hand and by brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from spark_insights.llm.collocations import find_collocations, sorted_phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], "lang string, text string, key string, n string")
    return sorted(tuple(r) for r in find_collocations(docs, **options).collect())


def brute_force(rows, least, first):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, k, p.decode(), -a, left, right, n, -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:first], 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(7)
    words = ["de", "en", "New", "york", "city", "é", "ﬁ", "a'b", "x y", "=", "the"]
    weights = [9, 9, 5, 5, 5, 2, 2, 1, 1, 3, 20]
    rows = [
        (rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "\t", ", ", "\n"]) for w in rng.choices(words, weights, k=120)))
        for _ in range(60)
    ]
    rows += [("en", None), (None, ""), ("de", " \n.,"), ("en", "long words " * 20_000), ("fr", "one"), ("en", rows[0][1]), ("en", rows[0][1])]
    for options in ({"least": 10, "first": 2000}, {"least": 3, "first": 7}):
        expected = brute_force(rows, **options)
        assert len(expected) > 20
        assert found(spark, rows, **options) == expected


def test_by_hand(spark):
    # "new york" stands inside "in new york" in two of five cases, which is less than half
    rows = [("en", "in new york. in new york. new york. new york. new york. new car")]
    assert found(spark, rows, least=2) == [
        ("en", 1, "new york", 5, 6, 5, 14, 833333),
        ("en", 2, "in new york", 2, 2, 5, 14, 400000),
    ]
    assert found(spark, []) == []


def test_quicksort_counts_weighted_suffixes():
    rng = np.random.default_rng(3)
    words = rng.integers(1, 6, (3, 5000)).astype(np.uint64)
    words[2, ::7] = 0
    counts = rng.integers(1, 4, 5000)
    expected = Counter()
    for (a, b, c), n in zip(words.T.tolist(), counts.tolist()):
        expected[a, b] += n
        expected[a, b, c] += n * (c > 0)
    own = {}
    for size, pointers, totals in sorted_phrases(words, counts, 60):
        own |= {tuple(words[:size, p].tolist()): n for p, n in zip(pointers, totals.tolist())}
    assert own == {p: n for p, n in expected.items() if n >= 60}
