"""Collocations against counting every phrase in Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from margelle.llm.collocations import frequent_prefixes, mine_phrases

COLUMNS = "doc_id long, lang string, text string, phrase string, count string"


def _phrases(rows, least, longest, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k]: 0 for q in phrases for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        for q in phrases:
            for k in range(2, len(q)):
                for i in range(len(q) - k + 1):
                    inner[q[i : i + k]] = max(inner[q[i : i + k]], count[q])
        rows = []
        for p in phrases:
            if 100 * inner.get(p, 0) < 80 * count[p]:
                score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i, text.decode(), -a, l, r, n[lang], -s) for i, (s, a, text, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("least, longest, top", [(30, 4, 2000), (5, 3, 7)])
def test_phrases_match_brute_force(spark, least, longest, top):
    rng = random.Random(4)
    words = "The of and river Stone light über água I'm 12 \x00odd".split(" ")
    rows = []
    for k in range(600):
        text = "".join(rng.choice(words[: rng.randrange(3, 11)]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(rng.randrange(60)))
        rows.append((k, rng.choice(["en", "de", None]), text, "x", "y"))
    rows += [(1000, "en", None, "x", "y"), (1001, "en", "", "x", "y"), (1002, "en", "the of " * 20_000, "x", "y")] + rows[:9]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(4)
    got = sorted(map(tuple, mine_phrases(docs, least=least, longest=longest, top=top).collect()))
    assert got == _phrases([r[1:3] for r in rows], least, longest, top) and got


def test_quicksort_counts_prefixes():
    rng = np.random.default_rng(3)
    runs, counts = rng.integers(1, 5, (3, 400)).astype(np.int32), rng.integers(1, 4, 400)
    runs[2, :50] = 0
    want = Counter()
    for run, n in zip(runs.T.tolist(), counts.tolist()):
        for size in range(1, 4):
            if 0 not in run[:size]:
                want[tuple(run[:size])] += n
    got = {tuple(runs[:size, at].tolist()): n for at, size, n in frequent_prefixes(runs, counts, 12)}
    assert got == {p: n for p, n in want.items() if n >= 12}


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], COLUMNS)).count() == 0
