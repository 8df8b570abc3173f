"""Collocations against a count of every phrase in Python, on texts made up here."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from slatework.llm.collocations import collocations

SCHEMA = "text string, lang string, size int, phrase string, n string, word string"


def slow_collocations(rows, top, min_count, inside_percent=50):
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:])
                  if 100 * a >= inside_percent * f[q]}
        scored = []
        for p in set(candidates) - inside:
            score, k = min((1_000_000 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    rows = [(None, None), (None, "en"), ("", "en"), (" \t\n.", "en"), ("one", "xx"), ("Ö ö O o " * 30, None),
            ("same " * 3000, "en"), ("Salt and pepper, salt AND\tpepper. And pepper\nsalt " * 20, "en")]
    for i in range(200):  # frequent and rare words, some of them always in pairs
        words = [f"w{w}" if w % 5 else f"w{w} next{w}" for w in rng.zipf(1.3, 200) % 400]
        rows.append(("".join(w + ["", ",", "\n"][int(e)] + " " for w, e in zip(words, rng.choice(3, 200, p=[.9, .05, .05]))),
                     ["en", "fr"][i % 2]))
    return rows + rows[-3:]


@pytest.mark.parametrize("top,min_count", [(5, 3), (40, 10), (2000, 10)])
def test_equal_to_counting_every_phrase(spark, texts, top, min_count):
    docs = spark.createDataFrame([(*row, 1, "p", "n", "w") for row in texts], SCHEMA)
    found = collocations(docs, top=top, min_count=min_count).collect()
    assert sorted(map(tuple, found)) == slow_collocations(texts, top, min_count)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
