"""Phrases against counts of plain Python, with automata of every size."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from docmart.llm import phrases
from tests.conftest import data_dir


def brute_phrases(rows, least, top=2000):
    """lang, rank, phrase, a, l, r, n, score, phrase by phrase."""
    f = {}
    for lang, text in rows:
        own = f.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in f.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        known = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        inside = Counter()
        for p, c in known.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], c)
        found = []
        for p, a in known.items():
            score, _, l, r = min(
                (2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))
            )
            if 100 * inside[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


def made_up(seed):
    """Texts of few words, so that many phrases repeat, with odd marks and spaces."""
    rng = random.Random(seed)
    words = ["a", "B", "é", "the", "The", "of", "x" * 50, "日本", "zz", "the of"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "!?", "\u00a0"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))) for _ in range(300)]
    return rows + [("en", None), (None, ""), ("fr", " . "), ("de", "one two three four " * 40), ("en", "same same"), ("en", "same same")]


@pytest.mark.parametrize("sizes", [{}, {"RANGE_BYTES": 300, "AUTOMATON_WORDS": 50, "SEGMENT": 40, "SAMPLED_DOCS": 100}])
def test_phrases_equal_plain_counts(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(phrases, name, value)
    rows = made_up(3)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, f int, phrase string").repartition(5)
    got = phrases.find_phrases(docs, least=5).collect()
    assert sorted(map(tuple, got)) == brute_phrases(rows, 5)
    assert sorted(map(tuple, phrases.find_phrases(docs, least=5, top=7).collect())) == brute_phrases(rows, 5, 7)
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_phrases_of_all_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    got = phrases.find_phrases(docs).collect()
    assert sorted(map(tuple, got)) == brute_phrases(docs.select("lang", "text").collect(), 30)


def test_automata_keep_runs_and_add_their_weights():
    rng = np.random.default_rng(1)
    runs = rng.integers(0, 3, (200, 4)).astype(np.uint64)
    parts = [x[np.lexsort(x.T[::-1])] for x in (runs[:90], runs[90:])]
    automata = [phrases.CountAutomaton(x, np.ones(len(x), np.int64)) for x in parts]
    union = phrases.CountAutomaton.union([phrases.CountAutomaton.unpack(a.pack()) for a in automata])
    for length in (1, 2, 4):
        found = {tuple(p): n for p, n in zip(*(x.tolist() for x in union.prefixes(length)))}
        assert found == Counter(map(tuple, runs[:, :length].tolist()))
