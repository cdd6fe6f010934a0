"""Divergence of sources against direct sums in whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm import source_divergence as divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, min_docs, top_terms):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([c or "" for c in r] for r in rows):
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    found = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def probabilities(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def value(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: probabilities(c) for s, c in groups.items()}, probabilities(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(value(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-value(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(ranked, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    # Made-up documents: one source holds a third of them; words, languages and sources vary in frequency.
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ["Tak", "ÉTÉ", "été", "x", "ω", "lo"] for b in ["", "a", "B", "é", "zz"]]
    found = []
    for i in range(400):
        text = " ".join(rng.choice(words[: 4 + i % 27]) for _ in range(rng.randrange(30))) + rng.choice(["", "½ 7,x_y\n", "don't"])
        found.append((rng.choice(["a", "a", "b"]), "big" if i % 3 == 0 else f"s{rng.randrange(9)}", text))
    odd = [(None, None, None), ("", "s1", "lonely words"), ("c", "only", None), ("d", "s1", ""), ("d", "s2", "..."), ("a", None, "tak " * 50)]
    return found + odd + found[:5]


@pytest.mark.parametrize("sources, terms", [(16, 4096), (2, 3)])
def test_equals_direct_sums_in_any_blocks(spark, rows, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, total int")
    got = [tuple(r) for r in divergence.source_divergence(docs, min_docs=5, top_terms=3).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 5, 3)
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def test_counts_do_not_depend_on_parts(spark, monkeypatch):
    docs = spark.createDataFrame([("a", "s", "one two, Two three " * 40)], "lang string, source string, text string")
    whole = divergence.term_counts(docs).collect()
    assert {(r["term"], r["n"], r["n_docs"]) for r in whole} == {("one", 40, 1), ("two", 80, 1), ("three", 40, 1)}
    words = b"".join(b" ".join(part) + b" " for part in divergence._words(b"ab, cd.EF " * 9))
    monkeypatch.setattr(divergence, "TEXT_PART", 4)
    assert words.split() == [w for part in divergence._words(b"ab, cd.EF " * 9) for w in part]
