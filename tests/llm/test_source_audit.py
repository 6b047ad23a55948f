"""The differences between sources against a term-by-term calculation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least: int, top: int) -> set[tuple]:
    counts, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in [[x or "" for x in row] for row in rows]:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        whole = Counter()
        for s in names:
            whole.update(counts[lang, s])

        def shares(group):
            total = sum(group[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (group[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(part, source, values, ranks):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
            return {(lang, source, part, item, value, i) for i, (item, value) in enumerate(order[:ranks], 1)}

        by_source, q = {s: shares(counts[lang, s]) for s in names}, shares(whole)
        for s, p in by_source.items():
            out |= ranked("pair", s, {o: sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept)
                                      for o, r in by_source.items() if o != s}, None)
            out |= ranked("term", s, {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept
                                      if counts[lang, s][t] and p[t] > q[t]}, top)
    return out


@pytest.mark.parametrize("least, top", [(3, 10), (1, 4), (500, 10)])
def test_audit(spark, least, top):
    rng = random.Random(11)
    words = ["one", "Two", "two", "thrEe", "été", "ÉTÉ", "a1b", "zz", "𝒳y", "ﬁn", "ÿ", "rare"] + [f"w{c}" for c in "abcdefghijklmnop"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s2", "s3", "é"]),
             " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 40)))) for _ in range(150)]
    rows += [("en", None, None), ("fr", "no-terms", "12 34 !"), ("xx", "alone", "one one"), ("", "", ""), (None, None, "two")] + rows[:5]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, n long, term string")
    got = [tuple(r) for r in audit_sources(docs, least, top).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, least, top)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
