"""Divergence of sources against exact counts of small tables, and perfect hashes against dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from benefit_audit.llm import divergence, perfect_hash
from benefit_audit.llm.flat import flat_bytes


def plain_divergence(rows, least_docs, top):
    """The same report from dictionaries and whole numbers."""
    rows = [tuple(v or "" for v in r) for r in rows]
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    docs, n = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        docs[lang].update(set(terms(text)))
        n[lang, source].update(terms(text))
    out = []
    for lang in docs:
        kept = [w for w, d in docs[lang].items() if d >= least_docs]
        groups = {s: c for (of, s), c in n.items() if of == lang}
        total = lambda c: sum(c[w] for w in kept)
        share = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (total(c) + len(kept)) for w in kept}
        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        far = lambda a, b: (a - b) * (a - b) // b
        for s in groups:
            pairs = [(-sum(far(p[s][w], p[o][w]) for w in kept), o.encode(), o) for o in groups if o != s]
            words = [(-far(p[s][w], q[w]), w.encode(), w) for w in kept if groups[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out += [(lang, s, part, item, -v, rank) for rank, (v, _, item) in enumerate(found, 1)]
    return sorted(out)


def rows():
    r = random.Random(4)
    words = ["the", "Sea", "é", "SEA", "naïve", "a-b", "x1y", "ÉÉ", "👍", "river", "the_end", "stone"] + [f"w{c}" for c in "abcdefghij"]
    text = lambda: " ".join(r.choices(words, k=r.randint(0, 30)))
    made = [(r.choice(["en", "de", None]), r.choice(["web", "web", "book", "", None, "é"]), text()) for _ in range(200)]
    return made + [("xx", "a", "once"), ("xx", "b", None), ("yy", "alone", "one\0one"), ("en", "long", "stone river " * 50_000)] + made[:3] * 5


@pytest.mark.parametrize("limits", [{}, {"SHARD_WORDS": 4, "PASS_WORDS": 9, "HELD_COUNTS": 1, "HELD_WORDS": 5, "STRETCH": 1000}])
def test_report_equals_the_plain_statement(spark, monkeypatch, limits):
    for name, value in limits.items():  # several shards and passes, and counts passed on at once
        monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame([(*r, 1) for r in rows()], "lang string, source string, text string, word int").repartition(3)
    got = sorted(map(tuple, divergence.source_divergence(docs, top=5).collect()))
    assert got == plain_divergence(rows(), 3, 5)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_words_with_equal_hashes_are_told_apart(spark, monkeypatch):
    def by_first_letter(data, starts, ends):
        return perfect_hash.mixed(data[starts].astype(np.uint64)) if len(starts) else np.zeros(0, np.uint64)

    monkeypatch.setattr(divergence, "word_hashes", by_first_letter)
    docs = spark.createDataFrame(rows(), "lang string, source string, text string")
    assert sorted(map(tuple, divergence.source_divergence(docs, top=50).collect())) == plain_divergence(rows(), 3, 50)


def test_perfect_hashes_number_their_own_words_only():
    r = random.Random(1)
    words = sorted({bytes(r.choices(b"abcdefgh", k=r.randint(1, 9))) for _ in range(5000)})
    data, bounds = flat_bytes(pa.array(words, pa.binary()))
    hashes = perfect_hash.word_hashes(data, bounds[:-1], bounds[1:])
    sets = [np.arange(0, len(words), 3), np.arange(0), np.arange(1, len(words), 3), np.array([2])]
    made = [perfect_hash.build(hashes[s]) for s in sets]
    in_order = [words[s[i]] for s, (_, _, order) in zip(sets, made) for i in order]
    assert len(in_order) == sum(map(len, sets))
    packed = [np.packbits(taken, bitorder="little").tobytes() for _, taken, _ in made]
    every = perfect_hash.PerfectHashes([sizes for sizes, _, _ in made], packed, in_order)
    for k, members in enumerate(sets):
        numbers = every.verified(every.numbers(np.full(len(words), k), hashes), data, bounds[:-1], bounds[1:])
        assert np.flatnonzero(numbers >= 0).tolist() == members.tolist()
        assert all(in_order[numbers[i]] == words[i] for i in members)
