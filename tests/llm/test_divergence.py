"""Differences in wording between sources against plain counting, on small texts made up here."""

import re
from collections import Counter

import numpy as np

from martlet.llm.divergence import source_divergence, word_shares


def brute_force_divergence(rows, min_docs, top):
    words = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    rows = [(lang or "", source or "", words(text)) for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        docs = Counter(w for r in rows if r[0] == lang for w in set(r[2]))
        kept = {w for w, n in docs.items() if n >= min_docs}
        counts = {s: Counter(w for r in rows if r[:2] == (lang, s) for w in r[2] if w in kept) for s in {r[1] for r in rows if r[0] == lang}}
        total = sum(counts.values(), Counter())
        share = lambda c, w: 1 + 10**9 * (c[w] + 1) // (c.total() + len(kept))
        excess = lambda p, q: (p - q) ** 2 // q
        for source, own in counts.items():
            pairs = [(other, sum(excess(share(own, w), share(c, w)) for w in kept)) for other, c in counts.items() if other != source]
            terms = [(w, excess(share(own, w), share(total, w))) for w in own if share(own, w) > share(total, w)]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(ranked)]
    return out


def test_divergence_matches_plain_counting(spark):
    random = np.random.default_rng(2)
    words = ["Alpha", "beta", "GAMMA", "délta", "Ünter", "über", "x1y", "it's", "日本", "\x85nel", "omega", "tie", "tied"]
    rows = [(["en", "de", None][i % 3], ["a", "b", "c", None, "é"][i % 5 if i % 2 else 0], " ,\n-"[i % 4].join(random.choice(words, i % 23)))
            for i in range(300)]
    rows += [("fr", "a", "once"), ("fr", "b", None), ("fr", "c", ""), ("it", "only", "same same " * 20_000), ("en", "a", rows[5][2])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(6)
    for min_docs, top in ((3, 200), (1, 4)):
        found = source_divergence(docs, min_docs, top).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force_divergence(rows, min_docs, top))
    assert source_divergence(docs.where("false")).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([0, 7, 10**12, 8 * 10**15]), 9 * 10**15 - 1
    assert word_shares(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
