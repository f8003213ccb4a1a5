"""The source audit against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tarmac.llm import source_audit
from tarmac.llm.source_audit import audit_sources, fold, shares

DOCS = "rank int, text string, lang string, source string"  # `rank` clashes with a name in the result


def brute(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, counts = Counter(), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(found)
        documents.update((lang or "", term) for term in set(found))
    result = set()
    for lang in {lang for lang, _ in counts}:
        kept = [term for (own, term), n in documents.items() if own == lang and n >= least]
        groups = {source: c for (own, source), c in counts.items() if own == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares_of, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in shares_of.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in shares_of.items() if o != s]
            terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return result


def made_up(seed):
    pick = random.Random(seed)
    terms = ["Ka", "lo", "é漢", "x1y", "Été", "été", "tu", "𝒳a", "KA-ka", "zz"]
    rows = []
    for i in range(300):
        source = pick.choice(["hot", "hot", "hot", "s1", "s2", "é", None])
        liked = terms[: 4 + len(source or "")]
        rows.append((i, " ".join(pick.choice(liked) for _ in range(pick.randrange(12))), pick.choice(["aa", "aa", "bb"]), source))
    rows += [(0, None, "aa", "silent"), (0, "", None, None), (0, "only once", "cc", "s1"), (0, "12 !?", "cc", "s2"), (0, "ka " * 50_000, "aa", "s1"), rows[3], rows[3]]
    return rows


def test_divergences_equal_brute_force(spark, monkeypatch):
    rows = made_up(1)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for limit in (source_audit.BROADCAST_SOURCES, 0):
        monkeypatch.setattr(source_audit, "BROADCAST_SOURCES", limit)
        got = [tuple(r) for r in audit_sources(docs, least=10, top=3).collect()]
        expected = brute(rows, 10, 3)
        assert len(got) == len(expected) and set(got) == expected
    assert ("cc", "s1", "pair", "s2", 0, 1) in expected  # nothing is kept there
    assert audit_sources(docs.limit(0)).count() == 0


def test_stripes_are_handed_on_when_their_room_is_full(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "ROOM", 20)
    batches = spark.createDataFrame(made_up(2), DOCS).fillna("").toArrow().to_batches(max_chunksize=25)
    found, total = Counter(), 0
    for batch in fold(iter(batches)):
        for r in batch.to_pylist():
            found[r["lang"], r["source"], r["term"]] += r["count"]
            total += 1
    monkeypatch.undo()
    whole = {(r["lang"], r["source"], r["term"]): r["count"] for b in fold(iter(batches)) for r in b.to_pylist()}
    assert found == whole and total > len(whole)


def test_shares_stay_exact_for_large_counts():
    total = 8 * 10**15 + 1
    counts = np.array([2, 10**9, 7 * 10**15, total])
    assert shares(counts, np.array(total)).tolist() == [1 + 10**9 * int(c) // total for c in counts]
