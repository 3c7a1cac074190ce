"""Source audits against plain Python in exact whole numbers, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from taglab.llm import divergence

SCHEMA = "lang string, source string, text string, item int, value string"  # item and value clash with result columns
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited(rows: list[tuple], least: int, top: int) -> set[tuple]:
    texts = defaultdict(list)
    for lang, source, text, *_ in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        texts[lang or ""].append((source or "", TERM.findall(low)))
    result = set()
    for lang, docs in texts.items():
        holding = Counter(t for _, terms in docs for t in set(terms))
        kept = {t for t, n in holding.items() if n >= least}
        groups = {source: Counter() for source, _ in docs}
        for source, terms in docs:
            groups[source].update(t for t in terms if t in kept)
        whole = sum(groups.values(), Counter())

        def parts(counts: Counter) -> dict[str, int]:
            return {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts.values()) + 5 * len(kept)) for t in kept}

        prices, usual = {s: parts(c) for s, c in groups.items()}, parts(whole)
        for source, own in prices.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), item.encode()) for item, other in prices.items() if item != source]
            terms = [(usual[t] - own[t], t.encode()) for t in kept if groups[source][t] and own[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: one source holds a third, some are NULL or empty, one is very long, some repeat."""
    rng = random.Random(9)
    words = ["Ab", "ab", "É", "é", "z9z", "Straße", "日本", "don't", *["".join(rng.choices("abcdeE", k=3)) for _ in range(60)]]
    made = []
    for i in range(300):
        source = "hot" if i % 3 == 0 else rng.choice([None, "", "a", "B", "ö", "~"])
        text = rng.choice([None, "", "42 !"]) if i % 11 == 0 else " ".join(rng.choices(words[: 20 + i % 48], k=rng.randint(1, 40)))
        made.append((rng.choice(["x", "x", "y", None]), source, text, i, "?"))
    return [*made, *made[:20], ("x", "long", "ab cd " * 60_000, 0, ""), ("lone", "only", "few words", 0, ""), ("lone", "other", None, 0, "")]


@pytest.mark.parametrize("small", [False, True])
def test_audits_equal_plain_python(spark, rows, small, monkeypatch):
    if small:  # many blocks of terms and packs of groups
        monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
        monkeypatch.setattr(divergence, "GROUPS_TOGETHER", 2)
        monkeypatch.setattr(divergence, "COUNTED_TOGETHER", 50)
    got = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(4), 5, 8).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == audited(rows, 5, 8)


def test_shares_are_exact_at_any_size():
    rng = random.Random(3)
    for _ in range(300):
        total, vocabulary = rng.randrange(10 ** rng.randint(1, 15)), rng.randint(1, 10**6)
        counts = [0, total, rng.randrange(total + 1)]
        want = [1 + 10**9 * (n + 5) // (total + 5 * vocabulary) for n in counts]
        assert divergence.shares(np.array(counts), total, vocabulary).tolist() == want


def test_no_documents_give_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
