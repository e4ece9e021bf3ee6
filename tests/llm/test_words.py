"""Lexical search, repeated passages and spelling variants against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.helpers import SCHEMA, corpus, frame, prose
from textrating.llm import lexical_search, passage_dedup, spelling

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def best_by_hand(docs, items, k):
    """(item, rank, document, score) for texts with distinct ids."""
    terms = {d: TERM.findall((text or "").translate(LOWER)) for d, text in docs}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    held = Counter(t for own in terms.values() for t in set(own))
    out = []
    for item, text in items:
        scores = []
        for d, own in terms.items():
            counts, m = Counter(own), 100 - 90 + (90 * len(own) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((1000000000 * counts[t]) // (1000 * counts[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if counts[t])
            if score > 0:
                scores.append((-score, d))
        out += [(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_search_against_brute_force(spark, partitions):
    rng = random.Random(4)
    docs = [(k, text) for k, text, *_ in corpus()[:-3]]
    docs += [(1000 + k, docs[7][1]) for k in range(30)] + [(5000 - k, prose(rng, 1 + k % 20)) for k in range(600)] + [(2000, "Ünïcode ÜNÏCODE x1 A_b-c"), (2001, "x1")]
    items = [(k, prose(rng, 12)) for k in range(6)] + [(7, docs[7][1]), (8, None), (9, "..."), (10, "ünïcode X1 a"), (11, "absent")]
    got = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(partitions),
                                        spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == best_by_hand(docs, items, 10)


def test_search_in_blocks_and_odd_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (2, "a")], "item_id long, text string")
    whole = lexical_search.rank_documents(docs, items).collect()
    assert Counter(r.item_id for r in whole) == {1: 3, None: 2, 2: 3}
    assert [r.doc_id for r in sorted((r for r in whole if r.item_id == 1), key=lambda r: r.rank)] == [None, None, 3]
    monkeypatch.setattr(lexical_search.item_blocks, "__defaults__", (1,))
    assert sorted(map(str, lexical_search.rank_documents(docs, items).collect())) == sorted(map(str, whole))
    assert lexical_search.rank_documents(docs.limit(0), items).count() == lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_scores_stay_exact_in_narrow_tiles():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 2**31, (3, 50)).astype(float)
    terms, owner = np.divmod(np.arange(50 * 4), 4)
    impacts = rng.integers(0, 10**6, 200)
    want = [[sum(int(w) * int(impacts[t * 4 + d]) for t, w in enumerate(row)) for d in range(4)] for row in weights]
    assert lexical_search.tile_scores(weights, terms, impacts, owner, 4).tolist() == want


def test_passages_against_brute_force(spark):
    rng = random.Random(11)
    shared = prose(rng, 80).split()
    # One text is longer than the pieces in which texts are read, and repeats what lies across their border.
    long = [str(rng.randrange(10**6)) for _ in range(passage_dedup.PIECE + 500)]
    long += long[passage_dedup.PIECE - 60:passage_dedup.PIECE + 30]
    rows = corpus() + [(500, " ".join(shared), None, None, None), (501, " ".join(shared[10:60] + ["odd"] + shared[61:]), None, None, None),
                       (502, prose(rng, 40) + " ".join(shared[20:55]) + "\n" + prose(rng, 40), None, None, None), (503, " ".join(shared[20:54]), None, None, None),
                       (504, "x " * 90, None, None, None), (505, "a b " * 20, None, None, None), (506, " ".join(long), None, None, None)]
    texts = {(r[0], r[1]) for r in rows}
    places, want = defaultdict(set), {}
    for key in texts:
        words = (key[1] or "").split()
        for k in range(len(words) - 34):
            places[tuple(words[k:k + 35])].add((key, k))
    for key in texts:
        words = (key[1] or "").split()
        gone = {k + j for k in range(len(words) - 34) if len(places[tuple(words[k:k + 35])]) > 1 for j in range(35)}
        want[key[0]] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = passage_dedup.drop_repeated_passages(frame(spark, rows)).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    assert sum(n > 0 for _, n, _ in want.values()) > 8


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    return a != b and any(a[:k] + a[k + 1:] == (b if len(a) > len(b) else b[:k] + b[k + 1:]) for k in range(len(a))) and len(a) - len(b) < 2


@pytest.mark.parametrize("words_in_filter", [1 << 22, 20])
def test_spellings_against_brute_force(spark, monkeypatch, words_in_filter):
    monkeypatch.setattr(spelling, "FILTER_WORDS", words_in_filter)
    rng = random.Random(12)
    bases = ["".join(rng.choices("abcdeéÀ÷", k=rng.randrange(7, 10))) for _ in range(12)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaab"]
    words = Counter()
    for base in bases:
        words[base] += rng.choice([3, 40, 500])
        for _ in range(6):
            k = rng.randrange(len(base))
            words[base[:k] + rng.choice(["", "x", "a" + base[k]]) + base[k + 1:]] += rng.choice([1, 2, 4, 40])
    words.update({"qqqqqqq": 800, "qqqqqqx": 40, "qqqqqyx": 2})
    # Made-up text: the words in any order, with capitals and marks between them.
    said = [w for w, n in words.items() for _ in range(n)]
    rng.shuffle(said)
    docs = [(k, ", ".join(said[k::9]).replace("a", "A", 5)) for k in range(9)] + [(None, None), (3, "short 🙂 words")]
    counted = Counter(w for _, text in docs for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") for w in [w.translate(LOWER)] if len(w) > 6)
    counted = {w: n for w, n in counted.items() if n > 1}
    forms = {}
    for w, n in counted.items():
        others = sorted((-m, x) for x, m in counted.items() if near(w, x))
        forms[w] = (others[0][1] if others and -others[0][0] >= 10 * n else None, len(others))
    got = spelling.spelling_variants(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.word: (r.n, r.form, r.n_near, r.form_n) for r in got} == {w: (n, *forms[w], counted.get(forms[w][0])) for w, n in counted.items()}
    for r in got:
        root = r.word
        while forms[root][0]:
            root = forms[root][0]
        assert r.root == root
    assert any(forms[f[0]][0] for f in forms.values() if f[0])


@pytest.mark.parametrize("job", [passage_dedup.repeated_passages_report, spelling.spelling_variants])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
