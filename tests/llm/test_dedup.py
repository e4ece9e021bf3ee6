"""Line runs, repeated strings and near copies against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import xxhash

from tests.llm.helpers import SCHEMA, corpus, frame
from textrating.llm import line_dedup, simhash, suffix_dedup, vantage_trees

LOWEST = -(2**63)


def ordered(rows):
    """Each document once, by id with null first."""
    return sorted({(LOWEST if r[0] is None else r[0], r[1]) for r in rows}, key=lambda r: (r[0], r[1] or ""))


def test_lines_against_brute_force(spark):
    lines, pairs, want = set(), set(), {}
    for doc_id, text in ordered(corpus()):
        all_lines = (text or "").split("\n")
        filled = [i for i, x in enumerate(all_lines) if x.split()]
        gone = set()
        for k, i in enumerate(filled):
            if all_lines[i] in lines and len(all_lines[i].split()) >= 10:
                gone.add(i)
            lines.add(all_lines[i])
            if k + 1 < len(filled):
                pair = (all_lines[i], all_lines[filled[k + 1]])
                if pair in pairs:
                    gone |= {i, filled[k + 1]}
                pairs.add(pair)
        left = "\n".join(x for i, x in enumerate(all_lines) if i not in gone)
        want[doc_id] = (None if text is None else "" if gone and len(gone) == len(filled) else left, len(gone))
    rows = line_dedup.drop_repeated_lines(frame(spark)).collect()
    assert len(rows) == len(corpus())
    for row in rows:
        assert (row.text, row.n_removed) == want[LOWEST if row.doc_id is None else row.doc_id]
    assert rows[0].kept == "x"


def test_longer_runs(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "b\nc\nz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, min_lines=3).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc\nz"}


def longest_earlier_runs(texts, min_lines):
    """For each document its maximal runs that start earlier too, by comparing every pair of places."""
    docs = [[x for x in (text or "").split("\n") if x.split()] for text in texts]
    places = [(d, k) for d, lines in enumerate(docs) for k in range(len(lines))]

    def common(a, b):
        x, y = docs[a[0]][a[1]:], docs[b[0]][b[1]:]
        return next((k for k, (i, j) in enumerate(zip(x, y, strict=False)) if i != j), min(len(x), len(y)))

    found, reached = set(), {}
    for n, place in enumerate(places):
        lengths = [common(place, other) for other in places[:n]]
        best = max(lengths, default=0)
        if best >= min_lines and place[1] + best > reached.get(place[0], 0):
            found.add((*place, best, *places[lengths.index(best)]))
            reached[place[0]] = place[1] + best
    return found


@pytest.mark.parametrize("min_lines", [1, 2, 3, 50])
def test_maximal_runs_against_brute_force(spark, min_lines):
    rng = np.random.default_rng(min_lines)
    texts = ["\n".join(rng.choice(list("abcd "), size)) for size in rng.integers(0, 25, 25)]
    texts += [texts[3] + "\n" + texts[7], "a\n" * 21, None, "", texts[5], "\n".join(f"line {k}" for k in range(13))]
    texts += ["new\n" + texts[-1], texts[-1] + "\nnew"]
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string")
    got = line_dedup.find_repeated_runs(docs, min_lines).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == longest_earlier_runs(texts, min_lines)


def test_strings_against_brute_force(spark):
    seen, want = {}, {}
    for doc_id, text in ordered(corpus()):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - suffix_dedup.LENGTH + 1):
            if seen.setdefault(data[k:k + suffix_dedup.LENGTH], (doc_id, k)) != (doc_id, k):
                gone[k:k + suffix_dedup.LENGTH] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(data)))
        want[doc_id] = (len(data), int(gone.sum()), int(spans), hashlib.sha256(kept).hexdigest())
    rows = suffix_dedup.repeated_strings_report(frame(spark)).collect()
    assert len(rows) == len(corpus())
    for row in rows:
        assert tuple(row)[1:] == want[LOWEST if row.doc_id is None else row.doc_id]


def test_strings_of_many_texts_without_id(spark):
    passage = " ".join(f"word{k}" for k in range(30))
    texts = [f"{k}x{passage}y{k}" for k in range(3000)]
    rows = suffix_dedup.drop_repeated_strings(spark.createDataFrame([(None, x) for x in texts], "doc_id long, text string")).collect()
    assert len(rows) == 3000 and all(r.doc_id is None for r in rows)
    # The first copy of the passage stays; its neighbours differ, or agree by a few characters.
    removed = sorted(r.n_removed for r in rows)
    assert removed[0] == 0 and removed[1] >= len(passage) + 2 and {r.n_spans for r in rows} == {0, 1}
    assert sorted(r.n_bytes for r in rows) == sorted(map(len, texts))


def test_fingerprint():
    words = "The quick\tbrown  Fox".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).lower().encode(), 42) for k in range(2)]
    assert simhash.fingerprint(b"The quick\tbrown  Fox") == hashes[0] & hashes[1]
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("crowd", [0, 3000])
def test_links_join_all_close_fingerprints(spark, crowd):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = prints[:600] ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64))
    # A crowd of near copies of one fingerprint, as a much copied page leaves.
    many = np.full(crowd, prints[0])
    for _ in range(3):
        many ^= np.uint64(1) << rng.integers(0, 64, crowd).astype(np.uint64)
    prints = np.unique(np.concatenate([prints, near, many]))
    parent = {int(x): int(x) for x in prints}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def joined(links):
        for a, b in links:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        out = {x: root(x) for x in list(parent)}
        parent.update({x: x for x in parent})
        return out

    want = joined((int(x), int(y)) for k, x in enumerate(prints) for y in prints[k + 1:][np.bitwise_count(prints[k + 1:] ^ x) <= 3])
    docs = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "print long")
    links = [(r.a % 2**64, r.b % 2**64) for r in vantage_trees.near_links(docs, 3).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert len(links) < 20 * len(prints)
    assert joined(links) == want


def test_large_shards_are_cut_into_blocks(spark):
    rows = [(1, k < 40, k) for k in range(50)] + [(2, k < 3, 100 + k) for k in range(5)]
    placed = spark.createDataFrame(rows, "shard long, lives boolean, print long")
    members, queries = {}, {}
    for r in vantage_trees._cut_shards(placed, 10).collect():
        (members if r.lives else queries).setdefault(r.shard, set()).add(r.print)
    assert len(members) > 3 and members.pop(2) == {100, 101, 102} and queries.pop(2) == {103, 104}
    assert sorted(x for block in members.values() for x in block) == list(range(40))
    met = [frozenset((a, b)) for shard, block in members.items() for a in block for b in queries[shard]]
    met += [frozenset((a, b)) for block in members.values() for a in block for b in block if a < b]
    assert len(met) == len(set(met)) and len(met) == 40 * 39 // 2 + 40 * 10


def test_one_near_copy_stays(spark):
    groups = simhash.near_copies_report(frame(spark)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in groups}
    component = {r.doc_id: r.component_id for r in groups}
    assert len(groups) == len(corpus())
    assert component[60] == 0 and prints[60] == prints[0] == simhash.fingerprint(corpus()[0][1].encode())
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                assert component[a] == component[b]
    kept = simhash.drop_near_copies(frame(spark))
    assert kept.columns == frame(spark).columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == set(component.values())


def test_one_row_stays_where_ids_repeat(spark):
    text = corpus()[0][1]
    rows = [(None, text, "en", None, None), (None, text + " end", "en", "a", None), (None, text, "en", "b", None),
            (7, text, "en", None, None), (8, None, "en", None, None), (8, "", "en", None, None), (9, " ", "en", None, None)]
    kept = simhash.drop_near_copies(frame(spark, rows)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["8", "None"]


@pytest.mark.parametrize("job", [line_dedup.drop_repeated_lines, suffix_dedup.repeated_strings_report, simhash.near_copies_report])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
