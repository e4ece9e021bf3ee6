"""Leaks, quality, personal data, chat, pages and mixing on small made-up inputs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.helpers import SCHEMA, corpus, frame, prose
from textrating.llm import chat_format, decontamination, main_text, mixing, personal_data, quality_model, quality_rules


def test_leaks_with_edits(spark):
    rng = random.Random(5)
    items = [(k, prose(rng, 40)) for k in range(8)] + [(8, None), (9, ""), (10, "short")]
    docs = [(k, text) for k, text, *_ in corpus(2)]
    for k in range(8):
        letters = list(items[k][1].upper() if k == 3 else items[k][1])
        for _ in range(len(letters) // 12 if k % 2 else 0):
            at = rng.randrange(len(letters))
            letters[at:at + 1] = rng.choice([[], ["#"], [letters[at], "+"]])
        docs.append((1000 + k, prose(rng, rng.randrange(200)) + "".join(letters) + prose(rng, 20)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + k, k) for k in range(8)}
    texts = dict(docs)
    exact = next(r for r in found if r.item_id == 0)
    assert texts[1000][exact.start:exact.end] == items[0][1] and exact.edits == 0
    assert decontamination.drop_leaks(table, benchmark).count() == len(docs) - 8
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0


def test_long_text_is_read_whole():
    rng = random.Random(6)
    item = prose(rng, 40)
    index = decontamination.Index.build([(1, item)], 0.1)
    start = decontamination.PIECE_CHARS - 50
    text = "x" * start + item + "y" * decontamination.PIECE_CHARS + item
    assert [m[2] for m in index.search([None, text])] == [start, start + len(item) + decontamination.PIECE_CHARS]


def test_parts_of_items_are_found(spark):
    rng = random.Random(10)
    item = prose(rng, 60).replace("\n", " ")
    part = item[70:230]
    edited = part[:40] + "#" + part[41:100] + part[101:]
    texts = [prose(rng, 50) + " | " + part + " | " + prose(rng, 50), edited, item[:30], prose(rng, 90), item[:90] + " | " + prose(rng, 40) + item[-90:], item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = sorted((r.doc_id, r.start, r.end, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect())
    assert [x[0] for x in found] == [0, 1, 4, 4, 5] and found[1][3] == 2 and found[4] == (5, 0, len(item), 0)
    start = texts[0].index(part)
    assert abs(found[0][1] - start) < decontamination.STEP and abs(found[0][2] - start - len(part)) < decontamination.STEP
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {2, 3}


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(7)
    good = [(k, prose(rng, 80), 1) for k in range(150)]
    bad = [(k, "\n".join(" | ".join(rng.choices(["home", "login", "cart"], k=9)) for _ in range(5)), 0) for k in range(150, 250)]
    rows = good + bad
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(900, None), (901, ""), (None, "a line")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows], "doc_id long, quality int")
    scores = {r.doc_id: r for r in quality_model.quality_scores(docs, labels).collect()}
    assert len(scores) == 253 and all(0 <= r.score <= 1 for r in scores.values())
    unseen = [(k, q) for k, _, q in rows if scores[k].held_out]
    assert len(unseen) > 20 and all(scores[k].predicted == q for k, q in unseen)
    assert quality_model.quality_scores(docs, labels.limit(0)).count() == 253


def test_quality_counts(spark):
    got = quality_rules.quality_rules_report(frame(spark)).collect()
    texts = {k: t or "" for k, t, *_ in corpus()}
    for row in got:
        text = texts[row.doc_id]
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_personal_data_spans(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    # Made-up addresses and numbers, some of them deliberately malformed.
    texts = ["a@b.co_x@y.z 1.2.3.4.5.6.7.8 4111-1111 1111 1111, +1 (23) 456-7890x", "tel:+12 345678901234567 a@b c.d@e.f 999.1.1.1",
             "é 😀 q@r.st 😀 4111111111111111", "", None, "1 " * 5000, "x" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.personal_data_report(docs).collect():
        want = []
        for order, (kind, pattern) in enumerate(plain.items()):
            for m in re.finditer(pattern, texts[row.doc_id] or "") if row.doc_id != 6 else ():
                digits = re.sub("[^0-9]", "", m[0])
                doubled = [int(c) * 2 - 9 * (int(c) > 4) if k % 2 else int(c) for k, c in enumerate(reversed(digits))]
                if kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256 or kind == "phone" and 9 <= len(digits) <= 15 \
                        or kind == "card" and 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
                    want.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        shown = ",".join(x[2] for x in sorted(want))
        assert row.base_sha256 == hashlib.sha256(shown.encode()).hexdigest()


def test_contexts_find_unseen_identifiers(spark):
    # Made-up contacts: "phone:" always comes before a number, which the fixed pattern misses without a plus sign.
    docs = [(k, f"text {k} phone: +1 555 {1000 + k} {2000 + k} end") for k in range(12)] + [(50, "and phone: 555-12345 here"), (51, "item 555-99999 here")]
    spans = personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).where("not base").collect()
    assert [(r._row_id, r.kind, r.start, r.end) for r in spans] == [(50, "phone", 11, 20)]


def test_contexts_find_grouped_numbers_and_written_out_addresses(spark):
    # Made-up contacts; no real person is named.
    docs = [(k, f"call +49 30 55501{k} today") for k in range(5)] + [(k, f"mailbox user{k}@example.com please") for k in range(10, 15)]
    docs += [(20, "call 030 555 777 today"), (21, "mailbox jane(at)example.com please"), (22, "scores were 11 12 13 again"), (23, "see f(x) at noon")]
    spans = personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).where("not base").collect()
    texts = dict(docs)
    assert {(r.kind, texts[r[0]][r.start:r.end]) for r in spans} == {("phone", "030 555 777"), ("email", "jane(at)example.com")}


def test_found_identifiers_teach_new_contexts(spark):
    # Made-up contacts: seeds teach "phone:", numbers found by it teach "(desk)", which alone marks the last one.
    docs = [(k, f"text {k} phone: +1 555 {1000 + k} {2000 + k} end") for k in range(12)]
    docs += [(20 + k, f"and phone: 555-1234{k} (desk) here {k}") for k in range(4)] + [(50, "ask 555-98765 (desk) now"), (51, "item 555-99999 here")]
    spans = personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).where("not base").collect()
    assert sorted((r._row_id, r.kind, r.start) for r in spans) == [*[(20 + k, "phone", 11) for k in range(4)], (50, "phone", 4)]


def test_chat_round_trip(spark):
    # Made-up turns; some hold the control strings of chat templates, some are escaped already.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 0, "a<|end|>", "<\\|start|>\\<|\\|"),
             (2, 1, "assistant", None), (2, 2, None, "<\\\\/s>é"), (3, 0, "assistant", "é"), (3, 1, "assistant", "<|text|>"), (None, 0, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat_format.format_conversations(table).collect()}
    for conv, row in rows.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert row.n_turns == len(own) and chat_format.read_turns(row.formatted) == own
        masked = [chat_format.unescape(row.formatted.encode()[x.start:x.end].decode()) for x in row.loss]
        assert masked == [text for role, text in own if role == "assistant"]
    assert chat_format.conversations_report(table.limit(0)).count() == 0


def test_conversations_over_many_batches(spark):
    turns = [(k // 7, k % 7, "assistant", f"t{k}") for k in range(500)] + [(99, k, "user", "x") for k in range(300)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        rows = chat_format.format_conversations(table).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.conv_id: r.n_turns for r in rows} == Counter(t[0] for t in turns) and len(rows) == 73


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>%s
<div class="cookie-notice">We use cookies</div><form><p>Search</p></form><footer>&copy; site</footer>"""


@pytest.mark.parametrize("body, want", [
    ("<article><h1>A &amp; B</h1><p><b>One\n  two<br>three<p>Four</p><div class=comments><p>Nice</p></div></article>", "A & B\n\nOne two three\n\nFour"),
    ("<main><p>a < b</p><aside>Related</aside><script>x='</p>'</script>tail</main>", "a < b\n\ntail"),
    ("", ""),
])
def test_page_text(body, want):
    assert main_text.main_text(PAGE % body, set()) == want


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><article><p>Text</p></article>',
    '<body class="sidebar"><div id="page" class="nav-closed"><article class="post comment-open"><p>Text</p></article></div>',
    '<div class="widget"><main class="menu"><p>Text</p><div class="comments-area"><article><p>Nice</p></article></div></main><p class="share">Share</p></div>',
    '<div class="nav-closed"><p>Text</p></div><div class="sidebar-right"><p>Other</p></div>',
    '<article><p>Text<span class="share"> Share</span></p></article><div class="related"><article><p>One</p></article></div>',
])
def test_names_of_wrappers_keep_the_text(page):
    assert main_text.main_text(page, set()) == "Text"


def test_site_furniture_is_removed(spark):
    page = '<body><div class="top"><p>Site name</p></div><div class="text"><p>Own text {0}</p><p>More {0}</p></div><div class="legal"><p>All rights</p></div>'
    rows = [(k, f"http://h.example/{k}", page.format(k)) for k in range(20)] + [(98, None, None), (99, "http://other.example/", page.format(1))]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[5] == "Own text 5\n\nMore 5" and got[98] == "" and got[99].startswith("Site name")


def test_numbered_names_are_one_node(spark):
    page = '<body><div id="page-{0}"><div class="top-{0}"><p>Site name</p></div><div id="post-{0}"><p>Own text {0} of many words</p></div></div>'
    rows = [(k, f"http://h.example/{k}", page.format(k)) for k in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in main_text.extract_main_text(pages).collect()} == {f"Own text {k} of many words" for k in range(30)}
    assert max(len(r.branches) for r in main_text.site_furniture(pages).collect()) < 5


def test_articles_are_evidence_and_no_switch(spark):
    rng = random.Random(9)
    own = [prose(rng, 60).replace("\n", " ") for _ in range(12)]
    kinds = {
        "teasers": '<body><div class="text"><p>{0}</p></div><article class="card"><p>Read {1}</p></article>',
        "notice": '<body><main><div class="top"><p>The site moves in May</p></div><p>{0}</p></main>',
        "beside": '<body><article><p>{0}</p></article><div class="extra"><p>Seen {1} times</p></div>',
        "copies": "<body><article><p>{2}</p></article>",
    }
    rows = [(100 * i + k, f"http://{kind}.example/{k}", page.format(text, k, own[0])) for i, (kind, page) in enumerate(kinds.items()) for k, text in enumerate(own)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, text in enumerate(own):
        assert got[k].startswith(text)
        assert (got[100 + k], got[200 + k], got[300 + k]) == (text, text, own[0])


def test_mix_meets_targets(spark):
    docs = frame(spark)
    rows = mixing.mixing_report(docs).collect()
    sizes = Counter()
    for _, text, _, source, _ in corpus():
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights, total = dict(zip(names, (3, 1, 2, 3), strict=True)), 1.5 * sum(sizes.values())
    full: set = set()
    while True:
        level = (total - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in names if s not in full)
        more = {s for s in names if s not in full and level * weights[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    want = sorted(2 * sizes[s] if s in full else level * weights[s] for s in names)
    assert sorted({r.target for r in rows}) == pytest.approx(want)
    taken = Counter()
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[r.target] += r.taken
    assert all(abs(taken[t] - t) <= 1 for t in taken)
    assert sorted(mixing.mixing_report(docs.repartition(5)).collect(), key=str) == sorted(rows, key=str)
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == [*docs.columns, "slot", "slot_word", "first_word", "n_words"] and mixed.agg({"n_words": "sum"}).first()[0] == sum(taken.values())


def test_words_of_the_mix_meet_targets(spark):
    rng = random.Random(8)
    texts = {k: " \n" * (k % 2) + prose(rng, rng.randrange(1, 90)) + "\t " * (k % 3) for k in range(60)}
    docs = spark.createDataFrame([(k, text, f"src{k % 3}") for k, text in texts.items()], "doc_id long, text string, source string")
    rows = mixing.mixed_corpus(docs, block=32).collect()
    sizes, held = Counter(), Counter()
    for k, text in texts.items():
        sizes[f"src{k % 3}"] += len(text.split())
    for r in rows:
        assert r.text.split() == texts[r.doc_id].split()[r.first_word:r.first_word + r.n_words]
        held[r.source] += len(r.text.split())
    targets = {r.source: r.target for r in mixing.source_targets(docs.select("source", mixing.word_count(docs.text).alias("size"))).collect()}
    assert all(abs(held[source] - target) <= 1 for source, target in targets.items())
    assert len({(r.slot, r.slot_word) for r in rows}) == len(rows)
    whole = {(r.doc_id, r.first_word): r.text for r in rows if r.source == "src0"}
    assert all("".join(whole[key] for key in sorted(whole) if key[0] == k) == text for k, text in texts.items() if k % 3 == 0)


@pytest.mark.parametrize("job", [mixing.mixing_report, quality_rules.quality_rules_report, personal_data.personal_data_report, mixing.mixed_corpus])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_escapes_of_random_strings():
    # Made-up strings of control characters and backslashes, in every order.
    rng = random.Random(3)
    parts = [*chat_format.CONTROL, "|", "[", "<", "s>", "INST]", "/", "a", "|>", "\\", "\\", "\\"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(30000)] + ["[\\|", "<\\INST]", "[\\s>"]
    escaped = chat_format.escape(pa.array(texts)).to_pylist()
    assert [chat_format.unescape(x) for x in escaped] == texts
    assert not any(control in x for x in escaped for control in chat_format.CONTROL)


def _fewest_edits(item: str, text: str) -> int:
    """Edits between an item and the part of a text most like it."""
    row = [0] * (len(text) + 1)
    for k, char in enumerate(item, 1):
        last, row = row, [k]
        for j, other in enumerate(text):
            row.append(min(last[j] + (char != other), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_leaks_against_full_alignment():
    rng = random.Random(13)
    items = [(k, "".join(rng.choices("abcd efgh", k=60)).strip()) for k in range(4)]
    index = decontamination.Index.build(items, 0.1)
    budget = dict(zip(index.ids, index.budgets.tolist(), strict=False))
    texts = []
    for _ in range(60):
        letters = list(rng.choice(items)[1])
        for _ in range(rng.randrange(10)):
            at = rng.randrange(len(letters))
            letters[at:at + 1] = rng.choice([[], ["x"], [letters[at], "y"]])
        texts.append("".join(rng.choices("abcd", k=30) + letters + rng.choices("efgh", k=30)))
    found = {(row, item): edits for row, item, _, _, edits in index.search(texts)}

    def read(text: str) -> str:
        """As the search compares it: single spaces, and no character more than three times in a row."""
        return re.sub(r"(.)\1{3,}", r"\1\1\1", " ".join(text.split()))

    want = {(row, item): edits for row, text in enumerate(texts) for item, own in items if (edits := _fewest_edits(read(own), read(text))) <= budget[item]}
    assert found == want and len({edits for edits in want.values()}) > 3


def test_indented_code_is_searched_fast():
    rng = random.Random(14)
    items = [(k, "\n".join("    " * rng.randrange(1, 6) + "".join(rng.choices("abcdefg_()", k=12)) for _ in range(12)) + "\n" + "-" * 70) for k in range(160)]
    index = decontamination.Index.build(items, 0.1)
    texts = [" " * 200_000, "-" * 200_000, "x\n" + items[5][1].replace("    ", "\t") + "\nx", "\n".join(["        pass"] * 5000)]
    assert [(row, item, edits) for row, item, _, _, edits in index.search(texts)] == [(2, 5, 0)]
