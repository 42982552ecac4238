"""Spelling groups, benchmark passages and rankings on small invented texts, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tierscope.llm import max_sketch, permuterm, window_join

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = "item_id bigint, text string, doc_id string"
DOCS = "doc_id bigint, text string, words string, key string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def forms_by_brute_force(occurrences, least_letters=4, times=3):
    n = {w: k for w, k in Counter(occurrences).items() if w is not None and len(w) >= least_letters and k >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in form.items() if n[x] >= times * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


def test_spelling_forms_equal_brute_force(spark):
    random = np.random.default_rng(5)
    words = [None, "", "ab", "ÿÀßé", "ÿÀßf", "ÿÀß", "aaaa", "aaaaa", "aaaaaa", "aaba", "once"] * 2 + ["once"]
    words += ["aaaaa"] * 7 + ["aaaaaa"] * 30 + ["ÿÀßé"] * 20  # a chain of forms, and letters beyond ASCII
    words += ["".join(random.choice(list("abc"), random.integers(4, 7))) for _ in range(3000)]
    found = permuterm.spelling_forms(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), least_letters=4, times=3)
    assert {tuple(r) for r in found.collect()} == forms_by_brute_force(words)


def test_letter_runs_and_no_words(spark):
    rows = [(1, "Straße STRASSE, ab1cdefg-ÀÉx7", "x"), (None, "A" * 30_000, "x"), (2, None, "x"), (3, "", "x")]
    runs = permuterm.letter_runs(spark.createDataFrame(rows, "doc_id bigint, text string, word string"), least_letters=5)
    assert sorted(map(tuple, runs.collect()), key=str) == sorted([(1, "straße"), (1, "strasse"), (1, "cdefg"), (None, "a" * 30_000)], key=str)
    assert permuterm.spelling_forms(runs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        permuterm.spelling_forms(runs, times=1)


def passages():
    """Invented items of many lengths and documents that repeat parts of them."""
    random = np.random.default_rng(7)
    words = [f"v{k}" for k in range(60)] + ["Ü", "x9"]
    items = [(k, " ".join(random.choice(words, size))) for k, size in enumerate((30, 14, 10, 9, 3, 2, 25))]
    items += [(7, items[0][1]), (8, None), (9, " ,. "), (None, " ".join(random.choice(words, 12))), (10, "single-word"), (0, items[0][1])]
    texts = [None, "", "...", "Single", "single WORD", "v1", "Ü v3 x9"]
    for item in (0, 1, 2, 3, 4, 5, 6, 10):
        part = (items[item][1] or "").split(" ")
        texts += [" ".join([*random.choice(words, 8), *part, *random.choice(words, 3)]).upper(), ", ".join(part[:9]), "; ".join([*part[-11:], *part[:12]])]
    texts += [" ".join(random.choice(words, 4000)) + " " + items[0][1], items[0][1] * 3]
    docs = [(k, text) for k, text in enumerate(texts)] + [(None, items[1][1]), (None, items[1][1]), (8, texts[8]), (8, items[2][1])]
    return [(k, t, "clash") for k, t in items], [(k, t, "clash", "clash") for k, t in docs]


def test_benchmark_windows_equal_brute_force(spark, monkeypatch):
    items, docs = passages()

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item, text, _ in items:
        words = split(text)
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    wanted = []
    for doc, text, *_ in docs:
        words, hit, found = split(text), set(), set()
        for start in range(len(words)):
            for length in range(1, 11):
                if start + length <= len(words) and tuple(words[start : start + length]) in windows:
                    hit |= set(range(start, start + length))
                    found |= windows[tuple(words[start : start + length])]
        wanted.append((doc, len(words), len(hit), tuple(sorted(found - {None}))))
    for block in (window_join.BLOCK_WINDOWS, 20):  # all windows at once, and in blocks
        monkeypatch.setattr(window_join, "BLOCK_WINDOWS", block)
        found = window_join.find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
        assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"]))) for r in found) == Counter(wanted)
        assert all((r["n_hit"] == 0) == (r["hits"] == []) for r in found)


def test_benchmark_windows_of_empty_tables(spark):
    items, docs = passages()
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert window_join.find_items(docs.limit(0), items).collect() == []
    clean = window_join.find_items(docs, items.limit(0)).collect()
    assert len(clean) == docs.count() and not any(r["n_hit"] or r["items"] for r in clean)


@pytest.mark.parametrize("most,query_bytes", [(3, 1 << 20), (50, 1 << 20), (5, 300)])
def test_rankings_equal_scoring_all_texts(spark, monkeypatch, most, query_bytes):
    items, docs = passages()
    items, docs = items[:-1], [row for row in docs if row[0] != 8]

    def split(text):
        return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    terms = [(doc, Counter(split(text))) for doc, text, *_ in docs]
    texts, length = sum(1 for _, t in terms if t), sum(sum(t.values()) for _, t in terms)
    held = Counter(t for _, found in terms for t in found)
    wanted = []
    for item, text, _ in items:
        scores = []
        for doc, found in terms:
            m = 50 + 50 * sum(found.values()) * texts // length
            parts = [math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m)) for t in set(split(text)) if t in found]
            if sum(parts) and doc is not None:
                scores.append((-sum(parts), doc))
        wanted += [(item, rank, doc, -less) for rank, (less, doc) in enumerate(sorted(scores)[:most], 1)]
    monkeypatch.setattr(max_sketch, "QUERY_BYTES", query_bytes)
    found = max_sketch.rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), most, places=8)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_rankings_of_empty_tables(spark):
    items, docs = passages()
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert max_sketch.rank_documents(docs.limit(0), items).collect() == []
    assert max_sketch.rank_documents(docs, items.limit(0)).collect() == []
