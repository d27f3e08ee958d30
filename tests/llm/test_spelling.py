"""Words one edit apart, against all pairs of words compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from propensity.llm import spelling


def _near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _words(seed, letters, count):
    rng = random.Random(seed)
    return list({"".join(rng.choice(letters) for _ in range(rng.randint(7, 10))): None for _ in range(count)})


@pytest.mark.parametrize("few", [1, 24])
def test_both_directions_find_each_pair_once(monkeypatch, few):
    monkeypatch.setattr(spelling, "_FEW", few)
    for seed in range(80):
        entries = _words(seed, ("ab", "abc", "abé")[seed % 3], 1 + seed)
        queries = entries[::2] + _words(-seed, "ab", 5)
        found = [(queries[q], entries[e]) for start in (True, False)
                 for q, e in zip(*spelling.near_pairs(entries, queries, start), strict=True)]
        assert sorted(found) == sorted((q, e) for q in queries for e in entries if _near(q, e))


def _expected(counts):
    form = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = (best if near and counts[best] >= 10 * n else None, len(near))

    def root(word):
        return root(form[word][0]) if form[word][0] else word

    return {w: (form[w][0], root(w), n, form[w][1], counts.get(form[w][0])) for w, n in counts.items()}


@pytest.mark.parametrize("max_index", [50_000, 12])
def test_forms_and_roots_equal_brute_force(spark, max_index):
    """Also with groups of words so large that they are dealt out to several indexes."""
    rng = random.Random(3)
    counts = {w: 10 ** rng.randint(0, 4) + rng.randint(1, 3) for w in _words(1, "abc", 150)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling.spelling_forms(table, max_index=max_index).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == _expected(counts)
    assert len(got) == len(counts) and spelling.spelling_forms(table.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    """Made-up texts: nulls, capitals beyond A-Z, other scripts, a very long word and repeated rows."""
    texts = [None, "", "Straßen-ÜBERGANG übergang7übergang", "漢字漢字漢字漢字 abcdefgh\U0001f600abcdefg", "x" * 30_000, "short words", "Überall Überall"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, word string")
    runs = spelling.word_runs(docs)
    want = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in [*texts, texts[-1]]
            for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert sorted(r["word"] for r in runs.collect()) == sorted(want)
    assert {(r["word"], r["n"]) for r in spelling.count_words(runs).collect()} == {("Überall", 4), ("übergang", 2)}
