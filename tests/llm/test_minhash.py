"""Groups of texts that share most of their shingles, against all pairs compared one by one."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from propensity.llm import minhash


def _set(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def _groups(texts, percent, shingle):
    sets, group = {i: _set(t, shingle) for i, t in texts.items()}, {i: i for i in texts}
    linked = [(a, b) for a in sets for b in sets
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def _result(docs, **how):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.similar_groups(docs, **how).collect()}


@pytest.mark.parametrize(("max_together", "rows"), [(1000, 8), (4, 2)])
def test_groups_equal_all_pairs(spark, max_together, rows):
    """Made-up texts drift word by word from four originals, so links form chains and near misses."""
    rng = np.random.default_rng(6)
    texts = {}
    for start in range(4):
        words = [f"w{i}" for i in rng.integers(0, 300, 40 + 25 * start)]
        for step in range(25):
            words[rng.integers(len(words))] = f"n{rng.integers(1000)}"
            texts[int(rng.integers(1 << 40))] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert _result(docs, shingle=2, rows=rows, max_together=max_together) == _groups(texts, 80, 2)


def test_odd_texts(spark):
    texts = {5: None, 4: "", 3: " \n\t", 9: "Word", 8: "word", 7: "a b", 6: "A\vb ", 2: "É b", 1: "é b", 10: "ab " * 30_000, 11: "ab ab"}
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3], (None, "a b", "x", "y")], "doc_id long, text string, key string, id string")
    assert _result(docs, shingle=2) == _groups(texts, 80, 2)
    assert len(_result(docs)) == 11
    assert minhash.similar_groups(docs.limit(0)).count() == 0


def test_hashes_do_not_depend_on_the_place_of_a_text():
    texts = ["one two three", None, "x " * 200_000, "zero one Two three"]
    alone = [next(minhash.shingle_sets(pa.array([t], pa.string()), 2)) for t in texts]
    together = list(minhash.shingle_sets(pa.array(texts), 2))
    assert all(np.array_equal(a, b) for a, b in zip(alone, together, strict=True))
    assert np.isin(alone[0], alone[3]).all() and [len(s) for s in alone] == [2, 0, 1, 3]


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(7)
    for size in (5, 60, 3000):
        agree = []
        for _ in range(60):
            every = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            part = np.sort(rng.permutation(every)[:size * 4 // 5])
            a, b = minhash.signatures([every, part], 512)
            agree.append((a == b).mean())
        assert abs(np.mean(agree) - 0.8) < 0.06
