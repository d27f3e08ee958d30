"""Corpus operations on small made-up rows: brute-force versions, round trips and odd input."""

from __future__ import annotations

import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from propensity.llm import (decontamination, graph, language, mixing, personal_data, preferences,
                            quality, sharding, simhash, sketches, tokens)

SCHEMA = "doc_id long, text string, source string, size string, shard string, score string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: null, empty, blank, very long, repeated rows, and columns with clashing names."""
    texts = [None, "", " \n\t", "Word", "one two three", "one two three", "é́ ß 漢字 \U0001f600", "x" * 50_000,
             "the cat sat on the mat and looked at the moon " * 2_000, "a@b.example 10.0.0.1"]
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_levels_round_trip_and_random_access():
    ids = np.random.default_rng(0).integers(0, 1 << 17, 3000).astype(np.uint32)
    ids[::3] %= 200
    chunks, continues, directory = tokens.encode_levels(ids)
    assert np.array_equal(tokens.decode_levels(chunks, continues), ids)
    for i in range(0, len(ids), 7):
        assert tokens.token_in_segment(i, chunks, continues, directory) == ids[i]


def test_written_tokens_equal_the_tokenizers_own(spark, odd, out_dir):
    from tokenizers import Tokenizer

    path = f"{out_dir}/tokens"
    tokens.write_tokens(odd, path, tokenizer_file(), end_id=2, tokens_per_segment=500)
    segments = tokens.read_segments(spark, path)
    rows = tokens.read_documents(segments).orderBy("doc_id", "start").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    assert len(rows) == 12
    for r in rows:
        own = [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2]
        assert r["start"] == start and np.frombuffer(r["ids"], "<u4").tolist() == own
        start += len(own)
    last = rows[-1]
    assert tokens.token_at(segments, last["start"]) == np.frombuffer(last["ids"], "<u4")[0]


def test_word_ids_with_contractions_and_special_tokens():
    from tokenizers import Tokenizer

    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    ids, whole = tokens.WordIds(definition), Tokenizer.from_str(definition)
    for text in ("It's (don't) THEY'LL!!", "a<|endoftext|>b <|startoftext|>", "Ünder, Straße. №5 x y 3.14%", "İstanbul Σας,"):
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_word_ids_of_random_strings_equal_the_tokenizers_own():
    """Made-up strings of letters that change when lower-cased, combining marks and punctuation."""
    from tokenizers import Tokenizer

    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    ids, whole = tokens.WordIds(definition), Tokenizer.from_str(definition)
    rng = np.random.default_rng(8)
    pieces = ["\u0130", "I", "\u0131", "T\u00dcRK\u0130YE", "\u0307", "\u0301", "\u00df", "\u1e9e", "\u01c5", "\ufb01",
              "a", "Z", "the", "1", " ", ",", ".", "!", "\"", ")", "-", "'", "\u3002", "\u5b57", "\u03a3"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces, rng.integers(1, 9)))
        own = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == own, ascii(text)


def test_language_learns_families_and_handles_odd_texts(spark, odd):
    words = {"en": "the and of that with this", "de": "und der die nicht mit eine", "fr": "les des une est dans pour", "es": "los las una por con para"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[code].split(), 12)), code)
            for i, code in enumerate(itertools.islice(itertools.cycle(words), 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 300"))
    assert {frozenset(g) for g in model.families.values()} == {frozenset(("en", "de")), frozenset(("es", "fr"))}
    held_out = language.with_language(docs.where("doc_id >= 300"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 98
    got = {r["doc_id"]: r for r in language.with_language(odd, model).collect()}
    assert [got[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values())
    unlearned = language.with_language(docs, language.fit_language_model(docs.limit(0))).collect()
    assert len(unlearned) == 400 and {(r["lang_pred"], r["score"]) for r in unlearned} == {("und", 0.0)}


def test_quality_separates_noise_without_negative_labels(spark, odd):
    rng = np.random.default_rng(2)
    words = ["lamp", "river", "green", "quiet", "stone", "walks", "under", "paper"]
    good = [" ".join(rng.choice(words, 30)) + "." for _ in range(300)]
    bad = [" ".join(w + "###" for w in rng.choice(words, 30)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    model = quality.fit_quality_model(docs, docs.where("doc_id < 150").select("doc_id"))
    assert 0.7 < model.share < 0.95
    scored = {r["doc_id"]: r["score"] for r in quality.with_quality(docs, model).collect()}
    assert min(scored[i] for i in range(300)) > 0.3 > max(scored[i] for i in range(300, 360))
    assert all(0 <= r["score"] <= 1 for r in quality.with_quality(odd, model).collect())
    unlearned = quality.fit_quality_model(docs, docs.limit(0).select("doc_id"))
    assert {r["score"] for r in quality.with_quality(odd, unlearned).collect()} == {0.5}


def _windows(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [tuple(words[i:i + 10]) for i in range(max(1, len(words) - 9))] if words else []


def test_contamination_equals_brute_force(spark, odd, empty):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 40, 400)]
    items = {1: base[10:40], 2: base[100:110], 3: base[200:209], 4: ["only"], 5: ["rep"] * 25, 6: base[10:40]}
    rows = [(k, " ".join(v)) for k, v in items.items()] + [(7, None), (8, "")]
    texts = [" ".join(base), " ".join(base[15:24]), " ".join(base[12:30]).upper(), "rep " * 40, "Only, this", None, "",
             " ".join(["pad"] * 9 + base[100:110])]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3])], "doc_id long, text string")
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    owners = {}
    for k, text in rows:
        for w in _windows(text)[1]:
            owners.setdefault(w, set()).add(str(k))
    for r in decontamination.find_contamination(docs, benchmark).collect():
        words, hit, found = _windows(texts[r["doc_id"]])[0], set(), set()
        for w, who in owners.items():
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i:i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found |= who
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found)), r
    none = benchmark.limit(0)
    assert {r["n_hit"] for r in decontamination.find_contamination(odd, none).collect()} == {0}
    assert decontamination.find_contamination(empty, benchmark).count() == 0


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    chosen = [("user", "hi"), ("assistant", "hello"), ("user", "sum?"), ("assistant", "four")]
    rejected = [*chosen[:3], ("assistant", "five"), ("user", None)]
    rows = [(1, chosen, rejected, "x"), (2, chosen, chosen, "x"), (3, None, rejected, "x"), (4, [], [], "x")]
    pairs = spark.createDataFrame(rows, f"id long, chosen {preferences.TURNS}, rejected {preferences.TURNS}, prompt string")
    got = {r["id"]: r for r in preferences.format_preferences(pairs).collect()}
    assert got[1]["shared_turns"] == 3 and got[1]["prompt"].count("<|end|>") == 3
    text, mask = got[1]["rejected_text"], got[1]["rejected_mask"]
    assert [text[s["start"]:s["end"]] for s in mask] == ["five<|end|>\n"]
    assert (got[2]["chosen_text"], got[2]["rejected_text"], got[2]["shared_turns"]) == ("", "", 4)
    assert got[3]["prompt"] == "" and got[3]["chosen_text"] == "" and got[4]["shared_turns"] == 0


def test_turns_are_gathered_in_order_and_once(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in preferences.gather_turns(turns).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_patterns_keep_leftmost_matches():
    # Made-up addresses and numbers.
    text = "x.y+z@mail.example.com a@b c@d.e_f@g.h 1.2.3.4.5 300.1.1.1, 4111 1111 1111 1111, +44 (0)20 7946-0000, 4111111111111112"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "x.y+z@mail.example.com"), ("email", "c@d.e"), ("email", "_f@g.h"), ("ip", "1.2.3.4"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+44 (0)20 7946-0000")]


def test_tagger_adds_spans_and_keeps_those_of_patterns(spark, odd):
    # Made-up numbers: the second form has no plus sign, so no pattern finds it.
    usual = [(f"please call +1 (555) 010-{i:04d} about the order", [("phone", 12, 29)]) for i in range(60)]
    plain = [("nothing to see in line 12 of this text", [])] * 60
    table = spark.createDataFrame(usual + plain, "line string, spans array<struct<kind: string, start: int, end: int>>")
    tagger = personal_data.learn_tagger(table)
    text = "write or call 1 (555) 010-1234 about it"
    found = personal_data.find_spans(pa.array([text, None, ""]), tagger)
    assert [text[s["start"]:s["end"]] for s in found[0]] == ["1 (555) 010-1234"] and found[1:] == [[], []]
    got = {r["doc_id"]: r["spans"] for r in personal_data.with_personal_data(odd, tagger).collect()}
    assert [s["kind"] for s in got[9] if s["by_pattern"]] == ["email", "ip"] and got[0] == []
    assert personal_data.learn_tagger(table.limit(0)) is None


def test_minimax_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(4)
    for _ in range(60):
        sizes = rng.integers(1, 30, rng.integers(1, 9)).tolist()
        shards = int(rng.integers(1, 5))
        cuts = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
        largest = max(sum(sizes[a:b]) for a, b in itertools.pairwise(cuts))
        options = (c for n in range(shards) for c in itertools.combinations(range(1, len(sizes)), n))
        assert largest == min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *c, len(sizes)])) for c in options)


def test_shards_keep_equal_texts_and_number_rows(odd, empty):
    rows = sharding.assign_shards(odd, 4).collect()
    slots, homes = {}, {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(r["text"] or "", set()).add(r["shard"])
        assert r["size"] == len((r["text"] or "").encode()) + 8
    assert len(rows) == 12 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values()) and set(slots) <= set(range(4))
    assert sharding.assign_shards(empty, 4).count() == 0


def test_sketches_estimate_containment(spark, odd):
    words = [f"w{i}" for i in range(4000)]
    rows = [(" ".join(words), " ".join(words[1000:1800])), ("same text", "SAME  text "), ("", None), ("a b", "c d")]
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").select(
        sketches.containment(a, b).alias("c"), sketches.merge(a, a).eqNullSafe(a).alias("m")).collect()
    assert [r["c"] for r in got] == [1.0, 1.0, 1.0, 0.0] and all(r["m"] for r in got)
    sizes = {r["doc_id"]: r["n"] for r in odd.select("doc_id", F.size(sketches.sketch(F.col("text"))).alias("n")).collect()}
    assert sizes[0] == sizes[1] == sizes[2] == 0 and min(sizes[i] for i in range(3, 10)) >= 1


@pytest.mark.parametrize("max_trie", [8, 20_000])
def test_near_duplicates_equal_brute_force(spark, max_trie):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, np.uint64)
    prints = np.unique(np.concatenate([centres, *[
        np.array([np.bitwise_xor.reduce([c, *(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 5)).astype(np.uint64))])
                  for _ in range(25)], np.uint64) for c in centres]]))
    ids = rng.permutation(len(prints)).tolist()
    entries = spark.createDataFrame(list(zip(prints.view(np.int64).tolist(), ids, strict=True)), "print long, id long")
    found = {r["node"]: r["component"] for r in graph.connected_components(simhash._close_links(entries, 3, max_trie)).collect()}
    group = dict(zip(ids, ids, strict=True))
    for _ in range(len(ids)):
        before = dict(group)
        for i, j in np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3):
            group[ids[i]] = min(group[ids[i]], group[ids[j]])
        if before == group:
            break
    assert {i: found.get(i, i) for i in ids} == group


def test_near_duplicates_of_odd_texts(odd, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert {got[i]["component_id"] for i in (0, 1, 2)} == {0} and got[1]["fingerprint"] == "0" * 16
    assert got[5]["component_id"] == 4 and simhash.near_duplicates(odd).count() == 12
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 100L, 99L"))
    got = {r["node"]: r["component"] for r in graph.connected_components(links).collect()}
    assert got == dict.fromkeys(range(1, 61), 0) | {100: 99}


def test_water_filling_reshares_the_excess():
    targets = mixing.water_fill({"a": 10, "b": 100, "c": 1000, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5}, 600, 2)
    assert targets == {"a": 20, "b": 200, "c": 380, None: 0}


def test_mix_meets_targets_and_repeats(spark, odd, empty):
    rows = [(i, f"s{i % 3}", "w " * (1 + zlib.crc32(str(i).encode()) % 40)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first, again = (mixing.mix_sources(d, mixing.cycled(5, 2, 1)).collect() for d in (docs, docs.repartition(7)))
    assert sorted(first) == sorted(again)
    for source in ("s0", "s1", "s2"):
        own = [r for r in first if r["source"] == source]
        assert abs(sum(r["size"] * r["repeats"] for r in own) - own[0]["target"]) <= 40
        assert {r["repeats"] for r in own} <= {0, 1, 2}
    assert len(mixing.mix_sources(odd, mixing.cycled(5, 2, 1)).collect()) == 12
    assert mixing.mix_sources(empty, mixing.cycled(5, 2, 1)).count() == 0


def test_documents_without_ids_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, "ab"[i % 2], f"word{i} " * 5) for i in range(2000)],
                                 "doc_id long, source string, text string")
    rows = mixing.mix_sources(docs, mixing.cycled(5, 2), budget_share=0.7).collect()
    for source in "ab":
        taken = sum(r["size"] * r["repeats"] for r in rows if r["source"] == source)
        assert abs(taken - next(r["target"] for r in rows if r["source"] == source)) <= 5


def test_columns_named_like_internal_ones_stay(spark):
    names = ["_source", "_of", "_whole", "_cut", "_drawn", "_row", "_group", "_before", "_ROW2"]
    docs = spark.createDataFrame([(i, "a", f"text {i}", *range(9)) for i in range(20)],
                                 ["doc_id", "source", "text", *names])
    mixed, placed = mixing.mix_sources(docs, mixing.cycled(1)), sharding.assign_shards(docs, 3)
    for out in (mixed, placed):
        assert set(docs.columns) <= set(out.columns)
        assert {tuple(r) for r in out.select(*names).collect()} == {tuple(range(9))}
    assert sorted((r["shard"], r["slot"]) for r in placed.collect()) == sorted(
        (s, i) for s, n in placed.groupBy("shard").count().collect() for i in range(n))
