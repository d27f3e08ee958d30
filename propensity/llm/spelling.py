"""Spelling variants: words of a corpus that differ in one letter, and the form each is a variant of.

Two words one edit apart agree on the first or on the last half of either. So every word is looked up
twice: from its start in an index of the words read backwards, and from its end in an index of the words
as written. Both indexes are FM-indexes over delimited words: matching one more letter narrows an
interval of suffix ranks. A search follows one half exactly and the other with one edit.

The vocabulary is dealt out by the words' first and last letters, so an index holds only a bounded part
of it and still meets every word that could match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = r"[A-Za-zÀ-ÿ]"
# Words that one index may hold. A larger group of words is dealt out to one index per pair of parts.
MAX_INDEX = 50_000
# Words searched at once, and interval length up to which suffixes are followed one by one.
_AT_ONCE, _FEW = 4096, 24


def word_runs(docs: DataFrame, min_chars: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run of at least ``min_chars`` letters: the document's id and the run as ``word``.

    A-Z are lower-cased, accented letters stay as they are. Null and empty texts have no rows.
    """
    runs = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word"))
    return docs.select(F.col(id_col), runs.alias("word")).withColumn("word", word)


def count_words(runs: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``, without short and rare ones."""
    return (runs.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
                .where(F.col("n") >= min_count))


class WordIndex:
    """FM-index of distinct words that are matched from one end to the other.

    ``letters[ends[i - 1]:ends[i]]`` are the letters of word ``i`` as positive integers below ``symbols``,
    in the order in which searches read them.
    """

    def __init__(self, letters: np.ndarray, ends: np.ndarray, symbols: int) -> None:
        words, size = len(ends), len(letters) + len(ends)
        self.size, self.words, self.symbols = size, words, symbols
        starts = np.concatenate([[0], ends[:-1]])
        word = np.repeat(np.arange(words), ends - starts)
        text = np.zeros(size, np.int64)
        text[(starts + ends - 1)[word] - np.arange(len(letters)) + word] = letters
        # A delimiter sorts before all letters and by its word, so no two suffixes are equal.
        rank = text + words
        rank[ends + np.arange(words)] = np.arange(words)
        length, width = 1, size + symbols + words + 1
        while True:
            ahead = np.zeros(size, np.int64)
            ahead[:-length] = rank[length:] + 1
            pair = rank * width + ahead
            order = np.argsort(pair)
            pair = pair[order]
            rank = np.empty(size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
            if rank[order[-1]] == size - 1:
                break
            length *= 2
        self.before = text[order - 1]
        by_letter = np.argsort(self.before, kind="stable")
        self.keys = self.before[by_letter] * size + by_letter
        self.step = np.empty(size, np.int64)
        self.step[by_letter] = np.arange(size)
        begins = np.full(size, -1)
        begins[starts + np.arange(words)] = np.arange(words)
        self.names = begins[order[by_letter[:words]]]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix-rank intervals after one more letter; empty if nothing matches."""
        base = letter * self.size
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def _children(self, low: np.ndarray, high: np.ndarray):
        """Every interval that follows by any one letter: parent, letter, interval."""
        few = high - low <= _FEW
        row = np.flatnonzero(few)
        count = (high - low)[row]
        parent = np.repeat(row, count)
        at = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + low[parent]
        letter, step = self.before[at], self.step[at]
        many = np.repeat(np.flatnonzero(~few), self.symbols - 1)
        any_letter = np.tile(np.arange(1, self.symbols), len(many) // max(self.symbols - 1, 1))
        begin, end = self.extend(any_letter, low[many], high[many])
        real, full = letter > 0, end > begin
        return (np.concatenate([parent[real], many[full]]), np.concatenate([letter[real], any_letter[full]]),
                np.concatenate([step[real], begin[full]]), np.concatenate([step[real] + 1, end[full]]))

    def _finish(self, letters, ends, query, at, low, high):
        """Follow the remaining letters exactly; pairs of query and word that match to the end."""
        found = []
        while len(query):
            done = at == ends[query]
            if done.any():
                begin, end = np.searchsorted(self.keys, low[done]), np.searchsorted(self.keys, high[done])
                hit = end > begin
                found.append((query[done][hit], self.names[begin[hit]]))
                query, at, low, high = (a[~done] for a in (query, at, low, high))
            letter, one = letters[at], high - low == 1
            alive = ~one | (self.before[low] == letter)
            query, at, low, high, letter, one = (a[alive] for a in (query, at, low, high, letter, one))
            begin, end = self.step[low], self.step[low] + 1
            begin[~one], end[~one] = self.extend(letter[~one], low[~one], high[~one])
            alive = end > begin
            query, at, low, high = query[alive], at[alive] + 1, begin[alive], end[alive]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def one_edit_away(self, letters: np.ndarray, ends: np.ndarray, exact: np.ndarray, owns_middle: bool):
        """Pairs (query, word) one edit apart that agree on the first ``exact`` letters read.

        Each pair is found once. An edit between two equal letters has several places; it counts at the
        first one read. If that lies on the border of the halves, only the search with ``owns_middle``
        reports it, so that the searches from both ends never report the same pair.
        """
        query = np.arange(len(ends))
        at = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        border = at + exact
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.words, np.int64)
        edited = []
        while len(query):
            free = np.flatnonzero(at >= border[query])
            if len(free):
                q, a, lo, hi = query[free], at[free], low[free], high[free]
                more, middle = a < ends[q], a == border[q]
                following = np.where(more, letters[np.minimum(a, len(letters) - 1)], -1)
                last = letters[a - 1]
                left_out = more & ((following != last) | (middle & owns_middle))
                edited.append((q[left_out], a[left_out] + 1, lo[left_out], hi[left_out]))
                parent, letter, begin, end = self._children(lo, hi)
                other = more[parent] & (letter != following[parent])
                edited.append((q[parent[other]], a[parent[other]] + 1, begin[other], end[other]))
                extra = np.where(middle[parent], owns_middle, letter != last[parent])
                edited.append((q[parent[extra]], a[parent[extra]], begin[extra], end[extra]))
            going = at < ends[query]
            query, at, low, high = (x[going] for x in (query, at, low, high))
            low, high = self.extend(letters[at], low, high)
            alive = high > low
            query, at, low, high = query[alive], at[alive] + 1, low[alive], high[alive]
        if not edited:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self._finish(letters, ends, *(np.concatenate(part) for part in zip(*edited, strict=True)))


def near_pairs(entries: list[str], queries: list[str], from_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, entry) of words one edit apart that share the query's first, or last, half.

    Together, both directions report every pair of words one edit apart exactly once.
    """
    if not entries or not queries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = slice(None) if from_start else slice(None, None, -1)
    points = np.frombuffer("".join([w[order] for w in entries + queries]).encode("utf-32-le"), "<u4")
    symbols, letters = np.unique(points, return_inverse=True)
    letters, sizes = letters.astype(np.int64) + 1, np.array([len(w) for w in entries + queries], np.int64)
    own = sizes[:len(entries)]
    index = WordIndex(letters[:own.sum()], np.cumsum(own), len(symbols) + 1)
    letters, sizes, found = letters[own.sum():], sizes[len(entries):], []
    ends = np.cumsum(sizes)
    for first in range(0, len(queries), _AT_ONCE):
        some = slice(first, first + _AT_ONCE)
        begin = ends[first] - sizes[first]
        half = sizes[some] // 2
        query, entry = index.one_edit_away(letters[begin:ends[some][-1]], ends[some] - begin,
                                           half if from_start else sizes[some] - half, from_start)
        found.append((query + first, entry))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _summarise(group: pa.Table) -> pa.Table:
    """Number of near words and the commonest one, for every query of one index."""
    words, n = group["word"].to_pylist(), group["n"].to_numpy()
    entry, query = (np.flatnonzero(group[name].to_numpy()) for name in ("is_entry", "is_query"))
    q, e = near_pairs([words[i] for i in entry], [words[i] for i in query], group["from_start"][0].as_py())
    # The commonest word first, and of equally common ones the first in code-point order.
    ranked = np.array(sorted(range(len(entry)), key=lambda i: (-n[entry[i]], words[entry[i]])), np.int64)
    place = np.empty(len(entry), np.int64)
    place[ranked] = np.arange(len(entry))
    best = np.full(len(query), len(entry))
    np.minimum.at(best, q, place[e])
    none = best == len(entry)
    best = entry[ranked[np.where(none, 0, best)]] if len(entry) else np.zeros(len(query), np.int64)
    return pa.table({
        "word": pa.array([words[i] for i in query], pa.string()), "n": pa.array(n[query], pa.int64()),
        "n_near": pa.array(np.bincount(q, minlength=len(query)), pa.int64()),
        "near": pa.array([None if no else words[i] for no, i in zip(none, best, strict=True)], pa.string()),
        "near_n": pa.array(n[best], pa.int64(), mask=none)})


def near_words(counts: DataFrame, min_chars: int = 7, max_index: int = MAX_INDEX) -> DataFrame:
    """Add to distinct words the number ``n_near`` of words one edit away, the commonest one and its count.

    ``counts`` has ``word``, of at least ``min_chars`` letters, and ``n``.
    """
    shared = min_chars // 2
    words = counts.select("word", "n", F.inline(F.array(
        F.struct(F.lit(True).alias("from_start"), F.left("word", F.lit(shared)).alias("key")),
        F.struct(F.lit(False).alias("from_start"), F.right("word", F.lit(shared)).alias("key")))))
    indexes = max(1, -(-2 * counts.count() // max_index))
    crowded = (words.groupBy("from_start", "key").count().where(F.col("count") > max_index)
                    .select("from_start", "key", F.ceil(2 * F.col("count") / max_index).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")

    def place(index, is_entry, is_query):
        return F.struct(index.alias("index"), is_entry.alias("is_entry"), is_query.alias("is_query"))

    alone = place(F.xxhash64("from_start", F.pmod(F.xxhash64("key"), F.lit(indexes))), F.lit(True), F.lit(True))
    numbers = F.sequence(F.lit(0), F.col("parts") - 1)
    as_entry = F.transform(numbers, lambda other: place(
        F.xxhash64("from_start", "key", part, other), F.lit(True), other == part))
    as_query = F.transform(F.filter(numbers, lambda other: other != part), lambda other: place(
        F.xxhash64("from_start", "key", other, part), F.lit(False), F.lit(True)))
    dealt = words.join(crowded, ["from_start", "key"], "left").select(
        "word", "n", "from_start",
        F.inline(F.when(F.col("parts").isNull(), F.array(alone)).otherwise(F.concat(as_entry, as_query))))
    found = dealt.groupBy("index").applyInArrow(
        _summarise, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), F.col("near"))))
    return found.groupBy("word").agg(
        F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``root`` to the last word. Every round doubles the steps taken."""
    roots = forms.checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_forms(counts: DataFrame, min_chars: int = 7, ratio: int = 10, max_index: int = MAX_INDEX) -> DataFrame:
    """Group distinct words with the common spellings they are variants of.

    ``counts`` has ``word``, of at least ``min_chars`` letters, and its number ``n``. A word's ``form`` is
    its commonest near word (one letter inserted, deleted or replaced; of equally common ones the first in
    code-point order), if that occurs at least ``ratio`` times as often, ``ratio`` being above 1; else null.
    Returns ``word``, ``form``, ``root`` (the last word that the forms lead to; the word itself if it has
    none), ``n``, ``n_near`` and ``form_n``. No words give no rows.
    """
    near = near_words(counts.checkpoint(), min_chars, max_index)
    is_form = F.col("near_n") >= ratio * F.col("n")
    words = near.select("word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"),
                        F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    roots = _roots(words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
