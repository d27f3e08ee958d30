"""Personal data in text: fixed patterns, and a sequence model for what they miss.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual forms are found by
pattern and checked. A linear-chain conditional random field over word shapes (how many digits,
letters, dots and so on a word has) then labels whole lines and adds spans of unusual form. It never
removes a span that a pattern found.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.text import hash_share, read_table, sums_by_row, text_blocks

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
# Expected number of documents whose lines the model learns from, whatever the corpus holds.
TRAINING_DOCUMENTS = 20_000
# Longest run of words around a span, or without one, that serves as a training example.
_EXAMPLE_WORDS = 24

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str):
    """Leftmost addresses. Starting from each @ keeps long runs of letters from costing a rescan."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = at
        while local > free and text[local - 1] in _LOCAL:
            local -= 1
        domain = _DOMAIN.match(text, at + 1) if local < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield local, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_valid(kind: int, found: str) -> bool:
    """Whether a candidate passes its kind's check: byte values, check digit or number of digits."""
    digits = "".join(c for c in found if c in "0123456789")
    if kind == 0:
        return "@" in found
    if kind == 1:
        parts = [p.lstrip("0") or "0" for p in found.split(".")]
        return len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each checked match, by kind and then by start."""
    found = [(0, a, b) for a, b in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


# Word shape: for each trait, the number of characters of a class, grouped at these limits.
_TRAITS = [("0123456789", [1, 2, 3, 4, 7, 13, 20]), ("letters", [1, 3]), ("@", [1, 2]), (".", [1, 2, 3, 4]),
           ("+", [1]), ("()", [1]), ("-", [1, 2]), ("=\"/:_", [1])]
_RADIX = [len(limits) + 1 for _, limits in _TRAITS]
_CLASSES = np.stack([
    np.array([b >= 128 or chr(b).isalpha() for b in range(256)]) if chars == "letters"
    else np.isin(np.arange(256), list(chars.encode())) for chars, _ in _TRAITS], 1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# One column per trait and group, one row per shape; the row of the last shape stands for "no word".
_SHAPES = int(np.prod(_RADIX))
_INDICATORS = np.vstack([np.hstack([
    np.eye(r, dtype=np.float32)[np.arange(_SHAPES) // int(np.prod(_RADIX[:k])) % r]
    for k, r in enumerate(_RADIX)]), np.zeros((1, sum(_RADIX)), np.float32)])

# Outside, the first word of a span by kind, and a further word of a card or phone span.
LABELS = ["out", *KINDS, "card+", "phone+"]
_ALLOWED = np.zeros((len(LABELS), len(LABELS)), np.float32)
_ALLOWED[:, 5:] = -1e4
for _before, _after in ((3, 5), (5, 5), (4, 6), (6, 6)):
    _ALLOWED[_before, _after] = 0


def shapes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and shape of each white-space separated word in a byte array."""
    gap = np.concatenate([[True], _SPACE[data], [True]])
    change = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = change[::2], change[1::2]
    shape, unit = np.zeros(len(starts), np.int64), 1
    if len(starts):
        for k, (_, limits) in enumerate(_TRAITS):
            count = np.add.reduceat(_CLASSES[:, k][data], starts, dtype=np.int32)
            shape += unit * np.searchsorted(limits, count, side="right")
            unit *= len(limits) + 1
    return starts, ends, shape


@dataclass
class ShapeTagger:
    """Scores of each label by the traits of the word before, the word itself and the word after."""

    traits: np.ndarray  # (3, traits, labels)
    steps: np.ndarray  # (labels, labels), from one word's label to the next one's

    def tag(self, shape: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Best labels of all words; ``first`` marks the words that begin a line.

        A word whose own scores prefer "out" by more than two steps can ever make up for is out on the
        best path, whatever its neighbours are. Only the stretches between such words are searched.
        """
        label = np.zeros(len(shape), np.int8)
        if not len(shape):
            return label
        table = _INDICATORS @ self.traits
        none = np.full(1, _SHAPES)
        last = np.append(first[1:], True)
        around = (np.where(first, _SHAPES, np.concatenate([none, shape[:-1]])), shape,
                  np.where(last, _SHAPES, np.concatenate([shape[1:], none])))

        steps = self.steps + _ALLOWED
        swing = self.steps[_ALLOWED == 0].max() - min(self.steps[0, :5].min(), self.steps[:, 0].min())
        lead = (table[:, :, :1] - table[:, :, 1:]).min(2)
        sure = sum(lead[k][around[k]] for k in range(3)) > 2 * max(swing, 0)
        # A word before an open one stays open too: it may begin the span that the next one continues.
        open_ = ~sure | np.append(~sure[1:] & ~first[1:], False)
        at = np.flatnonzero(open_)
        if not len(at):
            return label
        score = sum(table[k][around[k][at]] for k in range(3))
        begins = np.concatenate([[True], np.diff(at) > 1]) | first[at]
        after_out = begins & ~first[at]
        before_out = np.append(begins[1:], True) & ~last[at]
        score += _ALLOWED[0] * begins[:, None] + self.steps[0] * after_out[:, None]
        score += self.steps[:, 0] * before_out[:, None]
        label[at] = _best_paths(score, np.flatnonzero(begins), steps)
        return label


def _best_paths(score: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Viterbi decoding of many stretches at once, the longest first; ``starts`` are their first rows."""
    lengths = np.diff(starts, append=len(score))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    back = np.zeros(score.shape, np.int8)
    best = score[starts]
    for t in range(1, lengths[0]):
        k = active[t]
        ways = best[:k, None, :] + steps.T
        choice = ways.argmax(2)
        back[starts[:k] + t] = choice
        best[:k] = np.take_along_axis(ways, choice[:, :, None], 2)[:, :, 0] + score[starts[:k] + t]
    label = np.zeros(len(score), np.int8)
    now = best.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        k = active[t]
        label[starts[:k] + t] = now[:k]
        now[:k] = back[starts[:k] + t, now[:k]]
    return label


def _log_sum(x, axis):
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_tagger(examples: list[tuple[np.ndarray, np.ndarray]], steps: int = 80, l2: float = 1e-4) -> ShapeTagger:
    """Maximise the likelihood of the labels; each example has the shapes and labels of one line."""
    n, length, width = len(examples), max(len(s) for s, _ in examples), len(LABELS)
    shape, label = np.full((n, length + 2), _SHAPES), np.zeros((n, length), np.int64)
    inside = np.zeros((n, length), bool)
    for row, (s, y) in enumerate(examples):
        shape[row, 1:len(s) + 1], label[row, :len(s)], inside[row, :len(s)] = s, y, True
    seen, shape = np.unique(shape, return_inverse=True)
    indicators = _INDICATORS[seen].astype(np.float64)
    around = [shape[:, k:k + length] for k in range(3)]
    gold = np.eye(width)[label] * inside[:, :, None]
    pair = (inside[:, 1:] & inside[:, :-1])[:, :, None, None]
    gold_steps = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    w = np.zeros((3 * _INDICATORS.shape[1] + width) * width)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        traits = w[:-width * width].reshape(3, -1, width)
        move = w[-width * width:].reshape(width, width) + _ALLOWED
        table = indicators @ traits
        score = sum(table[k][around[k]] for k in range(3))
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0] + _ALLOWED[0]
        for i in range(1, length):
            step = _log_sum(ahead[:, i - 1, :, None] + move, 1) + score[:, i]
            ahead[:, i] = np.where(inside[:, i, None], step, ahead[:, i - 1])
        for i in range(length - 2, -1, -1):
            step = _log_sum(move + (score[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
            behind[:, i] = np.where(inside[:, i + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        miss = gold - np.exp(np.minimum(ahead + behind - total, 0)) * inside[:, :, None]
        both = (ahead[:, :-1, :, None] + move + (score[:, 1:] + behind[:, 1:])[:, :, None, :]) - total[..., None]
        miss_steps = gold_steps - (np.exp(np.minimum(both, 0)) * pair).sum((0, 1))
        gradient = []
        for k in range(3):
            by_shape = np.stack([np.bincount(around[k].ravel(), miss[:, :, c].ravel(), len(seen))
                                 for c in range(width)], 1)
            gradient.append((indicators.T @ by_shape).ravel())
        g = np.concatenate([*gradient, miss_steps.ravel()]) / n - l2 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w += 0.15 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return ShapeTagger(w[:-width * width].reshape(3, -1, width).astype(np.float32),
                       w[-width * width:].reshape(width, width).astype(np.float32))


def example(line: str, spans) -> tuple[np.ndarray, np.ndarray]:
    """Shapes and labels of a line's words; ``spans`` has kind index, start and end in characters."""
    starts, ends, shape = shapes(np.frombuffer(line.encode(), np.uint8))
    label = np.zeros(len(starts), np.int64)
    for kind, a, b in spans:
        a, b = len(line[:a].encode()), len(line[:b].encode())
        words = np.flatnonzero((starts < b) & (ends > a))
        label[words] = {2: 5, 3: 6}.get(kind, 0)
        label[words[:1]] = kind + 1
    at = int(np.flatnonzero(label)[0]) if label.any() else 0
    own = slice(max(0, at - _EXAMPLE_WORDS // 2), max(0, at - _EXAMPLE_WORDS // 2) + _EXAMPLE_WORDS)
    return shape[own], label[own]


def learn_tagger(labelled: DataFrame) -> ShapeTagger | None:
    """Train on a small table of lines: ``line`` and ``spans`` (kind, start, end in characters).

    The whole table goes to the driver. Returns None if no line has a word or none has a span: the
    patterns then work alone.
    """
    rows = sorted((r["line"], [(KINDS.index(s["kind"]), s["start"], s["end"]) for s in r["spans"]])
                  for r in labelled.collect())
    examples = [e for e in (example(line, spans) for line, spans in rows) if len(e[0])]
    return fit_tagger(examples) if any(y.any() for _, y in examples) else None


def _added(text: bytes, words, labels) -> list[tuple[int, int, int]]:
    """Labelled words of one text as spans in characters, without punctuation at their edges.

    A span must pass its kind's check, as a match of a pattern must.
    """
    found = []
    for (start, end), label in zip(words, labels, strict=True):
        if label > 4:
            found[-1][2] = end
        else:
            found.append([label - 1, start, end])
    spans = []
    for kind, start, end in found:
        own = text[start:end].decode(errors="replace")
        core = re.search(r"[+(]*[^\W_](?:.*[^\W_])?", own, re.DOTALL)
        if core and is_valid(kind, core[0]):
            begin = len(text[:start].decode(errors="replace"))
            spans.append((int(kind), begin + core.start(), begin + core.end()))
    return spans


def find_spans(texts, tagger: ShapeTagger | None) -> list[list[dict]]:
    """All spans of each text of an Arrow array, by kind and then by start."""
    out = [[] for _ in range(len(texts))]
    for first, offsets, data in text_blocks(texts):
        digits_or_at = sums_by_row(_CLASSES[:, 0][data] | _CLASSES[:, 2][data], offsets)
        spans: dict[int, list] = {}
        for row in np.flatnonzero(digits_or_at):
            text = data[offsets[row]:offsets[row + 1]].tobytes().decode(errors="replace")
            spans[int(row)] = [(*s, True) for s in pattern_spans(text)]
        if tagger:
            # A line feed before each text keeps the words of neighbouring texts apart.
            apart = np.insert(data, offsets[:-1], 10)
            begin = offsets[:-1] + np.arange(len(offsets) - 1)
            starts, ends, shape = shapes(apart)
            lines = np.cumsum(apart == 10)[starts] if len(starts) else starts
            tags = tagger.tag(shape, np.diff(lines, prepend=-1) != 0)
            tagged = np.flatnonzero(tags)
            owner = np.searchsorted(begin, starts[tagged], side="right") - 1
            for row in np.unique(owner):
                own, shift = tagged[owner == row], begin[row] + 1
                words = zip((starts[own] - shift).tolist(), (ends[own] - shift).tolist(), strict=True)
                text = data[offsets[row]:offsets[row + 1]].tobytes()
                known = spans.setdefault(int(row), [])
                known += [(*s, False) for s in _added(text, words, tags[own])
                          if not any(a < s[2] and b > s[1] for _, a, b, _ in known)]
        for row, own in spans.items():
            out[first + row] = [dict(zip(("kind", "start", "end", "by_pattern"), (KINDS[k], a, b, p), strict=True))
                                for k, a, b, p in sorted(own)]
    return out


def with_personal_data(docs: DataFrame, tagger: ShapeTagger | None, text_col: str = "text",
                       out_col: str = "spans") -> DataFrame:
    """Add the spans of personal data in every whole text: kind, start, end, and who found it.

    Positions count code points, ends are exclusive. Null and empty texts have none. An existing column
    of the output's name is replaced; all other columns and rows stay.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts, tagger), pa.list_(struct))

    return docs.withColumn(out_col, find(F.col(text_col)))


def pattern_labelled_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """A small labelled table from a repeatable sample of about ``documents`` texts.

    Takes every line with a span found by pattern, and one in a hundred of the others and one in five of
    those with digits, so that the model sees what to leave alone.
    """
    sampled = docs.where(hash_share(F.col(id_col), F.lit("labelled lines")) < min(1.0, documents / max(docs.count(), 1)))
    lines = sampled.select(F.explode(F.split(text_col, "\n")).alias("line")).where(F.length("line") < 4000)
    share = F.when(F.col("line").rlike("[0-9]"), 0.2).otherwise(0.01)
    return with_personal_data(lines, None, "line").where(
        (F.size("spans") > 0) | (hash_share(F.col("line")) < share))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and locate personal data in every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    tagger = learn_tagger(pattern_labelled_lines(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = with_personal_data(docs, tagger).withColumn("base", F.filter("spans", lambda s: s["by_pattern"]))
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
