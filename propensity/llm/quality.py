"""Text quality from trusted good examples and unlabelled text.

Bad text has no fixed look, so nobody can label a fair sample of it. Positive-unlabelled learning
needs none: it takes trusted good documents, an unlabelled sample of the corpus and an estimate of
the share of good text in it, and minimises the non-negative unbiased risk, in which the unlabelled
sample counts as bad after the good share's part is taken out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.text import hash_share, read_table, sums_by_row, text_blocks

# Expected number of trusted and of unlabelled documents to learn from, whatever the corpus holds.
TRAINING_DOCUMENTS = 8000

_SYMBOLS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
FEATURES = len(_SYMBOLS) + 6
_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
_UPPER, _LOWER = (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 97) & (_BYTE <= 122)
_IN_WORD = np.random.default_rng(7).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def _words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each white-space separated word and the row it belongs to."""
    space = _SPACE[data]
    start = ~space
    start[1:] &= space[:-1] | np.isin(np.arange(1, len(data)), offsets, kind="table")
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    value = (data[starts[0]:] + np.uint64(1)) * _IN_WORD[place & 63] * ~space[starts[0]:]
    return (np.add.reduceat(value, starts - starts[0]),
            np.searchsorted(offsets, starts, side="right") - 1)


def features(texts) -> np.ndarray:
    """One row of layout statistics per text of an Arrow array, all zero for an empty or null text.

    Densities of each ASCII symbol, of digits, capitals and line feeds, the mean word length, and how
    often a word equals the one before it.
    """
    out = np.zeros((len(texts), FEATURES), np.float32)
    for first, offsets, data in text_blocks(texts):
        n = len(offsets) - 1
        row = np.repeat(np.arange(n, dtype=np.int64) << 8, np.diff(offsets))
        counts = np.bincount(row | data, minlength=n << 8).reshape(n, 256).astype(np.float64)
        chars = np.maximum(counts.sum(1), 1)
        word, owner = _words(offsets, data)
        again = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
        words = np.bincount(owner, minlength=n)
        repeats = np.bincount(owner[1:][again], minlength=n)
        ascii_letters = counts[:, _UPPER | _LOWER].sum(1)
        out[first:first + n] = np.column_stack([
            np.log1p(100 * counts[:, _SYMBOLS] / chars[:, None]),
            np.log1p(100 * counts[:, 48:58].sum(1) / chars),
            counts[:, _UPPER].sum(1) / np.maximum(ascii_letters, 1),
            np.log1p(100 * counts[:, 10] / chars),
            np.log1p((chars - counts[:, _SPACE].sum(1)) / np.maximum(words, 1)),
            repeats / np.maximum(words, 1),
            words > 0,
        ])
    return out


def _sigmoid(v):
    return 1 / (1 + np.exp(-np.clip(v, -50, 50)))


def good_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from the scores of a classifier of one from the other.

    Above any threshold the unlabelled sample holds at least the positives' part of that region, so
    the lowest ratio of the two tails bounds the share. The margin keeps thin tails from deciding.
    """
    at = np.quantile(positive, np.linspace(0, 0.9, 91))
    p = (positive[:, None] >= at).mean(0)
    u = (unlabelled[:, None] >= at).mean(0)
    margin = np.sqrt(np.log(200) / 2) * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
    k = int(np.argmin((u + margin) / p))
    return float(np.clip(u[k] / p[k], 0.01, 0.99))


def _descend(x, gradient, steps=600, rate=0.05):
    w, m, v = np.zeros(x), np.zeros(x), np.zeros(x)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    share: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(_design(x, self.mean, self.spread) @ self.weights)


def _design(x, mean, spread):
    return np.hstack([np.clip((x - mean) / spread, -20, 20), np.ones((len(x), 1))])


def fit(positive: np.ndarray, unlabelled: np.ndarray, l2: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk of a linear score with logistic loss."""
    mean, spread = positive.mean(0), np.maximum(positive.std(0), 0.05)
    p, u = _design(positive, mean, spread), _design(unlabelled, mean, spread)

    def separate(w):
        return l2 * w - p.T @ _sigmoid(-p @ w) / len(p) + u.T @ _sigmoid(u @ w) / len(u)

    first = _descend(p.shape[1], separate)
    share = good_share(p @ first, u @ first)

    def risk(w):
        as_bad = np.logaddexp(0, u @ w).mean() - share * np.logaddexp(0, p @ w).mean()
        bad = u.T @ _sigmoid(u @ w) / len(u) - share * (p.T @ _sigmoid(p @ w)) / len(p)
        if as_bad < 0:  # the estimate fell below what any risk can be: undo the overfit
            return -bad
        return l2 * w - share * (p.T @ _sigmoid(-p @ w)) / len(p) + bad

    return QualityModel(mean, spread, _descend(p.shape[1], risk), share)


def _matrix(docs: DataFrame, text_col: str) -> np.ndarray:
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in features(batch.column(0))], pa.binary())], ["x"])

    table = docs.select(text_col).mapInArrow(rows, "x binary").toArrow()
    x = sorted(table.column("x").to_pylist())
    return np.frombuffer(b"".join(x), np.float32).reshape(len(x), FEATURES).astype(np.float64)


def fit_quality_model(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from the ``docs`` whose ids ``trusted`` lists, and from a sample of all ``docs``.

    Both samples are repeatable and hold about ``documents`` texts; the trusted ids are sampled
    before the join, so the broadcast side has that size. If either is empty, nothing can be learned:
    the model then scores every text 0.5.
    """
    ids = trusted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    key = hash_share(F.col(id_col), F.lit("quality sample"))
    ids = ids.where(key < min(1.0, documents / max(ids.count(), 1)))
    positive = _matrix(docs.join(F.broadcast(ids), id_col, "left_semi"), text_col)
    other = hash_share(F.col(id_col), F.lit("unlabelled sample"))
    unlabelled = _matrix(docs.where(other < min(1.0, documents / max(docs.count(), 1))), text_col)
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1), 0.5)
    return fit(positive, unlabelled)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                 score_col: str = "score") -> DataFrame:
    """Add a quality score from 0 to 1 for every whole text; null and empty texts are scored too.

    An existing column of that name is replaced; all other columns and rows stay.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)))

    return docs.withColumn(score_col, score(F.col(text_col)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids marked as good, without the fifth of all ids that is held out to measure accuracy."""
    return labels.where((F.col("quality") == 1) & ~_held_out()).select("doc_id")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document and call those at or above ``threshold`` good."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, trusted_documents(read_table(spark, source_dir, "labels")))
    return with_quality(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
