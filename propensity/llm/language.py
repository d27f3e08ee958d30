"""Language identification in two steps: the family first, then the language within it.

Closely related languages share most of their letter sequences, so one flat classifier spends its
capacity on telling families apart. Here one set of one-versus-one linear support vector machines
picks the family, and a set per family, trained on its languages only, picks the language.

Features are relative frequencies of hashed three-byte sequences of the lower-cased text, with
digits and ASCII punctuation read as spaces. A margin is therefore a mean of weights over the
positions of a text, and prediction needs no feature matrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.text import hash_share, read_table, sums_by_row, text_blocks

BUCKET_BITS = 12
# Training documents per language: the expected size of the sample, whatever the corpus holds.
TRAINING_DOCUMENTS = 1000

# ISO 639-1 codes by family. A language in none of them forms a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}

_FOLD = np.array([32 if b < 128 and not chr(b).isalpha() else ord(chr(b).lower()) if b < 128 else b
                  for b in range(256)], np.uint32)


def _buckets(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three bytes at each position, and whether they lie within one text."""
    b = np.concatenate([_FOLD[data], np.full(2, 32, np.uint32)])
    code = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    inside = np.ones(len(data), bool)
    for back in (1, 2):
        last = offsets[1:] - back
        inside[last[last >= offsets[:-1]]] = False
    return code * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS), inside


def frequencies(texts) -> np.ndarray:
    """Relative frequency of each bucket per text of an Arrow array, one row per text."""
    out = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for first, offsets, data in text_blocks(texts):
        bucket, inside = _buckets(offsets, data)
        for row in range(len(offsets) - 1):
            own = slice(offsets[row], offsets[row + 1])
            counts = np.bincount(bucket[own][inside[own]], minlength=1 << BUCKET_BITS)
            out[first + row] = counts / max(counts.sum(), 1)
    return out


def fit_svm(x: np.ndarray, positive: np.ndarray, c: float = 100.0, steps: int = 150) -> np.ndarray:
    """Weights and, last, the bias of a linear SVM with squared hinge loss and balanced classes.

    Accelerated gradient descent; ``c`` weighs the mean loss against half the squared weights.
    """
    scale = 1 / max(float(np.sqrt((x * x).sum(1).mean())), 1e-9)
    z = np.hstack([x * np.float32(scale), np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    direction = np.ones(z.shape[1], np.float32)
    for _ in range(20):
        direction = z.T @ (share * (z @ direction)).astype(np.float32)
        top = float(np.linalg.norm(direction))
        direction /= max(top, 1e-12)
    rate = 1 / (1 + 2.2 * c * top)
    w = ahead = np.zeros(z.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (z @ ahead))
        gradient = ahead - 2 * c * (z.T @ (share * slack * y).astype(np.float32))
        new = (ahead - rate * gradient).astype(np.float32)
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    w[:-1] *= scale
    return w


@dataclass
class LanguageModel:
    """Pairs of classes with one machine each: families first, then the languages of each family."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # one row per bucket and a last one for the bias, one column per pair

    def _vote(self, classes: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winner of the pairwise votes, as an index, and its lowest confidence against any rival."""
        votes = np.zeros((len(margins), len(classes)))
        lowest = np.ones((len(margins), len(classes)))
        for k, (a, b) in enumerate(self.pairs):
            if a in classes and b in classes:
                p = 1 / (1 + np.exp(-np.clip(3 * margins[:, k], -50, 50)))
                for name, q in ((a, p), (b, 1 - p)):
                    at = classes.index(name)
                    votes[:, at] += (q > 0.5) + 1e-3 * q
                    lowest[:, at] = np.minimum(lowest[:, at], q)
        best = votes.argmax(1)
        return best, lowest[np.arange(len(margins)), best]

    def predict(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text of an Arrow array."""
        margins = np.zeros((len(texts), len(self.pairs)))
        for first, offsets, data in text_blocks(texts):
            bucket, inside = _buckets(offsets, data)
            n = np.maximum(sums_by_row(inside, offsets), 1)
            rows = slice(first, first + len(offsets) - 1)
            for k in range(len(self.pairs)):
                own = self.weights[:-1, k][bucket] * inside
                margins[rows, k] = sums_by_row(own, offsets) / n + self.weights[-1, k]
        names = list(self.families)
        family, score = self._vote(["family " + f for f in names], margins)
        language = np.empty(len(texts), object)
        for k, name in enumerate(names):
            rows = np.flatnonzero(family == k)
            own, sure = self._vote(self.families[name], margins[rows])
            language[rows] = np.array(self.families[name], object)[own]
            score[rows] *= sure
        return language, score


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "doc_id", documents: int = TRAINING_DOCUMENTS,
                       families: dict[str, list[str]] = FAMILIES) -> LanguageModel:
    """Train on a repeatable sample of about ``documents`` labelled texts per language.

    Rows with a null language or a text without letters teach nothing. Rows that repeat an id are
    sampled together. When no labelled text is left, the model knows no language and calls all ``und``.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & _has_letter(F.col(text_col)))
    counts = dict(usable.groupBy(lang_col).count().collect())
    if not counts:
        return LanguageModel({}, [], np.zeros(((1 << BUCKET_BITS) + 1, 0), np.float32))
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col(lang_col) == language, min(1.0, documents / n)).otherwise(share)
    sample = usable.where(hash_share(F.col(id_col), F.lit("language sample")) < share)

    def features(batches):
        for batch in batches:
            x = frequencies(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in x], pa.binary())], ["lang", "x"])

    rows = (sample.select(F.col(lang_col).alias("lang"), text_col)
                  .mapInArrow(features, "lang string, x binary").toArrow())
    x = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(rows.num_rows, -1)
    lang = np.array(rows.column("lang").to_pylist(), object)
    order = np.argsort([hash_row.tobytes() for hash_row in x])
    x, lang = x[order], lang[order]

    learned = sorted(set(lang))
    home = {code: name for name, codes in families.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for code in learned:
        groups.setdefault(home.get(code, code), []).append(code)
    family = np.array(["family " + home.get(code, code) for code in lang], object)
    pairs, columns = [], []
    for classes, own in [(["family " + g for g in groups], family), *((g, lang) for g in groups.values())]:
        for a, b in combinations(classes, 2):
            rows_of = (own == a) | (own == b)
            pairs.append((a, b))
            columns.append(fit_svm(x[rows_of], own[rows_of] == a))
    weights = np.stack(columns, 1) if columns else np.zeros(((1 << BUCKET_BITS) + 1, 0), np.float32)
    return LanguageModel(groups, pairs, weights)


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                  language_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language of every whole text and a score from 0 to 1.

    Texts that are null or hold no letter get ``und`` and score 0, as do all texts if the model knows no
    language. Existing columns of the two
    output names are replaced; all other columns and rows stay.
    """

    if not model.families:
        return docs.withColumns({language_col: F.lit("und"), score_col: F.lit(0.0)})

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        language, score = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score)],
                                          ["language", "score"])

    known = _has_letter(F.col(text_col))
    out = docs.withColumn("_prediction", predict(F.col(text_col)))
    return out.withColumns({
        language_col: F.when(known, F.col("_prediction.language")).otherwise("und"),
        score_col: F.when(known, F.col("_prediction.score")).otherwise(0.0),
    }).drop("_prediction")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document with a model that never saw a quarter of them.

    Documents whose id has a checksum of 2 modulo 4 are held out from training, so that accuracy can
    be measured on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out))
    return with_language(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
