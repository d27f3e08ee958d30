"""Find passages of benchmark items in training text by winnowed fingerprints.

Both sides hash every run of ``GRAM`` words and keep the smallest hash of each ``WINDOW`` consecutive
runs. Two texts that share ``GRAM + WINDOW - 1`` words therefore share a kept hash, although only about
two in seven are kept. Each kept hash carries the hashes around it, so a hit is extended to whole
shared windows by comparing the two neighbourhoods. The texts are read once: each yields its kept
hashes and one row with its word count, which also stands for a text without any hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.text import let, read_table

GRAM, WINDOW = 5, 6
SPAN = GRAM + WINDOW - 1
# Benchmark fingerprints and item ids in them, up to about 150 bytes each, that may be broadcast. More are shuffled.
MAX_BROADCAST_PRINTS = 200_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters, digits and everything outside ASCII, once A-Z are lower-cased.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def _run_hashes(words: Column, length: int) -> Column:
    """Hash of the ``length`` words from each position on; empty if there are fewer words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]),
    )).otherwise(F.array().cast("array<bigint>"))


def _mark(length: int, key: Column, at: Column, near: Column | None = None) -> Column:
    """One thing to look up: words it stands for, hash, position and, for fingerprints, the grams around."""
    near = F.lit(None) if near is None else near
    return F.struct(F.lit(length).alias("length"), key.alias("key"), at.alias("at"),
                    near.cast("array<bigint>").alias("near"))


def _kept(grams: Column) -> Column:
    """Fingerprints of a text: hash, position and the grams from ``WINDOW - 1`` before to as many after."""
    coded = F.transform(grams, lambda g, i: F.shiftleft(g, 32).bitwiseOR(i.cast("long")))

    def widen(low: Column, other: Column, by: int) -> Column:
        return F.transform(low, lambda x, i: F.least(x, F.get(other, i + by)))

    lowest = let(coded, lambda one: let(widen(one, one, 1), lambda two: let(
        widen(two, two, 2), lambda four: widen(four, two, 4))))

    def row(code: Column) -> Column:
        at = code.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        near = F.array(*[F.get(grams, at + k) for k in range(1 - WINDOW, WINDOW)])
        return _mark(SPAN, F.shiftright(code, 32), at, near)

    return F.transform(F.array_distinct(lowest), row)


def _covered(spans: Column) -> Column:
    """Number of positions that half-open spans cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def step(done: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), (done["n"] + fresh).alias("n"))

    return F.aggregate(F.array_sort(spans), start, step, lambda done: done["n"])


def _item_marks(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """What to look up in documents, with the items it belongs to, and the lengths of short items.

    Items shorter than a window have no guaranteed fingerprint; each is one run of all its words.
    """
    words = items.select("item", words_of(F.col("text")).alias("words")).checkpoint()
    prints = words.select("item", F.inline(let(_run_hashes(F.col("words"), GRAM), _kept)))
    size = F.size("words")
    short = words.where((size > 0) & (size < SPAN)).withColumn("length", size)
    lengths = sorted(n for (n,) in short.select("length").distinct().collect())
    runs = short.select("item", "length", F.xxhash64("words").alias("key"),
                        F.lit(None).cast("array<bigint>").alias("near"))
    marks = (prints.select("item", "length", "key", "near").unionByName(runs)
                   .groupBy("length", "key", "near").agg(F.collect_set("item").alias("items"))
                   .withColumnRenamed("near", "item_near").checkpoint())
    entries = marks.agg(F.sum(F.size("items") + 1)).first()[0] or 0
    return (F.broadcast(marks) if entries <= MAX_BROADCAST_PRINTS else marks), lengths


def _text_marks(words: Column, lengths: list[int], key: Column) -> Column:
    """Fingerprints of a text, its runs of the given lengths, and a mark of length 0 at its word count."""

    def runs(n: int) -> Column:
        return F.transform(_run_hashes(words, n), lambda h, i: _mark(n, h, i))

    return F.concat(F.array(_mark(0, key, F.size(words))), let(_run_hashes(words, GRAM), _kept),
                    *[runs(n) for n in lengths])


def _shared_spans() -> Column:
    """Half-open word spans of a document that a looked-up mark has in common with its items."""

    def same(k):
        return F.coalesce(F.get("near", k) == F.get("item_near", k), F.lit(False))

    def span(start: Column, length: Column) -> Column:
        return F.struct(start.alias("start"), (start + length).alias("end"))

    windows = F.filter(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: same(k) & same(k + GRAM))
    return F.when(F.col("length") == SPAN, F.transform(
        windows, lambda k: span(F.col("at") + k - (WINDOW - 1), F.col("length")),
    )).otherwise(F.array(span(F.col("at"), F.col("length"))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit`` (words inside an item's window) and ``items``.

    A window is ten consecutive words of an item, or all words of a shorter one; case of A-Z and
    punctuation do not matter. ``items`` lists the ids of the items found, as sorted strings. Null
    and empty texts have no words and no hits, on either side; repeated rows each get their result;
    rows that share an id but not the text are judged apart. An empty benchmark finds nothing.
    """
    marks, lengths = _item_marks(benchmark.select(
        F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")))
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    looked_up = docs.select(F.col(id_col).alias("id"), row.alias("row"), F.inline(let(
        words_of(F.col(text_col)), lambda words: _text_marks(words, lengths, row))))
    is_text = F.col("length") == 0
    found = (looked_up.join(marks, ["length", "key"], "left").where(is_text | F.col("items").isNotNull())
                      .withColumn("spans", F.when(~is_text, _shared_spans()))
                      .where(is_text | (F.size("spans") > 0)))
    per_text = found.groupBy("id", "row").agg(
        F.max(F.when(is_text, F.col("at"))).cast("long").alias("n_words"), F.count_if(is_text).alias("copies"),
        F.collect_set("spans").alias("spans"), F.collect_set("items").alias("items"))
    return per_text.select(
        F.col("id").alias(id_col), "n_words", _covered(F.flatten("spans")).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a checksum of the items found in it."""
    found = find_contamination(read_table(spark, source_dir, "documents"),
                               read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
