"""Near-duplicate groups of texts that share most of their word shingles.

Texts with the same shingles are one entry from the start. One hash function gives an entry its whole
signature: the hash range is cut into bins, the smallest hash of each bin is kept, and an empty bin
borrows from another in an order of its own. Entries that agree on a band of bins meet in a bucket.

A bucket first yields a star: its smallest entry with each of the others, so pairs grow with the entries
and not with their square. Links are confirmed on the whole sets. Where a bucket still holds entries
of several groups afterwards, those outside its largest group are compared with all others in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.graph import connected_components
from propensity.llm.simhash import _join_roots
from propensity.llm.text import read_table, text_blocks

# Texts of similarity 0.8 miss each other in all bands about once in 130,000 times.
BANDS, ROWS = 64, 8
# Entries of one bucket that are compared in one place. More are dealt out, one place per pair of parts.
MAX_TOGETHER = 1000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits (the last step of MurmurHash3)."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block of texts, and the number of words before each text.

    A word's hash is a polynomial over its bytes, taken from running sums over the whole block.
    """
    inside = np.append(~_BLANK[data], False)
    first = np.ones(len(data) + 1, bool)
    first[1:] = ~inside[:-1]
    first[offsets] = True
    starts = np.flatnonzero(inside & first)
    ends = np.flatnonzero(inside[:-1] & (first | ~inside)[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return _mixed(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts, shingle: int = 2) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of an Arrow array.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer than
    ``shingle`` words is one shingle; one without words has none.
    """
    for _, offsets, data in text_blocks(texts, 1 << 18):
        words, counts = _word_hashes(data, offsets)
        joined = np.zeros(len(words), np.uint64)
        for k in range(min(shingle, len(words))):
            joined[:len(words) - k] = _mixed(joined[:len(words) - k] + words[k:])
        for begin, end in zip(counts[:-1].tolist(), counts[1:].tolist(), strict=True):
            if end - begin >= shingle:
                part = np.sort(joined[begin:end - shingle + 1])
                yield part[np.append(True, part[1:] != part[:-1])]
            else:
                whole = np.zeros(min(end - begin, 1), np.uint64)
                for word in words[begin:end]:
                    whole = _mixed(whole + word)
                yield whole


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` hashes per non-empty set; rows agree in a bin as often as their sets overlap."""
    order = np.random.default_rng(bins).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)
    sizes = np.array([len(s) for s in sets], np.int64)
    row = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    place = row * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    smallest = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    signature, full = np.zeros(len(sets) * bins, np.uint64), np.zeros(len(sets) * bins, bool)
    signature[place[smallest]], full[place[smallest]] = hashes[smallest], True
    empty = np.flatnonzero(~full)
    for attempt in range(min(bins, 24)):
        source = empty - empty % bins + order[empty % bins, attempt]
        found = full[source]
        signature[empty[found]] = signature[source[found]]
        empty = empty[~found]
    # Few bins of these rows are full: look for the first in each order directly.
    rank = np.argsort(order, axis=1)
    cuts = np.flatnonzero(np.diff(empty // bins, prepend=-1, append=-1))
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        base = empty[begin] // bins * bins
        filled = np.flatnonzero(full[base:base + bins])
        nearest = rank[np.ix_(empty[begin:end] - base, filled)].argmin(1)
        signature[empty[begin:end]] = signature[base + filled[nearest]]
    return signature.reshape(len(sets), bins)


def band_keys(sets: list[np.ndarray], bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One bucket key per band for each non-empty set."""
    bins = signatures(sets, bands * rows).reshape(len(sets), bands, rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
    for k in range(rows):
        keys = _mixed(keys + bins[:, :, k])
    return keys


def _long_lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _entries(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, ``content`` (equal for equal sets) and its bucket ``keys``."""

    def describe(batches):
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                sizes, contents, keys = [], [], []
                filled = []
                for hashes in shingle_sets(part.column("text"), shingle):
                    sizes.append(len(hashes))
                    contents.append(blake2b(hashes, digest_size=16).digest())
                    filled.append(hashes)
                own = iter(band_keys([s for s in filled if len(s)], bands, rows))
                keys = [next(own) if n else np.zeros(0, np.uint64) for n in sizes]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), _long_lists(keys)],
                    ["id", "n_shingles", "content", "keys"])

    return docs.mapInArrow(describe, "id long, n_shingles long, content binary, keys array<long>")


def _is_similar(a: Column, b: Column, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def link_groups(ids: np.ndarray, groups: np.ndarray, ends: np.ndarray, hashes: np.ndarray, percent: int):
    """Links ``(a, b)`` that join the groups of similar sets; sets of one group are not compared.

    ``hashes[ends[i]:ends[i + 1]]`` is the set of ``ids[i]``. All sets outside the largest group are
    compared with those of the groups they have not yet joined.
    """
    _, first, group, members = np.unique(groups, return_index=True, return_inverse=True, return_counts=True)
    known = first[group]
    root, sizes = known.copy(), np.diff(ends)
    for x in np.flatnonzero(group != members.argmax()).tolist():
        own = hashes[ends[x]:ends[x + 1]]
        fits = 100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own))
        for y in np.flatnonzero(fits & (root != root[x])).tolist():
            if root[x] == root[y]:
                continue
            other = hashes[ends[y]:ends[y + 1]]
            at = np.minimum(np.searchsorted(other, own), len(other) - 1)
            shared = np.count_nonzero(other[at] == own)
            if 100 * shared >= percent * (len(own) + len(other) - shared):
                _join_roots(root, np.array([x]), np.array([y]))
    linked = root != known
    return ids[linked], ids[root[linked]]


def _rest_of_buckets(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int,
                     max_together: int) -> DataFrame:
    """Links between groups that still share a bucket."""
    named = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    open_ = (named.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                      F.max("component").alias("high")).where("low < high")
                  .select("key", F.when(F.col("n") > max_together, F.ceil(2 * F.col("n") / max_together))
                                  .otherwise(1).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: (x != part) | (F.col("parts") == 1))
    placed = named.join(open_, "key").select("key", "id", "component", part.alias("part"), F.explode(others).alias("other"))
    place = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("place")

    def link(rows: pa.Table) -> pa.Table:
        lists = rows["hashes"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        ends = lists.offsets.to_numpy().astype(np.int64)
        hashes = lists.flatten().to_numpy().view(np.uint64)
        a, b = link_groups(rows["id"].to_numpy(), rows["component"].to_numpy(), ends - ends[0], hashes, percent)
        return pa.table({"a": a, "b": b})

    return placed.select(place, "id", "component").join(sets, "id").groupBy("place").applyInArrow(link, "a long, b long")


def similar_groups(docs: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id",
                   text_col: str = "text", bands: int = BANDS, rows: int = ROWS,
                   max_together: int = MAX_TOGETHER) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of word shingles have at least ``percent`` % of their union in
    common. ``component_id`` is the smallest id reachable over links and ``kept`` marks the document that
    has it. Null, empty and blank texts have no shingles and no links. Rows with a null id are left out.
    Repeated rows stay; rows of one id with different texts are one document with the links of all.
    Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = _entries(texts, shingle, bands, rows).checkpoint()
    entries = described.where("n_shingles > 0").groupBy("content").agg(
        F.min("id").alias("id"), F.first("keys").alias("keys"))
    buckets = entries.select("id", F.explode("keys").alias("key"))
    centres = buckets.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("count"))
    members = buckets.join(centres.where("count > 1").select("key", "centre"), "key").checkpoint()

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return _long_lists(list(shingle_sets(texts, shingle)))

    sets = (texts.join(members.select("id").distinct(), "id", "left_semi").distinct()
                 .select("id", hashes("text").alias("hashes")).where(F.size("hashes") > 0).checkpoint())
    stars = members.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = (stars.join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("of_b")), "b")
                  .join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("of_a")), "a")
                  .where(_is_similar(F.col("of_a"), F.col("of_b"), percent)).select("a", "b"))
    groups = connected_components(links)
    rest = _rest_of_buckets(members, groups, sets, percent, max_together).checkpoint()
    if not rest.isEmpty():
        groups = connected_components(
            rest.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    named = entries.select("content", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "content", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return described.select("id", "n_shingles", "content").join(named, "content", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def document_similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all documents that have 80 % of their two-word shingles in common."""
    return similar_groups(read_table(spark, source_dir, "documents"), percent=80, shingle=2)
