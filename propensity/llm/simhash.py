"""Near-duplicate groups of texts whose SimHash fingerprints differ in a few bits.

Texts with equal fingerprints are one entry from the start, so thousands of copies cost one row in the
search. Two fingerprints within ``k`` differing bits agree on at least one of ``k + 1`` blocks of bits.
Entries that share a block form a binary trie, and the trie is joined with itself: pairs of nodes are
followed down together, the bits in which they part are added up, and a pair is given up when it has
parted more than ``k`` times or when both nodes already belong to one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.graph import connected_components
from propensity.llm.text import read_table, text_blocks

# Entries that one trie may hold. A larger block is dealt out to several tries, one per pair of parts.
MAX_TRIE = 20_000
# Node pairs followed at once, and entry pairs compared directly instead of splitting further.
_FRONTIER, _DIRECT = 1 << 17, 32
_SHINGLES_AT_ONCE = 1 << 18


def fingerprints(texts, shingle: int = 3) -> np.ndarray:
    """SimHash of each text of an Arrow array as unsigned 64-bit integers.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Every shingle of
    ``shingle`` words counts each time it occurs; a text of fewer words is one shingle. A bit is set
    if more than half of the XXH64 hashes (seed 42) have it. Null, empty and blank texts get 0.
    """
    from xxhash import xxh64_intdigest

    out = np.zeros(len(texts), np.uint64)
    for first, offsets, data in text_blocks(texts):
        raw = data.tobytes().lower()
        for row in range(len(offsets) - 1):
            words = raw[offsets[row]:offsets[row + 1]].split()
            if not words:
                continue
            text = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = np.concatenate([[0], ends[:-1]])[:max(len(words) - shingle + 1, 1)].tolist()
            ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
            ones = np.zeros(64, np.int64)
            for at in range(0, len(starts), _SHINGLES_AT_ONCE):
                some = slice(at, at + _SHINGLES_AT_ONCE)
                hashes = np.array([xxh64_intdigest(text[a:b], 42)
                                   for a, b in zip(starts[some], ends[some], strict=True)], "<u8")
                bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
                ones += bits.sum(0, dtype=np.int64)
            bits = np.packbits(2 * ones > len(starts), bitorder="little")
            out[first + row] = bits.view("<u8")[0]
    return out


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``root`` names the first member of each group."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def _product(a_lo, a_hi, b_lo, b_hi):
    """All index pairs of each pair of ranges."""
    wide, count = b_hi - b_lo, (a_hi - a_lo) * (b_hi - b_lo)
    pair = np.repeat(np.arange(len(count)), count)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    return a_lo[pair] + k // wide[pair], b_lo[pair] + k % wide[pair]


def group_close(trie: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Index of the first member of each entry's group, linking entries of one trie only.

    ``trie`` and ``prints`` must be sorted by trie, then by fingerprint.
    """
    root = np.arange(len(prints))
    edges = np.flatnonzero(np.concatenate([[True], trie[1:] != trie[:-1], [True]]))
    lo, hi = edges[:-1], edges[1:]
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    stack = [(63, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        a_lo, a_hi, b_lo, b_hi, _ = pairs
        joined = ((changes[a_hi - 1] == changes[a_lo]) & (changes[b_hi - 1] == changes[b_lo])
                  & (root[a_lo] == root[b_lo]))
        pairs = pairs[:, ~joined]
        a_lo, a_hi, b_lo, b_hi, _ = pairs
        few = ((a_hi - a_lo) * (b_hi - b_lo) <= _DIRECT) | (bit < 0)
        i, j = _product(a_lo[few], a_hi[few], b_lo[few], b_hi[few])
        close = (i < j) & (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits)
        _join_roots(root, i[close], j[close])
        pairs = pairs[:, ~few]
        if not pairs.shape[1]:
            continue
        zeros = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1) == 0)])
        a_lo, a_hi, b_lo, b_hi, parted = pairs
        a_mid, b_mid = a_lo + zeros[a_hi] - zeros[a_lo], b_lo + zeros[b_hi] - zeros[b_lo]
        other = a_lo != b_lo
        below = np.concatenate([
            np.stack([a_lo, a_mid, b_lo, b_mid, parted]), np.stack([a_mid, a_hi, b_mid, b_hi, parted]),
            np.stack([a_lo, a_mid, b_mid, b_hi, parted + 1]),
            np.stack([a_mid, a_hi, b_lo, b_mid, parted + 1])[:, other]], 1)
        alive = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits)
        stack.append((bit - 1, below[:, alive]))
    return root


def _close_links(entries: DataFrame, max_bits: int, max_trie: int) -> DataFrame:
    """Links ``a``, ``b`` between ids of entries that connect all fingerprints within ``max_bits``."""
    edges = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    blocks = F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << hi - lo) - 1)).alias("value"))
        for k, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))])
    keyed = entries.select("print", "id", F.inline(blocks))
    crowded = (keyed.groupBy("block", "value").count().where(F.col("count") > max_trie)
                    .select("block", "value", F.ceil(2 * F.col("count") / max_trie).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != part)))
    dealt = (keyed.join(crowded, ["block", "value"], "left")
                  .select("print", "id", "block", "value", "parts", other.alias("other"))
                  .select("print", "id", F.xxhash64(
                      "block", "value", F.least(part, "other"), F.greatest(part, "other")).alias("trie")))

    def link(batches):
        held = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            held = rows if held is None else np.concatenate([held, rows], 1)
            if held.shape[1] >= 10 * max_trie:
                done = int(np.searchsorted(held[0], held[0, -1]))
                yield stars(held[:, :done])
                held = held[:, done:]
        if held is not None:
            yield stars(held)

    def stars(rows):
        trie, prints, ids = rows
        prints = prints.view(np.uint64)
        order = np.lexsort((prints, trie))
        trie, prints, ids = trie[order], prints[order], ids[order]
        root = group_close(trie, prints, max_bits) if len(ids) else np.zeros(0, np.int64)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    return (dealt.select("trie", "print", "id").repartition("trie").sortWithinPartitions("trie")
                 .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, max_bits: int = 3, shingle: int = 3, id_col: str = "doc_id",
                    text_col: str = "text", max_trie: int = MAX_TRIE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or fewer; ``component_id``
    is the smallest id reachable over such links. Null, empty and blank texts share the fingerprint 0,
    which is linked like any other. Rows with a null id are left out; repeated rows stay, as rows of
    one component. Other columns are ignored, and an empty table gives an empty result.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle).view(np.int64))

    prints = (docs.where(F.col(id_col).isNotNull())
                  .select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col)).alias("print"))
                  .checkpoint())
    entries = prints.groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(_close_links(entries, max_bits, max_trie))
    named = (entries.join(groups, F.col("id") == F.col("node"), "left")
                    .select("print", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"), max_bits=3, shingle=3)
