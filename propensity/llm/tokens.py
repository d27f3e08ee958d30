"""Token ids in directly addressable form: any token can be read without decoding a block.

Ids are split into 8-bit chunks. Level 0 holds the lowest chunk of every id, level 1 the next chunk
of the ids that need one, and so on. A bitmap per level marks the ids that continue on the next
level, and a directory with the number of set bits before each 512-bit word block turns a position
on one level into the position on the next by one lookup and one short bit count.

The encoded corpus is a Parquet table of segments in document order. A segment holds whole
documents, their ids and token counts, and the levels as binary columns. Spark's commit protocol
writes it, so lost executors and repeated tasks leave no partial files.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.text import new_folder, read_table

TOKENS_PER_SEGMENT = 1 << 20
DIRECTORY_BITS = 512
# Distinct words whose ids a Python worker remembers between batches.
MAX_KNOWN_WORDS = 1_000_000

SEGMENT_SCHEMA = ("part int, start_in_part long, n_tokens long, doc_ids array<long>, "
                  "doc_tokens array<long>, chunks array<binary>, continues array<binary>, "
                  "directory array<binary>")


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmap and rank directory of each level, lowest chunk first."""
    chunks, continues, directory = [], [], []
    rest = np.asarray(ids, np.uint32)
    while True:
        chunks.append((rest & 0xFF).astype(np.uint8).tobytes())
        more = rest > 0xFF
        continues.append(np.packbits(more, bitorder="little").tobytes())
        blocks = np.add.reduceat(more, np.arange(0, len(more), DIRECTORY_BITS), dtype=np.int64) \
            if len(more) else np.zeros(0, np.int64)
        directory.append((np.cumsum(blocks) - blocks).astype("<u4").tobytes())
        if not more.any():
            return chunks, continues, directory
        rest = rest[more] >> 8


def decode_levels(chunks, continues) -> np.ndarray:
    """All ids of a segment."""
    ids, at = None, None
    for level, (chunk, bits) in enumerate(zip(chunks, continues, strict=True)):
        values = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        if level == 0:
            ids, at = values, np.arange(len(values))
        else:
            ids[at] |= values << np.uint32(8 * level)
        more = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(values), bitorder="little")
        at = at[more.astype(bool)]
    return ids


def token_in_segment(position: int, chunks, continues, directory) -> int:
    """The id at ``position`` of a segment, by one chunk and one rank lookup per level."""
    token, step = 0, DIRECTORY_BITS // 8
    for level, chunk in enumerate(chunks):
        token |= chunk[position] << (8 * level)
        bits = continues[level]
        if not bits[position >> 3] >> (position & 7) & 1:
            return token
        block = position // DIRECTORY_BITS
        before = int.from_bytes(bits[block * step:position >> 3], "little").bit_count()
        before += (bits[position >> 3] & ((1 << (position & 7)) - 1)).bit_count()
        position = int.from_bytes(directory[level][4 * block:4 * block + 4], "little") + before
    raise ValueError("the last level continues")


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, worked out on first use.

    Encoding a text word by word is exact for tokenizers that drop white space and never merge across
    it. Punctuation around a word of letters is encoded apart from it, unless lower-casing leaves a mark
    that would join it, and the case of A-Z is folded if the tokenizer folds it, so that few distinct words
    are left to encode.
    """

    EDGES = ".,;:!?|#$%&*()\""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)
        normalize, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = normalize is not None and normalize.normalize_str("Ab") == "ab"
        # Whether a lower-case ASCII word reaches the model as it is.
        self.plain = self.folds and split is not None and [w for w, _ in split.pre_tokenize_str("ab")] == ["ab"]

    def _only_letters(self, word: str) -> bool:
        """Whether a word is still nothing but letters when the tokenizer has normalised it."""
        normalize = self.tokenizer.normalizer
        return word.isascii() or normalize is None or normalize.normalize_str(word).isalpha()

    def __missing__(self, word: str) -> bytes:
        core = word.strip(self.EDGES)
        if core != word and core.isalpha() and self._only_letters(core):
            start = word.index(core)
            ids = self[word[:start]] + self[core] + self[word[start + len(core):]]
        elif self.plain and core.isalpha() and core.isascii():
            tokens = self.tokenizer.model.tokenize(word.lower())
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; none for a null text."""
        if len(self) > MAX_KNOWN_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_encoders: dict[int, WordIds] = {}


def _encoder(definition: str) -> WordIds:
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordIds(definition)
    return _encoders[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text",
                 tokens_per_segment: int = TOKENS_PER_SEGMENT) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to ``path`` in id order.

    ``tokenizer_file`` is a file of the tokenizers library whose pre-tokenizer drops white space.
    Null and empty texts yield the end id alone, and other columns are ignored. Repeated ids keep
    one entry per row, next to each other. Rows with a null id come first. An empty table writes an
    empty one.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def segments(batches):
        from pyspark import TaskContext

        part, done = TaskContext.get().partitionId(), 0
        encoder = _encoder(definition.value)
        doc_ids, doc_tokens, ids, n = [], [], [], 0
        end = np.array([end_id], "<u4").tobytes()

        def flush():
            levels = encode_levels(np.frombuffer(b"".join(ids), "<u4"))
            row = [part, done, n, doc_ids, doc_tokens, *levels]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        names = [f.split(" ")[0] for f in SEGMENT_SCHEMA.split(", ")]
        longs, binaries = pa.list_(pa.int64()), pa.list_(pa.binary())
        types = [pa.int32(), pa.int64(), pa.int64(), longs, longs, binaries, binaries, binaries]
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for row in range(len(keys)):
                own = encoder.encode(batch.column(1)[row].as_py()) + end
                doc_ids.append(keys[row])
                doc_tokens.append(len(own) // 4)
                ids.append(own)
                n += len(own) // 4
                if n >= tokens_per_segment:
                    yield flush()
                    done += n
                    doc_ids, doc_tokens, ids, n = [], [], [], 0
        if n:
            yield flush()

    (docs.select(F.col(id_col).cast("long"), F.col(text_col))
         .repartitionByRange(F.col(id_col).asc_nulls_first())
         .sortWithinPartitions(F.col(id_col).asc_nulls_first())
         .mapInArrow(segments, SEGMENT_SCHEMA)
         .write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments of an encoded corpus with ``start``, the number of ids before each in the corpus.

    The directory of parts has one row per written partition, whatever the number of documents.
    """
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = {}, 0
    for part, n in sorted(parts):
        starts[part] = total
        total += n
    offsets = spark.createDataFrame(sorted(starts.items()), "part int, part_start long")
    return (table.join(F.broadcast(offsets), "part")
                 .withColumn("start", F.col("part_start") + F.col("start_in_part"))
                 .drop("part_start"))


def token_at(segments: DataFrame, position: int) -> int:
    """The id at one position of the corpus; reads one segment and none of its other ids."""
    row = segments.where((F.col("start") <= position)
                         & (F.col("start") + F.col("n_tokens") > position)).first()
    if row is None:
        raise IndexError(position)
    return token_in_segment(position - row["start"], row["chunks"], row["continues"], row["directory"])


def read_documents(segments: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

    def documents(batches):
        for batch in batches:
            for s in batch.to_pylist():
                ids = decode_levels(s["chunks"], s["continues"]).astype("<u4", copy=False)
                counts = np.array(s["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(s["doc_ids"], pa.int64()), pa.array(ends - counts + s["start"]),
                    pa.array(counts),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, counts, strict=True)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return (segments.select("start", "doc_ids", "doc_tokens", "chunks", "continues")
                    .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the documents, write the ids, and list where each document lies in the written corpus.

    Reads the result back from the files: the position of the first id, the number of ids with the
    end id, and a checksum of the ids.
    """
    path = new_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_table(spark, source_dir, "documents"), path, tokenizer, end_id=2)
    return read_documents(read_segments(spark, path)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
