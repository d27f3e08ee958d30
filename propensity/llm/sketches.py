"""Document fingerprints that compare texts of very unequal length.

A sketch keeps every shingle hash below a fixed share of the hash range. Its size follows the text, so
the part of a short text found in a long one can be estimated, which a fixed number of hashes cannot
do. The sketch of joined texts is the union of their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensity.llm.text import let

SHINGLE_WORDS = 5
SHARE = 1 / 8


def sketch(text: Column, share: float = SHARE, shingle: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct hashes of the word shingles of a text that lie in the lowest ``share``.

    Words are separated by white space and compared in lower case. A text of fewer than ``shingle``
    words is one shingle. A text with words whose hashes all lie above the limit keeps its smallest
    one, so only null, empty and blank texts have an empty sketch.
    """
    limit = F.lit(int(-2 ** 63 + share * 2 ** 64))

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle)]))

    def keep(all_: Column) -> Column:
        return let(F.filter(all_, lambda h: h < limit), lambda low: F.when(
            F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(all_))))

    trimmed = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^\s+|\s+$", "")
    return let(trimmed, lambda t: F.when(
        t != "", let(F.split(t, r"\s+"), lambda words: let(hashes(words), keep)),
    ).otherwise(F.array().cast("array<bigint>")))


def merge(a: Column, b: Column, share: float = SHARE) -> Column:
    """The sketch of two texts taken together, from their sketches."""
    limit = F.lit(int(-2 ** 63 + share * 2 ** 64))
    return let(F.array_sort(F.array_union(a, b)), lambda both: let(
        F.filter(both, lambda h: h < limit), lambda low: F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))))


def containment(a: Column, b: Column) -> Column:
    """Estimated part of the smaller text's shingles that the larger one has too, from 0 to 1.

    Two empty sketches count as equal; an empty one has nothing in common with any other.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def as_text(hashes: Column) -> Column:
    """A sketch as one string of 16 hex digits per hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
