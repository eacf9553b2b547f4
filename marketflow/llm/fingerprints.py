"""Short fingerprints of documents by one-permutation MinHash.

Each word shingle is hashed once. The hash picks one of 256 bins and is that
bin's candidate for the minimum, so one pass over a text fills all bins. Bins
that no shingle reached borrow from a full bin of their own random choice.
Four bits of each minimum are kept, one hex digit a bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.exact_dedup import fold_ascii

BINS, BIN_BITS, SHINGLE_WORDS = 256, 8, 5
# Hex digits of two different minima agree this often.
CHANCE = 1 / 16
# Full bins that an empty one tries before it ranks them all.
TRIES = 12
REST = (1 << (64 - BIN_BITS)) - 1


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_words(text: Column) -> Column:
    """Words of a text, A-Z folded; none for NULL."""
    spaced = F.translate(fold_ascii(text), "\t\n\x0b\x0c\r", "     ")
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """One hash for each run of ``size`` words; a shorter text is one run."""
    def runs(w: Column) -> Column:
        # Past the last word there is only NULL, which the hash skips; runs that reach there go.
        hashes = F.transform(w, lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, size)]))
        return F.slice(hashes, F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1)))

    return let(words, runs)


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS) + BINS // 2


def bin_minima(hashes: Column) -> Column:
    """The smallest hash of each bin in the order of the bins, NULL for an empty one.

    The top bits of a hash are its bin. Every bin also gets the largest value
    that it can hold; after sorting, the first value of each bin is its
    minimum, and the bins that start with that largest value are empty.
    """
    ends = F.array(*[F.lit(((b - BINS // 2) << (64 - BIN_BITS)) | REST) for b in range(BINS)])
    return let(F.sort_array(F.concat(hashes, ends)), lambda s: F.transform(
        F.filter(s, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(s, i - 1)))),
        lambda v: F.when(v.bitwiseAND(F.lit(REST)) != REST, v)))


def densified(minima: Column) -> Column:
    """``minima`` with every empty bin filled from a random full one.

    Each empty bin goes through the bins in a random order of its own and
    takes the first full one, so two texts whose full bins agree borrow alike.
    After some tries at any bin, the full bins are ranked by a hash instead.
    """
    def fill(full: Column) -> Column:
        def ranked(i: Column) -> Column:
            return F.array_min(F.transform(F.filter(full, lambda v: v.isNotNull()),
                                           lambda v: F.struct(F.xxhash64(i, _bin(v)).alias("rank"), v.alias("value"))))["value"]

        return F.transform(full, lambda v, i: F.coalesce(
            v, *[F.get(full, F.xxhash64(i, F.lit(k)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for k in range(TRIES)],
            ranked(i)))

    return let(minima, fill)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: 256 hex digits, or an empty string without words."""
    digits = F.transform(densified(bin_minima(shingle_hashes(text_words(text)))),
                         lambda v: F.substring(F.hex(v), -1, 1))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), F.array_join(digits, "")).otherwise("")


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of common shingles of two fingerprinted texts, 0 to 1.

    Digits also agree by chance, which the estimate takes off. Two texts
    without words are alike, one without and one with words are not.
    """
    equal = F.aggregate(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: (a == b).cast("int")),
                        F.lit(0), lambda total, same: total + same)
    estimate = (equal / F.lit(float(BINS)) - CHANCE) / (1 - CHANCE)
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.greatest(estimate, F.lit(0.0)))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each whole text.

    NULL counts as an empty text. Equal texts, and those that differ only in
    white space or the case of A-Z, have equal fingerprints. A column
    ``fingerprint`` in the input is replaced, all others stay; every row is
    returned, repeated ones too.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("string")))
