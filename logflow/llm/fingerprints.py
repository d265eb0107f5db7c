"""Compact text fingerprints whose agreement estimates how alike two texts are.

One-permutation MinHash: every run of five words is hashed once.  The high bits of the hash choose
one of 256 bins, and each bin keeps its smallest hash.  An empty bin takes over the value of a
filled one, found by trying bins in an order that depends only on the empty bin (optimal
densification).  Each value is mixed with the number of its bin, so that bins which share a value do not
share chance agreements, and the four low-order bits of the result are stored.  Different values agree
in these bits once in 16 times, which :func:`likeness` corrects.

Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logflow.llm.frames import let

SHINGLE = 5
BINS = 256
_BIN_SHIFT = 56
_VALUE = (1 << _BIN_SHIFT) - 1
_LANES = 0x1111111111111111
#: Tries per empty bin that are made for all empty bins at once, before each looks for itself.
_TRIES = 8


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words of ``text`` in lower case; shorter texts have one run."""
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")

    def runs(h: Column) -> Column:
        each = F.transform(
            F.slice(h, F.lit(1), F.size(h) - (SHINGLE - 1)),
            lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, SHINGLE))),
        )
        return F.when(F.size(h) >= SHINGLE, each).when(
            F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _bins(shingles: Column) -> Column:
    """The smallest value of each bin, null for an empty one."""
    empty = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                        lambda b: F.shiftleft(b.cast("bigint"), _BIN_SHIFT).bitwiseOR(F.lit(_VALUE)))
    first = let(
        F.sort_array(F.concat(shingles, empty)),
        lambda all_: F.filter(all_, lambda x, i: (i == 0) | (
            F.shiftright(x, _BIN_SHIFT) != F.shiftright(F.get(all_, i - 1), _BIN_SHIFT))),
    )
    value = F.transform(first, lambda x: x.bitwiseAND(F.lit(_VALUE)))
    return F.transform(value, lambda v: F.when(v != F.lit(_VALUE), v))


def _densified(bins: Column) -> Column:
    """``bins`` with each null replaced by the value of a filled bin."""
    def fill(own: Column) -> Column:
        def attempt(now: Column, t: Column) -> Column:
            tried = F.transform(now, lambda v, b: F.coalesce(
                v, F.get(own, F.pmod(F.xxhash64(b, t), F.lit(BINS)).cast("int"))))
            return F.when(F.exists(now, lambda v: v.isNull()), tried).otherwise(now)

        filled = F.filter(
            F.transform(own, lambda v, b: F.struct(b.alias("b"), v.alias("v"))),
            lambda s: s["v"].isNotNull(),
        )
        tried = F.aggregate(F.sequence(F.lit(1), F.lit(_TRIES)), own, attempt)
        return let(filled, lambda some: F.transform(tried, lambda v, b: F.coalesce(
            v, F.array_min(F.transform(
                some, lambda s: F.struct(F.xxhash64(b, s["b"]), s["v"].alias("v"))))["v"])))
    return let(bins, fill)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as 16 packed 64-bit integers.

    Case and white space do not count.  A null text, or one without words, has an empty array.
    """
    def packed(values: Column) -> Column:
        low = F.transform(values, lambda v, b: F.xxhash64(v, b).bitwiseAND(F.lit(15)))
        return let(low, joined)

    def joined(low: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(BINS // 16 - 1)),
            lambda w: F.aggregate(
                F.slice(low, w * 16 + 1, F.lit(16)), F.lit(0).cast("bigint"),
                lambda a, v: F.shiftleft(a, 4).bitwiseOR(v)),
        )
    none = F.array().cast("array<bigint>")
    return let(
        _shingles(F.coalesce(text, F.lit(""))),
        lambda s: F.when(F.size(s) == 0, none).otherwise(let(_densified(_bins(s)), packed)),
    )


def as_text(packed: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(packed, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common word runs of two fingerprinted texts, 0 to 1.

    Two texts without words are alike, and a text without words is unlike any other.
    """
    def differing(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        for shift in (2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(_LANES)))

    different = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda a, n: a + n)
    estimate = F.greatest(F.lit(0.0), 1 - different / F.lit(BINS * (1 - 1 / 16)))
    empty = (F.size(one) == 0).cast("int") + (F.size(other) == 0).cast("int")
    return F.when(empty == 2, 1.0).when(empty == 1, 0.0).otherwise(estimate)
