"""Homomorphic fingerprints of documents.

A document's fingerprint is the sum of wide vectors hashed from its
paragraphs, each component modulo a power of two. Sums don't depend on
order, and a paragraph is added or taken out by adding or subtracting its
vector. The first components hash whole paragraphs and decide equality; the
others count, bit by bit, the hashes of the paragraph's pieces, so that
documents with pieces in common have similar vectors.

Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = 4  # components that hash whole paragraphs, modulo 2^62
LANES = 21  # numbers that count the bits of the pieces' hashes, each three bits at once modulo 2^20
MODULUS = 2 ** 62 - 1
LANE = 2 ** 20 - 1
FIELDS = LANE | LANE << 21 | LANE << 42
ONES = 1 | 1 << 21 | 1 << 42
# From each word of a paragraph on, up to three words. The piece is looked at ahead and
# only its first word is passed over, so pieces overlap and an inserted word changes only those around it.
PIECE = r"(?=([^\x20\x09-\x0D]++(?:[\x20\x09\x0B-\x0D]++[^\x20\x09-\x0D]++){0,2}+))[^\x20\x09-\x0D]++"


def _once(value: Column, of) -> Column:
    """``of(value)`` with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), of)[0]


def _sum(values: Column, term, kept: int) -> Column:
    """Sum of ``term`` over an array; the bits outside ``kept`` are dropped from each step, so it never overflows."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + term(x)).bitwiseAND(F.lit(kept)))


def fingerprint(text: Column) -> Column:
    """The vector of a text as an array of longs. Paragraphs are the text's
    lines, without the empty ones; a null or empty text has none, and zeros
    for its sums."""
    text = F.coalesce(text, F.lit(""))
    exact = _once(F.filter(F.split(text, "\n"), lambda p: p != ""), lambda paragraphs: F.array(*[
        _sum(paragraphs, lambda p, seed=seed: F.xxhash64(F.lit(seed), p).bitwiseAND(F.lit(MODULUS)), MODULUS) for seed in range(EXACT)]))
    bits = lambda h, k: F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(ONES))
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(1)), lambda p: F.xxhash64(p))
    counts = _once(pieces, lambda hashes: F.concat(F.array(F.size(hashes).cast("long").bitwiseAND(F.lit(LANE))), F.transform(
        F.sequence(F.lit(0), F.lit(LANES - 1)), lambda k: _sum(hashes, lambda h: bits(h, k), FIELDS))))
    return F.concat(exact, counts)


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of both documents or, with ``sign`` -1,
    of what is left of ``a`` without the paragraphs of ``b``."""
    masks = F.array(*[F.lit(m) for m in [MODULUS] * EXACT + [LANE] + [FIELDS] * LANES])
    # a borrow is taken from the free bit above each field, which the mask clears
    above = F.array(*[F.lit(m) for m in [MODULUS + 1] * EXACT + [LANE + 1] + [ONES << 20] * LANES])
    terms = b if sign > 0 else F.zip_with(above, b, lambda free, x: free - x)
    return F.zip_with(F.zip_with(a, terms, lambda x, y: (x.bitwiseAND(F.lit(2 ** 63 - 1)) + y)), masks, lambda x, m: x.bitwiseAND(m))


def coordinates(vector: Column) -> Column:
    """For each hash bit, how many more pieces have it set than not."""
    fields = F.flatten(F.transform(F.slice(vector, EXACT + 2, LANES), lambda x: F.array(*[
        F.shiftrightunsigned(x, 21 * i).bitwiseAND(F.lit(LANE)) for i in range(3)])))
    # the counts are known modulo 2^20, their difference is small: it stays right in texts with more pieces than that
    half = (LANE + 1) // 2
    return F.transform(fields, lambda c: (F.pmod(2 * c - F.element_at(vector, EXACT + 1) + half, F.lit(LANE + 1)) - half).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the cosine of two fingerprints' coordinates, which estimates
    the share of common pieces to within about an eighth. 1 for equal
    fingerprints, two empty documents included; 0 if one is empty."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)
    cosine = _once(F.struct(coordinates(a).alias("a"), coordinates(b).alias("b")), lambda v: F.try_divide(
        dot(v["a"], v["b"]), F.sqrt(dot(v["a"], v["a"]) * dot(v["b"], v["b"]))))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def as_text(vector: Column) -> Column:
    """The fingerprint as hexadecimal digits, 16 for each component."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
