"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius.

Every pair of neighbouring words is a term. Its 64-bit hash votes for or
against each bit with a weight, more for pairs of long words than for pairs of
short, common ones, and the majority sets the fingerprint's bit. Likeness is
the share of equal bits.

The search cuts fingerprints into blocks of bits. Two fingerprints within the
radius differ in at most as many blocks as the radius has bits, so they agree
in some choice of the other blocks. One table per choice, keyed by these
blocks' bits, finds every such pair.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

BITS = 64
RADIUS = 3
#: Blocks that fingerprints within the radius have in common at least.
SHARED_BLOCKS = 2
SPACES = r"[\x20\x09-\x0D]+"
#: Votes are counted four bits to a signed 64-bit number, so terms, of weight 4 at most, are added up in parts that can't exceed 15 bits.
_PART = 8_000
_LANES = 16
_FOUR = 0x0001000100010001


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _votes(terms: Column) -> Column:
    """Weighted votes for each bit: element k holds those for bits k, k + 16, k + 32 and k + 48; the last is all weight."""
    def add(sums: Column, term: Column) -> Column:
        return F.array(*(sums[k] + F.shiftright(term["hash"], k).bitwiseAND(F.lit(_FOUR)) * term["weight"] for k in range(_LANES)),
                       sums[_LANES] + term["weight"])

    return F.aggregate(terms, F.array_repeat(F.lit(0).cast("long"), _LANES + 1), add)


def _terms(text: Column) -> Column:
    """Hash and weight (1 to 4) of each word with the word after it; the last word is a term by itself."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda word: word != "")
    weight = lambda word: F.when(F.octet_length(word) > 8, 2).when(F.octet_length(word) > 3, 1).otherwise(0)
    return _let(words, lambda all_words: F.transform(all_words, lambda word, i: F.struct(
        F.xxhash64(word, F.get(all_words, i + 1)).alias("hash"),
        (1 + weight(word) + F.when(F.octet_length(F.get(all_words, i + 1)) > 3, 1).otherwise(0)).cast("long").alias("weight"))))


def simhash(text: str | Column) -> Column:
    """The 64-bit fingerprint of a whole text, as a long. Texts without words (and null) have fingerprint 0."""
    text = F.col(text) if isinstance(text, str) else text
    parts = _let(_terms(text), lambda terms: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(terms) - 1, F.lit(0)), F.lit(_PART)),
        lambda start: _votes(F.slice(terms, start + 1, F.lit(_PART)))))

    def bits(votes: Column) -> Column:
        every = F.aggregate(votes, F.lit(0).cast("long"), lambda total, part: total + part[_LANES])
        def bit(i: Column) -> Column:
            lane, field = (i % _LANES).cast("int"), F.floor(i / _LANES).cast("int") * 16
            return F.aggregate(votes, F.lit(0).cast("long"), lambda total, part: total + F.call_function(
                "shiftright", part[lane], field).bitwiseAND(F.lit(0xFFFF)))
        return _let(every, lambda total: F.aggregate(
            F.sequence(F.lit(BITS - 1), F.lit(0)), F.lit(0).cast("long"),
            lambda made, i: F.shiftleft(made, 1).bitwiseOR(F.when(2 * bit(i) > total, 1).otherwise(0).cast("long"))))

    return _let(parts, bits)


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(BITS)


def _block_keys(fingerprint: Column, radius: int) -> Column:
    """The fingerprint's key in each block table: the table's number and the bits of its blocks."""
    count = radius + SHARED_BLOCKS
    edges = [BITS * i // count for i in range(count + 1)]
    masks = [sum(((1 << (b - a)) - 1) << a for a, b in chosen) for chosen in combinations(list(zip(edges, edges[1:])), SHARED_BLOCKS)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    return F.array(*(F.struct(F.lit(i).alias("table"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits"), F.lit(mask).cast("long").alias("mask"))
                     for i, mask in enumerate(signed)))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both tables have a ``fingerprint`` column. Equal fingerprints count as one:
    the result has distinct pairs ``query``, ``fingerprint`` and their ``distance``.
    """
    asked = queries.select(F.col("fingerprint").alias("query")).where("query IS NOT NULL").distinct()
    known = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    key = lambda rows, name: rows.select(name, F.explode(_block_keys(F.col(name), radius)).alias("key")).select(name, "key.table", "key.bits")
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (key(asked, "query").join(key(known, "fingerprint"), ["table", "bits"]).where(distance <= radius)
            .select("query", "fingerprint", distance.alias("distance")).distinct())
