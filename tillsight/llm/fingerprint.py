"""Fingerprints of documents that add up over their paragraphs.

A fingerprint is a vector of sums modulo 2**60.  Each paragraph contributes a
vector hashed from its text, so the order of paragraphs does not matter, and
adding or removing a paragraph is one vector addition or subtraction
(``combine``), without reading the rest of the document again.

The first ``IDENTITY_LANES`` sums hash whole paragraphs: documents with the
same paragraphs, and in practice only those, have equal fingerprints.  The
remaining sums count, for ``COUNTERS`` random bits, how many word pairs of the
paragraphs have the bit set.  That is a random projection of the document's
word pairs, from which ``likeness`` estimates their cosine.

Texts are read in blocks of ``BLOCK`` words or paragraphs, so very long ones take
little more memory than their text.  Null and empty texts are one empty
paragraph.  Only column expressions are used; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import let, whole_text

MODULUS = 1 << 60
IDENTITY_LANES = 4
BLOCK = 1024
# Within a block, three counters share a long; a block is far too short for one to run into the next.
_LANES = 16
_FIELD = 20
_ONES = 1 | 1 << _FIELD | 1 << 2 * _FIELD
COUNTERS = 3 * _LANES


def _add(a: Column, b: Column) -> Column:
    return (a + b).bitwiseAND(F.lit(MODULUS - 1))


def _sum(values: Column, lane) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: _add(total, lane(x)))


def _sum_blocks(text: Column, end: str, size: int, summed: Callable[[Column, Column], Column]) -> Column:
    """Add up ``summed(parts, following)`` over blocks of the text's parts, each of which ends with ``end``.

    ``following`` is the first part of the next block, null after the last one.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?:[^{end}]*+{end}){{1,{BLOCK}}}+"), F.lit(0))

    def total(found: Column) -> Column:
        def one(block: Column, i: Column) -> Column:
            # the end of the last part is no separator
            parts = F.split(F.left(block, F.length(block) - 1), end)
            return let(parts, lambda p: summed(p, F.substring_index(F.get(found, i + 1), end, 1)))
        return F.aggregate(F.transform(found, one), F.array_repeat(F.lit(0).cast("long"), size), lambda a, b: combine(a, b))
    return let(blocks, total)


def _identity(paragraphs: Column, _: Column) -> Column:
    return F.array(*(_sum(paragraphs, lambda p, k=k: F.xxhash64(F.lit(k), p).bitwiseAND(F.lit(MODULUS - 1)))
                     for k in range(IDENTITY_LANES)))


def _sketch(words: Column, following: Column) -> Column:
    """The number of word pairs and, for each random bit, of those that have it set.

    A line feed counts as a word: it follows a paragraph's last word and begins no pair.
    """
    pairs = F.transform(words, lambda word, i: F.when(word != "\n", F.xxhash64(word, F.coalesce(F.get(words, i + 1), following))))

    def counted(hashes: Column) -> Column:
        packed = F.array(*(_sum(hashes, lambda h, k=k: F.shiftright(h, k).bitwiseAND(F.lit(_ONES))) for k in range(_LANES)))
        counters = F.flatten(F.transform(packed, lambda s: F.array(*(
            F.shiftright(s, _FIELD * i).bitwiseAND(F.lit((1 << _FIELD) - 1)) for i in range(3)))))
        return F.concat(F.array(F.size(hashes).cast("long")), counters)
    return let(F.filter(pairs, lambda h: h.isNotNull()), counted)


def fingerprint(text: Column) -> Column:
    """The fingerprint as an array of longs: identity sums, the number of word pairs, and the counters."""
    text = whole_text(text)
    return F.concat(_sum_blocks(F.concat(text, F.lit("\n")), "\n", IDENTITY_LANES, _identity),
                    _sum_blocks(F.concat(F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" \n ")), " ", 1 + COUNTERS, _sketch))


def combine(a: Column, b: Column, remove: bool = False) -> Column:
    """The fingerprint of the paragraphs of ``a`` with those of ``b`` added (or removed)."""
    return F.zip_with(a, b, lambda x, y: _add(x, F.lit(MODULUS) - y if remove else y))


def as_text(print_: Column) -> Column:
    """The fingerprint as fixed-width hexadecimal digits."""
    return F.lower(F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted documents are, from 0 to 1; 1 for equal fingerprints."""
    def counters(print_: Column) -> Column:
        pairs = F.get(print_, F.lit(IDENTITY_LANES))
        return F.transform(F.slice(print_, IDENTITY_LANES + 2, COUNTERS), lambda c: (c * 2 - pairs).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    def cosine(both: Column) -> Column:
        x, y = both["x"], both["y"]
        size = F.sqrt(dot(x, x) * dot(y, y))
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(x, y) / size))).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(let(F.struct(counters(a).alias("x"), counters(b).alias("y")), cosine))


def add_fingerprints(df: DataFrame, text_column: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every row's text."""
    return df.withColumn(output, fingerprint(F.col(text_column)))
