"""Fingerprint texts by closed syncmers.

A window of words is an anchor when the smallest of its inner word pairs, by
hash, is the first or the last. That depends on the window alone, so an edit
changes only the anchors it touches and equal passages give equal anchors
wherever they stand. Two windows in five are anchors, and they overlap: every
word is in one. One anchor in four, by its own hash, ends a passage. A
fingerprint has one number for each passage, made from all its anchors. It is
thus far shorter than the text, but any changed word changes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 6
END_BITS = 2  # one anchor in 2 ** 2 ends a passage
# Longer runs without white space are cut, so that texts in scripts without spaces have anchors too.
WORD = r"([^\x20\x09-\x0D]{1,16})"


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``: its passages in text order, an array of numbers.

    The first and the last window are always anchors. A text too short for a
    window has one number for all its words. A null text, and one without
    words, has an empty fingerprint.
    """
    words, pairs, ends = (f"_{name}_{part}" for part in ("words", "pairs", "ends"))
    inner = WINDOW_WORDS - 1  # word pairs in a window
    hashed = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(1)),
                         lambda word: F.xxhash64(word))

    def pair(at: Column, further: int) -> Column:
        return F.get(F.col(pairs), at + further)

    def anchor(first: Column, at: Column) -> Column:
        middle = F.least(*[pair(at, i) for i in range(1, inner - 1)])
        outermost = (at == 0) | pair(at, inner).isNull()
        chosen = outermost | (F.least(first, pair(at, inner - 1)) <= middle)
        return F.when(chosen & pair(at, inner - 1).isNotNull(),
                      F.xxhash64(first, *[pair(at, i) for i in range(2, inner, 2)]))

    def end(anchor: Column, at: Column) -> Column:
        ends_here = anchor.bitwiseAND(F.lit((1 << END_BITS) - 1)) == 0
        return F.when(ends_here | (at == F.size(name) - 1), at)

    def passage(last: Column, i: Column) -> Column:
        # It starts with the last anchor of the passage before, so that the order of passages counts.
        first = F.coalesce(F.get(F.col(ends), i - 1), F.lit(0))
        return F.xxhash64(F.slice(name, first + 1, last - first + 1))

    return (
        df.withColumn(words, hashed)
        .withColumn(pairs, F.transform(words, lambda word, at: F.xxhash64(word, F.get(F.col(words), at + 1))))
        .withColumn(pairs, F.slice(pairs, 1, F.greatest(F.size(pairs) - 1, F.lit(0))))
        .withColumn(name, F.filter(F.transform(pairs, anchor), lambda x: x.isNotNull()))
        .withColumn(ends, F.filter(F.transform(name, end), lambda x: x.isNotNull()))
        .withColumn(name, F.when((F.size(name) == 0) & (F.size(words) > 0), F.array(F.xxhash64(words)))
                    .otherwise(F.transform(ends, passage)))
        .drop(words, pairs, ends)
    )


def likeness(one: str, other: str) -> Column:
    """Share of passages that two texts have in common, wherever they stand, from their fingerprints; 1 for equal ones."""
    return F.when(F.col(one) == F.col(other), F.lit(1.0)).otherwise(
        F.size(F.array_intersect(one, other)) / F.size(F.array_union(one, other)))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 16 hex digits a passage."""
    return F.array_join(F.transform(F.col(fingerprint), lambda x: F.lpad(F.hex(x), 16, "0")), "")
