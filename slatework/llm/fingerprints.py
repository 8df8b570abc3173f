"""Document fingerprints from closed syncmers.

A ``K``-word sequence is an anchor (a closed syncmer) when the smallest hash
among its two-word parts is the first or the last one.  That depends on the
sequence alone, not on its surroundings, so a passage gives the same anchors
wherever it stands.  A fingerprint is the ``SIZE`` smallest anchor hashes of a
text, which makes two fingerprints comparable as samples of their texts'
anchors.  Everything here is a Spark column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatework.llm.columns import let, words

K = 5
SIZE = 64
DIGITS = 12  # hex digits kept of each anchor's hash


def anchors(text: Column) -> Column:
    """The anchors of a text in order: an array of (at, hash), ``at`` in words.

    A text with 1 to ``K`` - 1 words has one anchor, its whole word sequence; a
    text without words, or NULL, has none.
    """
    def of(w: Column) -> Column:
        parts = F.transform(w, lambda a, i: F.xxhash64(a, F.get(w, i + 1)))
        last = K - 2  # number of the last two-word part inside a sequence

        def pick(p: Column) -> Column:
            def is_anchor(i: Column) -> Column:
                edge = F.least(F.get(p, i), F.get(p, i + last))
                return reduce(lambda a, b: a & b, [F.get(p, i + j) >= edge for j in range(1, last)])
            at = F.filter(F.sequence(F.lit(0), F.size(w) - K), is_anchor)
            return F.transform(at, lambda i: F.struct(
                i.alias("at"), F.xxhash64(*[F.get(p, i + j) for j in (0, 2, last)]).alias("hash")))
        whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(F.array_join(w, " ")).alias("hash")))
        return F.when(F.size(w) >= K, let(parts, pick)).when(F.size(w) > 0, whole).otherwise(F.array())
    return let(words(text), of)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as hex digits, ``DIGITS`` per anchor hash.

    Equal texts have equal fingerprints; a text without words has ``''``.
    """
    hashes = F.transform(anchors(text), lambda a: F.shiftrightunsigned(a["hash"], 64 - 4 * DIGITS))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)
    return F.lower(F.array_join(F.transform(smallest, lambda h: F.lpad(F.hex(h), DIGITS, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two fingerprinted texts have in common.

    From 0 to 1: of the ``SIZE`` smallest hashes of both texts together, the
    part that both have.  Two texts without words are alike (1), a text with
    and one without words are not (0).
    """
    def values(f: Column) -> Column:
        return F.array_remove(F.split(f, f"(?<=\\G.{{{DIGITS}}})"), "")

    def share(x: Column, y: Column) -> Column:
        sample = F.slice(F.sort_array(F.array_union(x, y)), 1, SIZE)
        both = F.array_intersect(F.array_intersect(x, y), sample)
        return F.coalesce(F.try_divide(F.size(both), F.size(sample)), F.lit(1.0))
    return let(values(a), lambda x: let(values(b), lambda y: share(x, y)))
