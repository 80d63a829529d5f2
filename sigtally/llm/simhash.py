"""Near-duplicate documents by SimHash, with candidates filtered by pigeonring.

Each text gets a 64-bit fingerprint: a bit is set if it is set in more than half of
the hashes of the text's word shingles. Texts are linked when their fingerprints
differ in at most ``max_bits`` bits.

Cut a fingerprint into m segments on a ring. If two fingerprints differ in at most
t bits, then from some segment on, every chain of l consecutive segments differs in
at most l * t / m bits. With t < m the first segment of that chain is therefore
equal, and the budget of the next ones leaves another equal one close behind it. So
pairs are joined on two equal segments, and a pair goes on to the full Hamming
check only if such a chain exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged
from .components import connected_components

BITS = 64
#: Hashes whose bits are counted at a time, so that a very long text takes no more memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of a text's word shingles (XXH64 with seed 42; words
    are separated by ASCII white space; only A-Z are lower-cased). A text with
    fewer words than ``shingle`` is one shingle; without words it gives 0."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=len(words) - size + 1)
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """Column form of ``fingerprint``."""

    def batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    batch.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(batch, "bigint").asNondeterministic()(text)


def segments(m: int) -> list[tuple[int, int]]:
    """(first bit, width) of ``m`` segments that are as equal as can be."""
    edges = [round(i * BITS / m) for i in range(m + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _part(value: Column, segment: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(value, segment[0]).bitwiseAND(F.lit((1 << segment[1]) - 1))


def ring_chain(difference: Column, max_bits: int, m: int) -> Column:
    """Whether some segment starts a chain all of whose prefixes keep to their
    share of ``max_bits``. ``difference`` is the XOR of two fingerprints."""
    count = [F.bit_count(_part(difference, s)) for s in segments(m)]
    starts = []
    for i in range(m):
        ring = [count[(i + k) % m] for k in range(m)]
        starts.append(reduce(Column.__and__, (reduce(Column.__add__, ring[:n]) <= n * max_bits // m for n in range(1, m + 1))))
    return reduce(Column.__or__, starts)


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in column ``fingerprint`` of
    ``prints`` that differ in at most ``max_bits`` bits, each pair once.

    With two more segments than allowed differing bits, at least two segments of such
    a pair are equal. The pair is met under its first two equal segments only.
    """
    m = max_bits + 2
    cut = segments(m)
    value = F.col("fingerprint")
    pairs = list(combinations(range(m), 2))
    keys = F.array(*(F.struct(F.lit(n).alias("pair"), F.shiftleft(_part(value, cut[i]), cut[j][1]).bitwiseOR(_part(value, cut[j])).alias("bits")) for n, (i, j) in enumerate(pairs)))
    keyed = prints.select(value, F.inline(keys))
    other = keyed.select(F.col("fingerprint").alias("other"), "pair", "bits")
    difference = F.col("fingerprint").bitwiseXOR(F.col("other"))
    equal = [(_part(difference, s) == 0).cast("int") for s in cut]
    first = F.lit(False)
    for n, (i, j) in enumerate(pairs):
        between = [equal[k] for k in range(j) if k != i]
        first = first | ((F.col("pair") == n) & (reduce(Column.__add__, between, F.lit(0)) == 0))
    return (
        keyed.join(other, ["pair", "bits"])
        .where((F.col("fingerprint") < F.col("other")) & first & ring_chain(difference, max_bits, m) & (F.bit_count(difference) <= max_bits))
        .select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the columns named in ``keep``,
    ``fingerprint`` (signed 64-bit), ``component_id``, the least document id that links
    lead to, and ``root``, the least fingerprint there. Unlike ids, roots never clash.

    Documents with equal fingerprints count as one while links are sought, so copies
    are never paired with each other. Null and empty texts have fingerprint 0. A row
    without an id is kept; it gets its component's id, or null if no document there has one.
    """
    prints = staged(docs.select("doc_id", *keep, simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    firsts = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(similar_fingerprints(firsts, max_bits))
    member = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = member.join(least, "root").select("fingerprint", "component_id", "root")
    return prints.join(classes, "fingerprint", "left").select("doc_id", *keep, "fingerprint", "component_id", "root")


def hex_fingerprint(value: Column) -> Column:
    """The fingerprint's 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
