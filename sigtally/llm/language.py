"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams by rank. A document's own
list is held against each profile: the distance adds up how far each n-gram is out of place,
with a fixed penalty for one that the profile lacks. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lengths of the n-grams, and how many of the most frequent ones a profile ranks.
SIZES, RANKED = (1, 2, 3), 300
#: Training documents for each language, at most.
MAX_DOCS = 2_000
UNDETERMINED = "und"

_DRAWS = 1 << 40
_SPACE, _BITS = 32, 21  # a code point fits in 21 bits, so three fit in one integer


def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text (as integers) and their counts. Words are lower-cased runs
    of letters with one space on either side."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    is_letter = letters[codes]
    if not is_letter.any():
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    codes = np.concatenate(([_SPACE], np.where(is_letter, codes, _SPACE), [_SPACE]))
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    found = [codes[codes != _SPACE]]
    packed = codes
    for n in range(1, max(SIZES)):
        packed = (packed[:-1] << _BITS) | codes[n:]
        found.append(packed)
    return np.unique(np.concatenate([found[n - 1] for n in SIZES]), return_counts=True)


def ranked(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties go to the smaller code."""
    return values[np.argsort(-counts, kind="stable")[:RANKED]]


def fit(docs: DataFrame, max_docs: int = MAX_DOCS) -> dict[str, np.ndarray]:
    """Profiles from the ``text`` of documents with a ``lang``, at most ``max_docs`` for
    each language (those whose ids hash lowest). Null languages and ids are left out."""
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    named = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS)).alias("draw"))
    # Only ids that can be among the lowest are ranked, so a common language is no task's burden.
    sizes = named.groupBy("lang").agg(F.count("*").alias("size"))
    chosen = (
        named.join(F.broadcast(sizes), "lang")
        .where(F.col("draw") / _DRAWS * F.col("size") <= 2 * max_docs + 100)
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= max_docs)
        .select("doc_id", "lang")
        .distinct()
    )
    letters = letter_table()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                values, counts = grams("\n".join(t for t in texts if t), letters)
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})

    counts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).mapInPandas(count, "lang string, gram bigint, n bigint")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RANKED)
    return {lang: rows.sort_values("rank")["gram"].to_numpy() for lang, rows in top.toPandas().groupby("lang")}


def identify(profiles: dict[str, np.ndarray], text: Column) -> Column:
    """Struct of ``lang`` and ``score``: 1 if the document ranks its n-grams as the profile
    does, 0 if the profile has none of them. A text without a letter, a null one, and any
    text if there are no profiles, is ``und`` with score 0. Equal distances go to the
    language that sorts first."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in names])) if names else np.empty(0, dtype=np.int64)
    places = np.full((len(known), len(names)), RANKED, dtype=np.int64)
    for i, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), i] = np.arange(len(profiles[name]))
    letters = np.packbits(letter_table())

    def batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = np.unpackbits(letters).astype(bool)
        for texts in batches:
            rows = []
            for text in texts:
                own = ranked(*grams(text, table))
                if not len(own) or not names:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                there = np.where((known[at] == own)[:, None], places[at], RANKED)
                here = np.arange(len(own))[:, None]
                apart = np.where(there < RANKED, np.abs(there - here), RANKED).sum(axis=0)
                best = int(apart.argmin())
                rows.append((names[best], 1 - apart[best] / (RANKED * len(own))))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    batch.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(batch, "lang string, score double").asNondeterministic()(text)
