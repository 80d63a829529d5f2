"""Toxic passages as maximum-scoring segments of a text.

Terms get log-odds between toxic and clean training documents, under a Dirichlet prior
taken from both together. A term without significant odds costs a little, so a segment's sum is
high only where toxic terms stand close together. One pass over a text finds all of
its maximal segments. An extreme-value law, fitted to clean documents, says how likely a
clean text of that length holds such a segment by chance; the evidence of all segments
that are unlikely gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import label_sample, staged

#: Words, and word beginnings, which catch inflected and compound forms.
STEMS = (5, 6)
WORD = re.compile(r"[^\W\d_]+")
#: What stands between words, for Spark's own expressions.
BETWEEN = r"[^\p{L}\p{Nl}\p{No}]+"

#: Strength of the Dirichlet prior, as a share of the documents counted.
PRIOR = 0.1
#: Least z-score and log-odds for a term to have odds of its own. Weaker terms mostly follow
#: the subject or language, not toxicity.
SIGNIFICANT, LEAST_ODDS = 3.0, 1.5
#: In how many toxic documents it must be, at least, and in which share of them.
LEAST_DOCS, LEAST_SHARE = 3, 0.005
#: It must also have as many different neighbours there, and at least this many for each of those
#: documents. In a fixed phrase, a word always has the same neighbours, and says nothing about others.
VARIED = 0.2
#: Terms kept, by falling z-score, which bounds what each worker holds.
MAX_TERMS = 50_000
#: What a term without odds of its own takes off a segment.
COST = 0.15
#: Labelled documents that the model is fitted on, at most.
MAX_LABELS = 20_000


@dataclass
class Model:
    """Term scores; ``decay`` and ``rate`` of the extreme-value law; and the logistic
    curve from evidence to probability."""

    terms: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0
    memo: dict[str, float] = field(default_factory=dict, repr=False)

    def term(self, word: str) -> float:
        found = [self.terms[t] for t in (word, *(word[:n] + "*" for n in STEMS)) if t in self.terms]
        return max(found, default=-COST)

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and first word, end and score of each maximal segment."""
        words = WORD.findall(text.lower()) if text else []
        memo = self.memo
        scores = list(map(memo.get, words))
        if None in scores:
            if len(memo) > 500_000:
                memo.clear()
            for i, s in enumerate(scores):
                if s is None:
                    scores[i] = memo[words[i]] = self.term(words[i])
        return len(words), maximal_segments(np.array(scores))

    def surprise(self, words: int, score: float) -> float:
        """Minus the logarithm of how many segments with at least this score a clean text of
        that length has, on average."""
        return self.decay * score - math.log(self.rate * words)

    def evidence(self, text: str | None) -> float:
        words, found = self.segments(text)
        return sum(max(0.0, self.surprise(words, s)) for _, _, s in found)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(max(self.intercept + self.slope * evidence, -30), 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum (start, end, sum), in linear time.

    Only positive scores can start or end one, so the walk goes from one to the next and
    takes the sum in between from running totals. Each segment on the stack keeps the
    totals before it (``low``) and at its end (``high``).
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    stack: list[tuple[int, int, float, float]] = []
    for i in np.nonzero(scores > 0)[0].tolist():
        start, end, low, high = i, i + 1, total[i], total[i + 1]
        while stack:
            at = len(stack) - 1
            while at >= 0 and stack[at][2] >= low:
                at -= 1
            if at < 0 or stack[at][3] >= high:
                break
            start, low = stack[at][0], stack[at][2]
            del stack[at:]
        stack.append((start, end, low, high))
    return [(a, b, float(high - low)) for a, b, low, high in stack]


def log_odds(terms: pd.DataFrame, toxic_total: float, clean_total: float) -> dict[str, float]:
    """Scores of the terms that are significantly more frequent in toxic documents.
    ``terms`` has ``term`` and in how many documents it is: ``toxic`` and ``clean``.
    The totals are sums over all terms, also those that aren't listed."""
    toxic, clean = terms["toxic"].to_numpy(float), terms["clean"].to_numpy(float)
    prior = PRIOR * (toxic + clean)
    all_prior = PRIOR * (toxic_total + clean_total)
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (toxic_total + all_prior - a + 1)) - np.log(b / (clean_total + all_prior - b + 1))
    z = odds / np.sqrt(1 / a + 1 / b)
    kept = np.nonzero((z >= SIGNIFICANT) & (odds >= LEAST_ODDS))[0]
    kept = kept[np.lexsort((terms["term"].to_numpy()[kept], -z[kept]))][:MAX_TERMS]
    return dict(zip(terms["term"].to_numpy()[kept].tolist(), odds[kept].tolist(), strict=True))


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of P(y = 1 | x). Ten clean documents without evidence and
    one toxic document with much of it are added, so that few or one-sided labels
    still give a sensible curve."""
    x, y = np.append(x, [0.0, 10.0]), np.append(y, [0.0, 1.0])
    weight = np.append(np.ones(len(x) - 2), [10.0, 1.0])
    design = np.stack([np.ones_like(x), np.minimum(x, 50.0)], axis=1)
    beta = np.array([-2.0, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-2 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def neighbours(texts: DataFrame, terms: dict[str, float]) -> dict[str, int]:
    """For each of ``terms``, between how many different pairs of words it stands in ``texts``."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text in batch["text"]:
                words = ["", *WORD.findall(text.lower()), ""] if text else []
                for before, word, after in zip(words, words[1:], words[2:], strict=False):
                    found.update((t, before, after) for t in (word, *(word[:n] + "*" for n in STEMS)) if t in terms)
            yield pd.DataFrame(sorted(found), columns=["term", "before", "after"], dtype=str)

    counts = texts.mapInPandas(pairs, "term string, before string, after string").distinct().groupBy("term").count()
    return {r["term"]: r["count"] for r in counts.collect()}


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> Model:
    """Fit a model on at most ``max_labels`` labelled documents. ``docs`` has ``doc_id``
    and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Documents with the same words
    and label count once, so copies neither lend weight to their words nor take it from them."""
    chosen = label_sample(labels, "toxic", max_labels)
    words = F.trim(F.regexp_replace(F.lower("text"), BETWEEN, " ")).alias("text")
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(words, "label").distinct(), "labelled-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = set(WORD.findall(text.lower())) if text else set()
                counts[label].update(words.union(w[:n] + "*" for n in STEMS for w in words if len(w) >= n))
            yield pd.DataFrame([(t, counts[1][t], counts[0][t]) for t in counts[0].keys() | counts[1].keys()], columns=["term", "toxic", "clean"])

    counts = staged(
        sample.mapInPandas(count, "term string, toxic bigint, clean bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "term-counts",
    )
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    # The sample is bounded, and so are the terms that many of its documents share.
    least = max(LEAST_DOCS, LEAST_SHARE * sample.where("label = 1").count())
    shared = counts.where(F.col("toxic") >= least).toPandas()
    model = Model(log_odds(shared, toxic or 0, clean or 0))
    varied = neighbours(sample.where("label = 1"), model.terms)
    docs_with = dict(zip(shared["term"], shared["toxic"], strict=True))
    model.terms = {t: odds for t, odds in model.terms.items() if varied.get(t, 0) >= max(least, VARIED * docs_with[t])}

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.segments(t) for t in batch["text"]]
            yield pd.DataFrame([(n, len(s), sum(x for *_, x in s)) for n, s in found], columns=["words", "n", "total"])

    clean = sample.where("label = 0").mapInPandas(segments, "words bigint, n bigint, total double")
    words, n, total = clean.agg(F.sum("words"), F.sum("n"), F.sum("total")).first()
    # Scores of chance segments fall off exponentially from 0 on. One of score 1 is added.
    model.decay = ((n or 0) + 1) / ((total or 0.0) + 1)
    model.rate = ((n or 0) + 1) / ((words or 0) + 1)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [model.evidence(t) for t in batch["text"]], "y": batch["label"].astype(float)})

    points = sample.mapInPandas(evidence, "x double, y double").toPandas()
    model.intercept, model.slope = logistic(points["x"].to_numpy(float), points["y"].to_numpy(float))
    return model


def score(model: Model, text: Column) -> Column:
    """Struct of ``score`` (0 to 1, the probability that the text is toxic) and
    ``passages``: first word, number of words and log-odds of each segment that a clean
    text of that length holds less than once by chance. Null and empty texts have none."""
    shared = Model(model.terms, model.decay, model.rate, model.intercept, model.slope)

    def batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words, found = shared.segments(text)
                rated = [(a, b, s, shared.surprise(words, s)) for a, b, s in found]
                passages = [{"word": a, "words": b - a, "log_odds": s} for a, b, s, e in rated if e > 0]
                rows.append((shared.probability(sum(max(0.0, e) for *_, e in rated)), passages))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    batch.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    kind = "score double, passages array<struct<word: int, words: int, log_odds: double>>"
    return F.pandas_udf(batch, kind).asNondeterministic()(text)
