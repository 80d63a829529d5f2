"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Each path in a tree is a rule, a
conjunction of bounds on statistics. A lasso-penalised logistic regression over all
rules keeps those that help and gives them weights. The result is one Spark column
expression, so texts are scored without leaving the engine.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import label_sample, staged

#: Labelled documents that the rules are fitted on, at most.
MAX_LABELS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002

Condition = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """What rules may refer to. All are 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    lines = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line))
    length = F.greatest(F.length(text), F.lit(1))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / length  # what remains without the pattern
    return {
        "length": F.log1p(F.length(text).cast("double")),
        "words": F.size(words) / length,
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "lines": F.size(lines) / length,
        "capitals": left(r"\P{Lu}+"),
        "digits": left(r"[^0-9]+"),
        "symbols": left(r"[\p{L}\p{N}\s]+"),
        "stops": left(r"[^.]+"),
        "bars": left(r"[^|]+"),
    }


@dataclass
class Rules:
    """Weighted rules; a rule is a list of (statistic, "<=" or ">", bound)."""

    intercept: float
    weighted: list[tuple[tuple[Condition, ...], float]]

    def score(self) -> Column:
        """The probability of good quality, over columns named like the statistics."""
        total = reduce(Column.__add__, (F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weighted), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(Column.__and__, (F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in rule))


def paths(tree: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The rules in a printed tree: the conditions on the way to every node but the root."""
    found, above = [], []
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            above = [x for x in above if x[0] < depth] + [(depth, (names[int(m[2])], m[3], float(m[4])))]
            found.append(tuple(sorted(condition for _, condition in above)))
    return found


def fit(measured: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> Rules:
    """Rules from at most ``max_labels`` labelled documents. ``measured`` has ``doc_id``
    and the statistics' columns, ``labels`` has ``doc_id`` and ``quality`` (0 or 1).
    Labels of one kind only give no rules, but a constant score."""
    names = [c for c in measured.columns if c != "doc_id"]
    chosen = label_sample(labels, "quality", max_labels)
    sample = staged(measured.join(F.broadcast(chosen), "doc_id").select("label", *names), "measured-labels")
    kinds = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return Rules(math.log((kinds.get(1, 0) + 1) / (kinds.get(0, 0) + 1)), [])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=7)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    rules = sorted({rule for tree in forest.fit(vectors).trees for rule in paths(tree.toDebugString, names)})
    if not rules:
        return Rules(math.log((kinds[1] + 1) / (kinds[0] + 1)), [])
    met = sample.select("label", *(holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    met = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(met).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60, labelCol="label").fit(met)
    return Rules(float(lasso.intercept), [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients, strict=True) if w])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text, written once."""
    return staged(docs.select("doc_id", *(c.cast("double").alias(n) for n, c in statistics(F.col("text")).items())), "text-statistics")
