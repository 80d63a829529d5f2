"""From raw documents to token ids: toxic and unreadable documents go, one of each group of
near-duplicates stays, documents that hold benchmark texts go, and the rest is encoded.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes what a stage
returns to the shared work folder and reads it again as the next one's input. All stages but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigtally.llm import bpe, decontamination, language, simhash, toxicity
from sigtally.llm.common import broadcast_if_small, staged
from sigtally.sources.tables import read_table

#: Documents that are at least this likely to be toxic go.
TOXIC = 0.3
#: Removed or kept keys with at most so many rows are broadcast.
BROADCAST_KEYS = 500_000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels of this input, doesn't reject."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    rated = docs.select(F.struct(*docs.columns).alias("doc"), toxicity.score(model, F.col("text"))["score"].alias("score"))
    return rated.where(F.col("score") < TOXIC).select("doc.*")


def drop_unreadable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the input names; texts without letters, or with
    none of the letter sequences of any language, go. A missing ``lang`` is filled in. If the input
    names no language, only texts without letters go."""
    profiles = language.fit(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(profiles, F.col("text"))
    named = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where(F.col("found.score") > 0)
    columns = [F.coalesce("doc.lang", "found.lang").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns]
    return named.select(*columns)


def _with_digest(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns), ``doc_id``, ``text`` and ``_text``, the text's digest."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text", F.md5(F.col("text").cast("binary")).alias("_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates. Rows that repeat both id
    and text count as one document; a missing id comes last."""
    keyed = _with_digest(docs)
    found = simhash.near_duplicates(keyed, shingle=4, max_bits=4, keep=("_text",))
    each = found.groupBy("doc_id", "_text", "root").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_text", "rows")).alias("first")
    kept = staged(each.groupBy("root").agg(first).select("first.doc_id", "first._text", "first.rows"), "kept-documents")

    def matching(keys: DataFrame) -> DataFrame:
        keys = broadcast_if_small(keys.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_digest")), BROADCAST_KEYS)
        return keyed.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_text").eqNullSafe(F.col("_digest")), "left_semi")

    once, again = matching(kept.where("rows = 1")), matching(kept.where("rows > 1"))
    return once.union(again.dropDuplicates(["doc_id", "_text"])).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that overlap no benchmark item. Items of fewer than five words don't count, since
    clean texts hold such phrases too. A text's digest stands for its document, so missing and
    repeated ids do no harm."""
    keyed = _with_digest(docs)
    found = decontamination.benchmark_overlaps(keyed, read_table(spark, folder, "benchmark"), key="_text")
    found = found.where(F.col("item_words") >= decontamination.SPAN)
    found = staged(found.select("_text").distinct(), "contaminated-texts")
    return keyed.join(broadcast_if_small(found, BROADCAST_KEYS), "_text", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``exact``: whether decoding them gives the text again."""
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    coded = bpe.encode_documents(docs.select("doc_id", "text", digest.alias("digest")), decode=True)
    return coded.select("doc_id", "token_ids", (F.md5(F.col("decoded").cast("binary")) == F.col("digest")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
