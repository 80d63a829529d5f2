"""Finding benchmark texts in documents by spaced-seed hashing.

A seed hashes four of five neighbouring words by a fixed mask, so the word that the mask
skips may differ. Benchmark seeds are joined with those of every document. Around each
hit, the two texts are laid side by side and compared word by word.

The masks miss nothing: if at least 80 % of the words agree in a window of 13 (or in a whole
item that is shorter), then four of them agree under one of the masks. Items of fewer than five
words have no seeds and are sought as a whole, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small, staged

#: Word offsets that each seed reads.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SPAN = 5
#: Words in a compared window, and the share of them that must agree.
WINDOW, AGREE = 13, 0.8
#: Scripts that put no spaces between words. Each of their letters counts as a word. All lie above
#: U+0DFF, which is quicker to look for.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
_MAY_BE_UNSPACED = r"[^\x00-\x{0DFF}]"
#: Benchmarks with at most so many seeds (about 40 bytes each) are broadcast.
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: lower-cased runs of letters and digits, or single letters of
    scripts without spaces."""
    text = F.coalesce(text, F.lit(""))
    text = F.when(text.rlike(_MAY_BE_UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: Column, at: Column) -> Column:
    """The seeds that start at a position, one for each mask. Past the end, words are 0."""
    return F.array(*(F.xxhash64(F.lit(n), *(F.coalesce(F.get(words, at + i), F.lit(0)) for i in mask)) for n, mask in enumerate(MASKS)))


def _starts(words: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - (SPAN - 1), F.lit(0))))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """One row for each document and benchmark item that overlap: ``key``, ``item_id``,
    ``agreement`` (the best window's share of equal words) and ``word`` (where the item
    begins in the document, which is negative if its start is cut off) and ``item_words``, the
    item's length. A phrase of few words can stand in any text, so look at that before acting on it.

    ``docs`` has ``key`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Rows with
    a null key or id are left out, and so are items without words. Repeated rows count once.
    """
    items = staged(
        benchmark.where("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") > 0).distinct(),
        "benchmark-words",
    )
    words = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), word_hashes(F.col("text")).alias("words"))
    short = _whole_items(words, items.where(F.size("item") < SPAN), broadcast_seeds)
    items = items.where(F.size("item") >= SPAN)
    seeds = items.select("item_id", "item", _starts(F.col("item")).alias("item_at")).select(
        "item_id",
        "item_at",
        F.get("item", F.col("item_at") - 1).alias("before"),
        F.explode(_seeds(F.col("item"), F.col("item_at"))).alias("seed"),
    )
    seeds = staged(seeds, "benchmark-seeds")
    few = seeds.count() <= broadcast_seeds

    # If both sides are shuffled, a document's words stay behind and are fetched for its hits only.
    carried = ["words"] if few else []
    placed = words.select("_key", "words", _starts(F.col("words")).alias("at"))
    placed = placed.select("_key", *carried, "at", F.get("words", F.col("at") - 1).alias("previous"), F.explode(_seeds(F.col("words"), F.col("at"))).alias("seed"))
    hits = placed.join(F.broadcast(seeds) if few else seeds, "seed")
    # Where words before a hit agree too, an earlier hit stands for it.
    hits = hits.where(~F.coalesce(F.col("previous") == F.col("before"), F.lit(False)))
    if not few:
        hits = hits.select("_key", "item_id", "at", "item_at").join(words, "_key")
    begin = F.col("at") - F.col("item_at")

    # Only the part of the document that lies beside the item goes on.
    longest = items.agg(F.max(F.size("item"))).first()[0] or 0
    beside = hits.select(
        "_key",
        "item_id",
        begin.alias("word"),
        F.greatest(-begin, F.lit(0)).alias("cut"),
        F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.lit(longest)).alias("beside"),
    )
    return _compared(beside, items, broadcast_seeds).unionByName(short).withColumnRenamed("_key", key)


def _whole_items(words: DataFrame, items: DataFrame, broadcast_rows: int) -> DataFrame:
    """Documents that hold all words of an item, one after another."""
    wanted = items.select("item_id", F.size("item").alias("item_words"), F.xxhash64("item").alias("whole"))
    lengths = [r[0] for r in wanted.select("item_words").distinct().collect()]  # fewer than SPAN
    if not lengths:  # no reason to read the documents
        return words.crossJoin(items.limit(0)).selectExpr("_key", "item_id", "0 AS item_words", "1D AS agreement", "0 AS word").where("false")
    runs = F.array(*(F.struct(F.lit(n).alias("item_words"), F.xxhash64(F.slice("words", F.col("at") + 1, n)).alias("whole")) for n in lengths))
    placed = words.select("_key", "words", F.posexplode("words").alias("at", "_")).select("_key", "at", F.inline(runs))
    found = placed.join(broadcast_if_small(wanted, broadcast_rows), ["item_words", "whole"])
    return found.groupBy("_key", "item_id", "item_words").agg(F.lit(1.0).alias("agreement"), F.min("at").alias("word"))


def _compared(beside: DataFrame, items: DataFrame, broadcast_rows: int) -> DataFrame:
    size = F.size("item")
    same = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.coalesce((F.get("beside", i - F.col("cut")) == F.get("item", i)).cast("int"), F.lit(0)))
    width = F.least(size, F.lit(WINDOW))
    sums = F.transform(F.sequence(F.lit(1), size - width + 1), lambda i: F.aggregate(F.slice("same", i, width), F.lit(0), lambda a, x: a + x))
    rated = (
        beside.join(broadcast_if_small(items, broadcast_rows), "item_id")
        .withColumn("same", same)
        .select("_key", "item_id", size.alias("item_words"), "word", (F.array_max(sums) / width).alias("agreement"))
    )
    best = F.max(F.struct("agreement", (-F.col("word")).alias("word")))
    found = rated.groupBy("_key", "item_id", "item_words").agg(best.alias("best")).where(F.col("best.agreement") >= AGREE)
    return found.select("_key", "item_id", "item_words", "best.agreement", (-F.col("best.word")).alias("word"))
