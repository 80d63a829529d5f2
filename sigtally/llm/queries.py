"""The operators applied to whole tables. Each function takes the session and the
folder that holds the tables, and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import read_table
from . import bpe, clustering, decontamination, language, licenses, quality, sharding, simhash, topk, toxicity, warc, whitening
from .common import id_bucket, staged


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows most similar to every fiftieth vector, by integer inner product."""
    vectors = topk.scaled(read_table(spark, folder, "embeddings"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the least id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4).drop("root")
    return found.withColumn("fingerprint", simhash.hex_fingerprint(F.col("fingerprint")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and say of each page how its
    payload is stored."""
    path = new_work_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, date="2025-01-01T00:00:00Z", min_revisit_bytes=0)
    fields = F.col("metadata.fields")
    return warc.transactions(warc.read_records(spark, path).drop("payload")).select(
        fields["page-id"].cast("bigint").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        fields["first-page-id"].cast("bigint").alias("refers_to"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts that keep copies of
    a text together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("link")
    )
    placed = sharding.balanced_shards(staged(docs, "sizes"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text
    decoded from them."""
    coded = bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), decode=True)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by rules learnt from the labels of two thirds of the ids."""
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    measured = quality.measure(read_table(spark, folder, "documents"))
    rules = quality.fit(measured, read_table(spark, folder, "labels").where(~held_out))
    scored = measured.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by profiles learnt from three quarters of the ids."""
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    found = language.identify(language.fit(docs.where(~held_out)), F.col("text"))
    named = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of three quarters of the ids."""
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.score(model, F.col("text"))["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that overlaps a benchmark item, with the item."""
    return decontamination.benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document, with its coverage and span."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", F.explode(licenses.notices(F.col("text"))).alias("notice")).select("doc_id", "notice.*")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 16 leading components of the distinct vectors, each scaled to
    variance one."""
    vectors = whitening.integer_vectors(read_table(spark, folder, "embeddings"), scale=64, offset=1_000_000)
    model = whitening.fit(vectors, components=16)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    # A deviation past 64 bits, which takes millions of vectors, is null here.
    return whitening.whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.count).cast("bigint").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "whitened",
        F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("component")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster after ten rounds from eight vectors chosen by a hash of their
    ids, with the squared distances summed over the cluster and over all."""
    vectors = clustering.integer_vectors(read_table(spark, folder, "embeddings"), scale=1024, dimensions=64)
    found, centroids = clustering.cluster(vectors, clustering.first_by_hash(vectors, k=8, seed=3), rounds=10)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = (  # one row for each cluster
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
        .join(sums, "cluster")
        .crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia")))
    )
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
