"""Jobs over whole tables equal plain Python, columns included. The tables hold nulls and repeats."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from sigtally.llm import queries
from tests.conftest import data

ODD = data("odd")


def table(name):
    return pq.read_table(f"{ODD}/{name}.parquet").to_pylist()


def vectors(scale):
    """Usable vectors by id, each component as floor(scale x component)."""
    rows = [(r["vec_id"], r["embedding"]) for r in table("embeddings") if r["embedding"] and None not in r["embedding"]]
    return {i: np.floor(np.array(v, dtype=np.float64) * scale).astype(np.int64) for i, v in rows if np.isfinite(v).all()}


def test_nearest_vectors(spark):
    rows, expected = vectors(256), []
    for query in (i for i in rows if i % 50 == 0):
        best = sorted((-int(rows[query] @ v), i) for i, v in rows.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = queries.nearest_vectors(spark, ODD)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_whitened_vectors(spark):
    rows = {i: v + 1_000_000 for i, v in vectors(64).items()}
    fit = np.unique(np.stack(list(rows.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, components = np.linalg.eigh((n * (fit.T @ fit) - np.outer(sums, sums)) / n**2)
    found = queries.whitened_vectors(spark, ODD)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = found.collect()
    assert len(found) == 16 * len(rows)
    for r in found:
        value = (rows[r.vec_id] - sums / n) @ components[:, -r.component] / np.sqrt(variances[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-6)
        assert (r.n, r.deviation) == (n, int(((n * rows[r.vec_id] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum()) and r.identity_error < 1e-9


def test_vector_clusters(spark):
    rows = vectors(1024)
    values = np.stack(list(rows.values()))
    centroids = np.stack([rows[i] for i in sorted(rows, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]])
    for turn in range(11):
        distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
        clusters, least = distances.argmin(axis=1), distances.min(axis=1)
        if turn < 10:
            centroids = np.stack([values[clusters == k].sum(axis=0) // (clusters == k).sum() if (clusters == k).any() else c for k, c in enumerate(centroids)])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [(i, int(k), int(d), int(least[clusters == k].sum()), int(least.sum()), digests[k]) for i, k, d in zip(rows, clusters, least, strict=True)]
    found = queries.vector_clusters(spark, ODD)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_classes(spark):
    marks = {r["doc_id"]: fingerprint(r["text"]) for r in table("documents")}
    least = {}  # the smallest id reachable from each fingerprint
    for i, mark in sorted(marks.items()):
        least.setdefault(mark, i)
    distinct = np.array(list(least), dtype=np.uint64)
    links = np.argwhere(np.bitwise_count(distinct[:, None] ^ distinct) <= 4)
    changed = True
    while changed:
        changed = False
        for a, b in ((int(distinct[x]), int(distinct[y])) for x, y in links):
            if least[b] < least[a]:
                least[a], changed = least[b], True
    found = queries.near_duplicate_classes(spark, ODD).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(tuple(r) for r in found) == sorted((i, f"{mark:016x}", least[mark]) for i, mark in marks.items())


def test_archived_pages(spark):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in table("pages")}
    first = {}
    for page, payload in sorted(pages.items()):
        first.setdefault(payload, page)
    expected = [
        (page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if first[payload] == page else ("revisit", first[payload])))
        for page, payload in pages.items()
    ]
    found = queries.archived_pages(spark, ODD)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_document_shards(spark):
    docs = {r["doc_id"]: (r["text"] or "").encode() for r in table("documents")}
    found = queries.document_shards(spark, ODD)
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    found = found.collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in found) == sorted((i, len(t) + 1, zlib.crc32(t)) for i, t in docs.items())
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in counts.items())


def test_token_digests(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for r in table("documents"):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        expected.append((r["doc_id"], len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    found = queries.token_digests(spark, ODD)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("job, folds, kept_out", [(queries.quality_scores, 3, 1), (queries.document_languages, 4, 2), (queries.toxicity_scores, 4, 2)])
def test_models_rate_every_document(spark, job, folds, kept_out):
    found = job(spark, ODD).collect()
    assert sorted((r.doc_id, r.held_out) for r in found) == sorted((r["doc_id"], zlib.crc32(str(r["doc_id"]).encode()) % folds == kept_out) for r in table("documents"))
    assert all(0 <= r.score <= 1 for r in found)
