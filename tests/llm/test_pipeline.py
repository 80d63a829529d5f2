"""Each stage removes what it should, and nothing else. Texts are made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline
from tests.conftest import data

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_narrow_the_real_documents(spark):
    docs = spark.read.parquet(data("odd") + "/documents.parquet")
    before = docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.staged(stage(spark, docs, data("odd")), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.8 * before < docs.count() <= before
        before = docs.count()
    tokens = pipeline.encode(spark, docs, data("odd"))
    assert tokens.count() == tokens.where("exact").count() == before


def test_one_of_each_group_stays(spark):
    rng = random.Random(12)
    one, two = (" ".join(rng.choices([f"w{i}" for i in range(900)], k=400)) for _ in range(2))
    rows = [(5, one), (2, one), (2, one), (9, one + " end"), (3, two), (None, two), (None, "alone"), (None, "alone"), (8, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], COLUMNS)
    kept = [(r.doc_id, r.text) for r in pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, one), (3, two), (None, "alone"), (7, "")], key=str)


def test_unrelated_texts_with_one_id_both_stay(spark):
    rng = random.Random(13)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(900)], k=400)) for _ in range(2)]
    docs = spark.createDataFrame([(1, t, "en", "s", 1) for t in texts] + [(2, texts[0], "en", "s", 1)], COLUMNS)
    assert sorted((r.doc_id, r.text) for r in pipeline.drop_near_duplicates(spark, docs, "").collect()) == sorted((1, t) for t in texts)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_empty_input(spark, stage):
    assert stage(spark, spark.createDataFrame([], COLUMNS), data("sf0.001")).count() == 0


def words(rng, n):
    return " ".join(rng.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)], k=n))


def test_documents_with_benchmark_items_go(spark, tmp_path):
    """Columns named like the stage's own keep their values."""
    rng = random.Random(14)
    item = words(rng, 20)
    spark.createDataFrame([(1, item), (2, "worda")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {1: words(rng, 50), 2: f"{words(rng, 30)} {item} {words(rng, 30)}", 3: item, 4: f"worda {words(rng, 9)}", 5: None}
    docs = spark.createDataFrame([(i, t, f"own {i}", f"doc {i}") for i, t in texts.items()], "doc_id long, text string, _text string, doc string")
    stay = pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(tuple(r) for r in stay.collect()) == [(i, texts[i], f"own {i}", f"doc {i}") for i in (1, 4, 5)]
    assert sorted(tuple(r) for r in pipeline.drop_near_duplicates(spark, docs.where("text is not null"), "").collect()) == [(i, texts[i], f"own {i}", f"doc {i}") for i in (1, 2, 3, 4)]


def test_toxic_documents_go(spark, tmp_path):
    """A made-up insult stands in the documents that are labelled toxic."""
    rng = random.Random(15)
    insult = lambda: " ".join(f"{words(rng, 2)} grobnik" for _ in range(6))
    texts = {i: f"{words(rng, 40)} {insult() if i % 5 == 0 else ''} {words(rng, 40)}" for i in range(400)}
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], COLUMNS)
    assert {r.doc_id for r in pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == {i for i in texts if i % 5}


def test_texts_without_a_language_go(spark):
    rng = random.Random(16)
    texts = {i: words(rng, 30) for i in range(40)} | {50: "12 -- 34", 51: "", 52: None, 53: "ཨོཾ་མ་ཎི་པདྨེ་ཧཱུྃ"}
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", 1) for i, t in texts.items()], COLUMNS)
    stay = pipeline.drop_unreadable(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in stay} == {(i, "en") for i in range(40)}
