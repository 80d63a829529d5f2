"""Encoding equals the tokenizers library's, and decoding gives every text back."""

import os
import random

import pytest
from tokenizers import Tokenizer as Reference

from sigtally.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as file:
        return bpe.Codec(file.read())


@pytest.fixture(scope="module")
def reference():
    return Reference.from_file(PATH)


def texts():
    """Random strings, made up for the test: few letters give many ways to merge."""
    rng = random.Random(5)
    for alphabet in ("ab ", "aeinst ", "the \n\t'.,!?019", "éèßñçü abc", "漢字かなΩж🎉 x‍"):
        for _ in range(400):
            yield "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 50)))
    yield from ("", " ", "\n\n  \n", "'s't're", "a<|endoftext|> b<|endoftext|>", "x" * 5000, "²³½ _under_score_")


def test_same_ids_as_the_reference(codec, reference):
    for text in texts():
        expected = reference.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == expected, text
        assert codec.decode(codec.encode(text)) == reference.decode(expected, skip_special_tokens=False) == text


def test_every_token_is_its_own_encoding(codec):
    """The encoder relies on it: a token's bytes merge to that token."""
    for token, (left, right, _) in codec.parts.items():
        before, after = codec.edges[left][1], codec.edges[right][0]
        assert before[-1][0] == left and after[-1][0] == right
        data = codec.block[codec.offsets[token] : codec.offsets[token + 1]].tobytes()
        if data.isascii():
            assert codec.encode_piece(data.decode()) == [token]


def test_documents_keep_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "same"), (3, "same"), (3, "same"), (4, "word " * 20_000), (5, " two  spaces\n and lines \n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, token_ids string")
    found = bpe.encode_documents(docs, PATH, decode=True)
    assert found.columns == ["doc_id", "token_ids", "decoded"]
    found = found.collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == sorted((i or 0, t or "") for i, t in rows)
    assert [len(r.token_ids) for r in found if not r.decoded] == [0, 0]


def test_empty_table(spark):
    assert bpe.encode_documents(spark.createDataFrame([], "text string"), PATH).collect() == []
