"""Byte-pair encoding and decoding of whole texts.

The encoder doesn't replay merges. It walks a piece of text once, takes the
longest vocabulary token that starts at each position (an Aho-Corasick
automaton finds it), and keeps it only if it is compatible with the token
before: two neighbours are compatible when merging their joined bytes by rank
would leave exactly these two. If no token fits, it steps back and shortens the
previous one. Positions that failed are never tried again, so the time is linear
in the text, and the result is what merging by rank gives.

Decoding looks each id up in a table of offsets into one block of token bytes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How a byte-level vocabulary splits text before merging (contractions, words
#: and numbers with one leading space, symbols, white space).
PIECES = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""

#: Entries of a worker's memo tables (about 200 bytes each); a full table is emptied.
MEMO = 400_000
#: Documents in a batch that a worker returns.
BATCH = 500
#: Two ids in one integer.
_PAIR = 1 << 32

_NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level
    vocabulary file: itself if it is visible in Latin-1, else the next free one
    from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Memo(dict):
    """A table filled on demand by ``make`` and emptied when it is full."""

    def __init__(self, make, limit: int = MEMO):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class Codec:
    """Encoder and decoder of one byte-level vocabulary (the JSON text of a
    ``tokenizers`` file)."""

    def __init__(self, spec: str):
        import ahocorasick
        import regex

        data = json.loads(spec)
        model, symbols = data["model"], byte_symbols()
        as_bytes = {t: bytes(symbols[c] for c in t) for t in model["vocab"] if all(c in symbols for c in t)}
        added = {a["content"]: a["id"] for a in data.get("added_tokens") or []}
        ids = {as_bytes[t].decode("latin-1"): i for t, i in model["vocab"].items() if t in as_bytes and t not in added}

        self.length = {i: len(t) for t, i in ids.items()}
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), -1) for t, i in ids.items()}
        self.automaton = ahocorasick.Automaton()
        for t, i in ids.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = (ids[as_bytes[x].decode("latin-1")] for x in (left, right))
            self.rank[a, b] = rank
            self.parts.setdefault(ids[as_bytes[left + right].decode("latin-1")], (a, b, rank))
        self.edges = Memo(self._edges)
        self.compatible = Memo(self._compatible)
        self.of_word = Memo(self._word)
        self.of_mark = Memo(self._pieces)

        self.pieces = regex.compile(PIECES).findall
        self.added = added
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")

        table = [b""] * (1 + max([*ids.values(), *added.values()]))
        for t, i in ids.items():
            table[i] = t.encode("latin-1")
        for t, i in added.items():
            table[i] = t.encode()
        self.offsets = np.cumsum([0, *map(len, table)])
        self.block = np.frombuffer(b"".join(table), dtype=np.uint8)

    def _edges(self, token: int) -> tuple[list, list]:
        """The tokens that were at the token's left and right edge while it was
        being merged, each with the rank of the merge that ended it."""
        sides = []
        for side in (0, 1):
            at, end, found = token, _NEVER, []
            while True:
                found.append((at, end))
                if at not in self.parts:
                    break
                end, at = self.parts[at][2], self.parts[at][side]
            sides.append(found[::-1])
        return sides[0], sides[1]

    def _compatible(self, pair: int) -> bool:
        """Whether no merge ever crosses the border between the two tokens.
        Equal ranks merge from left to right."""
        before, after = self.edges[pair // _PAIR][1], self.edges[pair % _PAIR][0]
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = before[i], after[j]
            rank = self.rank.get((a, b), _NEVER)
            if rank < a_end and rank <= b_end and rank < _NEVER:
                return False
            if a_end == b_end == _NEVER:
                return True
            if a_end <= b_end:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> list[int]:
        data = piece if piece.isascii() else piece.encode("utf-8", "replace").decode("latin-1")
        longest, length, compatible = self.automaton.iter_long, self.length, self.compatible
        found: list[int] = []
        at, before = 0, None
        for end, token in longest(data):  # mostly, the longest tokens fit as they come
            if before is not None and not compatible[before * _PAIR + token]:
                break
            found.append(token)
            at, before = end + 1, token
        else:
            return found
        size = len(data)
        usable = bytearray(b"\1") * (size + 1)
        while at < size:
            end = at + length[token]
            if usable[end] and (not found or compatible[found[-1] * _PAIR + token]):
                found.append(token)
                at = end
                if at < size:
                    token = next(longest(data, at))[1]
                continue
            token = self.shorter[token]
            if token < 0:
                usable[at] = 0
                token = found.pop()
                at -= length[token]
        return found

    def _pieces(self, text: str) -> bytes:
        return array("i", chain.from_iterable(map(self.encode_piece, self.pieces(text)))).tobytes()

    def _word(self, word: str) -> bytes | None:
        """Ids of a word after a space; None if it is empty or has white space at an end, which
        would join with that around it."""
        if word.isalpha():
            return array("i", self.encode_piece(" " + word)).tobytes()
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        if word[:-1].isalpha():  # one mark after letters is a piece of its own
            return self.of_word[word[:-1]] + self.of_mark[word[-1]]
        return self._pieces(" " + word)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text. Its words are looked up one by one, as long as single spaces
        separate them."""
        if not text:
            return np.empty(0, dtype=np.int32)
        if any(token in text for token in self.added):
            parts = [p for p in self.special.split(text) if p]
            return np.concatenate([np.array([self.added[p]], dtype=np.int32) if p in self.added else self.encode(p) for p in parts])
        first, *words = text.split(" ")
        found = list(map(self.of_word.__getitem__, words))
        if None in found or first[-1:].isspace():
            return np.frombuffer(self._pieces(text), dtype=np.int32)
        return np.frombuffer(self._pieces(first) + b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray | None) -> str:
        if ids is None or not len(ids):
            return ""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.block[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


def encode_documents(docs: DataFrame, path: str | None = None, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` in place of the column ``text`` and, if ``decode`` is set,
    ``decoded``: the text that the ids stand for.

    ``path`` names the vocabulary file on the machine that builds the plan; its text (a few
    MB, whatever the data) is broadcast. Null and empty texts have no tokens and decode to the
    empty text. An added token's literal string in a text becomes that token. Columns of ``docs``
    that are named like the new ones are replaced.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"spec": file.read()})
    new = ["token_ids", *["decoded"] * decode]
    kept = [c for c in docs.columns if c not in (text, *new)]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept with the broadcast value, so one worker builds it once.
        if "codec" not in shared.value:
            shared.value["codec"] = Codec(shared.value["spec"])
        codec = shared.value["codec"]
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                ids = [codec.encode(t) for t in part.column(part.num_columns - 1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))]
                if decode:
                    columns.append(pa.array([codec.decode(i) for i in ids], type=pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=[*kept, *new])

    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] + [T.StructField("decoded", T.StringType())] * decode)
    return docs.mapInArrow(encode, schema)
