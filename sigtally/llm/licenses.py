"""Finding licence notices, standard headers and full licence texts in texts. All three are
called notices below.

Every notice is winnowed: of each few neighbouring word triples, the one that hashes
lowest becomes a fingerprint. An inverted index from fingerprints to notices picks
candidates in a text. Each is then aligned with the text near the fingerprint, within a
band around its diagonal, which tolerates changed, added and missing words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
#: Words in a fingerprint, and fingerprints in a winnowing window: six equal words in a row are always found.
GRAM, WINDOW = 3, 4
#: How far an alignment may drift from its diagonal, in words.
BAND = 8
#: The least share of a notice's words that must be found.
COVERAGE = 0.8
#: The share of a notice's fingerprints that must lie within a band before it is aligned. If a fifth
#: of the words changed, about two fifths would still be there. Short notices need one.
SUPPORT = 0.1


def _gnu_headers(name: str, title: str, version: str) -> Iterator[tuple[str, str]]:
    """The header that goes into source files: its first sentence, and all of it. It names a version
    and later ones, or one version only, before or after the title."""
    free = "This program is free software: you can redistribute it and/or modify it under the terms of"
    by = "as published by the Free Software Foundation"
    rest = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details. You should have received a copy of the "
        f"{title} along with this program. If not, see <https://www.gnu.org/licenses/>"
    )
    for first in (
        f"{free} the {title} {by}, either version {version} of the License, or (at your option) any later version",
        f"{free} the {title} version {version} {by}",
        f"{free} version {version} of the {title} {by}",
    ):
        yield name, first
        yield name, f"{first}. {rest}"


#: Notices by SPDX identifier, as licensors commonly write them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    *_gnu_headers("GPL-2.0", "GNU General Public License", "2"),
    *_gnu_headers("GPL-3.0", "GNU General Public License", "3"),
    *_gnu_headers("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_headers("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_headers("AGPL-3.0", "GNU Affero General Public License", "3"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies "
        "this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available "
        "at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to "
        "the public domain worldwide. This software is distributed without any warranty",
    ),
)


def full_texts() -> tuple[tuple[str, str], ...]:
    """The licence texts that come with this package, by SPDX identifier."""
    found = sorted((f for f in files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return tuple((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in found)


def _mixed(codes: np.ndarray) -> np.ndarray:
    """An order of fingerprints that has nothing to do with the words' own order."""
    with np.errstate(over="ignore"):
        x = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))


class Index:
    """Notices as word numbers, and the fingerprints that lead to them."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in notices]
        words = [WORD.findall(text.lower()) for _, text in notices]
        self.numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
        self.notices = [np.array([self.numbers[w] for w in ws]) for ws in words]
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for n, notice in enumerate(self.notices):
            codes = self.grams(notice)
            order = _mixed(codes)
            # A notice with fewer triples than a window has one window.
            for start in range(max(1, len(codes) - WINDOW + 1)):
                at = start + int(order[start : start + WINDOW].argmin()) if len(codes) else None
                if at is not None and (n, at) not in self.postings[int(codes[at])]:
                    self.postings[int(codes[at])].append((n, at))
        self.fingerprints = np.array(sorted(self.postings), dtype=np.int64)
        sizes = Counter(n for places in self.postings.values() for n, _ in places)
        self.support = [math.ceil(SUPPORT * sizes[n]) for n in range(len(self.notices))]

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """Codes of all word triples; one with a word that no notice has is 0."""
        if len(numbers) < GRAM:
            return np.empty(0, dtype=np.int64)
        base, parts = len(self.numbers) + 1, [numbers[i : len(numbers) - GRAM + 1 + i].astype(np.int64) for i in range(GRAM)]
        codes = parts[0]
        for part in parts[1:]:
            codes = codes * base + part
        return np.where(np.minimum.reduce(parts) > 0, codes, 0)

    def supported(self, n: int, begins: list[int]) -> list[int]:
        """Those of the places where notice ``n`` may begin that enough fingerprints lie near to."""
        if self.support[n] <= 1:
            return sorted(set(begins))
        if len(begins) < self.support[n]:
            return []
        order = np.sort(np.array(begins))
        near = np.searchsorted(order, order + BAND, "right") - np.searchsorted(order, order - BAND, "left")
        return np.unique(order[near >= self.support[n]]).tolist()

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, first word and number of words of each notice in a text.
        Of notices that overlap, the one with the most matching words stays."""
        words = WORD.findall(text.lower()) if text else []
        numbers = np.fromiter((self.numbers.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        codes = self.grams(numbers)
        known = np.nonzero(codes)[0]
        first, after = (np.searchsorted(self.fingerprints, codes[known], side) for side in ("left", "right"))
        hits = known[after > first]
        diagonals = defaultdict(list)
        for at in hits.tolist():
            for n, place in self.postings[int(codes[at])]:
                diagonals[n].append(at - place)
        found, last = [], {}
        for n, begin in ((n, begin) for n, all_begins in diagonals.items() for begin in self.supported(n, all_begins)):
            if n in last and begin - last[n] <= BAND // 2:
                continue  # the alignment from the diagonal before reaches this one
            last[n] = begin
            matched, start, end = align(self.notices[n], numbers, begin)
            if matched >= COVERAGE * len(self.notices[n]):
                found.append((matched, matched / len(self.notices[n]), start, end, self.names[n]))
        kept: list[tuple[str, float, int, int]] = []
        for _, coverage, start, end, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            if all(end <= a or start >= a + size for _, _, a, size in kept):
                kept.append((name, coverage, start, end - start))
        return sorted(kept, key=lambda x: x[2])


def align(notice: np.ndarray, text: np.ndarray, begin: int) -> tuple[int, int, int]:
    """The most notice words that match text words in order, if word i of the notice may lie
    up to ``BAND`` words from text word ``begin`` + i; and the span of the text that they
    take. Of equal alignments, the one that starts nearest to ``begin`` wins, then the shortest."""
    # best[d]: matches, minus the start's distance, start and minus the end of the best alignment
    # that ends at or before offset d.
    width = 2 * BAND + 1
    none = (0, 0, 0, 0)
    best = [none] * width
    for i, word in enumerate(notice.tolist()):
        following, so_far = [], none
        for d in range(width):
            at = begin + i + d - BAND
            # The previous notice word ended before this text word: offset d or less.
            options = [best[d + 1] if d + 1 < width else none, so_far]
            if 0 <= at < len(text) and text[at] == word:
                matches, near, start, _ = best[d]
                options.append((matches + 1, *((near, start) if matches else (-abs(at - begin), at)), -(at + 1)))
            so_far = max(options)
            following.append(so_far)
        best = following
    matched, _, start, end = max(best)
    return matched, start, -end


def notices(text: Column, templates: tuple[tuple[str, str], ...] | None = None) -> Column:
    """Array of ``license``, ``coverage`` (share of the notice's words), ``word`` and
    ``words`` (the span) for each notice found in a text. Null and empty texts have none.
    ``templates`` are ``NOTICES`` and the full licence texts if not given."""
    index = Index(NOTICES + full_texts() if templates is None else templates)

    def batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"license": a, "coverage": b, "word": c, "words": d} for a, b, c, d in index.scan(t)] for t in texts], dtype=object)

    batch.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    kind = "array<struct<license: string, coverage: double, word: int, words: int>>"
    return F.pandas_udf(batch, kind).asNondeterministic()(text)
