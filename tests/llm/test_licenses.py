"""Licence notices are found whole, changed, and never in ordinary prose."""

from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigtally.llm import licenses


@pytest.fixture(scope="module")
def index():
    return licenses.Index(licenses.NOTICES + licenses.full_texts())


def test_every_notice_is_found_in_a_text(index):
    for name, text in licenses.NOTICES:
        size = len(licenses.WORD.findall(text))
        assert index.scan(f"Some words before. {text.upper()}.\nAnd after.") == [(name, 1.0, 3, size)]


def test_every_full_text_is_found_whole(index):
    for name, text in licenses.full_texts():
        size = len(licenses.WORD.findall(text.lower()))
        assert index.scan(f"Some words before.\n{text}\nAnd after.") == [(name, 1.0, 3, size)]


@pytest.mark.parametrize(
    ("name", "header"),
    [
        ("GPL-3.0", "Foo is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
        ("GPL-2.0", "This file is free software; you can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation."),
        ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
        ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ],
)
def test_headers_of_source_files(index, name, header):
    assert [x[0] for x in index.scan(f"# Copyright (C) 2020 A. Author\n# {header}\nimport os")] == [name]


def test_changed_notices(index):
    """A changed, a missing and an added word, made up for the test."""
    notice = "Permission is hereby granted free of charge to any body obtaining a copy of this said software and associated files"
    ((name, coverage, start, _),) = index.scan("x y " + notice)
    assert name == "MIT" and start == 2 and coverage == pytest.approx(18 / 20)


def test_alignment_equals_a_full_table():
    """Without a limiting band, the matches are the longest common subsequence."""
    rng = np.random.default_rng(2)
    for _ in range(100):
        a, b = rng.integers(1, 5, rng.integers(1, 9)), rng.integers(1, 5, rng.integers(1, 8))

        @cache
        def common(i, j, a=a, b=b):
            if i == len(a) or j == len(b):
                return 0
            return max(common(i + 1, j), common(i, j + 1), (a[i] == b[j]) + common(i + 1, j + 1))

        matched, start, end = licenses.align(a, b, 0)
        assert matched == common(0, 0)
        assert matched == 0 or matched <= end - start <= len(b)


def test_odd_rows(spark):
    texts = [None, "", "licensed under the", "word " * 50_000 + "Licensed under CC BY 4.0. Licensed under CC BY 4.0"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(licenses.notices(F.col("text")).alias("n")).collect()
    assert [[(x.license, x.word, x.words) for x in r.n] for r in found] == [[], [], [], [("CC-BY-4.0", 50_000, 6), ("CC-BY-4.0", 50_006, 6)]]
    assert spark.createDataFrame([], "text string").select(licenses.notices(F.col("text"))).collect() == []
