"""Small tables with nulls, empty and repeated rows, and clashing extra columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, shape string, root string, bucket int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    long = " ".join(rng.choices(words, k=3000))
    near = long.replace("w7 ", "changed ")
    texts = ["", None, "one", "one", "A  b\n\n\tc", long, near, long, "é ü 中文 \U0001f600 end", "x" * 50_000, " \n "]
    rows = [(i, t, "s", "r", 1) for i, t in enumerate(texts)]
    rows += [(None, "no id at all", "s", "r", 1), rows[5]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
