"""The stages of the corpus pipeline on repeated and missing ids."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays(spark):
    copied, unique, unnamed = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, copied), (7, copied), (7, unique), (3, unnamed), (3, unnamed), (None, unnamed), (None, "alone"), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    expected = [(1, copied), (7, unique), (3, unnamed), (None, "alone"), (None, None), (9, "")]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
