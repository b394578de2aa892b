"""Removed passages against a plain list of all windows."""

from __future__ import annotations

import random
import re

import pytest

from triplake.llm import repeats


def by_force(rows, window):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        out.append((doc_id, len(words), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [1000, 2])
@pytest.mark.parametrize("window,anchor", [(20, 8), (6, 2)])
def test_removed_windows_equal_a_plain_list(spark, odd_docs, most, window, anchor):
    rng = random.Random(window)
    made = [[f"w{rng.randrange(500)}" for _ in range(40)] for _ in range(4)] + [["la"] * 50, ["a", "b"] * 30]
    rows = [(r.doc_id, r.text) for r in odd_docs.distinct().collect()]
    for i in range(100, 160):
        words = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choice(made)
            a = rng.randrange(len(passage))
            words += [f"n{rng.randrange(50)}" for _ in range(rng.randrange(12))] + passage[a : a + rng.randrange(5, 50)]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, words string, start int")
    got = repeats.without_repeats(docs, window, anchor, most).collect()
    assert sorted(map(tuple, got), key=str) == by_force(rows, window)


def test_repeated_rows_share_one_result(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept) for r in got) == [(1, text), (1, text), (2, "")]


def test_empty_table_gives_no_rows(spark, no_docs):
    assert repeats.without_repeats(no_docs).count() == 0


def test_automaton_tells_where_a_run_first_ended():
    held = repeats.SuffixAutomaton()
    held.add(0, "a b c b c d".split())
    held.add(1, "b c d e".split())
    assert list(held.first_places("x b c d e a b".split(), 2)) == [None, None, (0, 2), (0, 5), (1, 3), None, (0, 1)]
