"""Phrase counts and scores against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from triplake.llm import phrases


def by_force(rows, least, reported):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        scored = []
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {
            q[i : i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= found[q[i : i + k]]
        }
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, odd_docs):
    rng = random.Random(11)
    words = ["New", "york", "é", "of", "the", "a", "a", "city\tof", "x" * 300]
    marks = [" ", "  ", ". ", ",", "\n", "\t", "!"]
    rows = [(rng.choice(["en", None, "und", "de"]), "".join(rng.choice(words) + rng.choices(marks, [9, 3, 1, 1, 1, 1, 1])[0] for _ in range(60))) for _ in range(90)]
    rows += [("en", "Once in a blue moon it was")] * 15 + [("fr", "only")] + [("en", r.text) for r in odd_docs.collect()]
    docs = spark.createDataFrame([(lang, text, 1, "s") for lang, text in rows], "lang string, text string, n long, phrase string")
    for least, reported in ((10, 2000), (3, 7)):
        got = phrases.collocations(docs, least, reported).collect()
        assert sorted(map(tuple, got)) == by_force(rows, least, reported)
        assert any(r.phrase == "once in a blue moon" for r in got)


@pytest.mark.parametrize("text", [None, "", "one two"])
def test_nothing_frequent_gives_no_rows(spark, no_docs, text):
    docs = no_docs.selectExpr("text", "shape AS lang")
    docs = docs.union(spark.createDataFrame([(text, None)], "text string, lang string")) if text else docs
    assert phrases.collocations(docs).count() == 0


def test_a_phrase_met_by_many_tasks_is_handed_on_once():
    everything = [np.full(8, 255, np.uint8)] * phrases.COUNTED
    batches = [pa.record_batch([["en"], [f"once in a blue moon it was. {i}"], [40 - i]], names=["lang", "text", "place"]) for i in range(30)]
    tallies = pa.Table.from_batches(phrases.count_edges(iter(batches), everything, buckets=1))
    assert tallies.num_rows == len(batches)
    counted = phrases.add_edges(tallies).to_pylist()
    shared = [r for r in counted if r["n"] == len(batches)]
    assert len(shared) == 7 and {r["place"] for r in shared} == {11}
    asked = pa.record_batch([["en"], ["once in a blue moon it was. 29"], [[r["name"] for r in shared]]], names=["lang", "text", "names"])
    written = [r["phrase"] for b in phrases.write_out(iter([asked]), everything) for r in b.to_pylist()]
    assert sorted(written) == ["a blue moon it was", "blue moon it was", "in a blue moon it", "it was", "moon it was", "once in a blue moon", "was"]
