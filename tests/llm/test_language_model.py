"""The language model: order, sums to one, and a gain over single words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from triplake.llm import language_model as lm


def test_probabilities_in_a_context_add_up_to_one():
    rng = random.Random(3)
    texts = [" ".join(f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(30)).encode() for _ in range(50)]
    tokens, lengths = lm.token_stream(texts)
    doc = np.repeat(np.arange(len(texts)), lengths)
    [(_, packed, _)] = lm.pack_tokens(tokens, doc, np.ones(len(texts), np.int64), 1)
    pairs = lm.Pairs.read(packed)
    history = []
    for _ in range(3):
        *_, (tables, above) = lm.seatings(pairs, history)
        sums = [np.bincount(pairs.context, n, 1 << lm.CLASS_BITS) for n in (pairs.count, tables)]
        history.append(lm.Totals(*sums, above.sum(), len(pairs.words), 0.6, 0.4, 5.0))
    bucket = lm.Bucket(pairs, history)
    for context in (*np.unique(pairs.context)[:5], 77):
        everything = np.arange(len(pairs.words) + 1)
        assert np.isclose(bucket.chances(everything, np.full(len(everything), context)).sum(), 1)


def test_word_order_and_contexts_matter(spark):
    rng = random.Random(6)
    follows = {f"w{i}": [f"w{(i * k + 1) % 200}" for k in (3, 5, 7)] for i in range(200)}
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(200)}"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        rows.append((i, " ".join(words)))
    mixed = rows[0][1].split()
    rng.shuffle(mixed)
    rows.append((1000, " ".join(mixed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score_texts(docs, F.expr("doc_id % 10 <> 0 AND doc_id < 1000")).collect()}
    assert np.isclose(got[0].base_score, got[1000].base_score) and got[0].score > got[1000].score + 20
    held_out = [r for i, r in got.items() if i % 10 == 0 and i < 1000]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
