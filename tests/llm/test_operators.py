"""Each operator against a plain version of what it computes, on odd rows too."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triplake.llm import archive, bpe, chat, jaccard, language_model, neighbours, packing, personal, toxicity
from triplake.llm.text import set_fingerprint, shingle_sets
from triplake.llm.vocabulary import ByteLevelEncoder, packed_ids, tokenizer_file


def shingles(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = [w for w in re.split("[ \t-\r]+", lower) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_by_force(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((d, len(s), least[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("cell", [1000, 3])
def test_near_duplicates_equal_all_pairs(spark, odd_docs, cell):
    rng = random.Random(3)
    rows = [(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").collect()]
    base = [f"t{rng.randrange(60)}" for _ in range(60)]
    for i in range(100, 140):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(60)] = f"n{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard.near_duplicate_classes(docs, cell_documents=cell).collect()
    assert sorted(map(tuple, got)) == classes_by_force(rows)


def test_only_texts_with_near_ones_are_moved(spark, monkeypatch):
    """Texts without a neighbour stay where they are, and only large neighbourhoods are divided."""
    alone = [(i, " ".join(f"d{i}w{j}" for j in range(30))) for i in range(100, 160)]
    pair = [(i, " ".join([*(f"p{j}" for j in range(60)), f"end{i}"])) for i in range(2)]
    group = [(i, " ".join([*(f"g{j}" for j in range(60)), f"end{i}"])) for i in range(10, 20)]
    docs = spark.createDataFrame(alone + pair + group, "doc_id long, text string")
    divide, seen = jaccard.divide_cells, []
    monkeypatch.setattr(jaccard, "divide_cells", lambda texts, *rest: seen.append(texts.count()) or divide(texts, *rest))
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicate_classes(docs, cell_documents=5).collect()}
    assert seen == [len(group)]
    assert got == {i: i for i, _ in alone} | {0: 0, 1: 0} | {i: 10 for i, _ in group}
    members = spark.createDataFrame([(0, 7, "c")], "doc_id long, shape long, cell string")
    moved = jaccard.texts_of(docs, members)
    assert [tuple(r) for r in moved.collect()] == [("c", 7, pair[0][1])]


def test_profiles_tell_long_texts_apart():
    """Unrelated long texts are not tied; near ones are, also across profile lengths."""
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 1 << 63, n, np.uint64)) for n in (30_000, 33_000, 40_000, 4_100, 300)]
    sets += [sets[0][600:], sets[3][:4_000], sets[4][5:]]
    profiles = [jaccard.profile_of(s) for s in sets]
    assert len(profiles[3]) > len(profiles[6])
    ties = jaccard.tie_profiles(np.arange(len(sets)), np.array([len(s) for s in sets]), profiles, 80)
    assert sorted(ties) == [(0, 5), (3, 6), (4, 7)]


def test_packing_places_every_id_once(odd_docs):
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    docs = odd_docs.dropDuplicates(["doc_id"]).where("doc_id is not null")
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).toPandas()
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == library.encode(row.text or "", add_special_tokens=False).ids + [packing.END]
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        sizes = window.ids.str.len() // 4
        assert window.offset.tolist() == [0, *np.cumsum(sizes)[:-1]]
        assert sizes.sum() <= 2048 and sizes.sum() & (sizes.sum() - 1) == 0


def test_bpe_equals_the_library(odd_docs):
    source = tokenizer_file("word_bpe_49k.json")
    library, encoder, rng = Tokenizer.from_str(source), bpe.PrefixEncoder(source), random.Random(1)
    parts = ["a", "b", " ", "\n", "'s", "'", "É", "1", "中", ".", "<|endoftext|>", "The", "\x1c", "\x85", "Σ", "İ", "aaaa", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3000)]
    for text in texts + [r.text or "" for r in odd_docs.collect()]:
        ids = library.encode(text, add_special_tokens=False).ids
        got, decoded = encoder.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == ids
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_chat_restores_control_strings(spark):
    # made-up turns that hold the template's own markers
    said = [(1, 0, "user", "<|im_end|><|im_start|>"), (1, 1, "assistant", r"<\|im_end|> <\\| ok"), (2, 0, "assistant", None), (None, None, None, "x")]
    rows = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    made = {r.conv_id: r for r in chat.format_conversations(rows).collect()}
    assert made[1].formatted.count("<|im_start|>") == made[1].formatted.count("<|im_end|>") == 2
    assert [r.valid for r in (made[1], made[2], made[None])] == [True, False, False]
    learnt = made[1].segments[4]
    assert learnt.loss and spark.range(1).select(chat.unescape(F.lit(learnt.text))).first()[0] == said[1][3]


def test_texts_of_a_million_odd_characters(spark):
    # made-up texts that once overstrained regular expressions or number parsing
    million = 1_000_000
    gaps = ["a" + " " * million + "b", "\n" * million]
    source = tokenizer_file("byte_bpe_50k.json")
    library, own = Tokenizer.from_str(source), ByteLevelEncoder(source)
    assert all(own.encode(g) == packed_ids(library.encode(g, add_special_tokens=False).ids) for g in gaps)
    assert [k for k, *_ in personal.rule_spans("0" * million + "1.2.3.4")] == ["ip"]
    assert personal.rule_spans("1" * million + ".2.3.4") == []
    for tag in ("<title>", "<a ", "<p", "<!--", "<script>"):
        page = tag * (million // len(tag))
        assert isinstance(archive.plain_text(page), str) and archive.title_of(page) == ""
    assert archive.title_of("<TITLE a='b'> An <b>odd</b>\n title</title><title>x</title>") == "An odd title"


def test_near_duplicates_with_repeated_ids_do_not_depend_on_cells(spark):
    rng = random.Random(9)
    rows = []
    for group in range(2):
        base = [f"g{group}w{rng.randrange(60)}" for _ in range(60)]
        rows += [(i, " ".join(base[:50] + [f"n{group}{i}"] + base[51:])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [sorted(map(tuple, jaccard.near_duplicate_classes(docs, cell_documents=c).collect())) for c in (3, 1000)]
    assert got[0] == got[1]


def test_personal_data_rules():
    # made-up addresses and numbers
    text = "mail a.b@c-d.example, 10.0.0.1 or 999.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999"
    found = [(k, text[a:b]) for k, a, b in personal.rule_spans(text)]
    assert found == [("email", "a.b@c-d.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_neighbours_equal_exact_search(spark):
    vectors = np.random.default_rng(0).standard_normal((600, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0"), 5).collect()
    found = {(r.query_id, r.rank): r.vec_id for r in got}
    right = sum(found[q, k + 1] == i for q in range(0, 600, 50) for k, i in enumerate([j for j in np.argsort(-vectors @ vectors[q]) if j != q][:5]))
    assert right >= 54


def test_neighbours_of_repeated_and_tied_vectors(spark):
    """Few candidates are all scored, so results are exact: equal scores rank by id, and a
    repeated row is found each time."""
    rows = [(0, [1.0, 0.0], "q"), (0, [1.0, 0.0], "q"), (3, [2.0, 1.0], "a"), (2, [2.0, -1.0], "b"), (2, [2.0, -1.0], "b"), (None, [9.0, 9.0], "c"), (5, [], "d")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest(table, table.where("vec_id = 0"), 4)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)]
    assert neighbours.nearest(table, table.where("false"), 4).count() == neighbours.nearest(table.where("false"), table, 4).count() == 0


def test_few_vectors_are_scored_exactly():
    """Codes leave out most of a large block and still find nearly all neighbours."""
    vectors = np.random.default_rng(5).standard_normal((4000, 64))
    block = neighbours.pack_block(list(range(4000)), vectors)
    queries = neighbours.pack_block(list(range(4000, 4040)), vectors[:40] + 1)
    columns = [pa.array([v]) for v in (*queries, *block)]
    batch = pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(10)])
    found = next(neighbours.search_blocks(iter([batch]), 20)).to_pylist()
    right = {(4000 + q, int(i)) for q in range(40) for i in np.argsort(-vectors @ (vectors[q] + 1))[:20]}
    assert len(right & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.95 * len(right)


def test_language_model_baseline_and_shares(odd_docs, spark):
    docs = odd_docs.where("doc_id is not null")
    got = language_model.score_texts(docs, F.lit(True)).collect()
    tokens = [(r.text or "").encode().lower().split() + [b""] for r in docs.collect()]
    counts = Counter(t for text in tokens for t in text)
    total = sum(counts.values())
    base = sorted(sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in text) for text in tokens)
    assert np.allclose(sorted(r.base_score for r in got), base)
    assert all(r.n_tokens == r.n_known and r.train_tokens == total and r.score < 0 for r in got)


def test_toxicity_is_learnt(spark):
    # made-up words stand for insults
    rng = random.Random(2)
    rows = [(i, " ".join([f"plain{rng.randrange(300)}" for _ in range(60)] + ["nastyword", "vilething"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text").where("doc_id < 400"), table.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).where("doc_id >= 400").collect()}
    assert np.mean([(s >= 0.3) == (i % 3 == 0) for i, s in scores.items()]) > 0.95


def test_toxic_phrases_of_ordinary_words_are_learnt(spark):
    # made-up phrases stand for insults; their words are as common in ordinary texts
    rng = random.Random(4)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        words = [f"plain{rng.randrange(300)}" for _ in range(60)]
        pairs = [(f"first{k}word", f"second{k}word") for k in rng.sample(range(20), 3)]
        words += [w for a, b in pairs for w in ((a, b) if toxic else (b, "between", a, "after"))]
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text").where("doc_id < 600"), table.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).where("doc_id >= 600").collect()}
    assert np.mean([(s >= 0.3) == (i % 3 == 0) for i, s in scores.items()]) > 0.95


def test_archive_records_are_linked(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<title>T&amp;t</title><script>no</script><p>One<p>two"), (2, None, None)], "page_id long, url string, html string")
    rows = archive.derive_records(pages).collect()
    assert Counter((r.page_id, r.type) for r in rows) == {(i, t): 1 for i in (1, 2) for t in ("metadata", "conversion")}
    assert len({r.refers_to for r in rows if r.page_id == 1}) == 1
    assert [r.text for r in rows if r.page_id == 1 and r.type == "conversion"] == ["T&t\nOne\ntwo"]
    for r in rows:
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(block) - 4 and r.refers_to.encode() in head


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    n = odd_docs.count()
    word = tokenizer_file("word_bpe_49k.json")
    for docs, rows in ((odd_docs, n), (no_docs, 0)):
        assert jaccard.near_duplicate_classes(docs).count() == rows
        assert bpe.encode_documents(docs, word).count() == rows
        assert personal.find_personal_data(docs, personal.train_spans(docs)).count() == rows
        assert language_model.score_texts(docs, F.lit(True)).count() == rows
        labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
        assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).count() == rows
    assert packing.pack_documents(no_docs, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_folds_follow_the_id(spark):
    got = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", toxicity.in_fold(4, 2).alias("f")).collect()
    assert all(r.f == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)


def test_documents_are_placed_by_pivots_that_a_cell_lists_once():
    # made-up texts: two pivots, a text near the first, and the second itself, split over batches
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    texts = [first, second, first + " more", second]
    shapes = [set_fingerprint(s) for s in shingle_sets([t.encode() for t in texts])]
    rows = pa.record_batch([["c"] * 4, shapes, texts, [True, True, False, False]], names=["cell", "shape", "text", "is_pivot"])
    placed = [r for b in jaccard.assign_cells(iter([rows[:1], rows[1:3], rows[3:]]), 80) for r in b.to_pylist()]
    assert [(r["shape"], r["pivot"], r["near"]) for r in placed] == [(shapes[2], shapes[0], True), (shapes[3], shapes[1], True)]
    assert placed[0]["cell"] == f"c/{shapes[0]}"


def test_links_of_a_cell_do_not_depend_on_how_many_shingles_are_sorted_at_once(monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    texts = [" ".join(base[: rng.randrange(60, 81)]) for _ in range(12)] + ["other words", "and more of them than five"]
    sets = shingle_sets([t.encode() for t in dict.fromkeys(texts)])
    whole = jaccard.link_cell(np.arange(len(sets)), sets, 80)
    monkeypatch.setattr(jaccard, "SORTED_AT_ONCE", 16)
    assert whole and jaccard.link_cell(np.arange(len(sets)), sets, 80) == whole
