"""Proofs against a plain Merkle tree over the same rows."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from triplake.llm import manifest

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    shown = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in shown))


def climb(nodes):
    """A tree's root, and for each of its leaves the siblings by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(a, min(a + 16, len(nodes)))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                around = [nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]
                for m in members[i]:
                    paths[m].append(around)
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def by_force(rows, found):
    groups = {}
    for row in rows:
        groups.setdefault((row.source is not None, (row.source or "").encode()), []).append(row)
    trees = []
    for key in sorted(groups):
        members = sorted(groups[key], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees.append((members, *climb([leaf(r, r.text) for r in members])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    out = []
    for (members, subroot, paths), top in zip(trees, tops):
        for row, path in zip(members, paths):
            node = leaf(row, found(row))
            for before, after in path + top:
                node = sha("".join(before) + node + "".join(after))
            proof = sha("".join("".join(b) + "".join(a) for b, a in path + top))
            out.append((row.doc_id, leaf(row, row.text), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def lowered(row):
    drawn = row.text is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    return row.text.translate({i: i + 32 for i in range(65, 91)}) if drawn else row.text


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    rows = [(i, f"Text {i % 50} Ä", "en", "large", i, "x", "y") for i in range(4500)]
    rows += [(i, None if i % 3 else "", None, f"s{i % 40}", None, "x", "y") for i in range(9000, 9100)]
    rows += [(7, "Same", "de", None, 4, "x", "y")] * 2 + [(None, "No id", "de", "é", 5, "x", "y")]
    spark.createDataFrame(rows, FIELDS).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.dataset_manifest(spark, str(tmp_path)).collect()
    expected = by_force(spark.read.parquet(f"{tmp_path}/documents.parquet").collect(), lowered)
    assert sorted(map(tuple, got), key=str) == expected
    assert {r.verified for r in got if r.doc_id == 0} == {zlib.crc32(b"0") % 5 != 0}


def test_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, "x", "y")], FIELDS)
    [row] = manifest.document_proofs(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha("")


def test_empty_table_has_no_proofs(spark):
    assert manifest.document_proofs(spark.createDataFrame([], FIELDS)).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_addresses_fill_a_subtree_without_gaps(levels):
    used = np.concatenate([manifest.address(levels, d, np.arange(manifest.FAN**d)) for d in range(levels)])
    assert sorted(used.tolist()) == list(range(len(used)))
