"""The hash tree of a dataset against one that is built node by node."""

import hashlib

import pytest

from pulseboard.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root int, path string, group string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root, and for each node the (left, right) hashes beside its way to the root."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for i, pair in enumerate(pairs):
            for k in below[2 * i]:
                paths[k].append(("", "".join(pair[1:])))
            for k in below[2 * i + 1] if len(pair) > 1 else []:
                paths[k].append((pair[0], ""))
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
        nodes = [sha("".join(pair)) for pair in pairs]
    return nodes[0], paths


def rows():
    """Made-up rows for the test: missing values, repeated rows, an empty and a long text, groups of one to 41 rows."""
    own = [(i, f"text {i}", "en", "web", i) for i in range(40)] + [(3, "text 3", "en", "web", 3)]
    own += [(None, "no id", None, None, None), (50, None, None, "a", 1), (51, "", "de", "a", 0), (52, "é漢" * 50_000, "Fr", "a", 9)]
    return own + [(i, "x", "éo", "b", 1) for i in range(60, 65)]


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_tree_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    own = {}
    for r in rows():
        own.setdefault(r[2], []).append(r)
    order = sorted(own, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees, want = {}, []
    for lang in order:
        own[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[lang] = tree([leaf(*r) for r in own[lang]])
    root, above = tree([trees[lang][0] for lang in order])
    for lang, upper in zip(order, above, strict=True):
        subroot, paths = trees[lang]
        want += [(r[0], lang, leaf(*r), subroot, root, path + upper) for r, path in zip(own[lang], paths, strict=True)]
    table = spark.createDataFrame([(*r, 1, "clash", "clash") for r in rows()], SCHEMA).repartition(3)
    found = manifest.manifest(table)
    got = [(r.doc_id, r.lang, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert found.where(manifest.folded("leaf") != found.root).count() == 0
    assert found.where(manifest.folded(manifest.row_hash("doc_id")) == found.root).count() == 0


def test_empty_and_single_datasets(spark):
    table = spark.createDataFrame([(1, "a", "en", "b", 1, 1, "", "")], SCHEMA)
    one = manifest.manifest(table).first()
    assert one.leaf == one.subroot == one.root == leaf(1, "a", "en", "b", 1) and one.path == []
    assert manifest.manifest(table.where("false")).count() == 0
