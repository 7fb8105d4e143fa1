"""The manifest's digests and witnesses against a tree built in one list. Texts are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def build(nodes):
    """Root and, per node, its siblings before and after it on every level."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for start in runs:
            run = nodes[start:start + 8]
            for k in range(len(run)):
                for leaf in members[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, members = [h("".join(nodes[a:a + 8])) for a in runs], [sum(members[a:a + 8], []) for a in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [(1,), (3, 1), (8, 9), (4096, 2), (4097, 70, 1, 1, 1, 1, 1, 1, 1, 5)])
def test_witnesses_equal_those_of_one_list(docs, sizes):
    names = [None, "", "A", "a", "b", "ß", "漢", "漢字", "😀", "😁"]
    rows = [(7 * k % 10_007, None if k % 5 == 3 else f"Text {k}", names[g], "web") for g, n in enumerate(sizes) for k in range(n)]
    found = manifest.witnessed(docs(rows), manifest.digest_of("doc_id", "source", "lang", "text"), carry={"n": F.length("text")})
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = [sorted((r for r in rows if r[2] == name), key=lambda r: r[0]) for name in names[:len(sizes)]]
    leaves = [[h("".join(map(encode, (r[0], r[3], r[2], r[1])))) for r in group] for group in groups]
    built = [build(group) for group in leaves]
    root, tops = build([subroot for subroot, _ in built])
    expected = {(r[2], r[0]): (leaf, subroot, root, [*path, *top], r[1] and len(r[1])) for group, own, (subroot, paths), top in
                zip(groups, leaves, built, tops) for r, leaf, path in zip(group, own, paths)}
    got = {(r.lang, r.doc_id): (r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness], r.n) for r in found.collect()}
    assert got == expected
    assert found.where(manifest.folded("leaf", "witness") != F.col("root")).count() == 0


def test_repeated_and_empty_rows(docs):
    rows = [(1, "same"), (1, "same"), (None, "no id"), (2, None), (3, "x" * 500_000)]
    found = manifest.witnessed(docs(rows), manifest.digest_of("doc_id", "text")).collect()
    digests = [h("-5:no id"), h("1:14:same"), h("1:14:same"), h("1:2-"), h("1:3500000:" + "x" * 500_000)]
    assert {r.root for r in found} == {h("".join(digests))} and sorted(r.leaf for r in found) == sorted(digests)
    assert manifest.witnessed(docs([]), manifest.digest_of("text")).count() == 0
