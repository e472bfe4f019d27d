"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from odd_rows import DOCUMENTS
from rxspark.llm import manifest
from rxspark.sources.tables import read_table

sha = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The top over ``nodes`` and, for each, its siblings on the way."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, node in enumerate(at):
            first = node // 16 * 16
            paths[k] += "".join(nodes[i] for i in range(first, min(first + 16, len(nodes))) if i != node)
        at = [node // 16 for node in at]
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    """``(doc_id, leaf, subroot, root, proof_sha256, whether lower-casing the text changes nothing)`` for all rows."""
    leaf = lambda r, text: sha(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id, leaf(r, r.text), r))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([x[2] for x in sorted(sources[s], key=lambda x: (x[0], x[1] or 0, x[2]))]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    for s, rest in zip(order, above):
        for (_, doc_id, digest, r), path in zip(sorted(sources[s], key=lambda x: (x[0], x[1] or 0, x[2])), trees[s][1]):
            lower = r.text and "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text)
            yield doc_id, digest, trees[s][0], root, sha(path, rest), lower == r.text


@pytest.mark.parametrize("which", ["small", "odd"])
def test_document_proofs(spark, request, which):
    import zlib
    folder = request.getfixturevalue(which)
    want = sorted((*w[:5], w[5] or zlib.crc32(str(w[0]).encode()) % 5 > 0) for w in expected(read_table(spark, folder, "documents").collect()))
    got = manifest.document_proofs(spark, folder).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == want
    assert all(r.verified == (r.folded_root == r.root) for r in got) and {r.verified for r in got} == {True, False}


def leaves_of(rows):
    return rows.select("source", "doc_id", manifest.leaf_digest(*[F.col(c) for c in manifest.FIELDS]).alias("leaf"))


def test_proofs_of_some_leaves_of_odd_rows(docs, spark, monkeypatch):
    """Parts of one run each, so that most nodes are fetched; ids are null or repeated."""
    monkeypatch.setattr(manifest, "PART", 16)
    rows = docs.unionByName(spark.createDataFrame([(100 + k, "Text", None, "s0", k) for k in range(300)], DOCUMENTS))
    built = manifest.build_manifest(leaves_of(rows))
    some = manifest.prove(built, built.leaves.where("doc_id % 7 = 3 or doc_id is null"))
    got = some.select("doc_id", "leaf", "subroot", "root", F.concat_ws("", "proof.siblings").alias("path"),
                      manifest.follow(F.col("leaf"), F.col("proof")).alias("found")).collect()
    want = [w[:5] for w in expected(rows.collect()) if w[0] is None or w[0] % 7 == 3]
    key = lambda w: (str(w[0]), *w[1:])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, sha(r.path)) for r in got), key=key) == sorted(want, key=key)
    assert all(r.found == r.root for r in got)


def test_one_leaf_and_none(spark, nothing):
    one = spark.createDataFrame([(1, "x", None, None, 1)], DOCUMENTS)
    built = manifest.build_manifest(leaves_of(one))
    r = manifest.prove(built, built.leaves).first()
    assert r.proof == [] and r.leaf == r.subroot == r.root
    built = manifest.build_manifest(leaves_of(nothing))
    assert manifest.prove(built, built.leaves).count() == 0
