"""Exact copies, similar texts and repeated strings against brute force over small odd rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from rxspark.llm import repeats
from rxspark.llm.components import connected_components
from rxspark.llm.exact_dedup import drop_exact_copies, exact_copies
from rxspark.llm.jaccard_join import drop_similar, similar_documents
from rxspark.llm.repeats import remove_repeats
from rxspark.sources.tables import read_table

sha = lambda data: hashlib.sha256(data).hexdigest()


def top(ids, pick):
    known = [i for i in ids if i is not None]
    return pick(known) if known else None


@pytest.fixture(scope="module", params=["odd rows", "small table", "odd table"])
def rows(request, docs, spark, small, odd):
    return {"odd rows": docs, "small table": read_table(spark, small, "documents"),
            "odd table": read_table(spark, odd, "documents")}[request.param]


def test_exact_copies(rows):
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r.text or ""].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep, left = top(ids, max), True
        for i in ids:
            want[i, keep, len(ids), left and i == keep, sha(text.encode())] += 1
            left = left and i != keep
    assert Counter(tuple(r) for r in exact_copies(rows).collect()) == want
    kept = drop_exact_copies(rows)
    assert kept.columns == rows.columns
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter((top(i, max), t) for t, i in groups.items())


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(rows):
    found = rows.collect()
    sets = [shingles(r.text) for r in found]
    links, parent = Counter(), list(range(len(sets)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    holders = defaultdict(list)
    for k, own in enumerate(sets):
        for other, both in Counter(j for s in own for j in holders[s]).items():
            if both >= 0.8 * len(own | sets[other]):
                links.update([k, other])
                parent[max(root(k), root(other))] = min(root(k), root(other))
        for s in own:
            holders[s].append(k)
    members = defaultdict(list)
    for k, r in enumerate(found):
        members[root(k)].append(r.doc_id)
    want = Counter((r.doc_id, top(members[root(k)], min), links[k]) for k, r in enumerate(found))
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in similar_documents(rows).collect()) == want
    kept = drop_similar(rows)
    assert kept.columns == rows.columns and kept.count() == len(members)


@pytest.mark.parametrize("wide, piece", [(repeats.WIDE, repeats.SLICE), (1, 1000)])
def test_repeated_strings(rows, wide, piece, monkeypatch):
    monkeypatch.setattr(repeats, "WIDE", wide)
    monkeypatch.setattr(repeats, "SLICE", piece)
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows.collect()]
    seen = Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    want = Counter()
    for doc_id, text in texts:
        runs = []
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                if runs and k <= runs[-1][1]:
                    runs[-1] = (runs[-1][0], k + 200)
                else:
                    runs.append((k, k + 200))
        gone = {k for a, b in runs for k in range(a, b)}
        want[doc_id, len(text), tuple(runs), bytes(b for k, b in enumerate(text) if k not in gone)] += 1
    got = remove_repeats(rows).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(tuple(s) for s in r.removed), bytes(r.kept)) for r in got) == want


def test_common_passage_is_not_gathered_in_one_task(spark, monkeypatch):
    """A passage in many different surroundings: no task may get all the stretches around its anchors."""
    from odd_rows import DOCUMENTS, prose
    monkeypatch.setattr(repeats, "WIDE", 50)
    gathered, compare = [], repeats.windows_within_tasks

    def watched(texts, stretches):
        gathered.append(stretches)
        return compare(texts, stretches)

    monkeypatch.setattr(repeats, "windows_within_tasks", watched)
    passage = prose(1, 60)
    rows = [(k, f"{prose(100 + k, 40)} {passage} {prose(900 + k, 40)}", None, None, None) for k in range(300)]
    got = remove_repeats(spark.createDataFrame(rows + rows[:1] * 200, DOCUMENTS)).collect()
    assert len(got) == 500 and all(passage.encode() not in bytes(r.kept) for r in got)
    assert all(r["count"] <= 50 for r in gathered[0].groupBy("bucket").count().collect())


@pytest.mark.parametrize("job", [exact_copies, drop_exact_copies, similar_documents, drop_similar, remove_repeats])
def test_empty_table(nothing, job):
    assert job(nothing).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 200 + k) for k in range(50)] + [(7, 7), (200, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in [100, *range(200, 250)]}


def test_near_copies_in_a_large_group(spark):
    """More similar texts than fit one block, each with one word of its own."""
    from odd_rows import DOCUMENTS, prose
    words = prose(9, 60).split(" ")
    rows = [(k, " ".join([*words, f"own{k}"]), None, None, None) for k in range(700)]
    got = similar_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 699)} and len(got) == 700


def test_long_texts_are_sampled_in_bounded_memory():
    """50 MB of text, of which a stretch stands twice."""
    import tracemalloc

    import numpy as np
    import pyarrow as pa
    data = np.random.default_rng(1).integers(97, 123, 50_000_000).astype(np.uint8)
    data[40_000_000:40_010_000] = data[5_000_000:5_010_000]
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([data.tobytes().decode()])], ["text_key", "text"])
    tracemalloc.start()
    places = {}
    for part in repeats.sampled([batch]):
        for at, bucket in zip(part["at"].to_pylist(), part["bucket"].to_pylist()):
            places.setdefault(bucket, set()).add(at)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    twice = sorted(min(p) for p in places.values() if len(p) > 1)
    assert 5_000_000 <= twice[0] < 5_000_200 and 5_009_800 < twice[-1] < 5_010_000
    assert peak < 500_000_000
