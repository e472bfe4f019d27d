"""Documents that share most of their word five-grams, by a chosen-path similarity join.

Each text is its set of five-word shingles, embedded as a fixed number of min-hash tokens. The
join splits the documents again and again: a node of the tree picks a few token places at random,
and documents with equal tokens there go on together. Similar sets are likely to stay together
somewhere; small buckets are compared directly, and the whole split is repeated with other random
choices until the target recall. What looks similar there is grouped, and inside
each group all pairs are verified on the full shingle sets.

Texts with equal shingle sets are joined as one. Pairs are never written out: tasks compare blocks
of bounded size and return counts and spanning links only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm.buffers import distinct, owners, text_blocks, whole_groups, words_of
from rxspark.llm.components import connected_components
from rxspark.llm.store import keep_rows, saved, text_digest
from rxspark.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
TOKENS = 64
DEPTH = 4
SMALL_BUCKET = 32
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 20
TARGET_RECALL = 0.99
#: Token agreement below which a pair at the threshold is practically never found (four deviations).
LIKELY = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / TOKENS)
ODD = np.random.default_rng(5).integers(1, 1 << 63, (2, TOKENS + SHINGLE), np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def shingle_sets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 44-bit shingle hashes of every text, end to end and sorted, and where each set starts.

    A text of fewer than five words has one shingle with all of them; without words it has none.
    """
    words, starts = words_of(texts)
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    flat = hashes[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.uint64)
    counts = np.diff(starts)
    padded = np.concatenate([flat, np.zeros(SHINGLE, np.uint64)])
    row = owners(starts)
    place = np.arange(len(flat)) - starts[row]
    sums = np.zeros(len(flat), np.uint64)
    for k in range(SHINGLE):
        inside = place + k < counts[row]
        sums += np.where(inside, padded[k:k + len(flat)] * ODD[0, TOKENS + k], 0).astype(np.uint64)
    full = place <= np.maximum(counts[row] - SHINGLE, 0)
    keys = distinct(row[full].astype(np.uint64) << np.uint64(44) | mix(sums[full]) >> np.uint64(20))
    of = (keys >> np.uint64(44)).astype(np.int64)
    return keys & np.uint64((1 << 44) - 1), np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)))])


def set_keys(shingles: np.ndarray, starts: np.ndarray) -> list[bytes | None]:
    """A 128-bit name for every set: equal sets have equal names. Empty sets have none."""
    sums = []
    for odd in ODD[:, 0]:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles * odd), dtype=np.uint64)])
        sums.append(total[starts[1:]] - total[starts[:-1]])
    names = np.stack(sums, axis=1)
    return [name.tobytes() if n else None for name, n in zip(names, np.diff(starts))]


def min_tokens(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``TOKENS`` min-hash tokens for every set that is not empty."""
    at = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(at), TOKENS), np.uint32)
    spread = mix(shingles)
    for k in range(TOKENS):
        out[:, k] = np.minimum.reduceat((spread * ODD[1, k]) >> np.uint64(32), at) if len(at) else 0
    return out


def runs_needed(depth: int = DEPTH, recall: float = TARGET_RECALL) -> int:
    """Repetitions after which a pair at the threshold has met in a bucket with the target recall.

    Such a pair survives to the next level in one place on average, as sets split into
    ``1 / SIMILARITY`` places; the chance to survive ``depth`` levels follows from that.
    """
    survives = 1.0
    for _ in range(depth):
        survives = 1 - math.exp(-survives)
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def children(tokens: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sets with these tokens go from their nodes: row numbers and the nodes below.

    A node draws its token places from a hash of its own name, so all its sets use the same ones.
    """
    places = np.arange(TOKENS, dtype=np.uint64)
    draws = mix(mix(nodes)[:, None] + places * np.uint64(0x9E3779B97F4A7C15))
    rows, place = np.nonzero(draws < np.uint64(int(2 ** 64 / (SIMILARITY * TOKENS))))
    return rows, mix(draws[rows, place] + tokens[rows, place])


def first_nodes(runs: int) -> np.ndarray:
    """A root for every run; roots that would draw no place at all are passed over."""
    roots = np.arange(1, 20 * runs + 20, dtype=np.uint64)
    used = np.unique(children(np.zeros((len(roots), TOKENS), np.uint32), roots)[0])
    return roots[used[:runs]]


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text_sha256``, ``set_key``, set ``size`` and min-hash ``tokens`` for every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            shingles, starts = shingle_sets(batch.column("text"))
            tokens = iter(min_tokens(shingles, starts))
            sizes = np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_sha256"), pa.array(set_keys(shingles, starts), pa.binary()),
                 pa.array(sizes), pa.array([next(tokens).tobytes() if n else None for n in sizes], pa.binary())],
                ["doc_id", "text_sha256", "set_key", "size", "tokens"])

    return docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256"),
                       F.col(text_col).alias("text")).mapInArrow(
        sign, "doc_id long, text_sha256 string, set_key binary, size long, tokens binary")


def chosen_buckets(sets: DataFrame) -> DataFrame:
    """``node``, ``set_key`` and the bucket's ``total`` sets, for buckets worth comparing.

    A bucket of at most ``SMALL_BUCKET`` sets is final, and so is one that keeps most of the sets of the
    bucket above it: these agree in so many tokens that splitting would only repeat them. Only the
    sets of other buckets are split again, down to the last level.
    """
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                tokens = np.frombuffer(b"".join(part.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
                for nodes in starts if "node" not in batch.schema.names else [part.column("node").to_numpy().view(np.uint64)]:
                    rows, below = children(tokens, np.broadcast_to(nodes, len(tokens)))
                    yield pa.RecordBatch.from_arrays([part.column("set_key").take(pa.array(rows)), pa.array(below.view(np.int64)),
                                                      part.column("above").take(pa.array(rows))], ["set_key", "node", "above"])

    starts, out = first_nodes(runs_needed()), None
    here = sets.select("set_key", "tokens", F.lit(None).cast("long").alias("above"))
    for depth in range(1, DEPTH + 1):
        level = saved(here.mapInArrow(grow, "set_key binary, node long, above long"), "join-level")
        totals = saved(level.groupBy("node").agg(F.count(F.lit(1)).alias("total"), F.max("above").alias("above"))
                       .where("total > 1"), "join-totals")
        complete = (F.col("total") <= SMALL_BUCKET) | F.coalesce(F.col("total") >= SIMILARITY * F.col("above"), F.lit(False))
        final = totals if depth == DEPTH else totals.where(complete)
        done = level.join(final.drop("above"), "node").select("node", "set_key", "total")
        out = done if out is None else out.unionByName(done)
        crowded = totals.where(~complete).select("node", F.col("total").alias("above"))
        if depth == DEPTH or crowded.isEmpty():
            return out
        here = level.drop("above").join(crowded, "node").join(sets.select("set_key", "tokens"), "set_key")


def in_blocks(members: DataFrame, group: str, blocks) -> DataFrame:
    """Deal each group's members to blocks so that every pair of blocks meets in one task.

    Adds ``low`` and ``high``, the pair of blocks, and ``own``, the member's block; rows come sorted by
    group and pair. With one block a group is simply kept together.
    """
    return (members.withColumn("_n", blocks).withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("_n")))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
            .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other")).drop("_n", "_other")
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))


def spanning_links(similar: np.ndarray) -> np.ndarray:
    """Of a symmetric link matrix, enough links to connect what it connects."""
    left, links = np.ones(len(similar), bool), []
    while left.any():
        first = int(left.argmax())
        left[first], front = False, [first]
        while front:
            node = front.pop()
            new = np.flatnonzero(similar[node] & left)
            left[new] = False
            links += [(node, int(n)) for n in new]
            front += new.tolist()
    return np.array(links, np.int64).reshape(-1, 2)


def likely_links(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Spanning links ``a``, ``b`` between sets of one bucket whose tokens mostly agree."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["node", "low", "high"]):
            tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint32).reshape(-1, TOKENS)
            pairs = []
            for s, e in zip(starts[:-1], starts[1:]):
                alike = np.zeros((e - s, e - s), np.int16)
                for k in range(TOKENS):
                    alike += tokens[s:e, None, k] == tokens[None, s:e, k]
                pairs.append(spanning_links(alike >= LIKELY * TOKENS) + s)
            pairs = np.concatenate(pairs)
            keys = table["set_key"].combine_chunks()
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(pairs[:, 0])), keys.take(pa.array(pairs[:, 1]))], ["a", "b"])

    members = buckets.join(sets.select("set_key", "tokens"), "set_key")
    blocks = F.ceil(F.col("total") / BLOCK_SETS)
    return in_blocks(members, "node", blocks).mapInArrow(compare, "a binary, b binary").distinct()


def shared_counts(shingles: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two of the sets have in common."""
    if len(shingles) == 2:
        both = len(np.intersect1d(*shingles, assume_unique=True))
        return np.array([[len(shingles[0]), both], [both, len(shingles[1])]])
    flat = np.concatenate(shingles)
    row = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    _, code, seen = np.unique(flat, return_inverse=True, return_counts=True)
    common = seen > 1
    column = np.cumsum(common)[code] - 1
    keep = common[code]
    row, column = row[keep], column[keep]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(shingles), len(shingles)))
    width = max(64, (4 << 20) // len(shingles))
    for first in range(0, int(common.sum()), width):
        s, e = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(shingles), width), np.float32)
        part[row[s:e], column[s:e] - first] = 1
        out += part @ part.T
    np.fill_diagonal(out, [len(s) for s in shingles])
    return out.astype(np.int64)


def verified_links(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Exact comparison inside groups of likely similar sets.

    ``groups`` has ``set_key``, ``component``, ``rep_id`` and ``copies``. Returns two kinds of rows: with
    ``links``, how many documents ``a`` is similar to in one pair of blocks; with ``b``, a spanning link.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            shingles, starts = shingle_sets(batch.column("text"))
            own = pa.array(set_keys(shingles, starts), pa.binary())
            right = pa.compute.fill_null(pa.compute.equal(own, batch.column("set_key")), False)
            sets = pa.array([shingles[s:e].tobytes() for s, e in zip(starts[:-1], starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("set_key", "component", "copies", "weight")], sets],
                                             ["set_key", "component", "copies", "weight", "shingles"]).filter(right)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["component", "low", "high"]):
            a, b, links = [], [], []
            for s, e in zip(starts[:-1], starts[1:]):
                group = {r["set_key"]: r for r in table.slice(s, e - s).to_pylist()}  # a repeated row counts once
                keys, rows = list(group), list(group.values())
                sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
                both = shared_counts(sets) if len(sets) > 1 else np.zeros((1, 1), np.int64)
                size = np.array([len(x) for x in sets])
                similar = both >= SIMILARITY * (size[:, None] + size - both) - 1e-9
                np.fill_diagonal(similar, False)
                own = np.array([r["own"] for r in rows])
                counted = similar & ((own[:, None] != own) | (rows[0]["low"] == rows[0]["high"]))
                n = counted @ np.array([r["copies"] for r in rows])
                pairs = spanning_links(similar)
                a += keys + [keys[i] for i in pairs[:, 0]]
                b += [None] * len(keys) + [keys[i] for i in pairs[:, 1]]
                links += n.tolist() + [0] * len(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(links, pa.int64())],
                                             ["a", "b", "links"])

    weights = groups.groupBy("component").agg(F.sum("size").alias("weight"), F.count(F.lit(1)).alias("_sets"))
    weights = weights.select("component", F.greatest(F.ceil(F.col("weight") / BLOCK_SHINGLES),
                                                     F.ceil(F.col("_sets") / BLOCK_SETS)).alias("weight"))
    members = groups.join(weights, "component").select("set_key", "component", "copies", "weight", "rep_id")
    texts = docs.select(F.col(id_col).alias("rep_id"), F.col(text_col).alias("text"))
    shingled = texts.join(members, texts["rep_id"].eqNullSafe(members["rep_id"])) \
        .select("set_key", "component", "copies", "weight", "text") \
        .mapInArrow(cut, "set_key binary, component binary, copies long, weight long, shingles binary")
    return in_blocks(shingled, "component", F.col("weight")).drop("weight").mapInArrow(compare, "a binary, b binary, links long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``text_sha256``.

    ``n_links`` counts the other documents whose word five-grams have a Jaccard similarity of 0.8 or
    more with this one, copies included. ``class_id`` is the smallest id among the documents that are
    connected by such links; a document without links is its own class. Words are what stands
    between whitespace. Null and blank texts have no words and so no links. Repeated rows are copies.
    """
    signed = saved(signatures(docs, id_col, text_col), "signatures")
    sets = saved(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep_id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
        F.first("tokens").alias("tokens")), "distinct-sets")
    likely = connected_components(likely_links(chosen_buckets(sets), sets))
    groups = sets.drop("tokens").join(likely.withColumnRenamed("node", "set_key"), "set_key")
    found = saved(verified_links(docs, groups, id_col, text_col), "similar-links")
    links = found.where("b is null").groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("others"))
    classes = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "set_key")
    known = saved(sets.select("set_key", "rep_id", "copies").join(links, "set_key", "left").join(classes, "set_key", "left")
                  .withColumn("component", F.coalesce("component", "set_key")), "similar-sets")
    names = known.groupBy("component").agg(F.min("rep_id").alias("class_id"))
    named = known.join(names, "component").select(
        "set_key", "class_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_sha256", "set_key").join(named, "set_key", "left").select(
        "doc_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_sha256")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every class of similar ones: that with the smallest id.

    Where rows of one class share that id, the one with the smallest text digest stays.
    """
    found = saved(similar_documents(docs, id_col, text_col), "similar-documents")
    first = found.where("n_links > 0").groupBy(F.col("class_id").alias("_class")).agg(
        F.min(F.struct("doc_id", "text_sha256")).alias("_first"))
    fates = found.join(first, (F.col("n_links") > 0) & F.col("class_id").eqNullSafe(F.col("_class")), "left").select(
        "doc_id", "text_sha256", (F.col("_first").isNull() | (F.struct("doc_id", "text_sha256") == F.col("_first"))).alias("kept"))
    return keep_rows(docs, fates, id_col, text_col)


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity classes of all documents of the table folder ``root``."""
    return similar_documents(read_table(spark, root, "documents")).drop("text_sha256")
