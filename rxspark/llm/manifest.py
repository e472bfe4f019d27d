"""A Merkle manifest of a table, and proofs that single rows belong to it.

Every row is a leaf, the SHA-256 of its fields. The leaves of a source form a tree in which up to
``RUN`` neighbours share a parent; the tops of all sources form one more tree, whose top is the root.

Proofs are made for many leaves at once. The leaves are taken in parts of ``PART`` neighbours. A part
first works out which nodes its proofs need and its own leaves do not give (:func:`missing_nodes`).
These are fetched by one join; everything else, up to the root, is hashed from the leaves and shared
by the proofs of the part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from rxspark.llm.store import saved
from rxspark.sources.tables import read_table

RUN = 16
PART = RUN ** 3
#: The tree of the tops of all sources; sources are named "" (null) or "=" and their name.
TOP = "/"
PROOF = ArrayType(StructType([StructField("place", IntegerType()), StructField("siblings", StringType())]))
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of fields in order, each as its length in bytes, a colon and its text; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """``leaves`` (``tree``, ``index``, ``width``, ``doc_id``, ``leaf`` and what they carry), ``nodes`` (``tree``,
    ``level``, ``index``, ``digest``) and, per tree, ``trees``: its top ``subroot``, its ``place`` among the
    ``trees`` trees, and ``root``."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame


def numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with ``index``, their rank by ``doc_id`` (null first, then by digest), and ``width``, the leaves of their tree.

    Sorted ranges of all trees are ranked at once, so that a tree of any size is spread over tasks;
    only the row counts of (tree, range) are added up across ranges.
    """
    order = ["tree", "doc_id", "leaf"]
    ranges = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")), "manifest-order")
    counts = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    shifts = counts.select("tree", "range", F.sum("n").over(tree).alias("width"),
                           (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return ranges.join(shifts, ["tree", "range"]).withColumn("index", F.col("row") + F.col("shift")).drop("range", "row", "shift")


def grow(leaves: DataFrame) -> DataFrame:
    """The nodes (``tree``, ``level``, ``index``, ``width`` of the level, ``digest``) of numbered leaves, which are level 0."""
    level = leaves.select("tree", F.lit(0).alias("level"), "index", "width", F.col("leaf").alias("digest"))
    nodes, widest = level, leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        level = saved(level.where("width > 1").groupBy("tree", "level", "width", F.floor(F.col("index") / RUN).alias("parent"))
                      .agg(F.sha2(F.concat_ws("", F.transform(run, lambda node: node["digest"])), 256).alias("digest"))
                      .select("tree", (F.col("level") + 1).alias("level"), F.col("parent").alias("index"),
                              F.ceil(F.col("width") / RUN).alias("width"), "digest"), "manifest-nodes")
        nodes, widest = nodes.unionByName(level), -(-widest // RUN)
    return nodes


def build_manifest(leaves: DataFrame) -> Manifest:
    """The trees over ``leaves``, which have ``source``, ``doc_id``, ``leaf`` and any columns to carry along.

    Every row is a leaf, repeated ones too. An empty table has no trees.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    lower = saved(numbered(leaves.withColumn("tree", tree).drop("source")), "manifest-leaves")
    nodes = grow(lower)
    tops = saved(nodes.where("width = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("doc_id"), F.col("digest").alias("leaf")),
                 "manifest-tops")
    upper = saved(numbered(tops), "manifest-trees")
    above = grow(upper)
    root = above.where("width = 1").first()
    trees = upper.select(F.col("doc_id").alias("tree"), F.col("leaf").alias("subroot"), F.col("index").alias("place"),
                         F.col("width").alias("trees"), F.lit(root.digest if root else None).cast("string").alias("root"))
    return Manifest(lower, nodes.unionByName(above), trees)


def missing_nodes(have: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Level by level, the nodes that proofs of the leaves ``have`` need and that follow from no such leaf."""
    level, have = 0, np.unique(have)
    while width > 1:
        parents = np.unique(have // RUN)
        runs = (parents[:, None] * RUN + np.arange(RUN)).ravel()
        yield level, np.setdiff1d(runs[runs < width], have, assume_unique=True)
        level, have, width = level + 1, parents, -(-width // RUN)


def expand_proofs(leaves: dict[int, str], width: int, fetched: dict[tuple[int, int], str]) -> tuple[np.ndarray, list[list], str]:
    """Proofs of the leaves of one part, from their digests and the nodes fetched for them.

    Returns, level by level, which step each leaf takes and the different steps (the place of the own
    node in its run, digests of the siblings), and the top that follows from them.
    """
    own = np.array(sorted(leaves))
    have, level, rows, steps = dict(leaves), 0, [], []
    while width > 1:
        have |= {i: digest for (at, i), digest in fetched.items() if at == level}
        mine = np.unique(own // RUN ** level)
        parents = {parent: "".join(have[i] for i in range(parent * RUN, min(parent * RUN + RUN, width)))
                   for parent in np.unique(mine // RUN).tolist()}
        found = []
        for node in mine.tolist():
            run, at = parents[node // RUN], node % RUN
            found.append((at, run[:64 * at] + run[64 * at + 64:]))
        rows.append(np.searchsorted(mine, own // RUN ** level))
        steps.append(found)
        have = {parent: sha256(run.encode()).hexdigest() for parent, run in parents.items()}
        level, width = level + 1, -(-width // RUN)
    return np.array(rows, np.int64).reshape(len(rows), len(own)), steps, have[0]


def _needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            wanted = [(row["tree"], level, i) for level, nodes in missing_nodes(np.array(row["have"]), row["width"]) for i in nodes.tolist()]
            wanted += [(TOP, level, i) for level, nodes in missing_nodes(np.array([row["place"]]), row["trees"]) for i in nodes.tolist()]
            tree, level, index = zip(*wanted) if wanted else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * len(wanted), pa.string()), pa.array([row["part"]] * len(wanted), pa.int64()),
                 pa.array(tree, pa.string()), pa.array(level, pa.int32()), pa.array(index, pa.int64())],
                ["part_tree", "part", "tree", "level", "index"])


def prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """``leaves``, any rows of ``manifest.leaves``, with ``subroot``, ``root`` and ``proof``.

    ``proof`` lists the steps from the leaf to the root: the digests of the siblings in its run, end to
    end, and the node's place among them.
    """
    rows = leaves.join(manifest.trees, "tree").withColumn("part", F.floor(F.col("index") / PART))
    parts = rows.groupBy("tree", "part", "width", "place", "trees").agg(F.collect_list("index").alias("have"))
    wanted = parts.mapInArrow(_needs, "part_tree string, part long, tree string, level int, index long")
    fetched = wanted.join(manifest.nodes, ["tree", "level", "index"]).select(
        "part_tree", "part", (F.col("tree") == TOP).alias("upper"), "level", "index", "digest")

    def expand(part: pa.Table, fetched: pa.Table) -> pa.Table:
        part = part.sort_by("index")
        width, place, trees = (part[c][0].as_py() for c in ("width", "place", "trees"))
        given = {False: {}, True: {}}
        for upper, level, index, digest in zip(*[fetched[c].to_pylist() for c in ("upper", "level", "index", "digest")]):
            given[upper][level, index] = digest
        picks, steps, top = expand_proofs(dict(zip(part["index"].to_pylist(), part["leaf"].to_pylist())), width, given[False])
        above, more, _ = expand_proofs({place: top}, trees, given[True])
        steps += more
        picks = np.concatenate([picks, np.repeat(above, part.num_rows, axis=1)])
        firsts = np.cumsum([0, *map(len, steps)])[:len(steps), None]
        flat = [step for level in steps for step in level]
        flat = pa.StructArray.from_arrays([pa.array([s[0] for s in flat], pa.int32()), pa.array([s[1] for s in flat], pa.string())],
                                          ["place", "siblings"])
        ends = pa.array(np.arange(part.num_rows + 1) * len(steps), pa.int32())
        return part.append_column("proof", pa.ListArray.from_arrays(ends, flat.take(pa.array((picks + firsts).T.ravel()))))

    schema = StructType([*rows.schema.fields, StructField("proof", PROOF)])
    return rows.groupBy("tree", "part").cogroup(fetched.groupBy("part_tree", "part")).applyInArrow(expand, schema) \
        .drop("part", "place", "trees")


def follow(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def step(digest: Column, s: Column) -> Column:
        before = 64 * s["place"]
        return F.sha2(F.concat(F.substr(s["siblings"], F.lit(1), before), digest, F.substr(s["siblings"], before + 1)), 256)

    return F.aggregate(proof, leaf, step)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof, and whether it still leads to the root after some texts were changed.

    To show that changes are noticed, every fifth document (by CRC-32 of its id) is checked with its
    text in lower case (A-Z only).
    """
    docs = read_table(spark, root, "documents").select(*FIELDS)
    fields = {c: F.col(c) for c in FIELDS}
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    manifest = build_manifest(docs.select("source", "doc_id", leaf_digest(*fields.values()).alias("leaf"),
                                          F.when(changed, leaf_digest(*(fields | {"text": lower}).values())).alias("altered")))
    proofs = prove(manifest, manifest.leaves).withColumn("folded_root", follow(F.coalesce("altered", "leaf"), F.col("proof")))
    return proofs.select("doc_id", "leaf", "subroot", "root",
                         F.sha2(F.concat_ws("", F.transform("proof", lambda s: s["siblings"])), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
