"""Removal of every byte that lies in a long string which also stands somewhere else.

Sorting all suffixes of a corpus would bring repeated strings together, but moves each text
many times over. This builds the part of that order which repeats need, one bucket at a time:

1. A cover sample is chosen by content: of all ``ANCHOR``-byte strings inside a window of the minimum
   length, the one with the smallest hash. Equal windows thus have a sampled place at equal distance,
   the property for which difference covers are used, with one place in about 70 instead of one in 10.
2. Windows led by the same anchor string form a bucket. An anchor string that occurs once ends there.
   The stretch of text around an anchor that holds all of its windows has a rank class (a fingerprint);
   a class with two members is repeated as a whole, which settles long ties without reading them.
3. Only buckets with differing stretches are compared window by window, each stretch once. Small buckets
   are compared inside one task each. Those of very common anchors grow with the corpus, so their windows
   are counted by an aggregate, which combines equal ones before they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm.buffers import byte_buffer, owners, text_blocks, whole_groups
from rxspark.llm.store import saved
from rxspark.sources.tables import read_table

MIN_BYTES = 200
ANCHOR = 64
#: Texts are sampled in slices of so many bytes that share their edges, at about 90 bytes of memory for each.
SLICE = 1 << 19
TILE_BITS = 24
#: Anchors from which on the windows of a bucket are counted across tasks.
WIDE = 10_000
_RANDOM = np.random.default_rng(11)
BYTE_CODES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 // 8 * 8 + 5
INVERSE = pow(BASE, -1, 1 << 64)
SAMPLE = "text_key long, at int, before int, after int, bucket long, stretch long"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Fingerprints:
    """64-bit fingerprints of any stretch of a byte buffer, from sums over its prefixes."""

    _tables = (np.empty(0, np.uint64), np.empty(0, np.uint64))

    def __init__(self, flat: np.ndarray):
        if len(self._tables[0]) <= len(flat):
            Fingerprints._tables = tuple(_powers(b, int(len(flat) * 1.5) + 1) for b in (BASE, INVERSE))
        up, self.down = self._tables
        self.sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(BYTE_CODES[flat] * up[:len(flat)], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Of the stretch of this length at every place."""
        ends = self.sums[length:]
        return mix((ends - self.sums[:len(ends)]) * self.down[:len(ends)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` neighbours from every place on."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def cover_sample(flat: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of the texts in a buffer: text number, place, windows before and after it, fingerprints
    of the anchor (``bucket``) and of the stretch with all its windows."""
    width = MIN_BYTES - ANCHOR + 1
    if len(flat) < MIN_BYTES:
        return {k: np.empty(0, np.int64) for k in ("row", "at", "before", "after", "bucket", "stretch")}
    prints = Fingerprints(flat)
    anchors = prints.all(ANCHOR)
    windows = len(flat) - MIN_BYTES + 1
    chosen = np.empty(windows, np.int64)
    tile = (1 << TILE_BITS) - width
    low = np.uint64((1 << TILE_BITS) - 1)
    for start in range(0, windows, tile):
        part = anchors[start:start + tile + width - 1]
        ranked = part & ~low | np.arange(len(part), dtype=np.uint64)
        least = (sliding_least(ranked, width) & low).astype(np.int64) + start
        chosen[start:start + len(least)] = least
    row = owners(offsets)
    inside = row[:windows] == row[MIN_BYTES - 1:]
    first = inside.copy()
    first[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= (chosen[1:] != chosen[:-1]) | ~inside[1:]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    at = chosen[first]
    shape = (at - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    return {"row": row[first], "at": at - offsets[row[first]], "before": at - first, "after": last - at,
            "bucket": anchors[at].view(np.int64), "stretch": mix(prints.of(first, last + MIN_BYTES) + mix(shape)).view(np.int64)}


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))


def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cover sample of ``text_key`` and ``text``, as rows of ``SAMPLE``."""
    for batch in text_blocks(batches, most=SLICE):
        flat, offsets = byte_buffer(batch.column("text"))
        # only a single long text goes on beyond the first slice
        for start in range(0, max(1, len(flat) - MIN_BYTES + 1), SLICE):
            part = flat[start:start + SLICE + MIN_BYTES - 1]
            found = cover_sample(part, offsets if len(part) == len(flat) else np.array([0, len(part)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(found["row"])), pa.array((found["at"] + start).astype(np.int32)),
                 *[pa.array(found[c].astype(np.int32)) for c in ("before", "after")],
                 pa.array(found["bucket"]), pa.array(found["stretch"])],
                ["text_key", "at", "before", "after", "bucket", "stretch"])


def _wanted(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Texts, each once, with the stretches that are read from them."""
    wanted = stretches.groupBy(F.col("one.text_key").alias("text_key")).agg(F.collect_list(
        F.struct("bucket", "stretch", "n", "one.at", "one.before", "one.after")).alias("wanted"))
    return texts.dropDuplicates(["text_key"]).join(wanted, "text_key").select("text", "wanted")


def _places(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray, np.ndarray, np.ndarray]:
    """The byte buffer of a batch of :func:`_wanted`, its stretches, and where each starts and ends."""
    flat, offsets = byte_buffer(batch.column("text"))
    wanted = batch.column("wanted")
    row = owners(np.concatenate([[0], np.cumsum(pa.compute.list_value_length(wanted).to_numpy())]))
    wanted = wanted.flatten()
    at, before, after = (wanted.field(c).to_numpy().astype(np.int64) for c in ("at", "before", "after"))
    return flat, wanted, offsets[row] + at - before, offsets[row] + at + after + MIN_BYTES


def windows_within_tasks(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Repeated windows of small buckets, each bucket compared in one task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            flat, wanted, start, end = _places(batch)
            for k in range(0, len(start), 10_000):
                s = slice(k, k + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [*[wanted.field(c)[s] for c in ("bucket", "stretch", "n", "before")],
                     pa.array([flat[a:b].tobytes() for a, b in zip(start[s], end[s])], pa.binary())],
                    ["bucket", "stretch", "n", "before", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["bucket"]):
            pieces = table["piece"].to_pylist()
            size = np.array([len(p) for p in pieces])
            starts = np.cumsum(size) - size
            counts = size - MIN_BYTES + 1
            of = np.repeat(np.arange(len(pieces)), counts)
            step = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            place = starts[of] + step
            prints = Fingerprints(np.frombuffer(b"".join(pieces), np.uint8)).of(place, place + MIN_BYTES)
            order = np.argsort(prints)
            same = prints[order][1:] == prints[order][:-1]
            found = table["n"].to_numpy()[of] > 1
            found[order[1:][same]] = True
            found[order[:-1][same]] = True
            edge = of[1:] != of[:-1]
            first, last = found.copy(), found.copy()
            first[1:] &= ~found[:-1] | edge
            last[:-1] &= ~found[1:] | edge
            first, last = np.flatnonzero(first), np.flatnonzero(last)
            before = table["before"].to_numpy().astype(np.int64)[of[first]]
            rows = pa.array(of[first])
            yield pa.RecordBatch.from_arrays(
                [table["bucket"].combine_chunks().take(rows), table["stretch"].combine_chunks().take(rows),
                 pa.array((step[first] - before).astype(np.int32)), pa.array((step[last] - before).astype(np.int32))],
                ["bucket", "stretch", "low", "high"])

    pieces = _wanted(texts, stretches).mapInArrow(cut, "bucket long, stretch long, n long, before int, piece binary")
    return pieces.repartition("bucket").sortWithinPartitions("bucket", "stretch").mapInArrow(
        compare, "bucket long, stretch long, low int, high int")


def windows_across_tasks(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Repeated windows of buckets of any size.

    A window that no other stretch has belongs to one stretch alone, so the aggregate names its owner;
    what is left of a stretch without such windows is repeated.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            flat, wanted, start, end = _places(batch)
            before = wanted.field("before").to_numpy().astype(np.int64)
            for k in range(0, len(start), 1_000):
                s = slice(k, k + 1_000)
                counts = end[s] - start[s] - MIN_BYTES + 1
                of = np.repeat(np.arange(len(counts)), counts)
                step = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                pieces = Fingerprints(np.concatenate([flat[a:b] for a, b in zip(start[s], end[s])]))
                place = (np.cumsum(end[s] - start[s]) - end[s] + start[s])[of] + step
                yield pa.RecordBatch.from_arrays(
                    [*[wanted.field(c)[s].take(pa.array(of)) for c in ("bucket", "stretch", "n")],
                     pa.array((step - before[s][of]).astype(np.int32)), pa.array(pieces.of(place, place + MIN_BYTES).view(np.int64))],
                    ["bucket", "stretch", "n", "step", "print"])

    windows = _wanted(texts, stretches).mapInArrow(prints, "bucket long, stretch long, n long, step int, print long")
    single = (windows.groupBy("bucket", "print")
              .agg(F.min("stretch").alias("stretch"), F.max("stretch").alias("other"), F.max("n").alias("n"),
                   F.min("step").alias("step"))
              .where("stretch = other and n = 1").groupBy("bucket", "stretch").agg(F.collect_list("step").alias("steps")))
    edges = F.array_sort(F.concat(F.array(-F.col("one.before") - 1), F.coalesce("steps", F.array().cast("array<int>")),
                                  F.array(F.col("one.after") + 1)))
    return (stretches.join(single, ["bucket", "stretch"], "left").select("bucket", "stretch", edges.alias("edges"))
            .selectExpr("bucket", "stretch", "inline(transform(sequence(1, size(edges) - 1), "
                        "k -> struct(edges[k - 1] + 1 as low, edges[k] - 1 as high)))").where("low <= high"))


def repeated_windows(texts: DataFrame, members: DataFrame) -> DataFrame:
    """For buckets of differing stretches, the windows of each stretch that another one has too.

    Returns ``bucket``, ``stretch`` and the first and last such window of every run, counted from the
    anchor. Each stretch is read from one text that has it.
    """
    def stretches(which: str) -> DataFrame:
        return members.where("mixed").where(which).groupBy("bucket", "stretch").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "at", "before", "after")).alias("one"))

    found = windows_within_tasks(texts, stretches("not wide"))
    if members.where("mixed and wide").isEmpty():
        return found
    return found.unionByName(windows_across_tasks(texts, stretches("wide")))


def repeated_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``text_key`` (a hash of the text) and ``spans`` for texts with repeated strings.

    A span is the start and end of bytes covered by windows of ``MIN_BYTES`` that also start anywhere
    else, in this text or another; spans may overlap and come in no order.
    """
    texts = _texts(docs, text_col)
    sample = saved(texts.mapInArrow(sampled, SAMPLE), "cover-sample")
    shared = sample.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("a"),
                                          F.max("stretch").alias("b")).where("n > 1")
    members = saved(sample.join(shared.select("bucket", (F.col("a") != F.col("b")).alias("mixed"),
                                              (F.col("n") > WIDE).alias("wide")), "bucket"), "shared-anchors")
    partly = members.where("mixed").join(repeated_windows(texts, members), ["bucket", "stretch"])
    whole = members.where("not mixed").select("text_key", "at", (-F.col("before")).alias("low"), F.col("after").alias("high"))
    return (whole.unionByName(partly.select("text_key", "at", "low", "high")).groupBy("text_key")
            .agg(F.collect_set(F.struct((F.col("at") + F.col("low")).alias("start"),
                                        (F.col("at") + F.col("high") + MIN_BYTES).alias("end"))).alias("spans")))


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of the bytes that the spans cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` (runs of bytes) and ``kept``.

    ``kept`` has the remaining UTF-8 bytes end to end; it is binary, as a run may begin or end inside
    a character. Null texts count as empty, texts below ``MIN_BYTES`` bytes lose nothing, and a repeated
    row makes its text repeated. All copies of a string go: none is spared.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            flat, offsets = byte_buffer(batch.column("text"))
            spans = batch.column("spans")
            removed, kept = [], []
            for k in range(batch.num_rows):
                text = flat[offsets[k]:offsets[k + 1]]
                found = spans[k].values
                runs = merged(found.field("start").to_numpy(), found.field("end").to_numpy()) if found is not None else []
                edges = [0, *[x for run in runs for x in run], len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
                       F.col(text_col).alias("text"))
    return rows.join(repeated_spans(docs, text_col), "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What long repeated strings take from every document of the table folder ``root``."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
