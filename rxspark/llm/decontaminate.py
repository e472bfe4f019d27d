"""Benchmark passages in documents, found even when a few of their words were changed.

Texts and benchmark items are sequences of lower-case words. A random walk reads a sequence and
repeats or advances at each step as a hash of the current word says; two sequences at a small edit
distance then give outputs that agree in most places, so sampling a few of those places gives a key
that similar passages often share. Every document window of an item's size gets such keys. Each
repetition uses another walk and other places; repetitions are added until edited copies of the
items are found with the target recall. Long items are searched by pieces, of which any one will do:
at least one piece has no more than its share of the edits. Whatever shares a key is verified by the
exact edit distance of the whole item.

Only the benchmark is sent to the tasks, in blocks of bounded size. Documents are read where they
are and never shuffled, so copies and popular passages need no special care.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm.buffers import text_blocks
from rxspark.sources.tables import read_table

ITEM_BLOCK = 20_000
#: Shorter items are everyday speech: they are found, but documents are not dropped for them.
TELLING_WORDS = 5
#: Longest stretch of an item that a window covers.
PIECE = 64
EDIT_SHARE = 0.2
SIZE_STEP = 1.2
SAMPLED = 3
CELLS = 1 << 18
MATCHES = "item_id long, start_word long, n_words long, distance long"


def plain_words(text: Column) -> Column:
    """Lower-case letters and digits with single spaces between words; null becomes empty."""
    return F.coalesce(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(""))


@dataclass
class Walk:
    """One repetition: a multiplier per step, and the steps whose words make up the key."""

    turns: np.ndarray
    sampled: list[int]

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> Walk:
        steps = sorted(rng.choice(width, min(SAMPLED, width), replace=False).tolist())
        return cls(rng.integers(1, 1 << 63, steps[-1] + 1, np.uint64) | np.uint64(1), steps)

    def keys(self, words: np.ndarray, hashes: np.ndarray, starts: np.ndarray, width: int,
             known: list[np.ndarray] | None = None) -> tuple[list[np.ndarray], np.ndarray]:
        """Key of the window at each start, after each sampled step, and the starts that are left.

        ``known`` holds the items' keys after each sampled step; windows that leave them are dropped
        at once, which changes no result.
        """
        at, end, key, partial = starts, starts + (width - 1), np.zeros(len(starts), np.uint64), []
        for step, turn in enumerate(self.turns):
            if step in self.sampled:
                key = (key + words[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                if known is not None:
                    stay = np.isin(key, known[len(partial)])
                    at, end, key, starts = at[stay], end[stay], key[stay], starts[stay]
                partial.append(key)
            at = np.minimum(at + ((hashes[words[at]] * turn) >> np.uint64(63)).astype(np.int64), end)
        return partial, starts


@dataclass
class SizeClass:
    """Items of similar length, searched with windows of the shortest one's length or a piece's.

    ``rows`` and ``offsets`` say which item each searched piece is of and where in it the piece begins.
    A walk comes with all its partial keys, and the last ones in order with their pieces.
    """

    rows: np.ndarray
    offsets: np.ndarray
    width: int
    longest: int
    walks: list[tuple[Walk, list[np.ndarray], np.ndarray, np.ndarray]]
    vocabulary: np.ndarray


def edit_distances(items: np.ndarray, lengths: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each row, the least number of word edits that turns the item into some stretch of the text,
    with that stretch's start and end. ``items`` is padded with -2 behind ``lengths`` words."""
    unit = 1 << 24
    places = np.arange(texts.shape[1] + 1, dtype=np.int64)
    row = np.broadcast_to(places, (len(texts), len(places))).copy()  # distance 0; the start is carried along
    final = row.copy()
    for k in range(items.shape[1]):
        change = row[:, :-1] + unit * (texts != items[:, k, None])
        row = np.concatenate([row[:, :1] + unit, np.minimum(change, row[:, 1:] + unit)], axis=1)
        row = np.minimum.accumulate(row - places * unit, axis=1) + places * unit
        final = np.where((lengths == k + 1)[:, None], row, final)
    end = final.argmin(axis=1)
    best = final[np.arange(len(final)), end]
    return best >> 24, best & (unit - 1), end


class ItemIndex:
    """Search keys for one block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str], recall: float = 0.95, seed: int = 7):
        split = [(i, t.split(" ")) for i, t in zip(ids, texts) if t]
        self.ids = np.array([i for i, _ in split], np.int64)
        self.words = sorted({w for _, words in split for w in words})
        code = {w: k for k, w in enumerate(self.words)}
        self.lengths = np.array([len(w) for _, w in split], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.array([code[w] for _, words in split for w in words], np.int64)
        rng = np.random.default_rng(seed)
        self.hashes = rng.integers(0, 1 << 63, len(self.words) + 1, np.uint64)
        self.classes = []
        left = np.argsort(self.lengths, kind="stable")
        while len(left):
            width = int(self.lengths[left[0]])
            size = int(np.searchsorted(self.lengths[left], width * SIZE_STEP, side="right"))
            self.classes.append(self._size_class(left[:size], width, recall, rng))
            left = left[size:]

    def _size_class(self, items: np.ndarray, width: int, recall: float, rng: np.random.Generator) -> SizeClass:
        width, longest = min(width, PIECE), int(self.lengths[items].max())
        pieces = self.lengths[items] // width if longest > PIECE else np.ones(len(items), np.int64)
        rows = np.repeat(items, pieces)
        offsets = (np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
        starts = self.starts[rows] + offsets
        vocabulary = np.zeros(len(self.words) + 1, bool)
        vocabulary[self._padded(items, longest)] = True
        vocabulary[-1] = False
        trial = items[rng.integers(0, len(items), 200)]
        edited, origins = zip(*[self._edited(self._words(r), longest, rng) for r in trial])
        edited = np.concatenate([*edited, np.full(PIECE, -1, np.int64)])
        # each piece of a trial item, and where its first word that is left stands in the edited copy
        tried = [(k, self.starts[r] + o, k * 3 * longest + origins[k][o])
                 for k, r in enumerate(trial) for o in range(0, int(self.lengths[r]) - width + 1 if longest > PIECE else 1, width)]
        owner, own_at, near = np.array(tried, np.int64).T
        found, walks = np.zeros(len(trial), bool), []
        while not walks or found.mean() < recall:
            walk = Walk.draw(width, rng)
            partial, _ = walk.keys(self.flat, self.hashes, starts, width)
            order = np.argsort(partial[-1], kind="stable")
            walks.append((walk, [np.unique(p) for p in partial], partial[-1][order], order))
            own = walk.keys(self.flat, self.hashes, own_at, width)[0][-1]
            for shift in range(-2, 3):
                found[owner[walk.keys(edited, self.hashes, near + shift, width)[0][-1] == own]] = True
        return SizeClass(rows, offsets, width, longest, walks, vocabulary)

    def _words(self, row: int) -> np.ndarray:
        return self.flat[self.starts[row]:self.starts[row] + self.lengths[row]]

    def _padded(self, rows: np.ndarray, longest: int) -> np.ndarray:
        """The items' words as rows of equal length, -2 behind their end; -2 and -1 match no known word."""
        at = np.arange(longest)
        inside = at < self.lengths[rows][:, None]
        return np.where(inside, self.flat[np.where(inside, self.starts[rows][:, None] + at, 0)], -2)

    @staticmethod
    def _edited(item: np.ndarray, longest: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """The item with as many random word edits as still count as a match, between other words, and
        where each of its words went."""
        words, places = item.tolist(), list(range(len(item)))
        for _ in range(int(EDIT_SHARE * len(item))):
            at, kind = int(rng.integers(len(words))), rng.integers(3)
            words[at:at + (kind != 1)] = [] if kind == 2 else [-1]
            places[at:at + (kind != 1)] = [] if kind == 2 else [places[at] if kind == 0 else -1]
        out = np.full(3 * longest, -1, np.int64)
        out[longest:longest + len(words)] = words
        kept = [(p, k) for k, p in enumerate(places) if p >= 0]
        original, now = np.array(kept, np.int64).reshape(-1, 2).T
        after = np.minimum(np.searchsorted(original, np.arange(len(item))), max(0, len(now) - 1))
        return out, longest + (now[after] if len(now) else np.zeros(len(item), np.int64))

    def search(self, texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
        """Matches as columns ``row``, ``item``, ``start``, ``words``, ``distance``; the best place for
        each text and item."""
        lists = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        codes = pc.fill_null(pc.index_in(lists.flatten(), value_set=pa.array(self.words, pa.large_string())), -1)
        gap = 2 * PIECE
        first = np.cumsum(counts + gap) - counts  # unknown words around each text keep windows inside it
        flat = np.full(int((counts + gap).sum()) + 2 * gap, -1, np.int64)
        flat[np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)] = codes.to_numpy()
        found = [self._search_class(c, flat, first, counts) for c in self.classes]
        row, item, start, end, distance = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 5
        order = np.lexsort((start, distance, item, row))
        key = np.stack([row, item])[:, order]
        order = order[np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)])] if len(order) else order
        return {"row": row[order], "item": self.ids[item[order]], "start": start[order],
                "words": (end - start)[order], "distance": distance[order], "item_words": self.lengths[item[order]]}

    def _search_class(self, group: SizeClass, flat: np.ndarray, first: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        # a window within the allowed edits shares all but so many of its words with the items
        shared = np.concatenate([[0], np.cumsum(group.vocabulary[flat])])
        spare = int(EDIT_SHARE * group.longest)
        fewest = max(1, group.width - min(spare, int(EDIT_SHARE * SIZE_STEP * group.width)))
        starts = np.flatnonzero(shared[group.width:] - shared[:-group.width] >= fewest)
        step = max(1, spare // 4)  # places so close together are verified as one
        found = [np.empty((3, 0), np.int64)]
        for walk, known, keys, order in group.walks:
            partial, at = walk.keys(flat, self.hashes, starts, group.width, known)
            low, high = np.searchsorted(keys, partial[-1], "left"), np.searchsorted(keys, partial[-1], "right")
            n = high - low
            piece, at = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)], np.repeat(at, n)
            row = np.searchsorted(first - PIECE, at, side="right") - 1
            found.append(np.stack([row, group.rows[piece], (at - first[row] - group.offsets[piece]) // step]))
        row, item, place = np.concatenate(found, axis=1)
        base, span = place.min(initial=0), np.ptp(place) + 1 if len(place) else 1
        _, once = np.unique((row * len(self.ids) + item) * span + place - base, return_index=True)
        row, item, place = row[once], item[once], place[once] * step
        out = [[], [], [], [], []]
        reach = np.arange(-spare, group.longest + spare + step)
        for k in range(0, len(item), size := max(1, CELLS // len(reach))):
            rows, items, near = row[k:k + size], item[k:k + size], place[k:k + size, None] + reach
            inside = (near >= 0) & (near < counts[rows][:, None])
            texts = np.where(inside, flat[np.where(inside, first[rows][:, None] + near, 0)], -1)
            if group.longest > PIECE:  # whole words in common are counted much faster than edits
                alike = np.array([np.isin(t, self._words(i)).sum() for t, i in zip(texts, items)])
                likely = alike >= self.lengths[items] - (EDIT_SHARE * self.lengths[items]).astype(int)
                rows, items, near, texts = rows[likely], items[likely], near[likely], texts[likely]
            distance, a, b = edit_distances(self._padded(items, group.longest), self.lengths[items], texts)
            good = distance <= (EDIT_SHARE * self.lengths[items]).astype(int)
            for column, x in zip(out, (rows, items, near[:, 0] + a, near[:, 0] + b, distance)):
                column.append(x[good])
        return [np.concatenate(x) if x else np.empty(0, np.int64) for x in out]


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterable[ItemIndex]:
    """The benchmark in blocks of about ``ITEM_BLOCK`` items; only one is on the driver at a time."""
    ready = items.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("text")).where("id is not null")
    blocks = -(-ready.count() // ITEM_BLOCK)
    for k in range(blocks):
        block = ready.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        yield ItemIndex([r.id for r in block], [r.text for r in block])


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds, up to a fifth of the item's words edited.

    Columns: ``doc_id``, ``item_id``, ``start_word`` and ``n_words`` of the best place, ``distance``.
    Items of fewer than five words allow no edit. Items without words or id are not searched.
    Documents without text match nothing; repeated rows are each reported.
    """
    ready = docs.select(F.col(id_col).alias("doc_id"), plain_words(F.col(text_col)).alias("text"))
    schema = f"doc_id {ready.schema['doc_id'].dataType.simpleString()}, {MATCHES}"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches):
                m = shared.value.search(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(m["row"])), *[pa.array(m[c]) for c in ("item", "start", "words", "distance")]],
                    ["doc_id", "item_id", "start_word", "n_words", "distance"])

        out = out.unionByName(ready.mapInArrow(search, schema))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of five words or more, with all their columns."""
    for index in item_blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches, "words"):
                keep = np.ones(batch.num_rows, bool)
                found = shared.value.search(batch.column("words"))
                keep[found["row"][found["item_words"] >= TELLING_WORDS]] = False
                yield batch.drop_columns(["words"]).filter(pa.array(keep))

        rows = docs.select(F.struct("*").alias("row"), plain_words(F.col(text_col)).alias("words"))
        docs = rows.mapInArrow(clean, rows.select("row").schema).select("row.*")
    return docs


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents of the table folder ``root``."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
