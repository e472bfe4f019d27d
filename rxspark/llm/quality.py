"""Text quality from a generalised additive model with pairwise interactions.

Each text becomes a few shape features (character classes, word lengths, repetition). Boosting
visits the features in turn, over and over, and fits a shallow tree on one feature each time; the
trees of a feature add up to a lookup table over its bins. Afterwards the most useful feature
pairs get small tables the same way. A score is a sum of table entries, so scoring is array
lookups, and each table shows what its feature contributes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm.buffers import byte_buffer, distinct, owners, text_blocks, words_of
from rxspark.llm.store import saved
from rxspark.sources.tables import read_table

FEATURES = ["length", "upper", "digit", "space", "line_end", "sentence", "mark", "symbol", "wide", "word_length",
            "distinct_words", "repeated_word", "long_words"]
CLASSES = ["upper", "digit", "space", "line_end", "sentence", "mark", "symbol", "wide", "lower"]
MAX_BINS, PAIR_BINS = 32, 8


def _class_of(byte: int) -> str:
    char = chr(byte)
    return ("wide" if byte >= 128 else "upper" if char.isupper() else "lower" if char.islower()
            else "digit" if char.isdigit() else "line_end" if char == "\n" else "space" if char.isspace()
            else "sentence" if char in ".,;:?'\"()-" else "mark" if char == "!" else "symbol")


CLASS_OF = np.array([CLASSES.index(_class_of(b)) for b in range(256)])


def shape_features(texts: pa.LargeStringArray) -> np.ndarray:
    """A row per text and a column per name in ``FEATURES``; an empty text is all zeros."""
    flat, offsets = byte_buffer(texts)
    n, size = len(texts), np.maximum(np.diff(offsets), 1)
    shares = np.bincount(owners(offsets) * len(CLASSES) + CLASS_OF[flat], minlength=n * len(CLASSES))
    shares = shares.reshape(n, -1) / size[:, None]
    words, starts = words_of(texts)
    row, count = owners(starts), np.maximum(np.diff(starts), 1)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    different = np.bincount(distinct(row << 32 | codes) >> 32, minlength=n) / count
    again = np.bincount(row[1:][(codes[1:] == codes[:-1]) & (row[1:] == row[:-1])], minlength=n) / count
    return np.column_stack([np.log1p(np.diff(offsets)), shares[:, :-1], np.bincount(row, lengths, n) / count,
                            different, again, np.bincount(row[lengths > 20], minlength=n) / count])


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the features of every whole text; null texts count as empty."""
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *shape_features(batch.column("text")).T],
                                             ["doc_id", *FEATURES])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        shapes, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


@dataclass
class AdditiveModel:
    """Log-odds as ``base`` plus one table entry per feature and per feature pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    def coarse(self, bins: np.ndarray, k: int) -> np.ndarray:
        return bins[:, k] * PAIR_BINS // (len(self.edges[k]) + 1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + sum(t[bins[:, k]] for k, t in enumerate(self.tables))
        return total + sum(t[self.coarse(bins, a), self.coarse(bins, b)] for (a, b), t in self.pairs.items())

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(x))))


def _gain(g, h, l2: float = 1.0):
    return g * g / (h + l2)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values over the bins of one feature, from sums of gradients and curvature."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both features of a pair at once: its gain, and the four leaf values."""
    best, values = 0.0, np.zeros_like(g)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            parts = [np.s_[:i, :j], np.s_[:i, j:], np.s_[i:, :j], np.s_[i:, j:]]
            gain = sum(_gain(g[p].sum(), h[p].sum()) for p in parts) - _gain(g.sum(), h.sum())
            if gain > best:
                best, values = gain, np.zeros_like(g)
                for p in parts:
                    values[p] = g[p].sum() / (h[p].sum() + 1.0)
    return best, values


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 15, pairs: int = 4,
                 rate: float = 0.1) -> AdditiveModel:
    """Boost one feature after another for ``rounds`` cycles, then the best ``pairs`` of features.

    With one label only (or no rows) the model is a constant.
    """
    positive = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(positive / (1 - positive))), [], [])
    for k in range(x.shape[1]):
        edges = np.unique(np.quantile(x[:, k], np.linspace(0, 1, MAX_BINS + 1)[1:-1])) if len(y) else np.empty(0)
        model.edges.append(edges)
        model.tables.append(np.zeros(len(edges) + 1))
    if len(np.unique(y)) < 2:
        return model
    bins, log_odds = model.bins(x), np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-log_odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(bins[:, k], g, len(table)), np.bincount(bins[:, k], h, len(table)), 2)
            table += step
            log_odds += step[bins[:, k]]

    coarse = [model.coarse(bins, k) for k in range(x.shape[1])]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        cell = coarse[a] * PAIR_BINS + coarse[b]
        return _quadrants(*(np.bincount(cell, s, PAIR_BINS ** 2).reshape(PAIR_BINS, -1) for s in slopes()))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grid(*p)[0])[:pairs]
    model.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in ranked}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * grid(a, b)[1]
            table += step
            log_odds += step[coarse[a], coarse[b]]
    return model


def train_quality(features: DataFrame, labels: DataFrame, sample: int = 20000) -> AdditiveModel:
    """Fit on about ``sample`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are left out).
    """
    known = features.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).toPandas()
    drawn = drawn.sort_values(["doc_id", "quality", *FEATURES])
    return fit_additive(drawn[FEATURES].to_numpy(float), drawn["quality"].to_numpy(float))


def score_quality(features: DataFrame, model: AdditiveModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every feature row."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = model.score(batch[FEATURES].to_numpy(float))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": found, "predicted": (found >= threshold).astype(int)})

    return features.mapInPandas(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of ``root``; a quarter of the documents never trains the model."""
    features = saved(text_features(read_table(spark, root, "documents")), "quality-features")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality(features, read_table(spark, root, "labels").where(~held_out))
    return score_quality(features, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
