"""Corpus-wide totals of 64-bit keys, handed back to the blocks of texts that counted them.

N-grams and token pairs are nearly as many as the words of a corpus. Each block of texts counts its own
keys first. The keys then move as packed arrays, by ranges of their value, are added up, and only the
totals return, in the order of the block's sorted keys. A key that every block has adds one entry a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.llm.buffers import BLOCK_BYTES, whole_groups
from rxspark.llm.store import saved

#: Keys that one range holds on average.
RANGE_KEYS = 1 << 19


def packed(values: np.ndarray) -> bytes:
    """Integers from 0 on, byte by byte: all lowest bytes, then the next ones, as many as the largest needs.

    Sorted or small values compress well so. The first byte is the number of bytes a value.
    """
    size = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([size]) + values.view(np.uint8).reshape(len(values), values.itemsize)[:, :size].T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    whole = np.zeros((parts.shape[1], np.dtype(kind).itemsize), np.uint8)
    whole[:, :data[0]] = parts.T
    return whole.view(kind).reshape(-1)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, ["range"], BLOCK_BYTES):
        for start, end in zip(starts[:-1], starts[1:]):
            part = table.slice(start, end - start)
            keys = [unpacked(k.as_py(), np.uint64) for k in part["keys"]]
            ends = np.cumsum([len(k) for k in keys])
            keys = np.concatenate(keys)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            counts = np.concatenate([unpacked(n.as_py(), np.int64) for n in part["counts"]])
            sums = np.add.reduceat(counts[order], np.flatnonzero(first))
            even = int(((keys[first] & np.uint64(1) == 0) & (sums > 0)).sum())
            counts[order] = sums[np.cumsum(first) - 1]
            yield pa.RecordBatch.from_arrays(
                [part["block"].combine_chunks(), part["range"].combine_chunks(), pa.array([even] + [0] * (part.num_rows - 1)),
                 pa.array(map(packed, np.split(counts, ends[:-1])), pa.binary())], ["block", "range", "even_keys", "totals"])


def corpus_totals(blocks: DataFrame, count: Callable[[dict], tuple[np.ndarray, np.ndarray]], n_keys: int) -> DataFrame:
    """For every row of ``blocks``, the totals of its keys over all rows.

    ``count`` takes a row and returns its different keys in order (at least one) and their counts; about
    ``n_keys`` keys come together. The result has one row per block and range of keys: ``block``,
    ``range``, ``totals`` and ``even_keys``, which sums up to the number of different even keys with a
    total above zero.
    """
    bits = max(1, int(n_keys // RANGE_KEYS).bit_length())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                keys, counts = count(row)
                ranges = (keys >> np.uint64(64 - bits)).astype(np.int32)
                cuts = np.flatnonzero(ranges[1:] != ranges[:-1]) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts) + 1, row["block"])), pa.array(ranges[np.concatenate([[0], cuts])]),
                     pa.array(map(packed, np.split(keys, cuts)), pa.binary()),
                     pa.array(map(packed, np.split(counts.astype(np.int64), cuts)), pa.binary())], ["block", "range", "keys", "counts"])

    parts = blocks.mapInArrow(split, "block long, range int, keys binary, counts binary")
    return saved(parts.repartition("range").sortWithinPartitions("range").mapInArrow(
        _add, "block long, range int, even_keys long, totals binary"), "key-totals")


def with_totals(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """``blocks`` with their rows of :func:`corpus_totals` as ``totals`` (null without keys), for :func:`totals_of`."""
    return blocks.join(totals.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", "totals"))).alias("totals")), "block", "left")


def totals_of(row: dict) -> np.ndarray:
    return np.concatenate([unpacked(t["totals"], np.int64) for t in row["totals"]])
