"""Texts of Arrow batches as flat byte buffers, for NumPy work over many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches whose texts hold about ``most`` bytes; nulls become empty.

    A single text longer than that forms its own batch.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), "").cast(pa.large_string()))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_buffer(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each starts (one more entry: the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return flat, offsets - offsets[0]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element of the flat buffer, the row that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order, by sorting: for integers much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def words_of(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Words between whitespace, end to end, and where each text's words start.

    A text that begins or ends in whitespace has no empty words there.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = (pc.binary_length(pc.utf8_trim_whitespace(texts)).to_numpy(zero_copy_only=False) == 0)
    if empty.any():
        starts = np.concatenate([[0], np.cumsum(counts)])
        keep = np.ones(len(words), bool)
        keep[starts[:-1][empty & (counts > 0)]] = False
        words = words.filter(pa.array(keep))
        counts = np.where(empty, 0, counts)
    return words, np.concatenate([[0], np.cumsum(counts)])


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 most: int = 8 * BLOCK_BYTES) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` as tables of complete groups, with where each group starts (and the end).

    Several small groups come together; only a group larger than ``most`` bytes exceeds it.
    """
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        change = np.zeros(max(0, table.num_rows - 1), bool)
        for k in keys:
            column = table[k].combine_chunks()
            change |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows]])

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= most:
            table = pa.Table.from_batches(held)
            at = starts(table)
            if len(at) > 2:
                yield table.slice(0, at[-2]), at[:-1]
                held = table.slice(at[-2]).combine_chunks().to_batches()
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield table, starts(table)
