"""How the tokens of two tokenizers correspond over a corpus.

Where tokens of both end at the same byte, the text is cut. Tokens of the two in one piece are linked;
a pair of token ids counts in as many documents as hold it linked.

Both tokenizers treat the words of a text apart, so a block of texts encodes each of its different words
once. The tokenizers' own spans say where tokens end; tokens that begin or end inside a character of several
bytes, or stand for single bytes, are placed by their decoded bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm.buffers import byte_buffer, distinct, text_blocks
from rxspark.llm.store import saved
from rxspark.llm.tally import corpus_totals, packed, totals_of, unpacked, with_totals
from rxspark.sources.tables import read_table

BLOCK_BYTES = 6 << 20
#: Different words are encoded together in texts of about this many bytes.
TEXT_BYTES = 1 << 16
#: Byte-level vocabularies write these bytes as the character of the same code, all others as U+0100 and following.
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
OTHER_BYTES = sorted(set(range(256)) - set(PLAIN_BYTES))
COUNTS = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
BLOCKS = ("block long, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, "
          "n_pairs long, words_per_doc binary, words binary, links_per_word binary, links binary, pairs binary, held binary")
LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
MIX = np.uint64(0x9FB21C651E98DF25)


def byte_level(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for."""
    return bytes(ord(c) if ord(c) < 256 else OTHER_BYTES[ord(c) - 256] for c in entry)


@dataclass
class Tokenizers:
    """Two tokenizers and the bytes of their tokens by id: A works on a text after a space, B adds that space.

    ``names`` has all ids as text after nothing, then after each of ``;``, ``,`` and ``|``.
    """

    a: object
    b: object
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    names: list[str]

    def __post_init__(self):
        self.sizes = [np.array([len(b) for b in table]) for table in (self.a_bytes, self.b_bytes)]

    def encode(self, text: str) -> tuple[list[np.ndarray], list[np.ndarray]] | None:
        """Token ids and the byte after each token, for both, or None if decoded tokens don't give the text.

        ``text`` begins with the space.
        """
        encoding = self.a.encode(text, add_special_tokens=False)
        pieces = np.array([(p.id, p.end) for p in self.b.encode(text[1:], return_type="proto").pieces], np.int64).reshape(-1, 2)
        ids = [np.array(encoding.ids, np.int64), pieces[:, 0]]
        raw = text.encode()
        if any(b"".join(map(table.__getitem__, found.tolist())) != raw for table, found in zip((self.a_bytes, self.b_bytes), ids)):
            return None
        ends = [np.array(encoding.offsets, np.int64)[:, 1], pieces[:, 1] + 1]
        if not text.isascii():
            flat = np.frombuffer(raw, np.uint8)
            ends[0] = np.append(np.flatnonzero(flat & 0xC0 != 0x80), len(flat))[ends[0]]
            for k, sizes in enumerate(self.sizes):
                decoded = np.cumsum(sizes[ids[k]])
                wide = (flat[ends[k] - 1] > 127) | (flat[decoded - 1] > 127)
                ends[k] = np.where(wide, decoded, ends[k])
        return ids, ends


@lru_cache(maxsize=1)
def load_tokenizers(a_file: str, b_file: str) -> Tokenizers:
    """From a byte-level ``tokenizers`` file and a ``sentencepiece`` model with byte fallback."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    entries = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    if any(" " in e.replace("▁", " ").lstrip(" ") for e in entries):
        raise ValueError(f"tokens of {b_file} go beyond a word")
    names = [s + str(i) for s in ("", ";", ",", "|") for i in range(max(a.get_vocab_size(), len(entries)))]
    return Tokenizers(a, b, [byte_level(a.id_to_token(i) or "") for i in range(a.get_vocab_size())],
                      [bytes([int(e[3:5], 16)]) if b.is_byte(i) else e.replace("▁", " ").encode() for i, e in enumerate(entries)], names)


def cut_words(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start in a buffer of texts that begin with a space: at each text's start and at spaces after
    a visible ASCII character, if more text follows."""
    cut = np.zeros(len(flat), bool)
    cut[1:] = (flat[1:] == 32) & (flat[:-1] > 32) & (flat[:-1] < 127)
    cut[offsets[1:] - 1] = False
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``counts`` of them, end to end."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class WordLinks:
    """Tokens, pieces and links of different words: counts per word, links (pairs of ids as one number) end to end,
    and each word's pieces as text. A word that either tokenizer alters has none and is ``bad``."""

    def __init__(self, words: list[str], tokenizers: Tokenizers):
        n = len(words)
        self.n_a, self.n_b, self.n_groups, self.n_links = (np.zeros(n, np.int64) for _ in range(4))
        self.bad, self.text, self.links = np.zeros(n, bool), [""] * n, []
        parts: list[np.ndarray] = []
        sizes = np.array([len(w) for w in words])
        visible = np.array(["!" <= w[-1] <= "~" for w in words], bool)
        joined = np.flatnonzero(visible)
        for group in np.split(joined, np.flatnonzero(np.diff(np.cumsum(sizes[joined]) // TEXT_BYTES)) + 1):
            if len(group):
                parts += self._encode(words, group, tokenizers)
        for k in np.flatnonzero(~visible):
            parts += self._encode(words, np.array([k]), tokenizers)
        order = np.concatenate([p[0] for p in parts]) if parts else np.empty(0, np.int64)
        links = np.concatenate([p[1] for p in parts]) if parts else np.empty(0, np.int64)
        self.links = links[np.argsort(order, kind="stable")]

    def _encode(self, words: list[str], group: np.ndarray, tokenizers: Tokenizers) -> list[tuple[np.ndarray, np.ndarray]]:
        mine = [words[k] for k in group.tolist()]
        found = tokenizers.encode("".join(mine))
        if found is None:
            if len(group) > 1:
                half = len(group) // 2
                return self._encode(words, group[:half], tokenizers) + self._encode(words, group[half:], tokenizers)
            self.bad[group] = True
            return []
        (a, b), (a_ends, b_ends) = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word = np.searchsorted(np.cumsum([len(w.encode()) for w in mine]), cuts)
        piece_a, piece_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        in_a, in_b = np.bincount(piece_a, minlength=len(cuts)), np.bincount(piece_b, minlength=len(cuts))
        for counts, of in ((self.n_a, word[piece_a]), (self.n_b, word[piece_b]), (self.n_groups, word)):
            counts[group] = np.bincount(of, minlength=len(group))
        self.n_links[group] = np.bincount(word, in_a * in_b, minlength=len(group)).astype(np.int64)
        times = in_b[piece_a]
        second = b[spread((np.cumsum(in_b) - in_b)[piece_a], times)]
        # the pieces as text: A's tokens, then B's, each after its separator
        first_a = np.concatenate([[True], piece_a[1:] != piece_a[:-1]])
        first_b = np.concatenate([[True], piece_b[1:] != piece_b[:-1]])
        opens = np.concatenate([[True], word[1:] != word[:-1]])[piece_a]
        width = len(tokenizers.names) // 4
        names = np.concatenate([np.where(first_a, np.where(opens, 0, 1), 2) * width + a, np.where(first_b, 3, 2) * width + b])
        names = names[np.argsort(np.concatenate([piece_a * 2, piece_b * 2 + 1]), kind="stable")].tolist()
        ends = np.cumsum(self.n_a[group] + self.n_b[group]).tolist()
        for k, start, end in zip(group.tolist(), [0, *ends], ends):
            self.text[k] = "".join([tokenizers.names[i] for i in names[start:end]])
        return [(np.repeat(group[word[piece_a]], times), np.repeat(a, times) << 32 | second)]


def link_texts(texts: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``doc_id`` and ``text`` as rows of ``BLOCKS``: what is known of each text, and its links by words and pairs."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task, tokenizers = TaskContext.get().partitionId(), load_tokenizers(a_file, b_file)
        for number, batch in enumerate(text_blocks(batches, most=BLOCK_BYTES)):
            texts = batch.column("text")
            some = pc.greater(pc.binary_length(texts), 0)
            flat, offsets = byte_buffer(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.filter(some),
                                                                    pa.scalar("", pa.large_string())))
            starts = cut_words(flat, offsets)
            words = pa.Array.from_buffers(pa.large_string(), len(starts), [
                None, pa.py_buffer(np.append(starts, len(flat))), pa.py_buffer(flat)]).dictionary_encode()
            found, word = WordLinks(words.dictionary.to_pylist(), tokenizers), words.indices.to_numpy().astype(np.int64)
            size = np.zeros(batch.num_rows, np.int64)
            size[some.to_numpy(zero_copy_only=False)] = np.diff(np.searchsorted(starts, offsets))
            doc = np.repeat(np.arange(len(size)), size)
            good = np.bincount(doc, found.bad[word], minlength=len(size)) == 0
            word, doc, size = word[good[doc]], doc[good[doc]], np.where(good, size, 0)
            sums = [np.bincount(doc, n[word], minlength=len(size)).astype(np.int64).tolist()
                    for n in (found.n_a, found.n_b, found.n_groups, found.n_links)]
            own, ends = word.tolist(), np.cumsum(size).tolist()
            digests = [sha256(";".join([found.text[w] for w in own[s:e]]).encode()).hexdigest() if e > s else ""
                       for s, e in zip([0, *ends], ends)]
            pairs, link = np.unique(found.links, return_inverse=True)
            once_doc, once_word = np.divmod(distinct(doc * len(found.bad) + word), max(len(found.bad), 1))
            times = found.n_links[once_word]
            held = distinct(np.repeat(once_doc, times) * len(pairs) + link[spread((np.cumsum(found.n_links) - found.n_links)[once_word], times)])
            yield pa.RecordBatch.from_pylist([{
                "block": task << 32 | number, "n_pairs": len(pairs),
                "docs": [dict(zip([*COUNTS, "groups_sha256"], row)) for row in zip(batch.column("doc_id").to_pylist(), *sums, digests)],
                "words_per_doc": packed(size.astype(np.int32)), "words": packed(word.astype(np.int32)),
                "links_per_word": packed(found.n_links), "links": packed(link.astype(np.int32)), "pairs": packed(pairs),
                "held": packed(np.bincount(held % max(len(pairs), 1), minlength=len(pairs)))}], schema=schema)

    doc = pa.struct([*[(n, pa.int64()) for n in COUNTS], ("groups_sha256", pa.string())])
    schema = pa.schema([("block", pa.int64()), ("docs", pa.list_(doc)), ("n_pairs", pa.int64()),
                        *[(c, pa.binary()) for c in ("words_per_doc", "words", "links_per_word", "links", "pairs", "held")]])
    return texts.mapInArrow(link, BLOCKS)


def _keys(pairs: np.ndarray) -> np.ndarray:
    """Pairs as even spread keys, different for different pairs."""
    keys = pairs.view(np.uint64) * MIX
    return (keys ^ keys >> np.uint64(32)) * MIX


def _pair_totals(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A's ids and the totals of the pairs of a row of ``BLOCKS`` with its totals."""
    pairs = unpacked(row["pairs"], np.int64)
    totals = np.empty(len(pairs), np.int64)
    totals[np.argsort(_keys(pairs))] = totals_of(row)
    return pairs >> 32, totals


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its tokens, pieces and links between the tokenizers of two files.

    ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups`` (pieces), ``n_links`` (pairs of tokens that share a piece),
    ``n_best`` (links whose pair is in as many documents as any pair of its first id), ``count_sum`` (documents of
    each link's pair, summed over links) and ``groups_sha256`` (of all pieces as ``a1,a2|b1;a3|b2``). A null or empty
    text, and one that either tokenizer doesn't give back unchanged, has no tokens: zeros and ''.
    """
    blocks = saved(link_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), a_file, b_file), "token-links")
    paired = blocks.where("n_pairs > 0").select("block", "pairs", "held")

    def count(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys = _keys(unpacked(row["pairs"], np.int64))
        order = np.argsort(keys)
        return keys[order], unpacked(row["held"], np.int64)[order]

    totals = corpus_totals(paired, count, int(blocks.agg(F.sum("n_pairs")).first()[0] or 0))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, n = _pair_totals(batch.slice(k, 1).to_pylist()[0])
                first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
                yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(np.maximum.reduceat(n, first))], ["a", "n"])

    # at most one row per entry of A's vocabulary
    top = with_totals(paired, totals).mapInArrow(highest, "a long, n long").groupBy("a").agg(F.max("n").alias("n")).toPandas()
    best = np.zeros(int(top["a"].max()) + 1 if len(top) else 0, np.int64)
    best[top["a"].to_numpy(np.int64)] = top["n"]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                size, word = unpacked(row["words_per_doc"], np.int32), unpacked(row["words"], np.int32)
                doc = np.repeat(np.arange(len(size)), size)
                sums = [np.zeros(len(size), np.int64)] * 2
                if row["n_pairs"]:
                    a, n = _pair_totals(row)
                    link, times = unpacked(row["links"], np.int32), unpacked(row["links_per_word"], np.int64)
                    ends = np.cumsum(times)
                    for at, value in enumerate(((n == best[a]).astype(np.int64), n)):
                        running = np.concatenate([[0], np.cumsum(value[link])])
                        sums[at] = np.diff(np.concatenate([[0], np.cumsum((running[ends] - running[ends - times])[word])])[
                            np.concatenate([[0], np.cumsum(size)])])
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array([d[c] for d in row["docs"]], pa.int64()) for c in COUNTS], *map(pa.array, sums),
                     pa.array([d["groups_sha256"] for d in row["docs"]], pa.string())], [*COUNTS, "n_best", "count_sum", "groups_sha256"])

    return with_totals(blocks.drop("held"), totals).mapInArrow(finish, LINKED)


def document_token_links(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Links between a byte-level and a piece tokenizer over all documents of the table folder ``root``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
