"""A word bigram model by deleted interpolation, and the probability of texts under it.

The probability of a word after another mixes three estimates: the share of the pair among the
occurrences of the first word, the share of the word among all tokens, and an equal share for every known
word and one unknown word. The weights depend on how frequent the first word is, in powers of two. They are
learned by expectation-maximisation on held-out counts: each text is predicted from counts without its own.

Words are told apart by 64-bit hashes. Of 40 corpora with 10^9 different words each, about one has two words that clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm.buffers import byte_buffer, text_blocks
from rxspark.llm.store import saved
from rxspark.llm.tally import corpus_totals, packed, totals_of, unpacked, with_totals
from rxspark.sources.tables import read_table

BLOCK_BYTES = 4 << 20
#: Of the blocks that one task makes, every so many-th one is held out to learn the weights.
HELD_EVERY = 8
#: Probabilities are counted in steps of this part of a power of two when weights are learned.
STEPS = 4
NEVER = 255
ROUNDS = 100
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BLOCKS = ("block long, held boolean, doc_id array<long>, train array<boolean>, sizes array<int>, train_tokens long, "
          "words binary, tokens binary")
SCORES = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"


def number_words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of the texts in a byte buffer: number of tokens a text, token numbers, hash of each numbered word.

    Every text ends in token 0. Frequent words get low numbers.
    """
    letter = ~WHITE[flat]
    start = letter.copy()
    start[1:] &= ~letter[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    start[edges] = letter[edges]
    starts = np.flatnonzero(start)
    ends = np.concatenate([np.cumsum(letter)[starts] - 1, [letter.sum()]]).astype(np.int64)
    data = pa.py_buffer(LOWER[flat[letter]])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), data]).dictionary_encode()
    number = words.indices.to_numpy()
    order = np.argsort(-np.bincount(number, minlength=len(words.dictionary)), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    hashes = np.array([xxhash.xxh3_64_intdigest(b""), *map(xxhash.xxh3_64_intdigest, words.dictionary.take(pa.array(order)).to_pylist())],
                      np.uint64)
    before = np.searchsorted(starts, offsets)
    tokens = np.zeros(len(starts) + len(offsets) - 1, np.int32)
    tokens[np.arange(len(starts)) + np.repeat(np.arange(len(offsets) - 1), np.diff(before))] = rank[number]
    return np.diff(before) + 1, tokens, hashes


def token_blocks(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``train`` as numbered tokens, many texts to a row of ``BLOCKS``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(text_blocks(batches, most=BLOCK_BYTES)):
            sizes, tokens, hashes = number_words(*byte_buffer(batch.column("text")))
            train = batch.column("train")
            yield pa.RecordBatch.from_pylist([{
                "block": task << 32 | k, "held": k % HELD_EVERY == 0, "doc_id": batch.column("doc_id").to_pylist(),
                "train": train.to_pylist(), "sizes": sizes.tolist(), "words": packed(hashes), "tokens": packed(tokens),
                "train_tokens": int(sizes[train.to_numpy(zero_copy_only=False)].sum())}], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("held", pa.bool_()), ("doc_id", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int32())), ("train_tokens", pa.int64()), ("words", pa.binary()), ("tokens", pa.binary())])
    return texts.mapInArrow(encode, BLOCKS)


class Events:
    """The tokens of a block, each with the one before it; before the first of a text stands an end."""

    def __init__(self, row: dict):
        self.hashes, self.tokens = unpacked(row["words"], np.uint64), unpacked(row["tokens"], np.int32)
        self.sizes, self.train = np.array(row["sizes"]), np.array(row["train"])
        self.before = np.concatenate([[0], self.tokens[:-1]]).astype(np.int64)
        self.pairs, self.pair = np.unique(self.before * len(self.hashes) + self.tokens, return_inverse=True)
        first, second = np.divmod(self.pairs, len(self.hashes))
        mixed = (self.hashes[first] ^ self.hashes[first] >> np.uint64(29)) * np.uint64(0x9FB21C651E98DF25) + self.hashes[second]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        keys = np.concatenate([self.hashes & ~np.uint64(1), mixed ^ mixed >> np.uint64(32) | np.uint64(1)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Words (even keys) and pairs (odd keys) with their counts in training texts."""
        used = np.repeat(self.train, self.sizes)
        counts = np.concatenate([np.bincount(self.tokens[used], minlength=len(self.hashes)),
                                 np.bincount(self.pair[used], minlength=len(self.pairs))])[self.order]
        fresh = np.concatenate([[True], self.keys[1:] != self.keys[:-1]])
        return self.keys[fresh], np.add.reduceat(counts, np.flatnonzero(fresh))

    def totals(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of the block's words and pairs."""
        fresh = np.concatenate([[True], self.keys[1:] != self.keys[:-1]])
        totals = np.empty(len(self.keys), np.int64)
        totals[self.order] = totals_of(row)[np.cumsum(fresh) - 1]
        return totals[:len(self.hashes)], totals[len(self.hashes):]


def frequency_class(n: np.ndarray) -> np.ndarray:
    """0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return np.frexp(n.astype(float))[1]


@dataclass
class WordModel:
    """Size of the training texts and, per frequency class of the word before, the weights of the pair's, the
    word's and the equal share."""

    n_tokens: int
    n_words: int
    weights: np.ndarray

    def probability(self, pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of words with these counts of the pair, of the word before, and of the word itself."""
        w = self.weights[frequency_class(before)]
        return (w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(self.n_tokens, 1) + w[:, 2] / (self.n_words + 1))


def _steps(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.minimum(np.rint(-STEPS * np.log2(np.maximum(p, 1e-300))), NEVER - 1), NEVER).astype(np.int64)


def held_out_counts(events: Events, words: np.ndarray, pairs: np.ndarray, n_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of training texts by frequency class of the word before and by both shares, in steps.

    All counts are without the text's own tokens. Returns codes and how many tokens have each.
    """
    doc = np.repeat(np.arange(len(events.sizes)), events.sizes)

    def own(of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        keys, at, counts = np.unique(doc * n + of, return_inverse=True, return_counts=True)
        return keys, counts[at]

    keys, own_word = own(events.tokens, len(events.hashes))
    _, counts = np.unique(doc * len(events.hashes) + events.tokens, return_counts=True)
    own_before = counts[np.searchsorted(keys, doc * len(events.hashes) + events.before)]
    own_pair = own(events.pair, len(events.pairs))[1]
    before = words[events.before] - own_before
    pair_share = (pairs[events.pair] - own_pair) / np.maximum(before, 1)
    word_share = (words[events.tokens] - own_word) / np.maximum(n_tokens - events.sizes[doc], 1)
    code = frequency_class(before).astype(np.int64) << 16 | _steps(pair_share) << 8 | _steps(word_share)
    return np.unique(code[events.train[doc]], return_counts=True)


def mixture_weights(codes: np.ndarray, counts: np.ndarray, n_words: int) -> np.ndarray:
    """Weights per frequency class that make the held-out tokens likeliest, by expectation-maximisation.

    One token per estimate is added to each class, so that no weight is zero but that of pairs after unseen words.
    """
    share = lambda steps: np.where(steps == NEVER, 0.0, 2.0 ** (-steps / STEPS))
    kind = codes >> 16
    parts = np.stack([share(codes >> 8 & 255), share(codes & 255), np.full(len(codes), 1 / (n_words + 1))], axis=1)
    allowed = np.ones((64, 3))
    allowed[0, 0] = 0
    weights = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        mine = weights[kind] * parts
        mine *= (counts / mine.sum(1))[:, None]
        sums = allowed + np.stack([np.bincount(kind, mine[:, k], minlength=64) for k in range(3)], axis=1)
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def train_word_model(blocks: DataFrame) -> tuple[WordModel, DataFrame]:
    """The model of the training texts in ``blocks`` (saved :func:`token_blocks`), and the blocks with its counts."""
    size = blocks.agg(F.sum("train_tokens").alias("n"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, size: n + size)).alias("all")).first()
    totals = corpus_totals(blocks, lambda row: Events(row).counts(), int(size["all"] or 0))
    n_tokens, n_words = int(size.n or 0), int(totals.agg(F.sum("even_keys")).first()[0] or 0)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                events = Events(row)
                codes, counts = held_out_counts(events, *events.totals(row), n_tokens)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    found = with_totals(blocks.where("held"), totals).mapInArrow(held, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    weights = mixture_weights(found["code"].to_numpy(np.int64), found["n"].to_numpy(np.int64), n_words)
    return WordModel(n_tokens, n_words, weights), with_totals(blocks, totals)


def score_blocks(counted: DataFrame, model: WordModel) -> DataFrame:
    """One row of ``SCORES`` per text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                events = Events(row)
                words, pairs = events.totals(row)
                before, word = np.divmod(events.pairs, len(words))
                logs = np.log10(model.probability(pairs, words[before], words[word]))
                base = np.log10((words + 1) / (model.n_tokens + model.n_words + 1))
                starts = np.cumsum(events.sizes) - events.sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_id"], pa.int64()), pa.array(events.train), pa.array(events.sizes),
                     pa.array(np.add.reduceat((words > 0)[events.tokens].astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base[events.tokens], starts)), pa.array(np.add.reduceat(logs[events.pair], starts))],
                    ["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    return counted.mapInArrow(score, SCORES)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``train`` holds.

    One row per row of ``docs``: ``doc_id``, ``train``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (words independent, one added to each count) and
    ``score``. A null text is empty and has an end only; a null ``train`` counts as false. A to Z are lower-cased.
    """
    blocks = saved(token_blocks(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                                            F.coalesce(train, F.lit(False)).alias("train"))), "token-blocks")
    model, counted = train_word_model(blocks)
    return score_blocks(counted, model).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is; documents whose id's CRC-32 leaves 2 when divided by 7 are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(read_table(spark, root, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
