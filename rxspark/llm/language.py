"""Language of texts from n-gram filters that answer for all languages at once.

Training keeps, for each language, the n-grams that are usual in it. They go into one Bloom
filter per language, stored bit-sliced: a slot holds one bit per language, so that combining
an n-gram's slots by AND gives the set of all languages that contain it. A text's n-grams are
counted per language, the counts are corrected for the filters' false positives, and the
language with the most decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm.buffers import byte_buffer, owners, text_blocks
from rxspark.sources.tables import read_table

GRAM = 4
SLOT_BITS = 20
HASHES = np.array([0x9E3779B1, 0x85EBCA6B], np.uint32)
#: Characters that separate words; all others, and every byte of a longer character, form n-grams.
IS_WORD = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
UNDETERMINED = "und"
#: n-grams from which on a text's score tells whether it is in a known language.
JUDGED_GRAMS = 20


@dataclass
class LanguageFilters:
    """``slots[p]`` has, for languages ``8p`` to ``8p + 7``, a bit each in every slot."""

    languages: list[str]
    slots: np.ndarray

    def false_positives(self) -> np.ndarray:
        """Per language, how often the filter says yes to an n-gram that was never added."""
        bits = np.unpackbits(self.slots[:, :, None], axis=2, bitorder="little")
        return bits.mean(axis=1).reshape(-1)[:len(self.languages)] ** len(HASHES)


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * h) >> np.uint32(32 - SLOT_BITS) for h in HASHES]


def word_grams(flat: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes inside one text that touches two separators at most at its ends,
    as an integer, with the row it lies in."""
    if len(flat) < GRAM:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    word = IS_WORD[flat]
    clean = np.where(word, flat, 32).astype(np.uint32)
    grams = clean[:-3] << 24 | clean[1:-2] << 16 | clean[2:-1] << 8 | clean[3:]
    inside = word[1:-2] & word[2:-1] & (row[:-3] == row[3:])
    return grams[inside], row[:-3][inside]


def train_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  sample: int = 4000, min_count: int = 5, min_share: float = 0.2) -> LanguageFilters:
    """Learn from about ``sample`` documents per language, drawn by a hash of id and text.

    An n-gram belongs to a language when it is seen ``min_count`` times and at least ``min_share``
    times as often as in the language that uses it most; passages in a foreign language thus do
    not count. Rows without a language or text are not used. The driver gets one row per language
    and distinct n-gram of the sample.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], np.zeros((0, 1 << SLOT_BITS), np.uint8))
    below = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    drawn = known.where(F.pmod("draw", F.lit(1 << 20)) < below[F.col("lang")] * (1 << 20)) \
        .select("lang", F.lower("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            langs = batch.column("lang").dictionary_encode()
            flat, offsets = byte_buffer(batch.column("text"))
            grams, row = word_grams(flat, owners(offsets))
            code = langs.indices.to_numpy().astype(np.uint64)[row]
            keys, n = np.unique(code << np.uint64(32) | grams, return_counts=True)
            yield pa.record_batch({"lang": langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int32))),
                                   "gram": (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), "n": n.astype(np.int64)})

    counts = (drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).toPandas())
    languages = sorted(sizes)
    totals = counts.groupby("lang")["n"].transform("sum")
    counts["rate"] = counts["n"] / totals
    counts = counts[counts["rate"] >= min_share * counts.groupby("gram")["rate"].transform("max")]
    slots = np.zeros(((len(languages) + 7) // 8, 1 << SLOT_BITS), np.uint8)
    for k, lang in enumerate(languages):
        for at in slots_of(counts.loc[counts["lang"] == lang, "gram"].to_numpy().astype(np.uint32)):
            slots[k // 8, at] |= np.uint8(1 << k % 8)
    return LanguageFilters(languages, slots)


def language_counts(filters: LanguageFilters, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: corrected number of n-grams of each language, and the number of n-grams."""
    texts = len(offsets) - 1
    grams, row = word_grams(flat, owners(offsets))
    total = np.bincount(row, minlength=texts)
    first, second = slots_of(grams)
    counts = []
    for plane in filters.slots:
        held = plane[first] & plane[second]
        by_mask = np.bincount(row << 8 | held, minlength=texts << 8).reshape(texts, 256)
        counts.append(by_mask @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"))
    counts = np.concatenate(counts, axis=1)[:, :len(filters.languages)]
    wrong = filters.false_positives()
    return np.maximum(0, (counts - total[:, None] * wrong) / (1 - wrong)), total


def identify(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, the columns ``keep``, ``lang_pred``, ``score`` and ``grams``.

    ``score`` is the share of the text's ``grams`` n-grams that the language's filter holds. Null texts and
    texts without a letter are ``und`` with score 0. A text with letters but no known n-gram gets the
    first language with score 0. Without any learned language all are ``und``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(filters)
    names = [id_col, *keep]
    rows = docs.select(*names, F.lower(text_col).alias("_text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = rows.select(*names).schema.add("lang_pred", "string").add("score", "double").add("grams", "long")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        labels = np.array([*known.languages, UNDETERMINED], object)
        for batch in text_blocks(batches, "_text"):
            best, score = np.full(batch.num_rows, len(known.languages)), np.zeros(batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            if known.languages:
                counts, total = language_counts(known, *byte_buffer(batch.column("_text")))
                letters = batch.column("_letters").to_numpy(zero_copy_only=False)
                best = np.where(letters, counts.argmax(axis=1), len(known.languages))
                score = np.where(letters, np.clip(counts.max(axis=1) / np.maximum(total, 1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(labels[best], pa.string()),
                                              pa.array(score), pa.array(total)], [*names, "lang_pred", "score", "grams"])

    return rows.mapInArrow(decide, schema)


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the rows themselves teach.

    Goes: texts without letters, and those of which less than ``least`` of the n-grams are known in
    the best language. Texts with fewer than ``JUDGED_GRAMS`` n-grams are too short for that limit and
    stay if they have letters. Where no row names a language nothing can be learned and every row stays.
    """
    filters = train_filters(docs, text_col, lang_col)
    if not filters.languages:
        return docs
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return identify(rows, filters, "row", "text").where(
        (F.col("lang_pred") != UNDETERMINED) & ((F.col("score") >= least) | (F.col("grams") < JUDGED_GRAMS))).select("row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of ``root``; a fifth of the documents never trains the filters."""
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    return identify(docs, train_filters(docs.where("not held_out")), keep=("held_out",)).drop("grams")
