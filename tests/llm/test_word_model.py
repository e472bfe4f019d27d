"""The word model against counts and probabilities in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_rows import DOCUMENTS
from rxspark.llm import tally, word_model
from rxspark.sources.tables import read_table


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("which", ["docs", "odd"])
def test_scores_match_plain_counts(spark, request, which, monkeypatch):
    """Small blocks and ranges, so that counts come from several of each."""
    monkeypatch.setattr(word_model, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(tally, "RANGE_KEYS", 10_000)
    rows = request.getfixturevalue(which)
    rows = read_table(spark, rows, "documents") if isinstance(rows, str) else rows
    rows = rows.withColumn("train", F.coalesce(F.expr("crc32(string(doc_id)) % 7 <> 2"), F.lit(False)))
    found = rows.collect()
    words, pairs = Counter(), Counter()
    for r in found:
        if r.train:
            words.update(tokens(r.text))
            pairs.update(zip([None, *tokens(r.text)], tokens(r.text)))
    n, v = sum(words.values()), len(words)
    blocks = word_model.saved(word_model.token_blocks(rows.select("doc_id", "text", "train")), "blocks")
    model, counted = word_model.train_word_model(blocks)
    assert (model.n_tokens, model.n_words) == (n, v)

    def chance(before, word):
        w = model.weights[words[before].bit_length()]
        return w[0] * pairs[before, word] / max(words[before], 1) + w[1] * words[word] / n + w[2] / (v + 1)

    got = {(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4), round(r.score, 4))
           for r in word_model.score_texts(rows, F.col("train")).collect()}
    want = {(r.doc_id, len(t), sum(words[x] > 0 for x in t), round(sum(math.log10((words[x] + 1) / (n + v + 1)) for x in t), 4),
             round(sum(math.log10(chance(a, b)) for a, b in zip([None, *t], t)), 4)) for r in found for t in [tokens(r.text)]}
    assert got == want
    for before in [None, *list(words)[:20], "never seen"]:
        assert math.isclose(sum(chance(before, word) for word in words) + chance(before, "never seen"), 1)


def test_weights_are_those_of_the_held_out_counts():
    """Tokens predicted by pairs half of the time and by single words otherwise."""
    codes = np.array([3 << 16 | 0 << 8 | 40, 3 << 16 | word_model.NEVER << 8 | 8, 0 << 16 | word_model.NEVER << 8 | 8])
    weights = word_model.mixture_weights(codes, np.array([100_000, 100_000, 100_000]), 1_000_000)
    assert np.allclose(weights[3], [0.5, 0.5, 0], atol=0.01) and weights[0, 0] == 0 and np.allclose(weights.sum(1), 1)


def test_own_text_is_left_out_of_its_prediction(spark):
    """Each text repeats its own pair of words; no other text has it, so pairs must count for nothing."""
    rows = [(k, f"own{k} pair{k} " * 50, None, None, None) for k in range(40)]
    blocks = word_model.saved(word_model.token_blocks(spark.createDataFrame(rows, DOCUMENTS).select(
        "doc_id", "text", F.lit(True).alias("train")).coalesce(1)), "blocks")
    weights = word_model.train_word_model(blocks)[0].weights
    assert weights[0, 2] > 0.9


def test_unseen_documents_are_likelier_than_by_single_words(spark, medium):
    got = [r for r in word_model.document_scores(spark, medium).collect() if r.held_out]
    assert sum(r.score for r in got) > 0.9 * sum(r.base_score for r in got)
    assert all(r.score < 0 for r in got)


def test_no_texts_and_nothing_to_learn_from(docs, nothing):
    assert word_model.score_texts(nothing, F.lit(True)).count() == 0
    got = word_model.score_texts(docs, F.lit(False)).collect()
    assert len(got) == docs.count() and {(r.n_known, r.train_tokens) for r in got} == {(0, 0)}
    assert all(math.isfinite(r.score) and r.base_score == 0 for r in got)
