"""Steps that return whole rows keep all other columns, whatever their names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxspark.llm import decontaminate, exact_dedup, jaccard_join, language, mixing, url_filter

NAMES = ["row", "id", "sha", "text_sha256", "stays", "kept", "score", "lang_pred", "_text", "_letters", "words", "place", "whole",
         "below", "source_key", "host_size", "best", "action", "rule_host", "digest", "a.b", "two words"]


def widened(rows):
    return rows.select("*", *[F.lit(k).alias(name) for k, name in enumerate(NAMES)])


@pytest.mark.parametrize("step", [language.keep_identified, exact_dedup.drop_exact_copies, jaccard_join.drop_similar,
                                  lambda rows: decontaminate.drop_contaminated(rows, rows.sparkSession.createDataFrame(
                                      [(1, "one two three four five six")], "item_id long, text string"))])
def test_filters(docs, step):
    rows = step(widened(docs))
    assert rows.columns == [*docs.columns, *NAMES]
    got = rows.collect()
    assert got and all(tuple(r)[len(docs.columns):] == tuple(range(len(NAMES))) for r in got)


def test_mix_replaces_its_own_columns(docs):
    rows = mixing.take_mix(widened(docs).withColumn("copies", F.lit(-1)).withColumn("size", F.lit("kept")))
    assert rows.columns == [*docs.columns, *NAMES, "size", "copies"]
    assert {r.copies for r in rows.collect()} <= {1, 2, 3} and {r["size"] for r in rows.collect()} == {"kept"}


def test_urls(spark):
    pages = widened(spark.createDataFrame([("http://a.com/x",), ("http://b.net/fr/",), ("x://" + "a." * 50_000 + "net/es/",)], "url string"))
    got = url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.SITE_RULES))
    assert got.columns == ["url", *NAMES, "host", "path", "rule", "verdict"]
    assert [r.rule for r in got.orderBy(F.length("url")).collect()] == ["com/", "net/fr/", "net/es/"]
