"""Token links against whole texts encoded one by one."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from odd_rows import DOCUMENTS
from rxspark.llm import token_links
from rxspark.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["a", " ", "  ", " a", "a ", "a  ", "two  words \n\n then\tmore ", "▁", "word ▁x", "<|endoftext|> <s> </s> <unk>", "it's 12345 o'clock!?",
         "naïve café à la carte", "日本語のテキスト と 漢字", "😀 😀😀 👩‍👩‍👧 x", "nbsp  thin  end　", "é ü é", "ﷺ x ﷺ", "\x00 \x01a", "x" * 3000,
         "é ä b", "tab\t tab \t", "\r\n \r\n"]


def brute_force(rows):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    parsed, count = [], Counter()
    for doc_id, text in rows:
        want, groups = (" " + (text or "")).encode(), []
        ids = (a.encode(want.decode(), add_special_tokens=False).ids, b.encode(text or ""))
        parts = ([token_links.byte_level(a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]])
        if text and b"".join(parts[0]) == want == b"".join(parts[1]):
            ends = [list(accumulate(map(len, side))) for side in parts]
            cuts = set(ends[0]) & set(ends[1])
            groups = [([], []) for _ in cuts]
            for side in (0, 1):
                k = 0
                for i, end in zip(ids[side], ends[side]):
                    groups[k][side].append(i)
                    k += end in cuts
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        count.update(links.keys())
        parsed.append((doc_id, groups, links))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for doc_id, groups, links in parsed:
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        yield (doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
               sum(n for pair, n in links.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in links.items()),
               sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("which", ["docs", "small", "texts"])
def test_links_match_whole_texts(spark, request, which, monkeypatch):
    monkeypatch.setattr(token_links, "BLOCK_BYTES", 200_000)
    if which == "texts":
        rows = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(TEXTS + TEXTS[:5])], DOCUMENTS)
    else:
        rows = request.getfixturevalue(which)
        rows = read_table(spark, rows, "documents") if isinstance(rows, str) else rows
    got = token_links.align_tokens(rows, *FILES).collect()
    assert Counter(map(tuple, got)) == Counter(brute_force((r.doc_id, r.text) for r in rows.collect()))


def test_no_texts(spark, nothing):
    assert token_links.align_tokens(nothing, *FILES).count() == 0
    empty = spark.createDataFrame([(1, None, None, None, None), (2, "", None, None, None)], DOCUMENTS)
    assert {tuple(r)[1:] for r in token_links.align_tokens(empty, *FILES).collect()} == {(0, 0, 0, 0, 0, 0, "")}
