"""Small documents with the cases that real tables bring: nulls, blanks, repeats, long texts."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vo", "shu", "pel", "dri", "on"]


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """``(doc_id, text, lang, source, n_chars)``; id 3 is repeated, once whole and once with another text."""
    base = prose(1, 300)
    edited = base.split(" ")
    edited[150] = "changed"
    rows = [(1, base), (2, base), (3, base), (3, base), (3, prose(2, 80)), (4, " ".join(edited)), (5, None), (6, ""),
            (7, " \n\t "), (8, "one two"), (9, "one two"), (10, prose(3, 30000)), (11, "é" * 400), (12, "?!" * 300),
            (None, prose(4, 50)), (None, None), (13, prose(5, 60) + "\n" + base[300:900] + "\n" + prose(6, 60))]
    return [(i, t, None if k % 5 == 4 else "xx", None if k % 3 == 2 else f"s{k % 2}", None) for k, (i, t) in enumerate(rows)]


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
