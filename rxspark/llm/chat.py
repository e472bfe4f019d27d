"""Conversations as training texts, with the assistant's words marked for the loss.

The chat template is a black box: a function from turns to text. Each conversation is rendered
turn by turn; what a longer prefix adds to a shorter one is the last turn's span, and two probe
renderings show where the turn's own words lie inside it. A template that changes what it has
already written (for example by dropping earlier remarks) is noticed, because the longer output
no longer starts with the shorter one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]

#: Strings with a meaning in the template; inside texts they are broken up by a backslash.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
TO_ESCAPE = re.compile(r"\\|" + "|".join(re.escape(c) for c in CONTROL))
TURN = re.compile(r"(?:\[INST\] )?(?P<role>(?:[^\\\n]|\\.)*)\n(?P<text>.*?)(?: \[/INST\]|</s>)", re.DOTALL)

FORMATTED = ("conv_id long, n_turns long, formatted string, rewrites boolean, "
             "turn_spans array<struct<start:long,end:long>>, loss_spans array<struct<start:long,end:long>>")


def escape(text: str) -> str:
    """Double backslashes and put one behind the first character of every control string."""
    return TO_ESCAPE.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def instruction_template(turns: Turns) -> str:
    """``<s>``, then each turn as role, line end and text between its marks."""
    out = ["<s>"]
    for role, text in turns:
        head = escape(role).replace("\n", "\\\n")
        out.append(f"{head}\n{escape(text)}</s>" if role == "assistant" else f"[INST] {head}\n{escape(text)} [/INST]")
    return "".join(out)


def read_turns(formatted: str) -> Turns:
    """The turns that :func:`instruction_template` wrote."""
    return [(unescape(m["role"]), unescape(m["text"])) for m in TURN.finditer(formatted, len("<s>"))]


def first_difference(a: str, b: str) -> int:
    """Length of the common start of two texts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def locate_turns(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, bool, list, list]:
    """Rendered text, whether the template rewrites history, turn spans and spans of the words.

    When history is rewritten, spans of earlier renderings mean nothing in the last one: both
    lists are then empty.
    """
    text, spans, words = template([]), [], []
    for k, (role, said) in enumerate(turns):
        longer = template(turns[:k + 1])
        if not longer.startswith(text):
            return template(turns), True, [], []
        probes = [template([*turns[:k], (role, probe)]) for probe in ("", "x", "y")]
        start = first_difference(probes[1], probes[2])
        words.append((start, start + len(longer) - len(probes[0])))
        spans.append((len(text), len(longer)))
        text = longer
    return text, False, spans, words


def format_conversations(rows: DataFrame, template: Callable[[Turns], str] = instruction_template) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the template's output, ``loss_spans`` covers exactly the assistant's words in it,
    and ``rewrites`` is true for templates that change earlier turns (then without spans). Turns are
    ordered by number, then role and text; repeated rows are turns of their own. Null roles and texts
    count as empty. Other columns are ignored. A conversation is one training text and so
    is rendered by one task.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        span = lambda found: [{"start": s, "end": e} for s, e in found]
        for batch in batches:
            out = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                turns = [(t["role"], t["text"]) for t in turns]
                text, rewrites, spans, words = locate_turns(turns, template)
                loss = [w for w, (role, _) in zip(words, turns) if role == "assistant"]
                out.append((conv_id, len(turns), text, rewrites, span(spans), span(loss)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "formatted", "rewrites", "turn_spans", "loss_spans"]) \
                .astype({"conv_id": "Int64"})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInPandas(render, FORMATTED))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and read turns and loss text back from the output as digests."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            turns = [read_turns(text) for text in batch["formatted"]]
            loss = ["".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                    for text, spans in zip(batch["formatted"], batch["loss_spans"])]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "n_turns": [len(t) for t in turns],
                "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(t) for t in loss], "loss_sha256": [sha(t) for t in loss],
                "formatted_chars": [len(t) for t in batch["formatted"]]})

    return format_conversations(rows).select("conv_id", "formatted", "loss_spans").mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
