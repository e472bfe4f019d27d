"""Secrets in texts: known credential shapes, and literals assigned to sensitive names.

The second search reads source and configuration syntax. It lexes assignments into names and
literals, follows constants from the name they are defined under to the names they are later
assigned to, and scores each literal by the most sensitive of those names.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.sources.tables import read_table

KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

#: How strongly a part of a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.6, "key": 0.5}
HINT = re.compile("|".join(["passw", "passphrase", "pwd", "secret", "token", "credential", "private", "auth", "key"]),
                  re.IGNORECASE | re.ASCII)
PLACEHOLDER = re.compile(r"(?i)^(change.?me|example|placeholder|your.*|none|null|true|false|undefined|(.)\2*|<.*>|\$\{.*\}|\{\{.*\}\})$")
#: Strings in quotes, with escaped quotes inside; a backslash before the last quote may also be plain text.
QUOTED = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|"[^"\n]*"|'[^'\n]*')"""
JOINED = rf"(?:[ \t]*\+[ \t]*(?:{QUOTED}|[\w.]+))*"
#: A name begins only where a run of name characters does, so that long dotted runs are read once. It may be a subscript.
TARGET = r"""(?<![\w.-])[\d.-]*+(?P<name>[A-Za-z_][\w.-]*+)["']?\]?[ \t]*(?::=|=>|=(?!=)|:(?!/))[ \t]*"""
STATEMENT = re.compile(rf"""{TARGET}(?P<value>(?:{QUOTED}|[^\s"',;#]+){JOINED})""", re.ASCII)
#: Assignments inside the unquoted value of another one. An unquoted value is only looked at, so that the search goes on
#: at its start, and ends at the next bracket or assignment, so that no text is read more than twice.
INNER = re.compile(rf"""{TARGET}(?:(?P<quoted>{QUOTED}{JOINED})|(?=(?P<open>[^\s"',;#()\[\]{{}}?&=:]+{JOINED})))""", re.ASCII)
#: Values that stand behind a name without a sign of assignment, or behind its type.
DECLARED = (
    re.compile(rf"#[ \t]*define[ \t]+(?P<name>[A-Za-z_]\w*+)[ \t]+(?P<value>{QUOTED})", re.ASCII),
    re.compile(rf"\bvar[ \t]+(?P<name>[A-Za-z_]\w*+)[ \t]+[\w.*\[\]]++[ \t]*=[ \t]*(?P<value>{QUOTED}{JOINED})", re.ASCII),
    re.compile(rf"(?<![\w.-])(?P<name>[A-Za-z_]\w*+)[ \t]*:[ \t]*[&\w.<>\[\]?]++(?:[ \t]+\w++)?[ \t]*=[ \t]*(?P<value>{QUOTED}{JOINED})",
               re.ASCII))
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:-]*+)(?:\s[^<>\n]*+)?>[ \t]*(?P<value>[^<>\s]++)[ \t]*</(?P=name)>", re.ASCII)
TERM = re.compile(r""""(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>[^\s"'+]+)""")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
THRESHOLD = 0.45

SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, n_named long, "
          "secrets array<struct<kind:string,start:long,end:long,name:string,score:double>>")


def name_score(name: str) -> float:
    """Sensitivity of a variable or configuration name, from its camel-case and snake-case parts."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(p, 0.0) for p in parts + joined), default=0.0)


def literal_score(value: str) -> float:
    """How much a literal looks like a real secret: 0 for short texts, placeholders and prose."""
    if len(value) < 8 or " " in value or PLACEHOLDER.match(value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    mixed = any(c.isdigit() for c in value) + any(c.isalpha() for c in value) + any(not c.isalnum() for c in value)
    return min(1.0, entropy / 4) * (1.0 if mixed > 1 else 0.6)


def assignments(text: str) -> Iterator[tuple[str, int, int]]:
    """Name, value start and value end of every assignment, also of those inside another one's unquoted value."""
    outer = set()
    for m in STATEMENT.finditer(text):
        outer.add(m.start("name"))
        yield m["name"], *m.span("value")
    for m in INNER.finditer(text):
        if m.start("name") not in outer:
            yield m["name"], *m.span("quoted" if m["quoted"] else "open")
    for pattern in DECLARED:
        for m in pattern.finditer(text):
            yield m["name"], *m.span("value")


def named_literals(text: str) -> list[tuple[int, int, str, float]]:
    """``(start, end, name, score)`` of literals that reach a sensitive name, directly or by way
    of other names."""
    literals, sources, scores = defaultdict(list), defaultdict(set), {}
    for name, first, last in assignments(text):
        scores[name] = name_score(name)
        for t in TERM.finditer(text, first, last):
            group = t.lastgroup
            literals[name].append((t.start(group), t.end(group), t[group]))
            if group == "bare":
                sources[name].add(t["bare"].strip("${}();"))
    for m in ELEMENT.finditer(text):
        scores[m["name"]] = name_score(m["name"])
        literals[m["name"]].append((*m.span("value"), m["value"]))
    reached = {n: (s, n) for n, s in scores.items() if s > 0}
    todo = sorted(reached, key=lambda n: scores[n])
    while todo:
        name = todo.pop()
        for source in sources[name]:
            if source in literals and reached[name][0] > reached.get(source, (0.0, ""))[0]:
                reached[source] = reached[name]
                todo.append(source)
    found = {}
    for name, (sensitivity, target) in reached.items():
        for start, end, value in literals[name]:
            score = sensitivity * literal_score(value)
            if score >= THRESHOLD and value not in literals and value.strip("${}();") not in literals:
                found[start, end] = max(found.get((start, end), (0.0, "")), (score, target))
    spans, reach = [], 0
    for (start, end), (score, target) in sorted(found.items(), key=lambda f: (f[0][0], -f[0][1])):
        if end > reach:  # else part of a longer literal
            spans.append((start, end, target, score))
            reach = end
    return spans


def scan_text(text: str) -> list[tuple[str, int, int, str | None, float]]:
    """All secrets of one text as ``(kind, start, end, name, score)``, by start and then kind.

    Offsets are code points, the end exclusive. Named literals that overlap a span of a known
    shape are not reported again.
    """
    spans = [("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)]
    if HINT.search(text):
        spans += [("assign", *m.span(), m[1], 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        known = sorted((s[1], s[2]) for s in spans)
        starts, reach = [s for s, _ in known], [0, *accumulate((e for _, e in known), max)]
        for start, end, name, score in named_literals(text):
            if reach[bisect_left(starts, end)] <= start:
                spans.append(("named", start, end, name, score))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts by kind and ``secrets``, the spans with name and score.

    Kinds: ``assign`` (a credential word with a value of 12 or more characters), ``access``
    (cloud access key ids), ``hex`` (16 or more hexadecimal digits), ``named`` (literals that reach
    a sensitive name). Null and empty texts have none. Repeated rows are each reported.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [scan_text(t or "") for t in batch["text"]]
            kinds = [Counter(s[0] for s in spans) for spans in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{f"n_{k}": [c[k] for c in kinds] for k in KINDS},
                                "secrets": [[dict(zip(("kind", "start", "end", "name", "score"), s)) for s in spans]
                                            for spans in found]})

    return docs.selectExpr(f"`{id_col}` as doc_id", f"`{text_col}` as text").mapInPandas(scan, SCHEMA)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents of ``root``: counts, all spans as text, and a digest of the spans
    with a known shape (``kind:start:end``, comma-joined)."""
    found = find_secrets(read_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "named")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), "n_named")
