"""Column expressions shared by the jobs.

Everything here returns a ``Column`` made of Spark built-ins, so it stays inside whole-stage
code generation and pushes down where Spark allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer count as a strict loader accepts it: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c) -> Column:
    """Text count to ``int``: trimmed, read as a number, truncated toward zero.

    ``'12.7'`` gives 12, ``' 12 '`` gives 12; text that is no number (``'abc'``, ``'N/A'``,
    ``'1,2O4'``) and NULL give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,6)").try_cast("int"))


def parse_strict_int(c) -> Column:
    """Text to ``int`` only when it is an optional sign and digits (blanks around allowed)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_number_or(c, default: float = 0.0) -> Column:
    """Trimmed text that parses as a number keeps its value as ``double``, else ``default``."""
    t = F.trim(_col(c))
    return F.coalesce(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")), F.lit(default))


# Product-name rules; each rule is (kind, pattern, canonical name) and the first match wins.
# Full preset: prefix DEXAMETHA and PREDNISON; exact A-METHAPRED, DEPO-MEDRO, SOLU-MEDRO
# (methylprednisolone brands) and SOLU-CORTE (hydrocortisone).
FULL_NAME_RULES = (
    ("prefix", "DEXAMETHA", "DEXAMETHASONE"),
    ("prefix", "PREDNISON", "PREDNISONE"),
    ("exact", "A-METHAPRED", "METHYLPREDNISOLONE"),
    ("exact", "DEPO-MEDRO", "METHYLPREDNISOLONE"),
    ("exact", "SOLU-MEDRO", "METHYLPREDNISOLONE"),
    ("exact", "SOLU-CORTE", "HYDROCORTISONE"),
)
# Short preset: only the cut-off spellings of dexamethasone and prednisone.
SHORT_NAME_RULES = (
    ("exact", "DEXAMETHA", "DEXAMETHASONE"),
    ("exact", "DEXAMETHAS", "DEXAMETHASONE"),
    ("exact", "PREDNISON", "PREDNISONE"),
)


def canonicalize(c, rules: Sequence[tuple[str, str, str]] = FULL_NAME_RULES) -> Column:
    """Apply ordered prefix / exact rules, first match wins; other values (NULL too) pass."""
    c = _col(c)
    expr = None
    for kind, pattern, result in rules:
        if kind == "prefix":
            cond = c.startswith(pattern)
        elif kind == "exact":
            cond = c == pattern
        elif kind == "contains":
            cond = c.contains(pattern)
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return c if expr is None else expr.otherwise(c)


def match_any(c, prefixes: Sequence[str] = (), contains: Sequence[str] = (),
              exact: Sequence[str] = ()) -> Column:
    """Case-sensitive OR of ``startswith``, ``contains`` and equality tests; NULL never matches."""
    c = _col(c)
    tests = [c.startswith(p) for p in prefixes] + [c.contains(s) for s in contains]
    if exact:
        tests.append(c.isin(list(exact)))
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


# Steroid and inhaler class filters as the utilization reports use them.
CLASS_PREFIXES = ("ALBUTEROL", "DEXAMETHA", "PREDNISON", "A-METHA", "SOLU-MEDR", "DEPO-MEDR",
                  "SOLU-CORTE")
CLASS_PAIR_PREFIXES = ("ALBUTER", "DEXAMETHA", "PREDNISON", "A-METHA", "SOLU-MEDR", "DEPO-MEDR",
                       "SOLU-CORTE")
CLASS_SPEND_EXACT = ("ALBUTEROL",)
CLASS_SPEND_CONTAINS = ("DEXAMETHA", "PREDNISON", "METHYLPRED")
CLASS_CANONICAL = ("ALBUTEROL", "DEXAMETHASONE", "PREDNISONE", "METHYLPREDNISOLONE",
                   "HYDROCORTISONE")


# Age units and their factor to years: decades, years, months, weeks, days.
AGE_UNIT_YEARS = (("DEC", 10.0), ("YR", 1.0), ("MON", 1.0 / 12.0), ("WK", 1.0 / 52.0),
                  ("DY", 1.0 / 365.0))
# Pounds per kilogram.
LBS_PER_KG = 2.20462262


def age_in_years(value, unit, units=AGE_UNIT_YEARS) -> Column:
    """Age times the unit's factor; any other unit (``HR``, NULL) gives 0."""
    value, unit = _col(value), _col(unit)
    expr = None
    for code, factor in units:
        term = value * F.lit(factor)
        expr = F.when(unit == code, term) if expr is None else expr.when(unit == code, term)
    return expr.otherwise(F.lit(0.0))


def weight_in_lbs(value, unit) -> Column:
    """Weight times 2.20462262 when the unit is ``KG``; any other unit leaves it unchanged."""
    value, unit = _col(value), _col(unit)
    return F.when(unit == "KG", value * F.lit(LBS_PER_KG)).otherwise(value)


def zero_to_null(c) -> Column:
    """A zero becomes missing."""
    return F.nullif(_col(c), F.lit(0.0))


def recode(c, mapping: dict, null_as=None) -> Column:
    """Replace listed values, optionally fill NULL; other values pass unchanged."""
    c = _col(c)
    expr = c
    if mapping:
        e = None
        for k, v in mapping.items():
            e = F.when(c == k, F.lit(v)) if e is None else e.when(c == k, F.lit(v))
        expr = e.otherwise(c)
    if null_as is not None:
        expr = F.coalesce(expr, F.lit(null_as))
    return expr


def binary_label(c, positive: str = "DE") -> Column:
    """1 when the value equals ``positive``, otherwise 0 (NULL included)."""
    return F.when(_col(c) == positive, F.lit(1)).otherwise(F.lit(0))


# Soundex letter codes: BFPV 1, CGJKQSXZ 2, DT 3, L 4, MN 5, R 6, vowels and Y 0, H and W 7
# (7 is skipped, so H and W do not separate equal codes).
SOUNDEX_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SOUNDEX_CODES = "01230127022455012623017202"


def soundex_code(c) -> Column:
    """American Soundex of a name: first letter and three digits (``Smith`` -> ``S530``).

    The name is trimmed and upper-cased; characters outside A-Z are skipped. A NULL or blank
    name, or one not starting with A-Z, gives NULL so that it never matches anything.
    """
    u = F.upper(F.trim(_col(c)))
    letters = F.regexp_replace(u, "[^A-Z]", "")
    digits = F.translate(letters, SOUNDEX_LETTERS, SOUNDEX_CODES)
    # Keep the first letter's own code, drop H/W codes after it.
    digits = F.concat(F.substring(digits, 1, 1), F.regexp_replace(F.substring(digits, 2, 10_000), "7", ""))
    for d in "01234567":
        digits = F.regexp_replace(digits, f"{d}+", d)
    tail = F.regexp_replace(F.substring(digits, 2, 10_000), "0", "")
    code = F.substring(F.rpad(F.concat(F.substring(letters, 1, 1), tail), 4, "0"), 1, 4)
    return F.when(u.rlike("^[A-Z]"), code)


def surrogate_id(*cols) -> Column:
    """A ``bigint`` id that is a pure function of the key text, so reruns give the same id."""
    key = F.concat_ws("\u0001", *[_col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def unit_draw(seed, *cols) -> Column:
    """A reproducible draw in [0, 1) from the seed and a key, independent of partitioning."""
    key = F.concat_ws("\u0001", F.lit(str(seed)), *[_col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))
