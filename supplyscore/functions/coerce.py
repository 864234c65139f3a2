"""Typed values from feed text; failures give NULL or a flag, never an error.

Spark runs with ANSI mode on, so every conversion uses ``try_cast`` and is
guarded by a pattern that states the accepted form exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyscore.config import MISSING_SCORE_TOKENS
from supplyscore.functions.text import strip_unicode

# A signed decimal number with an optional exponent: 78, 78.0, -3, .5, 1e2.
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy-MM-dd with an optional HH:mm:ss, all fields two digits (year four).
_DATE_OR_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_DATE_ONLY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _score_state(text: Column | str) -> tuple[Column, Column, Column]:
    t = strip_unicode(_col(text))
    missing = t.isNull() | t.isin(*MISSING_SCORE_TOKENS)
    numeric = t.rlike(_NUMBER)
    return t, missing, numeric


def parse_score(text: Column | str) -> Column:
    """Score text to DOUBLE: trimmed, missing tokens and bad numbers as NULL."""
    t, missing, numeric = _score_state(text)
    return F.when(~missing & numeric, t.try_cast("double"))


def score_parses(text: Column | str) -> Column:
    """True when the score text is a number or stands for a missing score."""
    _, missing, numeric = _score_state(text)
    return missing | F.coalesce(numeric, F.lit(False))


def parse_timestamp(text: Column | str) -> Column:
    """Date text to TIMESTAMP_NTZ: exactly yyyy-MM-dd (midnight) or
    yyyy-MM-dd HH:mm:ss; impossible dates such as 2024-02-30 give NULL."""
    t = _col(text)
    return F.when(t.rlike(_DATE_OR_TIME), t.try_cast("timestamp_ntz"))


def is_iso_date(text: Column | str) -> Column:
    """True only for a real calendar date written exactly yyyy-MM-dd."""
    t = _col(text)
    return F.coalesce(t.rlike(_DATE_ONLY) & t.try_cast("date").isNotNull(), F.lit(False))
