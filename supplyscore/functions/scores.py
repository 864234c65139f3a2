"""Score expressions: risk bands, half-even rounding and score labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyscore.config import BAND_COLOURS, RISK_BANDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_nan(score: Column | str) -> Column:
    """NaN becomes NULL, so means skip it the way they skip a missing value."""
    s = _col(score)
    return F.when(~F.isnan(s), s)


def risk_band(score: Column | str, null_label: str | None = None) -> Column:
    """Band a score: Critical < 30 <= High < 50 <= Medium < 70 <= Good < 85 <= Excellent.

    Lower bounds are inclusive and there is no range check, so -5 is
    Critical and 120 is Excellent. A NULL score gives ``null_label``.
    """
    s = _col(score)
    expr = None
    # Walk the bands from the top so each test is a single comparison.
    for name, lower in reversed(RISK_BANDS[1:]):
        cond = s >= F.lit(lower)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.when(s.isNotNull(), F.lit(RISK_BANDS[0][0]))
    if null_label is not None:
        expr = expr.otherwise(F.lit(null_label))
    return expr


def round_half_even(value: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, half to even on the value scaled in double.

    The value is scaled by 10**places, rounded to the nearest integer with
    ties to even (``rint``), and scaled back; 56.125 gives 56.12. Adding 0.0
    turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(_col(value).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def text_1dp(value: Column | str) -> Column:
    """Format a double with exactly one decimal, rounding the exact binary value
    half to even (81.25 gives '81.2', 60.55 gives '60.5'); no digit grouping."""
    return F.regexp_replace(F.format_number(_col(value).cast("double"), 1), ",", "")


def plain_number(value: Column | str) -> Column:
    """The shortest decimal text of a double, with at least one decimal and no
    exponent: 72.0, 72.25, 100000000.0."""
    text = _col(value).cast("double").cast("string")
    digits = F.rtrim(F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]", ""), F.lit("0"))
    exponent = F.substring_index(text, "E", -1).cast("int")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    fraction = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(~text.contains("E"), text).when(exponent > 0, large).otherwise(small)


def band_colour(band: Column | str) -> Column:
    """Display colour of a risk band; NULL for an unknown band."""
    pairs = []
    for name, colour in BAND_COLOURS.items():
        pairs.extend([F.lit(name), F.lit(colour)])
    return F.try_element_at(F.create_map(*pairs), _col(band))
