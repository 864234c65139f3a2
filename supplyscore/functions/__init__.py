"""Column expressions: scalar functions applied to whole tables.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage generated code; none needs a Python worker.
"""

from supplyscore.functions.scores import (
    band_colour,
    clean_nan,
    risk_band,
    round_half_even,
    text_1dp,
)
from supplyscore.functions.text import (
    extension_of,
    label_text,
    strip_unicode,
)
from supplyscore.functions.coerce import (
    is_iso_date,
    parse_score,
    parse_timestamp,
    score_parses,
)

__all__ = [
    "band_colour",
    "clean_nan",
    "risk_band",
    "round_half_even",
    "text_1dp",
    "extension_of",
    "label_text",
    "strip_unicode",
    "is_iso_date",
    "parse_score",
    "parse_timestamp",
    "score_parses",
]
