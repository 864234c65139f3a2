"""Text expressions: white-space stripping, labels and file extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, line breaks and
# no-break spaces included); (?U) switches Java's \s to the Unicode class.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``trim`` only removes the ASCII space, so a regular expression is used.
    Text made only of white space becomes the empty string. Idempotent.
    """
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def name_key(name: Column | str) -> Column:
    """A name without regard to case and white space: edges stripped, each inner
    run of white space one space, lower case."""
    return F.lower(F.regexp_replace(strip_unicode(name), r"(?U)\s+", " "))


def code_key(code: Column | str) -> Column:
    """An indicator code without any white space, in lower case."""
    return F.lower(F.regexp_replace(_col(code), r"(?U)\s+", ""))


def label_text(value: Column | str) -> Column:
    """A value as label text: NULL prints as ``None``, anything else unchanged."""
    return F.coalesce(_col(value).cast("string"), F.lit("None"))


def extension_of(filename: Column | str) -> Column:
    """Lower-cased text after the last '.', NULL when there is no dot.

    Nothing is trimmed, so 'x.pdf ' has extension 'pdf ' and 'a.tar.gz' 'gz'.
    """
    name = _col(filename)
    return F.when(
        name.contains("."),
        F.lower(F.regexp_extract(name, r"\.([^.]*)\z", 1)),
    )
