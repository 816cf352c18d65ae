"""Text expressions: key normalisation and label tests.

Delivered text is raw.  Ids and periods carry stray spaces and mixed case, and
labels are compared the way the agency's database compares them: ignoring case
and outer spaces.  All helpers return native Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: ColumnOrName) -> Column:
    """Trimmed, upper-cased text: the form in which ids and periods compare."""
    return F.upper(F.trim(_col(c)))


def label_is(c: ColumnOrName, text: str) -> Column:
    """True when ``c`` equals ``text`` ignoring case and outer spaces."""
    return F.lower(F.trim(_col(c))) == F.lit(text.strip().lower())


def mentions(c: ColumnOrName, word: str) -> Column:
    """True when ``c`` contains ``word`` ignoring case (``LIKE '%word%'``)."""
    return F.lower(_col(c)).contains(word.lower())


def concat_text(*cols: ColumnOrName) -> Column:
    """Concatenate as text with NULL counted as empty."""
    return F.concat_ws("", *[_col(c) for c in cols])


def text_length(c: ColumnOrName) -> Column:
    """Length without trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, with empty text turned to NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)
