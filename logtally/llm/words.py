"""Words of a text as column expressions.

Two kinds of words are used. *Plain* words are runs of digits, letters and
non-ASCII characters, with A-Z lower-cased. *Spaced* words are runs of
anything but ASCII white space.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BETWEEN_PLAIN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_SPACED = r"[\x20\x09-\x0D]+"
# Non-ASCII characters that Unicode lower-casing may change.
_OTHER_CAPITALS = r"[^\x00-\x7F&&[\p{Lu}\p{Lt}\p{Nl}\p{So}]]"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    Spark's ``lower`` is several times faster than ``translate`` and gives the
    same where no other capital occurs.
    """
    return F.when(
        text.rlike(_OTHER_CAPITALS), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    ).otherwise(F.lower(text))


def plain_words(text: Column) -> Column:
    """The plain words of ``text`` in order; an empty array for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_PLAIN), "")


def spaced_word_count(text: Column) -> Column:
    """How many spaced words ``text`` has; 0 for null."""
    words = F.split(F.coalesce(text, F.lit("")), BETWEEN_SPACED)
    return F.size(F.array_remove(words, "")).cast("long")
