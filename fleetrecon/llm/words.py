"""What counts as a word, in Spark expressions and in Python.

A word is a longest run of characters other than the six ASCII white-space characters (space,
tab, line feed, vertical tab, form feed, carriage return).  Other white space, such as a
no-break space, is part of a word.  ``bytes.split()`` splits at exactly these characters, and
``bytes.lower()`` changes A-Z alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z lower-cased on request; none for None."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()
