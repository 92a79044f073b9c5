"""Column expressions for text cleaning and match keys.

All are built-in Spark expressions, so they run inside whole-stage code generation and can be
pushed next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetrecon.spec import MISSING_TOKENS

# Whitespace stripped by the loose key: Unicode white space plus the four ASCII information
# separators (0x1C-0x1F) that Python's str.strip also removes.
_EDGE_WHITESPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """True when the value is NULL or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def is_token(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """True when the value is exactly a missing-value token (NULL is not a token)."""
    return F.coalesce(_col(c).isin(list(tokens)), F.lit(False))


def null_tokens(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """The value, or NULL when it is a missing-value token.  Other text is kept byte for byte."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_space_only(c: Column | str) -> Column:
    """True for one or more U+0020 spaces and nothing else."""
    return F.coalesce(_col(c).rlike(r"^ +\z"), F.lit(False))


def trim_spaces(c: Column | str) -> Column:
    """Removes U+0020 spaces from both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def serial_key(raw: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Match key of the reconciliation: NULL for a missing or space-only serial, else the
    serial with edge spaces removed and upper-cased.  Inner spaces and tabs are kept, so
    'AB 1' and 'AB1' stay different keys."""
    trimmed = F.trim(null_tokens(raw, tokens))
    return F.when(trimmed != F.lit(""), F.upper(trimmed))


def loose_key(raw: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Key of the offline matcher: NULL for a missing serial, else the serial with all Unicode
    white space stripped from both ends and upper-cased ('' when nothing remains)."""
    return F.upper(F.regexp_replace(null_tokens(raw, tokens), _EDGE_WHITESPACE, ""))


def lower_trim(c: Column | str) -> Column:
    """Case- and edge-space-insensitive form used for host and user comparisons."""
    return F.lower(F.trim(_col(c)))


def host_key(c: Column | str) -> Column:
    """Host name trimmed of spaces, lower-cased and cut before the first '.'."""
    return F.substring_index(F.lower(F.trim(_col(c))), ".", 1)


def user_key(c: Column | str) -> Column:
    """The first of several users without domain and mail host, trimmed and in lower case."""
    first = F.substring_index(_col(c), ",", 1)
    return lower_trim(F.substring_index(F.regexp_replace(first, r"^[^\\]*\\", ""), "@", 1))


def equals_ignoring_case(c: Column | str, value: str) -> Column:
    """Case-insensitive comparison that ignores trailing spaces."""
    return F.lower(F.rtrim(_col(c))) == F.lit(value.lower().rstrip(" "))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only U+0020 spaces."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(True))
