"""Small string expressions shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls \t..\r and
# \x1c..\x1f, NEL, and every Unicode space or line/paragraph separator.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


# The same characters spelled out for a character-set trim (cheaper than a regex).
_WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column) -> Column:
    """Remove outer white space, tabs and newlines included."""
    return F.trim(c, F.lit(_WS_CHARS))


def strip_if_needed(c: Column) -> Column:
    """``strip(c)``, faster for texts that rarely have outer white space: those
    that begin and end with a visible ASCII character are left as they are."""
    visible = lambda end: F.ascii(end).between(0x21, 0x7E)
    return F.when(visible(c) & visible(F.substring(c, -1, 1)), c).otherwise(strip(c))


def nonempty(c: Column) -> Column:
    """``c`` unless it is null or the empty string."""
    return F.when(c.isNotNull() & (c != F.lit("")), c)


#: JSON values that count as missing, as text.
FALSY_TEXTS = ("0", "0.0", "false", "[]", "{}")


def truthy_text(c: Column, is_text: Column) -> Column:
    """``c`` when the JSON value it came from is truthy.

    JSON values arrive as their text; null, '', numeric zero, false and empty
    arrays or objects count as missing.  ``is_text`` says whether the value was
    a text, such as ``"0"``, which is none of these; it is only looked at where
    that matters.
    """
    return F.when(c.isNotNull() & (c != "") & (~c.isin(*FALSY_TEXTS) | is_text), c)


def zfill2(c: Column) -> Column:
    """Left-pad with zeros to two characters, leaving longer text alone."""
    return F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)


def int_or_null(c: Column) -> Column:
    """Integer value of text holding an optionally signed decimal integer with
    optional outer white space; null otherwise or outside the int range."""
    return F.regexp_extract(c, rf"^{_WS}*([+-]?[0-9]+){_WS}*$", 1).try_cast("int")
