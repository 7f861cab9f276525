"""Category lists: comma-separated text, order and case significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it, plus the ASCII separators \x1c-\x1f.
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def trim_unicode(s: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(s, rf"^{_SPACE}+|{_SPACE}+$", "")


def category_set(text: Column | str) -> Column:
    """Distinct trimmed, non-empty pieces of a comma-separated list (empty for NULL)."""
    s = F.col(text) if isinstance(text, str) else text
    pieces = F.transform(F.split(F.coalesce(s, F.lit("")), ","), trim_unicode)
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def id_list(text: Column | str) -> Column:
    """Ids in a comma-separated friend list: trimmed, empty pieces and ``None`` dropped."""
    s = F.col(text) if isinstance(text, str) else text
    pieces = F.transform(F.split(F.coalesce(s, F.lit("")), ","), trim_unicode)
    return F.filter(pieces, lambda p: (p != "") & (p != "None"))
