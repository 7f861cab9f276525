"""Readings of user fields: elite years in any encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elite_years(text: Column | str) -> Column:
    """Ascending, distinct years from each maximal run of digits; empty when none.

    Accepts ``2012,2013``, ``2014, 2015,``, ``{"year": 2016}`` and ``[2017, 2018]``.
    """
    s = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(F.coalesce(s, F.lit("")), F.lit(r"(\d+)"), 1)
    years = F.filter(F.transform(runs, lambda r: r.try_cast("int")), lambda y: y.isNotNull())
    return F.array_sort(F.array_distinct(years))
