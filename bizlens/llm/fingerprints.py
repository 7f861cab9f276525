"""Fingerprint texts with a homomorphic multiset hash.

A text's paragraphs are cut into clauses, each with the white space after it,
so that nothing of the text is lost.  Every clause is hashed to a wide vector
of -1 and 1, and the fingerprint is the sum of the vectors, each coordinate
modulo 2^32, more than a text can have clauses.  It doesn't depend on the order of clauses; adding or removing
clauses adds or subtracts their fingerprint; and equal texts have equal
fingerprints.  As the products of unlike vectors cancel out, the scalar
product of two fingerprints estimates how many clauses the texts share, which
gives their likeness.

Null and empty texts have no clauses; their fingerprint is zero.  All work is done by DataFrame
functions: a text's clauses are summed where they are read, and one row for
each text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Coordinates of a fingerprint: two 64-bit hashes of a clause give their signs.
WIDTH = 128
MODULUS = 1 << 32
#: A clause ends after a mark and the white space behind it, before a capital after white space, or with its line.
CLAUSE_END = r"(?<=\p{Punct}\s)|(?<=\s)(?=\p{Lu})|(?<=\n)"



def _wrap(x: Column) -> Column:
    """``x`` modulo 2^32 as a 32-bit integer, -2^31 to 2^31 - 1."""
    return (F.pmod(x + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("int")


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint) of the texts with each combination of ``keys``; texts with the same keys are summed."""
    clauses = F.array_remove(F.split(F.col(text), CLAUSE_END), "")
    rows = texts.select(*keys, F.explode_outer(clauses).alias("clause"))
    hashed = rows.select(*keys, "clause", *[F.when(F.col("clause").isNotNull(), F.xxhash64(F.lit(i), "clause")).alias(f"h{i}") for i in range(2)])
    # Bits i and i + 32 of a hash are counted in the halves of one sum.
    counts = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit((1 << 32) + 1))).alias(f"{h}_{i}") for h in ("h0", "h1") for i in range(32)]
    summed = hashed.groupBy(*keys).agg(F.count("clause").alias("clauses"), *counts).fillna(0, [f"{h}_{i}" for h in ("h0", "h1") for i in range(32)])
    ones = [half for h in ("h0", "h1") for i in range(32) for half in (F.col(f"{h}_{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"{h}_{i}", 32))]
    return summed.select(*keys, F.array(*[_wrap(2 * x - F.col("clauses")) for x in ones]).alias("fingerprint"))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' clauses together."""
    return F.zip_with(a, b, lambda x, y: _wrap(x.cast("long") + y))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of what is left of ``a`` when the clauses of ``b`` are removed."""
    return F.zip_with(a, b, lambda x, y: _wrap(x.cast("long") - y))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share, 0 to 1, of clauses that two fingerprints have in common; 1 for equal ones."""
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda s, t: s.cast("double") * t), F.lit(0.0), lambda total, term: total + term)
    shared = product(a, b)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(shared, product(a, a) + product(b, b) - shared))))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each coordinate."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(F.pmod(x.cast("long"), F.lit(MODULUS))), 8, "0")), "")
