"""Replace personal data in texts by format-preserving pseudonyms.

Card numbers, telephone and social security numbers, IP addresses, dates and
the names of e-mail addresses are found by pattern and validated (check digit,
ranges, calendar).  Each is then a number within the set of all values of its
format, and a keyed Feistel network permutes that set.  The same value so gets
the same pseudonym in every document, different values get different ones, and
the result has the same separators and again a valid check digit or date.

The other text stays as it is.  Null texts stay null.  What fails validation,
such as a date of February 30, is left alone, unless a shorter or another value
begins in it, as where a card number is followed by its expiry date.

Each row is handled by itself, so repeated rows get the same result; an empty table gives an
empty one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
import string
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Letters that are permuted together; longer names are permuted in linked blocks.
LETTERS = 128
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
RESULT = "text string, found array<string>"

#: Patterns of values, the first to be tried first.  A card number that goes on in other numbers has several lengths, the longest first.
FORMATS = [
    ("email", r"(?<![\w.%+-])(?P<email>[\w.%+-]+)@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"),
    ("address", r"(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\w)"),
    ("date", r"(?<![\w-])(?P<date>\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\w-])"),
    ("social", r"(?<![\w-])(?P<social>\d{3}-\d\d-\d{4})(?![\w-])"),
    *(("card", rf"(?<![\w+])(?<![A-Za-z_]-)(?P<card>\d(?:[ -]?\d){{{n - 1}}})(?!\w|-[A-Za-z_])") for n in range(19, 12, -1)),
    ("phone", r"(?<![\w-])(?P<phone>(?:\+?1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9]\d{0,2}(?:[ ./()-]{0,2}\d){7,12})(?![\w-])"),
]
PATTERNS = [(kind, re.compile(pattern, re.A)) for kind, pattern in FORMATS]
#: Finds where a value may begin.
PERSONAL = re.compile("|".join(re.sub(r"\?P<\w+>", "?:", pattern) for _, pattern in FORMATS), re.A)
MAY_HOLD = re.compile("[0-9@]")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size``, another one for each ``tweak``.

    A balanced Feistel network permutes the next power of four; numbers outside go through again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            message = f"{tweak}|{size:x}|{i}|".encode() + right.to_bytes(width, "big")
            mixed = int.from_bytes(hashlib.blake2b(message, key=key, digest_size=max(16, width)).digest(), "big")
            left, right = right, left ^ mixed & mask
        value = left << half | right
        if value < size:
            return value


def _permute_letters(letters: str, alphabets: Iterable[str], key: bytes, tweak: str) -> str:
    """Permute texts whose n-th character comes from the n-th alphabet.

    Each block of a long text has a permutation that depends on all text before it, and the first one
    depends on the blocks after it in their new form, so that texts that differ anywhere differ from the start.
    """
    alphabets = list(alphabets)
    if len(letters) > LETTERS:
        blocks = [letters[i:i + LETTERS] for i in range(0, len(letters), LETTERS)]
        before = hashlib.blake2b(key=key)
        for i, block in enumerate(blocks[1:], 1):
            before.update(blocks[i - 1].encode())
            blocks[i] = _permute_letters(block, alphabets[i * LETTERS:(i + 1) * LETTERS], key, f"{tweak}|{before.hexdigest()}")
        after = hashlib.blake2b("".join(blocks[1:]).encode(), key=key).hexdigest()
        return "".join([_permute_letters(blocks[0], alphabets[:LETTERS], key, f"{tweak}|{after}"), *blocks[1:]])
    value, size = 0, 1
    for letter, alphabet in zip(letters, alphabets, strict=True):
        value, size = value * len(alphabet) + alphabet.index(letter), size * len(alphabet)
    value, result = permute(value, size, key, tweak), []
    for alphabet in reversed(alphabets):
        value, i = divmod(value, len(alphabet))
        result.append(alphabet[i])
    return "".join(reversed(result))


def _put_digits(old: str, digits: str) -> str:
    """``old`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in old)


def _check_sum(digits: str) -> int:
    """The Luhn sum modulo 10 of digits, the last of which is the check digit."""
    numbers = [int(c) for c in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * x, 10)) for x in numbers[1::2])) % 10


def _card(old: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", old)
    if _check_sum(digits):
        return None
    if digits[0] in "3456":
        body = digits[0] + _permute_letters(digits[1:-1], [string.digits] * (len(digits) - 2), key, "card" + digits[0])
    elif "2221" <= digits[:4] <= "2720":
        least = 2221 * 10 ** (len(digits) - 5)
        body = str(least + permute(int(digits[:-1]) - least, 500 * 10 ** (len(digits) - 5), key, "card2"))
    else:
        return None
    return _put_digits(old, body + str(-_check_sum(body + "0") % 10))


def _phone(old: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", old)
    american = len(digits) == 10 and old[0] != "+" or len(digits) == 11 and digits[0] == "1"
    country = digits[:-10] if american else re.match(r"\+(\d*)", old)[1][:2]
    own = digits[len(country):]
    if american:
        # Area codes and exchanges that begin with 0 or 1 aren't given out, but are written; they stay of that kind.
        alphabets = [string.digits if i not in (0, 3) else "01" if c in "01" else "23456789" for i, c in enumerate(own)]
    else:
        alphabets = [string.digits if c == "0" or i else "123456789" for i, c in enumerate(own)]
    return _put_digits(old, country + _permute_letters(own, alphabets, key, "phone" + ("1" + "".join("01"[own[i] in "01"] for i in (0, 3)) if american else country)))


def _social(old: str, key: bytes) -> str | None:
    area, group, serial = map(int, old.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [x for x in range(1, 900) if x != 666]
    value = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, "social")
    value, serial = divmod(value, 9999)
    area, group = divmod(value, 99)
    return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def _address(old: str, key: bytes) -> str | None:
    parts = [int(x) for x in old.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _date(old: str, key: bytes) -> str | None:
    mark = next(c for c in old if not c.isdigit())
    parts = [int(x) for x in old.split(mark)]
    orders = [(0, 1, 2)] if mark == "-" else [(2, 1, 0), (2, 0, 1)] if mark == "/" else [(2, 1, 0)]
    for order in orders:
        try:
            day = dt.date(*(parts[i] for i in order)).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            fields = dict(zip(order, (new.year, new.month, new.day), strict=True))
            padded = mark == "-" or len(old) == 10
            return mark.join(f"{fields[i]:02}" if padded else str(fields[i]) for i in range(3))
    return None


def _email(old: str, key: bytes) -> str | None:
    name = old.lower()
    kinds = [string.digits if c in string.digits else string.ascii_lowercase if c in string.ascii_lowercase else c for c in name]
    return _permute_letters(name, kinds, key, "email") if any(len(x) > 1 for x in kinds) else None


PSEUDONYM: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "address": _address, "date": _date, "social": _social, "card": _card, "phone": _phone}


def _value_at(text: str, start: int, key: bytes) -> tuple[str, int, str] | None:
    """The kind, end and pseudonym of the first valid value that begins at ``start``."""
    for kind, pattern in PATTERNS:
        match = pattern.match(text, start)
        if match and (new := PSEUDONYM[kind](match[kind], key)) is not None:
            return kind, match.end(kind), new
    return None


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """``text`` with pseudonyms, and the kinds of values replaced, in order."""
    if not MAY_HOLD.search(text):
        return text, []
    found, parts, done, at = [], [], 0, 0
    while match := PERSONAL.search(text, at):
        value = _value_at(text, match.start(), key)
        if value is None:
            at = match.start() + 1
            continue
        kind, end, new = value
        found.append(kind)
        parts += text[done:match.start()], new
        done = at = end
    return "".join([*parts, text[done:]]), found


def pseudonymiser(key: bytes):
    """A column function from a text to the text with pseudonyms and the kinds of values it held."""

    def convert(texts: pa.Array) -> pa.Array:
        rows = [pseudonymise(text.as_py(), key) if text.is_valid else (None, []) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([text for text, _ in rows], pa.string()), pa.array([found for _, found in rows], pa.list_(pa.string()))], ["text", "found"])

    return F.arrow_udf(convert, RESULT)


def with_pseudonyms(docs: DataFrame, key: bytes, text: str = "text", into: str = "found") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and a column ``into`` of the kinds of values replaced, in place of any column of that name."""
    converted = docs.select(F.struct("*").alias("doc"), pseudonymiser(key)(F.col(text)).alias("new"))
    own = [F.col("new.text").alias(text) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns if c != into]
    return converted.select(*own, F.col("new.found").alias(into))


def run_pseudonyms_of_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms for personal data; without a ``key``, the run takes a new one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_pseudonyms(docs, key or secrets.token_bytes(32)).withColumn("n_found", F.size("found"))
