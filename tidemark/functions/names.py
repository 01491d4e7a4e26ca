"""Column expressions for file names.

Three rules decide what a file name means:

* **Split.**  The extension starts after the last dot that is not part of a
  leading run of dots (``14.jpg.bak`` -> ``14.jpg`` + ``bak``; ``.15`` has no
  extension).  An empty or missing extension is NULL.
* **Product code.**  The *untrimmed* stem must be one or more Unicode decimal
  digits (general category Nd, any script) whose value fits a signed 64-bit
  integer.  All-digit stems that are too large are rejected as
  ``key_overflow``; everything else that fails is ``non_numeric``.
* **Clean-up.**  The clean-up job strips Unicode whitespace from the stem and
  removes the file when what is left is empty or holds a character that is not
  a digit of numeric type Decimal or Digit.  That class is wider than Nd
  (superscripts count), so a clean-up candidate is always a rejected file but
  not the reverse.

All expressions are built-in Spark functions (string functions, Java regex,
casts), so they run inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last dot not inside a leading run of dots; DOTALL so names with newlines split too.
SPLIT_PATTERN = r"(?s)\A(\.*[^.].*)\.([^.]*)\z"

# Largest signed 64-bit value: the catalog's product code is a BIGINT.
MAX_PRODUCT_ID = 9223372036854775807

REASON_NON_NUMERIC = "non_numeric"
REASON_KEY_OVERFLOW = "key_overflow"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_class(codepoints: list[int]) -> str:
    """Render code points as a Java regex character class of ranges."""
    parts = []
    start = prev = None
    for cp in codepoints:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append((start, prev))
            start = prev = cp
    if start is not None:
        parts.append((start, prev))
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in parts
    )
    return f"[{body}]"


@functools.lru_cache(maxsize=None)
def whitespace_class() -> str:
    """Characters that ``str.strip()`` removes: White_Space plus U+001C..U+001F."""
    return _java_class([cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()])


@functools.lru_cache(maxsize=None)
def whitespace_chars() -> str:
    """The same whitespace characters as a plain string (all in the Basic Multilingual Plane)."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


@functools.lru_cache(maxsize=None)
def digit_class() -> str:
    """Digits of numeric type Decimal or Digit (``str.isdigit``), superscripts included."""
    return _java_class([cp for cp in range(sys.maxunicode + 1) if chr(cp).isdigit()])


def _split_parts(name: str | Column) -> tuple[Column, Column, Column]:
    """(has a valid split, text after the last dot, position of the last dot).

    Same rule as :data:`SPLIT_PATTERN`, with plain string functions (no regex):
    the last dot is valid when it lies after the leading run of dots.
    """
    n = _col(name)
    tail = F.substring_index(n, ".", -1)
    dot = F.length(n) - F.length(tail)
    leading_dots = F.length(n) - F.length(F.ltrim(n, F.lit(".")))
    return dot > leading_dots, tail, dot


def stem(name: str | Column = "name") -> Column:
    """Name up to the last dot outside a leading run of dots; the whole name if none."""
    n = _col(name)
    ok, _, dot = _split_parts(n)
    return F.when(ok, F.substring(n, F.lit(1), dot - 1)).otherwise(n)


def extension(name: str | Column = "name") -> Column:
    """Extension as written, without the dot; NULL when empty or absent."""
    ok, tail, _ = _split_parts(name)
    return F.when(ok, F.nullif(tail, F.lit("")))


@functools.lru_cache(maxsize=None)
def decimal_digits() -> tuple[str, str]:
    """Decimal digits of all other scripts, and the ASCII digit each stands for."""
    found = [chr(cp) for cp in range(128, sys.maxunicode + 1)
             if unicodedata.category(chr(cp)) == "Nd"]
    return "".join(found), "".join(str(unicodedata.decimal(c)) for c in found)


@functools.lru_cache(maxsize=None)
def decimal_pattern() -> str:
    """Text of decimal digits only; tries ASCII, the common case, before all scripts."""
    every = _java_class([*range(0x30, 0x3A), *map(ord, decimal_digits()[0])])
    return rf"\A(?:[0-9]+|{every}+)\z"


def is_decimal_stem(stem_col: str | Column = "stem") -> Column:
    """True when the untrimmed stem is only Unicode decimal digits."""
    return _col(stem_col).rlike(decimal_pattern())


def product_id(stem_col: str | Column = "stem") -> Column:
    """BIGINT product code of an accepted stem, NULL for rejected ones.

    Digits count by value in every script, so ``'١٢'`` gives 12, and leading zeros vanish.
    Spark works out the stem anew wherever an expression names it, so this names it rarely.
    """
    s = _col(stem_col)
    value = F.coalesce(s.try_cast("bigint"), F.translate(s, *decimal_digits()).try_cast("bigint"))
    return F.when(is_decimal_stem(s), value)


def reject_reason(stem_col: str | Column = "stem") -> Column:
    """NULL for accepted stems, else ``key_overflow`` or ``non_numeric``."""
    return (F.when(~is_decimal_stem(stem_col), F.lit(REASON_NON_NUMERIC))
            .when(product_id(stem_col).isNull(), F.lit(REASON_KEY_OVERFLOW)))


def stripped_stem(stem_col: str | Column = "stem") -> Column:
    """Stem without leading and trailing Unicode whitespace."""
    return F.btrim(_col(stem_col), F.lit(whitespace_chars()))


def is_purge_candidate(stem_col: str | Column = "stem") -> Column:
    """True when the stripped stem is empty or holds a non-digit character.

    ASCII-only stems are settled by two cheap tests; only stems with other
    characters reach the wide Unicode digit class.
    """
    s = stripped_stem(stem_col)
    return (F.when(s.rlike(r"\A[0-9]+\z"), F.lit(False))
            .when(s.rlike(r"[\x00-\x2F\x3A-\x7F]") | (s == F.lit("")), F.lit(True))
            .otherwise(~s.rlike(rf"\A{digit_class()}+\z")))


def may_be_alias(name: str | Column = "name") -> Column:
    """False for names whose stem can't be another way to write a product code.

    Such a stem starts with a zero or holds digits of another script.
    """
    n = _col(name)
    return n.startswith("0") | (F.octet_length(n) != F.char_length(n))


def has_non_ascii_digit(stem_col: str | Column = "stem") -> Column:
    """True when the stem holds a character outside ASCII 0-9."""
    return _col(stem_col).rlike(r"[^0-9]")
