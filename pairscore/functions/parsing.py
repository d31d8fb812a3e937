"""Column expressions that parse raw corpus lines.

A corpus line is ``ngram<TAB>year<TAB>match_count<TAB>pages<TAB>volumes``.
Trailing empty fields do not count, further fields are ignored, and year
and count must be plain decimal digits (no sign, space, point or exponent).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_FIELDS = 5
DIGITS = r"\A[0-9]+\z"
# Exactly two runs of ASCII letters joined by one space.
LETTER_PAIR = r"\A[A-Za-z]+ [A-Za-z]+\z"
# Two non-empty parts split on a single space (letters or not).
TWO_TOKENS = r"\A[^ ]+ [^ ]+\z"
# A finite decimal number: sign, digits with optional fraction or a fraction
# alone, optional exponent.
FINITE_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def line_fields(value: Column | str) -> Column:
    """Split a line on tabs after removing trailing empty fields."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(col, F.lit("\t")), "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field access that yields NULL past the end."""
    return F.get(fields, index)


def digits_as(text: Column, type_name: str) -> Column:
    """Plain decimal digits that fit ``type_name``, else NULL."""
    return F.when(text.rlike(DIGITS), text.try_cast(type_name))


def is_letter_pair(ngram: Column) -> Column:
    return ngram.rlike(LETTER_PAIR)


def first_word(ngram: Column) -> Column:
    return F.substring_index(ngram, " ", 1)


def second_word(ngram: Column) -> Column:
    return F.substring_index(ngram, " ", -1)


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def finite_number(text: Column) -> Column:
    """Parse a typed threshold: a finite decimal number after trimming, else NULL."""
    trimmed = trim_space(text)
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(FINITE_NUMBER) & (F.abs(number) < float("inf")), number)


def whole_count(text: Column) -> Column:
    """A count printed as a number whose value is whole and fits BIGINT.

    Accepts ``8``, ``8.0`` and ``4.0880948E7`` (as written by floating-point
    printers); rejects fractions, signs other than none, and other text.
    Wholeness is read from the digits, before any conversion could round.
    """
    ok = text.rlike(r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int"), F.lit(0))
    decimals = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*([eE]|\z)", 1))
    zeros = F.length(F.regexp_extract(text, r"\A[0-9]*?(0*)(\.|[eE]|\z)", 1))
    whole = (F.when(text.rlike(r"\A[0.]+([eE]|\z)"), True)
             .when(decimals > 0, decimals <= exponent).otherwise(exponent >= -zeros))
    return F.when(ok & whole, text.try_cast("decimal(38,6)").try_cast("bigint"))


def line_parses(value: Column) -> Column:
    """True when a raw line has the required fields and a valid year and count."""
    fields = line_fields(value)
    return ((F.size(fields) >= MIN_FIELDS)
            & digits_as(field(fields, 1), "int").isNotNull()
            & digits_as(field(fields, 2), "bigint").isNotNull())
