"""String and number expressions with the semantics of the JVM log tools.

The logs were produced and first consumed by JVM code, so "blank", string length and
number syntax follow Java: blank is Java white space (tab and the ideographic space
U+3000 included, the no-break spaces excluded), length counts UTF-16 code units, and
numbers parse like ``Integer.parseInt`` / ``Double.parseDouble`` with 0 on failure.
All of them are plain Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that Java does not count as white space.
_NON_BLANK_CHAR = r"\P{javaWhitespace}"

# Integer.parseInt accepts an optional sign and decimal digits, nothing else.
_JAVA_INT = r"\A[+-]?[0-9]+\z"

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Double.parseDouble: decimal digits with optional fraction and exponent, an optional
# float/double suffix, or the words NaN and Infinity, each with an optional sign.
_JAVA_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?\z"
_JAVA_NAN = r"\A[+-]?NaN\z"
_JAVA_POS_INF = r"\A\+?Infinity\z"
_JAVA_NEG_INF = r"\A-Infinity\z"
# parseDouble trims every character at or below U+0020 from both ends.
_JAVA_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c: Column | str) -> Column:
    """True when the string holds a character other than Java white space; never NULL.

    The empty string, the most common blank, is ruled out by a plain comparison before
    the regular expression runs.
    """
    s = _col(c)
    return F.coalesce((s != "") & s.rlike(_NON_BLANK_CHAR), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-white-space strings."""
    return ~not_blank(c)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as the JVM counts it (an emoji counts 2)."""
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16BE")), 1)


def lenient_int(c: Column | str) -> Column:
    """Parse text as a 32-bit int; anything ``Integer.parseInt`` rejects gives 0."""
    s = _col(c)
    return F.coalesce(F.when(s.rlike(_JAVA_INT), s.try_cast("int")), F.lit(0))


def lenient_double(c: Column | str) -> Column:
    """Parse text as a double; anything ``Double.parseDouble`` rejects gives 0.0."""
    raw = _col(c)
    s = F.regexp_replace(raw, _JAVA_TRIM, "")
    digits = F.regexp_replace(s, r"[fFdD]\z", "")
    # The patterns exclude each other; the common decimal form is tested first.
    parsed = (
        F.when(s.rlike(_JAVA_DECIMAL), digits.try_cast("double"))
        .when(s.rlike(_JAVA_NAN), F.lit(float("nan")))
        .when(s.rlike(_JAVA_POS_INF), F.lit(float("inf")))
        .when(s.rlike(_JAVA_NEG_INF), F.lit(float("-inf")))
    )
    # Nearly all values are missing or plain decimals and skip the full rules.
    quick = F.when(raw == "", F.lit(0.0)).when(raw.rlike(_PLAIN_DECIMAL), raw.try_cast("double"))
    return F.coalesce(quick.otherwise(parsed), F.lit(0.0))


def number_or_zero(c: Column | str) -> Column:
    """A numeric column with NULL read as 0, as row-by-row report code sees it."""
    return F.coalesce(_col(c), F.lit(0))
