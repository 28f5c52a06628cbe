"""Parsing and validation rules for raw extract text, as native Column expressions.

Every input column arrives as untrimmed text.  Two families of rules exist:

* the *lenient* rules of the cleaning pipeline, which strip all Unicode white
  space first and accept several spellings of a value, and
* the *strict* rules of the SQL conform step, which trim only the space
  character and accept one spelling.

All rules are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none needs a Python UDF.  Each parser is a regular
expression gate followed by ``try_cast``: the gate decides which spellings are
accepted, the cast produces the value, and impossible values (31 February, an
id above 2**63 - 1) come out as null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class body.
WHITESPACE_CLASS = r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# The patterns end with \z, as $ also matches before a final line break.
# Decimal numeral allowed as an id: sign, digits, optional fraction, exponent.
EXPONENT_NUMERAL = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?[eE]([+-]?[0-9]+)\z"
# Integer part and an all-zero fraction, and any other plain fraction.
ZERO_FRACTION = r"^([+-]?[0-9]+)\.0+\z"
PLAIN_FRACTION = r"^[+-]?[0-9]+\.[0-9]+\z"
# Integer text accepted by the strict id rule.
STRICT_INTEGER = r"^[+-]?[0-9]+\z"
# Plain decimal literal accepted by the number rule.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Accepted time layouts: ISO date with optional time (space or T, fraction of
# 1 to 6 digits) and day-first dd/MM/yyyy HH:mm.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
DAY_FIRST_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"
# Strict e-mail shape: local part, @, domain, dot, two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# Loose SQL e-mail shape, as a LIKE pattern.
EMAIL_LIKE = "%_@__%.__%"
# Phone characters: digits, white space and + - ( ).
PHONE_CHARS = "^[0-9" + WHITESPACE_CLASS + r"+\-()]+\z"
SIX_DIGITS = "[0-9]{6}"
# Flag spellings read as true by the strict flag rule.
TRUE_WORDS = ("true", "1", "yes")
# Columns the conform step may hold text up to, in characters.
CODE_WIDTH = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space; inner text is kept."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def null_if_empty(c: Column | str) -> Column:
    """Empty text becomes null."""
    c = _col(c)
    return F.when(c != "", c)


def clean_text(c: Column | str) -> Column:
    """Stripped text, with empty results as null (the cleaning pipeline's text rule)."""
    return null_if_empty(strip_ws(c))


def trim_spaces(c: Column | str) -> Column:
    """Trim only the space character, as SQL ``LTRIM(RTRIM(x))`` does."""
    return F.trim(_col(c))


def cut(c: Column | str, width: int) -> Column:
    """The first ``width`` characters of a text value."""
    return F.substring(_col(c), 1, width)


def lenient_id(c: Column | str) -> Column:
    """Id under the lenient rule: any decimal numeral with a whole value in 64-bit range.

    ``007`` and ``7.0`` give 7, ``1e3`` gives 1000; ``7.5``, ``#7`` and empty text
    give null.  Plain integers (nearly every id) are cast directly, and a
    fraction without exponent is whole exactly when its digits are all zero,
    however many there are.  An exponent moves the point within the digits, so
    every digit counts there too, where a decimal type would round.
    """
    s = strip_ws(c)
    return (F.when(s.rlike(STRICT_INTEGER), s.try_cast("bigint"))
            .when(s.rlike(ZERO_FRACTION), F.regexp_extract(s, ZERO_FRACTION, 1).try_cast("bigint"))
            .when(s.rlike(EXPONENT_NUMERAL), _shifted_id(s)))


def _shifted_id(s: Column) -> Column:
    """A numeral with an exponent as a 64-bit integer, or null if it is not whole or out of range."""
    sign, whole, fraction, exponent = (F.regexp_extract(s, EXPONENT_NUMERAL, k) for k in range(1, 5))
    fraction = F.rtrim(fraction, F.lit("0"))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    shift = exponent.try_cast("int") - F.length(fraction)
    cut_off = F.right(digits, -shift)
    moved = (F.when(shift > 19, None).when(shift >= 0, F.concat(digits, F.repeat(F.lit("0"), shift)))
             .when((-shift < F.length(digits)) & (F.rtrim(cut_off, F.lit("0")) == ""), F.left(digits, F.length(digits) + shift)))
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(F.concat(sign, moved).try_cast("bigint"))


def strict_id(c: Column | str) -> Column:
    """Id under the strict rule: spaces trimmed, then an optionally signed integer."""
    s = trim_spaces(c)
    return F.when(s.rlike(STRICT_INTEGER), s.try_cast("bigint"))


def to_number(c: Column | str) -> Column:
    """Number rule: a plain decimal literal as a double, otherwise null.

    Thousands separators, ``NaN``, ``inf`` and suffixes such as ``1d`` give null.
    """
    s = strip_ws(c)
    value = s.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != float("inf"))
    return F.when(s.rlike(DECIMAL_LITERAL) & finite, value)


def number_or_zero(c: Column | str) -> Column:
    """Number rule with null as 0, which is what "defaults to 0" means."""
    return F.coalesce(to_number(c), F.lit(0.0))


def to_time(c: Column | str) -> Column:
    """Time rule: accepted layouts to a zone-less timestamp, anything else null.

    Impossible dates and times (31 February, month 13, hour 25) fail the cast
    and give null.
    """
    s = strip_ws(c)
    normalized = (
        F.when(s.rlike(ISO_TIME), s)
        .when(s.rlike(DAY_FIRST_TIME), F.regexp_replace(s, DAY_FIRST_TIME, "$3-$2-$1 $4:$5:00"))
    )
    return normalized.try_cast("timestamp_ntz")


def strict_flag(c: Column | str) -> Column:
    """True exactly for ``true``, ``1`` or ``yes`` in any case; null is false."""
    return F.coalesce(F.lower(strip_ws(c)).isin(*TRUE_WORDS), F.lit(False))


def truthy_flag(c: Column | str) -> Column:
    """Truth value of the map-driven loader.

    False exactly for ``false`` in any case or a number equal to zero; every
    other value, null and empty text included, is true.
    """
    s = strip_ws(c)
    is_false = (F.lower(s) == "false") | (to_number(s) == 0)
    return ~F.coalesce(is_false, F.lit(False))


def is_email_valid(c: Column | str) -> Column:
    """Strict e-mail check of the stripped value; null is false."""
    return F.coalesce(strip_ws(c).rlike(EMAIL_PATTERN), F.lit(False))


def looks_like_email(c: Column | str) -> Column:
    """Loose SQL e-mail check of the raw value: the LIKE shape and no space."""
    c = _col(c)
    return F.coalesce(c.like(EMAIL_LIKE) & ~c.contains(" "), F.lit(False))


def is_phone_valid(c: Column | str) -> Column:
    """Strict phone check: only digits, white space and + - ( ), with six consecutive digits."""
    s = strip_ws(c)
    return F.coalesce(s.rlike(PHONE_CHARS) & s.rlike(SIX_DIGITS), F.lit(False))


def looks_like_phone(c: Column | str) -> Column:
    """Loose SQL phone check: six consecutive digits in the first 50 raw characters."""
    return F.coalesce(cut(c, CODE_WIDTH).rlike(SIX_DIGITS), F.lit(False))
