"""Numeric column expressions: strict number parsing, guarded division, exact rounding.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# White space characters stripped around values: ASCII tab to carriage return,
# the information separators U+001C-U+001F, space, next line, no-break space
# and the Unicode space separators (the set Python's str.strip removes).
_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_EDGE_SPACE = f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (not only ASCII blanks)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_number(text: Column) -> Column:
    """Number written in ``text`` or NULL.

    Accepts only a plain number after trimming.  ``'--'``, ``'NaN'``,
    ``'Infinity'``, thousands separators and letter suffixes all give NULL,
    which a bare cast would not guarantee (it accepts ``'NaN'`` and ``'12d'``).
    """
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed.try_cast("double"))


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL, so ordering comparisons never see NaN."""
    return F.when(~F.isnan(x), x)


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; NULL for a zero or NULL denominator."""
    return F.try_divide(num, den)


def _split(a: Column) -> tuple[Column, Column]:
    """Veltkamp split of a double into two halves with at most 26 significant bits."""
    c = a * F.lit(134217729.0)
    hi = c - (c - a)
    return hi, a - hi


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, deciding ties on its exact binary value.

    ``bround`` decides on the shortest decimal form (2.675 -> 2.68), while the
    stored double 2.675 is slightly below the midpoint and must give 2.67.
    The product ``x * 10**digits`` is computed together with its exact rounding
    error (Dekker's product), so a result that only looks like a midpoint after
    multiplication is sent the right way, and a true midpoint goes to the even
    neighbour.  The result is the nearest double to the rounded decimal.
    """
    if digits == 0:
        return F.rint(x)
    scale = float(10**digits)
    m = F.lit(scale)
    y = x * m
    xh, xl = _split(x)
    mh, ml = _split(m)
    err = ((xh * mh - y) + xh * ml + xl * mh) + xl * ml
    lower = F.floor(y).cast("double")
    is_mid = (y - lower) == F.lit(0.5)
    n = (
        F.when(is_mid & (err > 0), lower + F.lit(1.0))
        .when(is_mid & (err < 0), lower)
        .otherwise(F.rint(y))
    )
    return F.when(x.isNotNull(), n / m)
