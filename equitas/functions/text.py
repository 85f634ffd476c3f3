"""Text expressions: date labels, display numbers and symbol clean-up."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitas.functions.numeric import round_half_even

NA = "N/A"


def day_label(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def month_label(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def quarter_label(date: Column) -> Column:
    """``2024-Q2`` style label of the calendar quarter."""
    return F.concat(F.date_format(date, "yyyy"), F.lit("-Q"), F.quarter(date).cast("string"))


def whole_with_commas(x: Column) -> Column:
    """Whole number with a comma every three digits; ties to even; ``N/A`` for NULL.

    The value is rounded exactly first, so the formatter has nothing left to round.
    """
    return F.coalesce(F.format_number(F.rint(x), 0), F.lit(NA))


def fixed_one_decimal(x: Column, suffix: str = "") -> Column:
    """Exactly one decimal (exact half-even rounding) plus ``suffix``; ``N/A`` for NULL."""
    rounded = round_half_even(x, 1)
    return F.when(x.isNull(), F.lit(NA)).otherwise(F.concat(F.format_string("%.1f", rounded), F.lit(suffix)))


def revenue_label(revenue: Column) -> Column:
    """Thousands with one decimal from 1,000 up, otherwise the whole figure; no unit."""
    thousands = F.format_string("%.1f", round_half_even(revenue.cast("double") / F.lit(1000.0), 1))
    small = F.format_string("%.0f", F.rint(revenue.cast("double")))
    return F.when(revenue.isNull(), F.lit(NA)).when(revenue >= 1000, thousands).otherwise(small)


@F.pandas_udf(T.StringType())
def _clean_symbol_text(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKC").str.strip().str.upper()


def clean_symbol(text: Column) -> Column:
    """Symbol as typed -> canonical form.

    Unicode NFKC normalisation (full-width digits and letters become ASCII),
    surrounding white space removed, upper-cased.  Spark has no NFKC
    expression, so this is a vectorised Arrow function; it runs only on the
    small request tables, never on price rows.
    """
    return _clean_symbol_text(text)
