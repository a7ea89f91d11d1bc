"""Rendering of amounts in review prompts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prompt_amount(amount: Column) -> Column:
    """Amount with two decimals less one trailing zero: 1000.0, 4.99, 7.9.

    Goes through a decimal so large values never print in exponent form; only an
    amount of over 36 digits keeps the form a double has.  Null renders as ``None``,
    as the prompt template does.
    """
    trimmed = F.regexp_replace(amount.try_cast("decimal(38,2)").cast("string"), r"0$", "")
    return F.coalesce(trimmed, amount.cast("string"), F.lit("None"))
