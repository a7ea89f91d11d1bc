"""Description normalisation for the token vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, deleted before splitting on white space.
_ASCII_PUNCTUATION = r"[!\"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"


def normalise_tokens(text: Column) -> Column:
    """Lower-case (Unicode), delete ASCII punctuation, split on white space.

    Empty tokens are dropped, so a null, empty or punctuation-only text gives an
    empty array.
    """
    cleaned = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _ASCII_PUNCTUATION, "")
    parts = F.split(cleaned, r"(?U)\s+")
    return F.filter(parts, lambda t: t != F.lit(""))
