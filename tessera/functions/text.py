"""Text normalisation for article names, labels and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder article that the till writes for a line without a price.
PLACEHOLDER_ARTICLE = "."


def normalized(c: Column | str) -> Column:
    """Surrounding blanks removed and upper-cased: the key articles group by."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def case_blind_rtrim(c: Column | str) -> Column:
    """Upper-cased with trailing blanks removed and leading blanks kept.

    This is how a case-insensitive, trailing-space-insensitive collation
    compares text, so ``'traditional baguette  '`` equals
    ``'Traditional Baguette'`` but ``' Traditional Baguette'`` does not.
    """
    return F.upper(F.rtrim(F.col(c) if isinstance(c, str) else c))


def text_equals_collated(c: Column | str, value: str) -> Column:
    """Equality under the case-blind, trailing-blank-blind comparison."""
    return case_blind_rtrim(c) == case_blind_rtrim(F.lit(value))


def basket_article(c: Column | str) -> Column:
    """Normalised article for basket analysis: NULL for a missing or placeholder article."""
    n = normalized(c)
    return F.when(n != F.lit(PLACEHOLDER_ARTICLE), n)
