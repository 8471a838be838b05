"""Text standardisation for values typed at tills and web shops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight product categories, in the spelling the business uses.
CANONICAL_CATEGORIES = (
    "Electronics",
    "Clothing",
    "Books",
    "Home & Garden",
    "Sports",
    "Beauty",
    "Automotive",
    "Food",
)

# The five sales regions, in the spelling the business uses.
CANONICAL_REGIONS = ("North", "South", "East", "West", "Central")


def tidy_text(col: Column | str) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    trimmed = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(trimmed != F.lit(""), trimmed)


def canonical_text(col: Column | str, names: Sequence[str]) -> Column:
    """Tidy the text and map any case variant of a canonical name to that name.

    Values that match no name keep their trimmed text.  The mapping is a CASE
    chain, so it stays inside generated code and needs no lookup table.
    """
    tidy = tidy_text(col)
    folded = F.lower(tidy)
    expr = None
    for name in names:
        cond = folded == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return tidy if expr is None else expr.otherwise(tidy)


def is_non_canonical(col: Column | str, names: Sequence[str]) -> Column:
    """True for a non-NULL value that differs from every canonical name but
    equals one after trimming and ignoring case."""
    raw = F.col(col) if isinstance(col, str) else col
    folded = F.lower(F.trim(raw))
    exact = raw.isin(list(names))
    loose = folded.isin([n.lower() for n in names])
    return raw.isNotNull() & ~exact & loose
