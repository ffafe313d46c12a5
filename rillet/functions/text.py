"""Splitting text lines into word tokens.

The split is on one literal separator (a single space by default).  Trailing
empty tokens are dropped while leading and inner ones are kept, so ``"a  b  "``
gives ``a, "", b``, ``" a"`` gives ``"", a``, the empty line gives one empty
token and an all-separator line gives none.  No case folding, trimming or
Unicode normalization is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.readings import _regex_escape, without_trailing


def literal_split(value: Column, sep: str) -> Column:
    """``split`` on a literal separator, keeping every empty token."""
    return F.split(value, _regex_escape(sep), -1)


def token_array(value: Column, sep: str = " ") -> Column:
    """Tokens of a line with trailing empty tokens dropped; an empty array for null."""
    stripped = without_trailing(value, sep)
    empty = F.array().cast("array<string>")
    return (F.when(value.isNull(), empty)
            .when(value == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(literal_split(stripped, sep)))
