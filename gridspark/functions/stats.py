"""Aggregate expressions that stay NULL-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: str, x: str) -> Column:
    """Sample Pearson correlation; NULL for fewer than two rows or zero variance."""
    return F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                        F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))


def ls_slope(y: str, x: str) -> Column:
    """Least-squares slope of y on x; NULL when x has zero variance."""
    return F.try_divide(F.regr_sxy(F.col(y), F.col(x)), F.regr_sxx(F.col(y), F.col(x)))
