"""Text tidying and parsing expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tidy_title(col) -> Column:
    """Trim, capitalise each word (rest lower case); blank text becomes NULL."""
    t = F.trim(_c(col))
    return F.when(t == "", F.lit(None)).otherwise(F.initcap(F.lower(t)))


def strip_suffix(col, suffix: str) -> Column:
    """Remove one trailing ``suffix`` (e.g. ``.csv``), keeping case and spaces."""
    return F.regexp_replace(_c(col), re.escape(suffix) + "$", "")


def number_or_null(col) -> Column:
    """Text to double; empty, unparsable and ``NaN`` text give NULL."""
    x = F.trim(_c(col)).try_cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def decimal_comma_number(col) -> Column:
    """Parse numbers written with a decimal comma (``12,5``); others give NULL."""
    return number_or_null(F.translate(_c(col), ",", "."))
