"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text fields: space, tab, CR and LF.
# A no-break space is kept, as are inner spaces and letter case.
TRIM_CHARACTERS = " \t\r\n"


def trim_text(column: Column | str) -> Column:
    """Strip spaces, tabs, CR and LF from both ends; an empty result is NULL."""
    c = F.col(column) if isinstance(column, str) else column
    trimmed = F.btrim(c, F.lit(TRIM_CHARACTERS))
    return F.when(trimmed != F.lit(""), trimmed)


def starts_with_c(column: Column | str) -> Column:
    """True when the text starts with a capital C, the cancellation prefix."""
    c = F.col(column) if isinstance(column, str) else column
    return c.startswith("C")
