"""Invoice date parsing.

Feeds send invoice times as ``M/D/YYYY H:MM`` text without a zone. Two rules
read them into ``timestamp_ntz`` values at minute precision:

* strict: the whole text is ``M/D/YYYY H:MM`` with one or two digit month,
  day and hour, a four digit year and a two digit minute;
* lenient: after leading white space, the text starts with
  ``digits/digits/digits``, one or more spaces and ``digits:digits``, read as
  month/day/year hour:minute. Trailing text (seconds, AM or PM) is ignored and
  the year is literal, so ``26`` is the year 26.

Both give NULL for text that does not match and for impossible dates or times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the lenient rule skips before the date.
LEADING_SPACE = " \t\r\n"
LENIENT_PATTERN = "^(\\d+)/(\\d+)/(\\d+) +(\\d+):(\\d+)"
STRICT_PATTERN = "^(\\d{1,2})/(\\d{1,2})/(\\d{4}) (\\d{1,2}):(\\d{2})\\z"


def date_prefix(column: Column | str, lenient: bool = True, trimmed: bool = False) -> Column:
    """The part of the text a rule reads (month/day/year hour:minute), or ''.

    This is the rule's only regex. Splitting it from :func:`from_prefix`
    lets a plan compute the match once per row and derive the timestamp
    from the matched text.
    """
    c = F.col(column) if isinstance(column, str) else column
    if not lenient:
        return F.regexp_extract(c, STRICT_PATTERN, 0)
    if not trimmed:
        c = F.ltrim(c, F.lit(LEADING_SPACE))
    return F.regexp_extract(c, LENIENT_PATTERN, 0)


def from_prefix(prefix: Column) -> Column:
    """The timestamp of text matched by :func:`date_prefix`; NULL for '' or an impossible time."""
    # ``prefix`` is '' or text matched by one of the patterns above:
    # month/day/year, spaces, hour:minute. Plain substring splits then
    # pull out the five numbers, so the regex runs once per row.
    date = F.substring_index(prefix, " ", 1)
    time = F.substring_index(prefix, " ", -1)
    month = F.substring_index(date, "/", 1)
    day = F.substring_index(F.substring_index(date, "/", 2), "/", -1)
    year = F.substring_index(date, "/", -1)
    hour = F.substring_index(time, ":", 1)
    minute = F.substring_index(time, ":", -1)

    def as_int(c: Column) -> Column:
        return c.try_cast("int")

    return F.try_make_timestamp_ntz(
        as_int(year), as_int(month), as_int(day), as_int(hour), as_int(minute), F.lit(0)
    )


def parse_lenient(column: Column | str) -> Column:
    """Parse invoice-date text by the lenient rule into ``timestamp_ntz``."""
    return from_prefix(date_prefix(column, lenient=True))


def parse_strict(column: Column | str) -> Column:
    """Parse invoice-date text by the strict rule into ``timestamp_ntz``."""
    return from_prefix(date_prefix(column, lenient=False))


def parse_invoice_date(column: Column | str, lenient: bool = True) -> Column:
    """Parse invoice-date text by the lenient (default) or the strict rule."""
    return parse_lenient(column) if lenient else parse_strict(column)
