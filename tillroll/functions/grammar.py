"""The sales-log line grammar.

A sale line reads ``[letters]YEAR-MONTH-DAY-SEQ,TIME,PRODUCT,QUANTITY,AMOUNT``, for
example ``2025-03-05-0815,12:04:31,118,2,7400``.  The pattern is searched for, not
anchored: text around the first match is ignored, so an amount ``35.50`` reads as 35.

Parsing is a chain of projections of built-in expressions (see
:func:`tillroll.operators.parsing.classify_lines`).  The line is matched once
(``regexp_extract`` of the whole match); the eight fields are then cut out of the
matched text with ``split``.  That is exact: the date fields and the last three
fields cannot hold a comma, so the matched text splits into ``[letters]Y-M-D-SEQ``,
the TIME pieces, PRODUCT, QUANTITY and AMOUNT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sale-record pattern (Java regex).  Groups: letters prefix, year, month, day,
# sequence number, time, product code, quantity, amount.  The time group is greedy
# and accepts digits, ',', ':' and '-'.
SALE_RECORD_PATTERN = (
    "([a-zA-Z]*)([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+),([0-9,:-]+),([0-9]+),([0-9]+),([0-9]+)"
)

# The pattern the parser searches for: the same record without the letters group.
# Letters cannot be digits, so dropping the optional leading letters never changes
# which digits the leftmost match takes for the eight fields; it only spares the
# regex engine from re-scanning every word of long text lines.
SALE_SEARCH_PATTERN = SALE_RECORD_PATTERN.removeprefix("([a-zA-Z]*)")

# Envelope tokens: maximal runs of ASCII letters, digits, '-', ':' and ','.
ENVELOPE_TOKEN_PATTERN = "[0-9a-zA-Z:,-]+"
# The sales record inside the last envelope token: its first run of digits, ',', ':', '-'.
ENVELOPE_RECORD_PATTERN = "[0-9,:-]+"

# A well-formed time of day, HH:mm:ss on a 24-hour clock.
TIME_OF_DAY_PATTERN = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Reasons a line cannot be counted, in the order they are tested.
REJECT_REASONS = ("no_match", "extra_fields", "bad_date", "bad_amount")

# Leading envelope of the exactly-once feed: SOURCE, one space, MSG_ID, one space,
# where both are runs of ASCII letters, digits and '-', and MSG_ID holds a digit.
# The pattern matches the envelope prefix only; the record is the rest of the value.
LEADING_ENVELOPE_PREFIX = "^([0-9A-Za-z-]+) ([0-9A-Za-z-]*[0-9][0-9A-Za-z-]*) "


def calendar_date(year_text: Column, month_text: Column, day_text: Column) -> Column:
    """The date Y-M-D when Y has exactly four digits, M and D at most two, and the day
    exists in the proleptic Gregorian calendar (padding normalised); else null.

    Validated with integer arithmetic, so no date formatter runs per row.
    """
    y = year_text.try_cast("int")
    m = month_text.try_cast("int")
    d = day_text.try_cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days_in_month = (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    valid = (
        (F.length(year_text) == 4)
        & (F.length(month_text) <= 2)
        & (F.length(day_text) <= 2)
        & (y >= 1)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= days_in_month)
    )
    return F.when(valid, F.make_date(y, m, d))


def seconds_of_day(time_text: Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text; null unless it is a valid time."""
    secs = (
        F.substring(time_text, 1, 2).cast("int") * 3600
        + F.substring(time_text, 4, 2).cast("int") * 60
        + F.substring(time_text, 7, 2).cast("int")
    )
    return F.when(time_text.rlike(TIME_OF_DAY_PATTERN), secs)


def wall_clock_ts(sale_date: Column, seconds: Column) -> Column:
    """Shop wall-clock time read as UTC, built from epoch seconds (session-zone independent)."""
    return F.timestamp_seconds(F.unix_date(sale_date).cast("bigint") * 86400 + seconds)
