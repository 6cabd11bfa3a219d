"""Feature and scoring expressions. All are built-in Spark expressions, so they
stay inside whole-stage code generation and never call back into Python."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Grading bands for an RMSE, checked from the top: a value at or above the
# threshold gets the label; anything below the last threshold gets the floor label.
SCORE_BANDS = (
    (0.9, "5 points"),
    (0.8655, "10 points"),
    (0.865, "15 points"),
    (0.8649, "20 points"),
)
SCORE_FLOOR = "25 points"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: Column | str) -> Column:
    """Release year from a title ending in ``(YYYY)``.

    Takes the 5th-last to 2nd-last characters and reads them as an integer when
    they are exactly four ASCII digits; anything else (a trailing space, no year,
    a short or null title) gives null. A range ``(2007-2010)`` yields 2010.
    """
    t = _col(title)
    tail = F.substring(t, -5, 4)
    return F.when((F.char_length(t) >= 5) & tail.rlike("^[0-9]{4}$"), tail.cast("int"))


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    s = _col(epoch_seconds)
    days = (s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def epoch_month(epoch_seconds: Column | str) -> Column:
    """Calendar month 1-12 of an epoch-seconds value in UTC; null stays null."""
    return F.month(utc_date(epoch_seconds))


def clamp(value: Column | str, low: float = 0.5, high: float = 5.0) -> Column:
    """Clamp to ``[low, high]``; null stays null (unlike ``least``/``greatest``)."""
    v = _col(value)
    return F.when(v > F.lit(high), F.lit(high)).when(v < F.lit(low), F.lit(low)).otherwise(v)


def score_band(rmse: Column | str) -> Column:
    """Grading label of an RMSE; null stays null."""
    r = _col(rmse)
    expr = None
    for threshold, label in SCORE_BANDS:
        cond = r >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(SCORE_FLOOR)))


def split_tokens(text: Column | str, separator: str = "|") -> Column:
    """Split at every literal separator, keeping empty tokens (``'a||'`` gives three)."""
    return F.split(_col(text), re.escape(separator), -1)
