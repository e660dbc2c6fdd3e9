"""Date expressions: strict parsing of delivered date text, periods and day spines."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Date layouts accepted in delivered files, as (regular expression, Spark pattern).
# \z is the very end of the text; $ would also match before a last line break.
DATE_LAYOUTS = [
    (r"^\d{2}\.\d{2}\.\d{4}\z", "dd.MM.yyyy"),
    (r"^\d{2}-\d{2}-\d{4}\z", "dd-MM-yyyy"),
    (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd"),
]


def as_date(value) -> dt.date:
    """Accept a date or ISO text."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_date_text(text: Column) -> Column:
    """Parse text in one of DATE_LAYOUTS; null when no layout fits the whole text
    or the text names an impossible calendar date such as 31.06.2018.

    Day-first text is rearranged to ISO order by position, parsed once, and kept
    only if formatting the date back gives the same text: a lenient parse that
    rolls 31.06 into 01.07 does not survive the round trip.
    """
    day_first = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    iso = F.when(text.rlike(DATE_LAYOUTS[2][0]), text).when(
        text.rlike(DATE_LAYOUTS[0][0]) | text.rlike(DATE_LAYOUTS[1][0]), day_first
    )
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(F.date_format(parsed, "yyyy-MM-dd") == iso, parsed)


def month_start(day: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(day, "month")


def report_period(argument) -> tuple[dt.date, dt.date]:
    """Form 101 reports the month before the argument's month."""
    arg = as_date(argument)
    to_date = arg.replace(day=1) - dt.timedelta(days=1)
    return to_date.replace(day=1), to_date


def month_ends(lo, hi) -> list[dt.date]:
    """Last days of the months from lo's month to hi's month."""
    lo, hi = as_date(lo), as_date(hi)
    out = []
    year, month = lo.year, lo.month
    while (year, month) <= (hi.year, hi.month):
        nxt = dt.date(year + month // 12, month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out


def day_spine(spark: SparkSession, lo, hi, name: str = "on_date") -> DataFrame:
    """One row per day of [lo, hi]; its size is the range length, not the data."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(lo)), F.lit(as_date(hi)))).alias(name)
    )
