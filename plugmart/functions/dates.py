"""Calendar attributes of a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400

# English ordinal suffixes: the default, then those for numbers ending in 1, 2 and 3.
_ORDINAL_SUFFIXES = ("th", "st", "nd", "rd")


def epoch_date(seconds: Column | str) -> Column:
    """Convert epoch seconds (1 to 10 digits) to a UTC date, regardless of the session time zone."""
    seconds_col = F.col(seconds) if isinstance(seconds, str) else seconds
    epoch_seconds = F.when(seconds_col.rlike(r"\A\d{1,10}\z"), seconds_col.cast("long"))
    return F.date_from_unix_date(F.floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def date_key(date: Column | str) -> Column:
    """Return the yyyyMMdd integer key used by the day and month dimensions."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def is_weekend(date: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(date) >= 5).cast("int")


def day_suffix(date: Column | str) -> Column:
    """Return the ordinal suffix for the day of the month, as in 1st, 22nd and 13th."""
    day = F.dayofmonth(date)
    is_teen = day.between(11, 19)
    return F.get(
        F.lit(list(_ORDINAL_SUFFIXES)),
        F.when(is_teen | (day % 10 > 3), 0).otherwise(day % 10),
    )


def date_attributes(date: Column | str) -> dict[str, Column]:
    """Return the day dimension's attributes, keyed by column name in schema order."""
    return {
        "date_key": date_key(date),
        "day_of_month": F.dayofmonth(date),
        "day_suffix": day_suffix(date),
        "day_name": F.date_format(date, "EEEE"),
        "day_of_week": F.dayofweek(date),
        "is_weekend": is_weekend(date),
        "week_of_year": F.weekofyear(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "quarter": F.quarter(date),
        "year": F.year(date),
        "day_of_year": F.dayofyear(date),
        "week_of_month": F.ceil(F.dayofmonth(date) / 7),
        "first_day_of_month": F.trunc(date, "month"),
        "last_day_of_month": F.last_day(date),
    }
