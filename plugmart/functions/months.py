"""Parse and format the sales sheets' month labels, which mix French ('janv-12') and English ('Feb 2012')."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations used in the source sheets, January to December.
SHEET_MONTHS = (
    "janv",
    "Feb",
    "mars",
    "Apr",
    "May",
    "juin",
    "juil",
    "Aug",
    "sept",
    "oct",
    "nov",
    "Dec",
)

# Date pattern and month abbreviations for the normalized labels in long-format tables.
ENGLISH_LABEL = "MMM yyyy"
_ENGLISH_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_LABEL = rf"\A(?:{'|'.join(SHEET_MONTHS)})[- ](?:20)?\d\d\z"
_COLUMN_MONTHS = [name.lower() for name in SHEET_MONTHS]
_COLUMN_NAME = re.compile(rf"({'|'.join(_COLUMN_MONTHS)})[-_ ](?:20)?([0-9][0-9])")


def label_month(label: Column | str) -> Column:
    """Parse a header label to the first day of its month, or null if it is not a month label."""
    month_name = F.substring_index(F.substring_index(label, "-", 1), " ", 1)
    year = F.substring(label, -2, 2).try_cast("int") + 2000
    month = F.array_position(F.lit(list(SHEET_MONTHS)), month_name)
    return F.when(F.rlike(label, F.lit(_LABEL)), F.make_date(year, month, F.lit(1)))


def english_label(month: Column | str) -> Column:
    """Format a month as a normalized label, such as 'Jan 2012'."""
    return F.date_format(month, ENGLISH_LABEL)


def english_month(label: Column | str) -> Column:
    """Parse an ``english_label`` to the first day of its month. This is several times faster than a date parser."""
    month = F.nullif(
        F.array_position(F.lit(list(_ENGLISH_MONTHS)), F.substring(label, 1, 3)),
        F.lit(0),
    )
    return F.make_date(F.substring(label, -4, 4).try_cast("int"), month, F.lit(1))


def parse_month_column(column_name: str) -> date | None:
    """Parse the month from a wide sales table's column name ('janv_12', 'Feb 2012'), or return None."""
    match = _COLUMN_NAME.fullmatch(column_name.lower())
    return (
        date(2000 + int(match[2]), _COLUMN_MONTHS.index(match[1]) + 1, 1)
        if match
        else None
    )


def format_sheet_label(month: date) -> str:
    """Format a month as it appears in the source sheets."""
    month_name = SHEET_MONTHS[month.month - 1]
    return (
        f"{month_name}-{month:%y}"
        if month_name.islower()
        else f"{month_name} {month.year}"
    )
