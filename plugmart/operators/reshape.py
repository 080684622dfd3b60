"""Reshaping between wide format (one column per month) and long format."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.months import parse_month_column
from plugmart.functions.text import to_int


def month_columns(sheet: DataFrame) -> dict[str, date]:
    """Map each month column in the sheet to the first day of its month."""
    months = {
        name: month for name in sheet.columns if (month := parse_month_column(name))
    }
    if not months:
        raise ValueError(f"None of these columns names a month: {sheet.columns}")
    return months


def first_month(sheet: DataFrame) -> date:
    """Return the first day of the earliest month among the sheet's columns."""
    return min(month_columns(sheet).values())


def melt_months(
    sheet: DataFrame,
    id_cols: Sequence[str],
    value_col: str,
    month_format: str | None = None,
) -> DataFrame:
    """Unpivot the month columns into rows of ``id_cols``, ``month`` and ``value_col``, keeping null cells.

    ``month`` is the first day of the month or, if ``month_format`` is given, a label formatted once per column.
    """
    months = month_columns(sheet)
    cells = sheet.select(
        *id_cols, F.posexplode(_column_array(months)).alias("place", value_col)
    )
    return cells.select(
        *id_cols,
        F.get(_date_array(months.values(), month_format), "place").alias("month"),
        value_col,
    )


# Build arrays spanning a hundred or so columns in SQL, which takes one JVM call instead of thousands.
def _column_array(names: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(f'`{name}`' for name in names)})")


def _date_array(dates: Iterable[date], pattern: str | None = None) -> Column:
    literals = [
        f"date_format(date'{day}', '{pattern}')" if pattern else f"date'{day}'"
        for day in dates
    ]
    return F.expr(f"array({', '.join(literals)})")


def monthly_totals(sheet: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sum (``units``) and count (``cells``) of integer cells per key and month."""
    units = melt_months(sheet, keys, "cell").select(
        *keys, "month", to_int("cell").alias("units")
    )
    return units.groupBy(*keys, "month").agg(
        F.sum("units").alias("units"), F.count("units").alias("cells")
    )


def monthly_series(sheet: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with a ``units`` array of monthly totals, from the sheet's first month to its last.

    Months with no integer values are null. Aggregating in wide format shuffles one row per key instead of
    one per month, and lets downstream time series operations avoid window functions.
    """
    months = month_columns(sheet)
    start = min(months.values())
    end = max(months.values())
    if len(set(months.values())) < len(months):
        raise ValueError(f"Several columns name the same month: {list(months)}")
    column_groups = [[] for _ in range(months_between(start, end) + 1)]
    for name, month in months.items():
        column_groups[months_between(start, month)].append(name)
    return _wide_totals(sheet, keys, column_groups)


def period_totals(sheet: DataFrame, keys: Sequence[str], months: int) -> DataFrame:
    """Sum ``units`` per key and ``period`` (its start date), omitting periods with no integer values.

    ``months`` is the period length; 3 gives calendar quarters.
    """
    columns_by_period = defaultdict(list)
    for name, month in month_columns(sheet).items():
        columns_by_period[
            month.replace(month=month.month - (month.month - 1) % months)
        ].append(name)
    totals = _wide_totals(sheet, keys, list(columns_by_period.values()))
    cells = totals.select(
        *keys, F.posexplode_outer("units").alias("place", "units")
    ).dropna(subset="units")
    return cells.select(
        *keys, F.get(_date_array(columns_by_period), "place").alias("period"), "units"
    )


def _wide_totals(
    sheet: DataFrame, keys: Sequence[str], column_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per key with a ``units`` array of sums per column group, null for groups with no integers."""
    names = [name for group in column_groups for name in group]

    def build_sum_sql(group: Sequence[str]) -> str:
        cells = [f"cells[{names.index(name)}]" for name in group] or ["int(null)"]
        row_sum = " + ".join(f"coalesce({cell}, 0L)" for cell in cells)
        return (
            f"sum({cells[0]})"
            if len(cells) == 1
            else f"sum(nvl2(coalesce({', '.join(cells)}), {row_sum}, null))"
        )

    return (
        sheet.select(*keys, F.transform(_column_array(names), to_int).alias("cells"))
        .groupBy(*keys)
        .agg(
            F.expr(f"array({', '.join(map(build_sum_sql, column_groups))})").alias(
                "units"
            )
        )
    )


def explode_series(series: DataFrame, start_month: date | Column) -> DataFrame:
    """Explode ``monthly_series`` output into rows of ``month`` and ``units``, beginning at ``start_month``."""
    keys = series.drop("units").columns
    cells = series.select(*keys, F.posexplode_outer("units").alias("place", "units"))
    return cells.select(
        *keys, F.add_months(F.lit(start_month), "place").alias("month"), "units"
    )


def months_between(start: date, end: date) -> int:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (end.year - start.year) * 12 + end.month - start.month


def month_matrix(df: DataFrame, keys: Sequence[str], date_col: Column) -> DataFrame:
    """Pivot row counts per key and year into the columns ``month_01`` to ``month_12``, ignoring null dates."""
    counts = [
        F.count_if(F.col("month") == month).alias(f"month_{month:02d}")
        for month in range(1, 13)
    ]
    return (
        df.withColumn("day", date_col)
        .select(*keys, F.year("day").alias("year"), F.month("day").alias("month"))
        .groupBy(*keys, "year")
        .agg(*counts)
        .dropna(subset="year")
    )
