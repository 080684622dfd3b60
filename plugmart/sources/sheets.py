"""Sales files: CSV text with the header ``Make,Model,Logo`` and then one column per month.

Every file is read by its own header, inside the task that scans it and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.csv_text import csv_fields, csv_lines
from plugmart.functions.evaluation import evaluate_once
from plugmart.functions.months import english_label, label_month
from plugmart.functions.text import empty_to_null
from plugmart.schemas import SALES_HEADER

_NAME_FIELDS = [name.lower() for name in SALES_HEADER]


def _array_drop(array_col: str, skip_count: int) -> Column:
    return F.slice(array_col, skip_count + 1, F.array_size(array_col))


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse sales files into one row per data line, keeping the input columns.

    ``usable`` is true if the file is CSV with the expected header. The remaining header fields are ``labels``, which
    are parsed into ``months`` and formatted consistently as ``dates``. ``fields`` holds the line's values, and ``fits``
    is true if its field count matches the header. A file without data lines yields one row with null ``fields``;
    ``body`` is kept only for unusable files.
    """
    num_leading_cols = len(SALES_HEADER)
    is_usable = F.col("usable")
    return (
        files_df.select("*", evaluate_once(csv_lines("body")).alias("lines"))
        .select("*", evaluate_once(csv_fields(F.get("lines", 0))).alias("header"))
        .withColumn("width", F.array_size("header"))
        .withColumn(
            "usable",
            F.slice("header", 1, num_leading_cols).eqNullSafe(
                F.lit(list(SALES_HEADER))
            ),
        )
        .withColumns(
            {
                "body": F.when(~is_usable, F.col("body")),
                "labels": F.when(is_usable, _array_drop("header", num_leading_cols)),
            }
        )
        .withColumn("months", F.transform("labels", label_month))
        .withColumn("dates", F.transform("months", english_label))
        .select(
            "*",
            F.posexplode_outer(F.when(is_usable, _array_drop("lines", 1))).alias(
                "line_index", "line"
            ),
        )
        .select("*", evaluate_once(csv_fields(F.col("line"))).alias("fields"))
        .withColumn(
            "fits", is_usable & F.array_size("fields").eqNullSafe(F.col("width"))
        )
        .drop("lines", "header", "width", "line")
    )


def line_cells() -> Column:
    """Return the raw strings in the month columns of a row from ``parse_lines``."""
    return _array_drop("fields", len(SALES_HEADER))


def unpivot_cells(
    lines_df: DataFrame, *passthrough_cols: str, **header_arrays: str
) -> DataFrame:
    """Unpivot each valid line into one row per month column: ``passthrough_cols``, make, model, logo and raw ``sales``.

    A keyword argument such as ``month="months"`` adds a column with the cell's element of that header array.
    """
    name_cols = [
        empty_to_null(F.get("fields", index)).alias(name)
        for index, name in enumerate(_NAME_FIELDS)
    ]
    header_cols = [
        F.get(array_col, "place").alias(name)
        for name, array_col in header_arrays.items()
    ]
    return (
        lines_df.filter("fits")
        .select(*passthrough_cols, *name_cols, *header_arrays.values(), "fields")
        .select("*", F.posexplode(line_cells()).alias("place", "text"))
        .select(
            *passthrough_cols,
            *_NAME_FIELDS,
            *header_cols,
            empty_to_null("text").alias("sales")
        )
    )
