"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 64


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_row(df: DataFrame, *exclude: str) -> Column:
    """Pack the input columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct(
        *[quoted_col(name) for name in df.columns if name not in exclude]
    ).alias("row")


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand a ``pack_row`` struct and add ``new_columns``, overwriting columns of the same name."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def running_totals(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the n + 1 running totals of an array of n longs, starting from zero.

    Appending to an array copies it, so totals are computed within short chunks and then across the chunks.
    """
    zero = F.lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        def append_total(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(values, F.array(initial).cast("array<long>"), append_total)

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_CHUNK_SIZE))
        return F.transform(starts, lambda start: F.slice(values, start, _CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        chunk_offsets = scan(
            F.transform(chunks, lambda chunk: F.aggregate(chunk, zero, combine)), zero
        )
        scanned_chunks = F.zip_with(
            chunks,
            F.slice(chunk_offsets, 1, F.size(chunks)),
            lambda chunk, initial: F.slice(scan(chunk, initial), 2, _CHUNK_SIZE),
        )
        return F.array_prepend(F.flatten(scanned_chunks), zero)

    return let(let(numbers, split_into_chunks), scan_chunks)
