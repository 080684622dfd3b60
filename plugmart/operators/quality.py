"""Data quality checks that fail a load and report the violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plugmart.operators.joins import null_safe_join

_MAX_EXAMPLES = 10


class QualityError(Exception):
    """Raised when data violates a warehouse constraint."""


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return duplicate keys with their ``count``. If no keys are given, all columns are compared."""
    return rows.groupBy(*(keys or rows.columns)).count().filter(F.col("count") > 1)


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the non-null foreign keys in the fact table that are missing from the dimension."""
    fact_keys = facts.select(key).filter(F.col(key).isNotNull()).distinct()
    return fact_keys.join(dimension.select(key), key, "left_anti")


def _collect_examples(violations: DataFrame) -> list[Row]:
    """Collect example rows. Sorting scans all partitions in parallel; a plain ``take`` scans them incrementally."""
    return violations.orderBy(*violations.columns).take(_MAX_EXAMPLES)


def expect_empty(violations: DataFrame, message: str) -> None:
    """Fail if there are any violations, reporting example rows."""
    examples = _collect_examples(violations)
    if examples:
        raise QualityError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def expect_unique(rows: DataFrame, keys: Sequence[str] | None, table: str) -> None:
    """Fail on duplicate keys, or on duplicate rows if no keys are given, reporting example rows."""
    duplicates = find_duplicate_keys(rows, keys)
    if _collect_examples(duplicates):
        expect_empty(
            null_safe_join(duplicates, rows, keys or rows.columns),
            f"{table} repeats keys",
        )


def expect_members(
    facts: DataFrame, dimension: DataFrame, key: str, table: str
) -> None:
    """Fail if a non-null foreign key has no matching dimension row."""
    expect_empty(
        find_orphan_keys(facts, dimension, key),
        f"{table} holds keys that their dimension lacks",
    )


def expect_one_member_each(
    facts: DataFrame, dimension: DataFrame, key: str, table: str
) -> None:
    """Fail unless each non-null foreign key matches exactly one dimension row. Unreferenced members are ignored."""
    fact_keys = facts.filter(F.col(key).isNotNull()).select(
        key, F.lit(True).alias("used")
    )
    by_key = fact_keys.union(dimension.select(key, F.lit(False))).groupBy(key)
    match_counts = by_key.agg(
        F.bool_or("used").alias("used"), F.count_if(~F.col("used")).alias("members")
    )
    violations = match_counts.filter(F.col("used") & (F.col("members") != 1)).drop(
        "used"
    )
    expect_empty(
        violations, f"{table} holds keys that their dimension lacks or repeats"
    )


def expect_count(actual: int, expected: int, table: str) -> None:
    """Fail unless the table has the expected number of rows."""
    if actual != expected:
        raise QualityError(f"{table} has {actual} rows instead of {expected}")
