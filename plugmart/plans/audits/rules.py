"""Data quality rules for the input tables, evaluated in a single report before anything is loaded."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.keys import checksum
from plugmart.operators.quality import find_duplicate_keys


@dataclass(frozen=True)
class QualityRules:
    """A table's non-null (``required``) columns, ``unique`` key, and key that only identical rows share (``alike``)."""

    table: str
    rows: DataFrame
    required: Sequence[str]
    unique: str | None = None
    alike: str | None = None


def _evaluate_rules(rules: QualityRules) -> Iterator[DataFrame]:
    def build_check(rule: str, column: str, violations: Column) -> Column:
        metadata = {"table_name": rules.table, "rule": rule, "column_name": column}
        return F.struct(
            *[F.lit(value).alias(name) for name, value in metadata.items()],
            violations.alias("violations")
        )

    def evaluate(df: DataFrame, *checks: Column) -> DataFrame:
        return df.agg(F.array(*checks).alias("findings")).select(F.inline("findings"))

    yield evaluate(
        rules.rows,
        *[
            build_check("required", name, F.count_if(F.isnull(name)))
            for name in rules.required
        ]
    )
    if rules.unique:
        yield evaluate(
            find_duplicate_keys(rules.rows, [rules.unique]),
            build_check("unique", rules.unique, F.count("*")),
        )
    if rules.alike:
        checksums = rules.rows.select(
            rules.alike, checksum(*rules.rows.columns).alias("version")
        )
        conflict_flags = checksums.groupBy(rules.alike).agg(
            (F.min("version") != F.max("version")).alias("differs")
        )
        yield evaluate(
            conflict_flags, build_check("alike", rules.alike, F.count_if("differs"))
        )


def run_quality_checks(table_rules: Iterable[QualityRules]) -> DataFrame:
    """Count ``violations`` per table, rule and column: null rows for ``required``, offending keys otherwise."""
    results = reduce(
        DataFrame.union,
        [result for rules in table_rules for result in _evaluate_rules(rules)],
    )
    return results.withColumn("holds", F.col("violations") == 0)
