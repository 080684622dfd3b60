"""Optimizer barriers that prevent repeated evaluation of expensive expressions.

Predicate pushdown inlines a column's expression into each filter pushed through the projection. This can parse a
document several times, or clean a name once per record even though the names were aggregated first to avoid that.
Filters on a generator's output cannot be pushed below it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated once per row, in the projection that selects it."""
    return F.explode(F.array(expression))


def evaluate_each_once(**expressions: Column) -> Column:
    """Like ``evaluate_once``, but for multiple named columns."""
    return F.inline(
        F.array(
            F.struct(
                *[expression.alias(name) for name, expression in expressions.items()]
            )
        )
    )
