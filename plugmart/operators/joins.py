"""Null-safe joins."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmart.operators.skew import HEAVY_ROWS, detect_skewed_keys
from plugmart.parallel import get_shuffle_partitions

_BYTES_PER_FIELD = 16
_SALT = "_salt"

# Salted keys are hash partitioned, so a small number of salts would often collide in the same partition.
_MIN_SALT_BUCKETS = 128


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti join on identically named key columns, treating nulls as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int | None = None,
    heavy_rows: int = HEAVY_ROWS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``null_safe_join`` against a materialized lookup table with unique keys.

    The lookup table is broadcast if its measured uncompressed size is within ``broadcast_bytes``, which
    defaults to the session's broadcast threshold. Otherwise both sides are shuffled: skewed keys are salted
    across all partitions, and their lookup rows are replicated for each salt. If ``df`` is expensive to
    compute, such as the result of an earlier lookup, pass its ``source`` to detect skew there instead.
    """
    threshold = (
        _broadcast_threshold(df.sparkSession)
        if broadcast_bytes is None
        else broadcast_bytes
    )
    if threshold > 0 and _size_in_bytes(lookup_df) <= threshold:
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    is_skewed = detect_skewed_keys(df if source is None else source, keys, heavy_rows)
    if is_skewed is None:
        return null_safe_join(df, lookup_df.hint("merge"), keys, how)
    num_salts = max(get_shuffle_partitions(df.sparkSession), _MIN_SALT_BUCKETS)
    # Hashing the partition ID spreads even exact duplicates and, unlike a random salt, is stable across retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
    salted = df.withColumn(_SALT, F.when(is_skewed, salt).otherwise(0))
    replicated = lookup_df.withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))),
    )
    return null_safe_join(salted, replicated.hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _size_in_bytes(df: DataFrame) -> int:
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in df.columns])
    return (
        df.agg(
            F.sum(F.octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns))
        ).first()[0]
        or 0
    )
