"""Fuzzy name matching within a small edit distance, using an equi-join instead of a cross join.

Any two names within distance k share a signature, so the join misses no matches:

* Short names use deletion variants. Matching names become equal after at most k deletions from each,
  with few false positives.
* Long names have too many deletion variants, so they are split into k + 1 segments. At least one segment
  is unaffected by the edits and appears in the other name, shifted by at most k positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.parallel import get_shuffle_partitions

SHORT_NAME_LENGTH = 48


def find_similar_names(
    names: DataFrame,
    candidates: DataFrame,
    max_distance: int,
    max_short_length: int = SHORT_NAME_LENGTH,
) -> DataFrame:
    """Return all (``name``, ``candidate``) pairs within ``max_distance``, with their Levenshtein ``distance``.

    Each input must have a single column of distinct, non-null values: ``name`` and ``candidate`` respectively.
    """
    name = F.col("name")
    candidate = F.col("candidate")
    empty_array = F.array().cast("array<long>")
    offsets = range(-max_distance, max_distance + 1)
    shifted_segments = [
        _segment_signatures(name, F.length(name) + length_delta, shift, max_distance)
        for length_delta in offsets
        for shift in offsets
    ]
    name_signatures = F.concat(
        F.when(
            F.length(name) <= max_short_length + max_distance,
            _deletion_signatures(name, max_distance),
        ).otherwise(empty_array),
        F.when(
            F.length(name) > max_short_length - max_distance,
            F.concat(*shifted_segments),
        ).otherwise(empty_array),
    )
    candidate_signatures = F.when(
        F.length(candidate) <= max_short_length,
        _deletion_signatures(candidate, max_distance),
    ).otherwise(_segment_signatures(candidate, F.length(candidate), 0, max_distance))
    # Force a sort-merge join: Spark's size estimates miss the roughly 100x row growth from exploding signatures.
    pairs = _explode_signatures(names, name_signatures).join(
        _explode_signatures(candidates, candidate_signatures).hint("merge"), "signature"
    )
    return (
        pairs.select(name, candidate)
        .distinct()
        .withColumn("distance", F.levenshtein(name, candidate, max_distance))
        .filter(F.col("distance") >= 0)
    )


def _explode_signatures(df: DataFrame, signatures: Column) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(num_partitions, *df.columns).select(
        "*", F.explode(signatures).alias("signature")
    )


def _deletion_signatures(text: Column, max_deletions: int) -> Column:
    """Hash the text and every variant produced by deleting up to ``max_deletions`` characters."""

    def generate_deletions(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda position: F.overlay(variant, F.lit(""), position, 1)
        )

    variants = F.array(text)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _segment_signatures(
    text: Column, length: Column, shift: int, max_distance: int
) -> Column:
    """Hash the substrings of ``text`` at the segment positions for a name of ``length``, offset by ``shift``."""
    segment_size = F.floor(length / (max_distance + 1)).cast("int")
    indices = F.sequence(F.lit(0), F.lit(max_distance))
    return F.transform(
        indices,
        lambda i: F.xxhash64(
            length, i, text.substr(i * segment_size + shift + 1, segment_size)
        ),
    )
