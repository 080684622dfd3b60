"""Conform model names in the sales sheets to those in the registrations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.text import clean
from plugmart.operators.spelling import find_similar_names
from plugmart.parallel import run_concurrently
from plugmart.schemas import MAKE_MODEL
from plugmart.storage.scratch import materialize


def _full_name() -> Column:
    return F.concat(clean("make"), F.lit(" "), clean("model"))


def match_models(
    sales: DataFrame, registrations: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each sales model name to the closest registered name, breaking ties by highest registration count.

    Both sides are deduplicated first, and only names without an exact match go through fuzzy matching.
    """
    sales_models = sales.select(*MAKE_MODEL).distinct().withColumn("name", _full_name())
    model_counts = registrations.groupBy(*MAKE_MODEL).count()
    model_counts = model_counts.groupBy(_full_name().alias("candidate")).agg(
        F.sum("count").alias("registrations")
    )
    spellings, registered_names = run_concurrently(
        registrations.sparkSession,
        lambda: materialize(sales_models, "spellings"),
        lambda: materialize(model_counts, "names").dropna(),
    )
    names = spellings.select("name").dropna().distinct()
    candidates = registered_names.select("candidate")
    is_exact_match = F.col("name") == F.col("candidate")
    exact_matches = names.join(candidates, is_exact_match).withColumn(
        "distance", F.lit(0)
    )
    fuzzy_matches = find_similar_names(
        names.join(candidates, is_exact_match, "left_anti"), candidates, max_distance
    )
    sort_key = F.struct(
        "distance", -F.col("registrations"), "candidate", "registrations"
    )
    best_matches = (
        exact_matches.unionByName(fuzzy_matches)
        .join(registered_names, "candidate")
        .groupBy("name")
        .agg(F.min(sort_key).alias("best"))
    )
    return spellings.join(best_matches, "name", "left").select(
        *MAKE_MODEL,
        F.col("best.candidate").alias("matched_name"),
        "best.distance",
        "best.registrations"
    )
