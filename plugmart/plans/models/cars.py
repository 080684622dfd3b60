"""Predict a car's electric range and clean fuel eligibility from its spec (make, model, model year and type).

Records created before a cutoff form the training set, later ones form the test set, and unlabeled records
are only scored. Models are fitted on distinct specs weighted by record count, and each spec is scored
once, so the per-record cost is a single lookup. Feature hashing bounds the model size and handles
unseen categories.
"""

import math

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.text import clean, to_int, to_positive_int
from plugmart.operators.joins import lookup_join
from plugmart.operators.quality import QualityError
from plugmart.schemas import ELIGIBILITY, MAKE_MODEL, VEHICLE_TYPE
from plugmart.storage.scratch import materialize

# Train/test cutoff: the start of 2024 in epoch seconds, as a string for comparison with ``created_at``.
TEST_FROM = "1704067200"

_FEATURE_COLUMNS = (*MAKE_MODEL, "model_year", VEHICLE_TYPE)
_EXAMPLE_COLUMNS = ("sid", "split", "actual")
_PLAUSIBLE_YEARS = (1990, 2050)
_TYPICAL_YEAR = 2020
_NUM_HASH_FEATURES = 1 << 15

# Relative convergence tolerance and iteration limit. Reaching the limit before converging raises an error.
_TOLERANCE = 1e-5
_MOST_ITERATIONS = 2_000

# Each class adds a coefficient per hash bucket. Far more than the usual three classes indicates a corrupt column.
_MAX_CLASSES = 64


def _build_examples(raw: DataFrame, target: Column, test_from: str) -> DataFrame:
    split = (
        F.when(F.col("actual").isNull(), "score")
        .when(F.col("created_at") >= test_from, "test")
        .otherwise("train")
    )
    examples_df = raw.withColumn("actual", target).withColumn("split", split)
    return materialize(
        examples_df.select(*_EXAMPLE_COLUMNS, *_FEATURE_COLUMNS).distinct(), "cars"
    )


def _training_value() -> Column:
    return F.when(F.col("split") == "train", F.col("actual"))


def _with_features(specs_df: DataFrame, by_year: bool) -> DataFrame:
    """Add hashed features for type, make, model and a model year trend; ``by_year`` crosses model with year."""
    make, model, vehicle_type = (
        F.col(f"clean_{name}") for name in (*MAKE_MODEL, VEHICLE_TYPE)
    )
    year = F.col("year")
    features = {
        "drift": F.when(
            year.between(*_PLAUSIBLE_YEARS), (year - _TYPICAL_YEAR) / 5
        ).otherwise(0.0),
        "type_effect": vehicle_type,
        "make_effect": F.concat(make, F.lit("|"), vehicle_type),
        "model_effect": model,
        "name_effect": F.concat(make, F.lit("|"), model),
    }
    if by_year:
        features["model_year_effect"] = F.concat(model, F.lit("|"), year)
    cleaned_columns = {
        f"clean_{name}": clean(name) for name in (*MAKE_MODEL, VEHICLE_TYPE)
    }
    features_df = specs_df.withColumns(
        cleaned_columns | {"year": to_int("model_year")}
    ).withColumns(features)
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(features), outputCol="features"
    )
    return materialize(
        hasher.transform(features_df).select(*specs_df.columns, "features"),
        "descriptions",
    )


def _fit_ridge_model(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Model:
    """Fit an L2-regularized model on weighted rows, raising ``ArithmeticError`` if it does not converge."""
    estimator.setParams(
        weightCol="weight", regParam=0.001, tol=_TOLERANCE, maxIter=_MOST_ITERATIONS
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= _MOST_ITERATIONS:
        raise ArithmeticError(
            f"{type(estimator).__name__} has not converged in {_MOST_ITERATIONS} iterations."
        )
    return model


def _with_predictions(examples_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    return lookup_join(
        examples_df, materialize(predictions_df, "predictions"), _FEATURE_COLUMNS
    ).drop(*_FEATURE_COLUMNS)


def _median_log_ranges(examples_df: DataFrame) -> DataFrame:
    """Return each spec's median log range in the training set as ``label`` and its training row count as ``weight``.

    Log ranges are first bucketed into bins of width 0.001, so each median is computed over at most 22,000 bins.
    """
    log_range = F.log(_training_value())
    return (
        examples_df.groupBy(*_FEATURE_COLUMNS, F.floor(log_range * 1000))
        .agg(F.min(log_range).alias("step"), F.count(log_range).alias("weight"))
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.percentile("step", 0.5, F.col("weight")).alias("label"),
            F.sum("weight").alias("weight"),
        )
    )


def estimate_ranges(raw: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Return one row per record with its ``split``, ``actual`` range (if known) and ``predicted`` range.

    Fits a ridge regression on the log of each spec's median range. The median is robust to data entry
    errors, and the log scale reflects that batteries improve by a percentage per year rather than by fixed miles.
    """
    examples_df = _build_examples(raw, to_positive_int("electric_range"), test_from)
    features_df = _with_features(_median_log_ranges(examples_df), by_year=False)
    min_label, max_label = features_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        constant_prediction = F.lit(
            None if min_label is None else math.exp(min_label)
        ).cast("double")
        return examples_df.select(
            *_EXAMPLE_COLUMNS, constant_prediction.alias("predicted")
        )
    scored_df = _fit_ridge_model(
        LinearRegression(solver="l-bfgs"), features_df.dropna(subset="label")
    ).transform(features_df)
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return _with_predictions(
        examples_df,
        scored_df.select(*_FEATURE_COLUMNS, F.exp(clipped).alias("predicted")),
    )


def predict_eligibility(raw: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Return one row per record with its ``split``, ``actual`` and ``predicted`` eligibility, and ``confidence``.

    A record counts as labeled only if its range is known. The model is a logistic regression that excludes
    range as a feature, since it is missing for the cars to be scored.
    """
    examples_df = _build_examples(
        raw,
        F.when(to_positive_int("electric_range").isNotNull(), F.col(ELIGIBILITY)),
        test_from,
    )
    counts_df = examples_df.groupBy(
        *_FEATURE_COLUMNS, _training_value().alias("verdict")
    ).agg(F.count("*").alias("weight"))
    features_df = _with_features(counts_df, by_year=True)
    train_df = features_df.dropna(subset="verdict")
    if train_df.select("verdict").distinct().count() > _MAX_CLASSES:
        raise QualityError(
            f"{ELIGIBILITY} holds more than {_MAX_CLASSES} different verdicts."
        )
    indexer = StringIndexer(
        inputCol="verdict", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    class_labels = F.lit(indexer.labels).cast("array<string>")
    if len(indexer.labels) < 2:
        only_label = F.get(class_labels, 0)
        return examples_df.select(
            *_EXAMPLE_COLUMNS,
            only_label.alias("predicted"),
            F.when(only_label.isNotNull(), 1.0).alias("confidence"),
        )
    model = _fit_ridge_model(LogisticRegression(), indexer.transform(train_df))
    predictions_df = model.transform(
        features_df.dropDuplicates(_FEATURE_COLUMNS)
    ).select(
        *_FEATURE_COLUMNS,
        F.get(class_labels, F.col("prediction").cast("int")).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    return _with_predictions(examples_df, predictions_df)
