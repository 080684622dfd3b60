"""Jobs that cleanse and conform data."""

from pyspark.sql import DataFrame, SparkSession

from plugmart.plans.cleansing import names, registrations
from plugmart.sources import tables
from plugmart.storage.warehouse import Warehouse


def registration_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registrations with normalized text, a numeric model year and parsed coordinates."""
    normalized_df = registrations.normalize(tables.registrations(spark, data_dir))
    return Warehouse.of(spark).overwrite(registrations.NORMALIZED, normalized_df)


def vin_decoder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table mapping each VIN prefix to a make, model and model year."""
    vin_lookup = registrations.decode_vins(tables.registrations(spark, data_dir))
    return Warehouse.of(spark).overwrite(registrations.VIN_DECODER, vin_lookup)


def range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing electric ranges with the median of the most similar vehicles."""
    return registrations.impute_ranges(tables.registrations(spark, data_dir))


def model_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match sales sheet model names to registered names, tolerating case, whitespace and typos."""
    return names.match_models(
        tables.sales(spark, data_dir), tables.registrations(spark, data_dir)
    )
