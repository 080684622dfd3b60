"""Machine learning and forecasting jobs."""

from pyspark.sql import DataFrame, SparkSession

from plugmart.operators.reshape import month_columns
from plugmart.plans.models import adoption, cars, sales, sites
from plugmart.sources import tables


def charging_site_clusters(
    spark: SparkSession, data_dir: str, areas: int = 20
) -> DataFrame:
    """Cluster vehicle locations into service areas, with centroids weighted by registration count."""
    return sites.cluster_service_areas(tables.registrations(spark, data_dir), areas)


def range_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of electric range on car attributes, and estimate it where it was never assessed."""
    return cars.estimate_ranges(tables.registrations(spark, data_dir))


def eligibility_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict clean fuel eligibility for cars whose range was never assessed."""
    return cars.predict_eligibility(tables.registrations(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year of sales from earlier years, and return forecasts alongside actuals."""
    sales_df = tables.sales(spark, data_dir)
    return sales.forecast_sales(sales_df, max(month_columns(sales_df).values()).year)


def county_adoption_forecast(
    spark: SparkSession, data_dir: str, confidence: float = 0.9
) -> DataFrame:
    """Forecast each county's fleet size through the end of the calendar, with prediction intervals."""
    readers = (tables.prior_registrations, tables.registrations, tables.changes)
    additions_df = adoption.compute_net_additions(
        *[read(spark, data_dir) for read in readers]
    )
    return adoption.project_fleet(additions_df, confidence=confidence)
