"""Forecast a year of monthly sales for every outlet and model.

Individual series are too sparse and noisy to estimate seasonality or trend, so both are pooled across all
series. Only the level is estimated per series, from its recent sales relative to the market.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.operators.reshape import first_month, monthly_series, months_between
from plugmart.schemas import SALES_SERIES
from plugmart.storage.scratch import materialize

# Monthly exponential decay factor for estimating a series' level.
_DECAY = 0.88

# Yearly decay factors for market seasonality, which is stable, and growth, which changes faster.
_SEASON_DECAY = 0.8
_GROWTH_DECAY = 0.4

# Shrinkage prior for growth: an estimate based on this many year-over-year month pairs gets half weight.
_SEASON_PRIOR_WEIGHT = 24


def _array_sum(values: Column) -> Column:
    return F.aggregate(F.array_compact(values), F.lit(0.0), lambda acc, x: acc + x)


def _compute_market_index(series_df: DataFrame, num_years: int) -> list[float]:
    """Return the monthly market index (seasonality times growth) for ``num_years`` of history and the next year."""
    yearly_df = series_df.select(
        "history", F.explode(F.sequence(F.lit(0), F.lit(num_years - 1))).alias("year")
    )
    year_offset = 12 * F.col("year")
    units = F.col("units")
    prior_year_units = F.get("history", year_offset + F.col("month") - 12)
    season_weight, growth_weight = (
        F.pow(decay, num_years - 1 - F.col("year"))
        for decay in (_SEASON_DECAY, _GROWTH_DECAY)
    )
    growth_weight = F.when(prior_year_units.isNotNull(), growth_weight)
    monthly_stats = (
        yearly_df.withColumn("months", F.slice("history", year_offset + 1, 12))
        .withColumn(
            "mean",
            F.try_divide(
                _array_sum(F.col("months")), F.size(F.array_compact("months"))
            ),
        )
        .select("*", F.posexplode_outer("months").alias("month", "units"))
        .filter(units.isNotNull())
        .groupBy("month")
        .agg(
            F.sum(season_weight * units).alias("sold"),
            F.sum(season_weight * F.col("mean")).alias("usual"),
            F.sum(growth_weight * units).alias("later"),
            F.sum(growth_weight * prior_year_units).alias("earlier"),
            F.sum(growth_weight).alias("evidence"),
        )
        .collect()
    )
    seasonal_factors = {
        row.month: (row.sold + 1) / (row.usual + 1) for row in monthly_stats
    }
    current_total, prior_total, sample_weight = (
        sum(row[name] or 0 for row in monthly_stats)
        for name in ("later", "earlier", "evidence")
    )
    growth = ((current_total + 1) / (prior_total + 1)) ** (
        sample_weight / (sample_weight + _SEASON_PRIOR_WEIGHT)
    )
    return [
        seasonal_factors.get(i % 12, 1.0) * growth ** (i // 12 - num_years)
        for i in range(12 * num_years + 12)
    ]


def forecast_sales(sales_df: DataFrame, year: int) -> DataFrame:
    """Return the monthly ``forecast`` and ``actual`` sales in ``year`` for each series with data in the prior year.

    Trains on all months before ``year``, weighting recent ones most. Data from ``year`` onward is held out.
    """
    num_years = max(year - first_month(sales_df).year, 1)
    history_months = 12 * num_years
    forecast_offset = months_between(first_month(sales_df), date(year, 1, 1))

    def slice_months(start: int, count: int) -> Column:
        return F.transform(
            F.sequence(F.lit(start), F.lit(start + count - 1)),
            lambda i: F.get("units", i),
        )

    history = slice_months(forecast_offset - history_months, history_months)
    non_negative_history = F.transform(
        history, lambda units: F.when(units < 0, 0).otherwise(units)
    )
    series_df = materialize(
        monthly_series(sales_df, SALES_SERIES).select(
            *SALES_SERIES,
            non_negative_history.alias("history"),
            slice_months(forecast_offset, 12).alias("actuals"),
        ),
        "series",
    ).filter(F.exists(F.slice("history", -12, 12), lambda units: units.isNotNull()))

    market_index = _compute_market_index(series_df, num_years)
    market_history = F.lit(market_index[:history_months])
    last_offset = history_months - 1

    def sum_with_decay(value_fn) -> Column:
        weighted_values = F.transform(
            "history",
            lambda units, i: value_fn(units, i) * F.pow(_DECAY, last_offset - i),
        )
        return _array_sum(weighted_values)

    weighted_units = sum_with_decay(lambda units, i: units)
    weighted_market_index = sum_with_decay(
        lambda units, i: F.when(units.isNotNull(), F.get(market_history, i))
    )
    return (
        series_df.withColumn("level", weighted_units / weighted_market_index)
        .select(
            *SALES_SERIES, "level", F.posexplode("actuals").alias("place", "actual")
        )
        .select(
            *SALES_SERIES,
            F.add_months(F.lit(date(year, 1, 1)), "place").alias("month"),
            "actual",
            (
                F.col("level") * F.get(F.lit(market_index[history_months:]), "place")
            ).alias("forecast"),
        )
    )
