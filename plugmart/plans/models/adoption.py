"""Forecast each county's fleet size with prediction intervals.

Monthly net additions per county are derived from the exports and the change feed. Exponential smoothing estimates
their level over the full history, using the smoothing factor with the lowest one-step error for that county, and
the fleet is extrapolated from the latest level. The intervals widen with monthly noise, level drift and projected
growth, and are calibrated on rolling backtests pooled across all counties.
"""

import math
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.dates import epoch_date
from plugmart.functions.evaluation import evaluate_once
from plugmart.operators import calendar
from plugmart.operators.reshape import months_between
from plugmart.plans.changes.feed import change_month
from plugmart.plans.changes.history import compute_transitions
from plugmart.plans.changes.snapshots import join_snapshots
from plugmart.schemas import COUNTY
from plugmart.storage.scratch import materialize

_SMOOTHING_CHOICES = (0.05, 0.1, 0.2, 0.4, 0.7, 1.0)

# Monthly decay factor for forecast errors, and a variance floor so a county with no errors still has uncertainty.
_ERROR_DECAY = 0.9
_MIN_VARIANCE = 0.03

# Relative uncertainty in growth from market-wide shifts, which a county's own history cannot predict.
_MARKET_SHIFT = 0.5

# Sentinels for the month of a retirement between two exports, and for the month index of an undated vehicle.
_UNKNOWN_MONTH = date.max
_UNDATED = -1


def _month(epoch_seconds: Column | str) -> Column:
    return F.trunc(epoch_date(epoch_seconds), "month")


def _fleet_delta(vehicle: Column, month: Column, delta: int) -> Column:
    """Return a fleet size delta for the county in the ``vehicle`` struct, or null if the struct is null."""
    county_columns = [vehicle[name].alias(name) for name in COUNTY]
    return F.when(
        vehicle.isNotNull(),
        F.struct(*county_columns, month.alias("month"), F.lit(delta).alias("added")),
    )


def _explode_fleet_deltas(df: DataFrame, *deltas: Column) -> DataFrame:
    return (
        df.select(F.explode(F.array(*deltas)).alias("move")).dropna().select("move.*")
    )


def compute_net_additions(
    prior_df: DataFrame, current_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the net vehicles ``added`` per county and ``month``, which sum to the current fleet size."""
    # Cap event months by load date so that an erroneous timestamp cannot extend the history.
    cutoff_month = F.trunc(F.date_sub("load_date", 1), "month")
    bounds_df = current_df.agg(F.max(_month("updated_at")).alias("month")).union(
        changes_df.agg(F.min(cutoff_month))
    )
    export_month = F.lit(bounds_df.agg(F.min("month")).first()[0]).cast("date")
    event_month = F.least(change_month(), changes_df.agg(F.max(cutoff_month)).scalar())
    transitions_df = compute_transitions(current_df, changes_df, COUNTY).filter(
        F.col("changed_at").isNotNull()
    )
    feed_deltas_df = _explode_fleet_deltas(
        transitions_df,
        _fleet_delta(F.col("before"), event_month, -1),
        _fleet_delta(F.col("after"), event_month, 1),
    )
    deltas_df = _infer_deltas_from_exports(prior_df, current_df, export_month).union(
        feed_deltas_df
    )
    return deltas_df.groupBy(*COUNTY, "month").agg(F.sum("added").alias("added"))


def _infer_deltas_from_exports(
    prior_df: DataFrame, current_df: DataFrame, export_month: Column
) -> DataFrame:
    """Infer fleet deltas from two exports, dating additions by record creation and relocations by last update.

    Retirement dates are unknown, so each county's retirements are spread evenly over the months between the exports.
    """
    month_exprs = {"created": _month("created_at"), "edited": _month("updated_at")}
    before = F.col("prior")
    after = F.col("current")
    month = F.col("month")
    earliest_record = F.coalesce(before, after)
    deltas_df = _explode_fleet_deltas(
        join_snapshots(
            prior_df.withColumns(month_exprs),
            current_df.withColumns(month_exprs),
            [*COUNTY, *month_exprs],
        ),
        _fleet_delta(earliest_record, earliest_record["created"], 1),
        _fleet_delta(
            before,
            F.when(after.isNull(), _UNKNOWN_MONTH).otherwise(after["edited"]),
            -1,
        ),
        _fleet_delta(F.when(before.isNotNull(), after), after["edited"], 1),
    )
    gap_start = F.add_months(prior_df.agg(F.max(month_exprs["edited"])).scalar(), 1)
    gap_months = F.sequence(
        F.least(gap_start, export_month), export_month, F.expr("interval 1 month")
    )
    capped_months = F.array(F.when(month > export_month, export_month).otherwise(month))
    return (
        deltas_df.groupBy(*COUNTY, "month")
        .agg(F.sum("added").alias("added"))
        .withColumn(
            "months",
            F.when(month == _UNKNOWN_MONTH, gap_months).otherwise(capped_months),
        )
        .select(
            *COUNTY,
            F.explode("months").alias("month"),
            (F.col("added") / F.size("months")).alias("added"),
        )
    )


def _exponential_smoothing(
    history: Column, initial_fleet: Column, alpha: Column
) -> Column:
    """Return the initial smoothing state and the state after each month: one-step ``variance``, level and fleet."""

    def build_state(variance: Column, level: Column, fleet: Column) -> Column:
        fields = {
            "variance": variance,
            "smoothing": alpha,
            "level": level,
            "fleet": fleet,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def append_state(states: Column, added: Column) -> Column:
        prev = F.element_at(states, -1)
        error = added - prev["level"]
        variance = _ERROR_DECAY * prev["variance"] + (1 - _ERROR_DECAY) * error * error
        return F.array_append(
            states,
            build_state(variance, prev["level"] + alpha * error, prev["fleet"] + added),
        )

    return F.aggregate(
        history,
        F.array(build_state(F.lit(0.0), F.get(history, 0), initial_fleet)),
        append_state,
    )


def _fit_smoothing_models(
    additions_df: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Return each county's ``fits``: the smoothing state with the lowest error variance as of each month."""
    month_index = F.coalesce(
        F.months_between("month", F.lit(first_month)).cast("int"), F.lit(_UNDATED)
    )

    def get_additions(index: Column) -> Column:
        return F.zeroifnull(F.col("by_month")[index])

    def select_best_fit(_, index: Column) -> Column:
        return F.array_min(F.transform("paths", lambda states: states[index + 1]))

    def smooth_history(alpha: Column) -> Column:
        return _exponential_smoothing(
            F.col("history"), get_additions(F.lit(_UNDATED)), alpha
        )

    return (
        additions_df.groupBy(*COUNTY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(month_index, F.col("added").cast("double")))
            ).alias("by_month")
        )
        .withColumn(
            "history",
            evaluate_once(
                F.transform(F.sequence(F.lit(0), F.lit(num_months - 1)), get_additions)
            ),
        )
        .withColumn(
            "paths",
            evaluate_once(F.transform(F.lit(list(_SMOOTHING_CHOICES)), smooth_history)),
        )
        .select(*COUNTY, F.transform("history", select_best_fit).alias("fits"))
    )


def _projection(fit: Column, months_ahead: Column) -> tuple[Column, Column]:
    """Return the fleet size forecast and its standard error at a horizon of ``months_ahead``."""
    steps = months_ahead.cast("double")
    alpha = fit["smoothing"]
    # Each one-step error counts once in its own month and, scaled by alpha, again in every later month.
    variance_factor = (
        steps
        + alpha * steps * (steps - 1)
        + alpha**2 * steps * (steps - 1) * (2 * steps - 1) / 6
    )
    growth = steps * fit["level"]
    noise_variance = F.greatest(fit["variance"], F.lit(_MIN_VARIANCE)) * variance_factor
    return fit["fleet"] + growth, F.sqrt(noise_variance + (_MARKET_SHIFT * growth) ** 2)


def _calibrate_interval_widths(
    fits_df: DataFrame, horizon: int, confidence: float
) -> list[float]:
    """Return the prediction interval half-width, in standard errors, for each number of months ahead.

    Every county is backtested from every past month, and widths are set to cover the ``confidence`` share of the
    outcomes, with larger counties weighted more heavily. The last width is carried forward beyond the longest backtest.
    """
    months_ahead = F.col("later") - F.col("origin")
    forecast, std_error = _projection(F.col("fit"), months_ahead)
    # Round to limit the number of distinct values in the percentile aggregation.
    log_scaled_error = F.round(
        F.log1p(F.abs(F.col("outcome") - forecast) / std_error), 3
    )
    backtests_df = (
        fits_df.select(
            F.col("fits.fleet").alias("fleets"),
            F.posexplode("fits").alias("origin", "fit"),
        )
        .select("origin", "fit", F.posexplode("fleets").alias("later", "outcome"))
        .filter(months_ahead.between(1, horizon) & (F.col("fit.fleet") >= 1))
        .groupBy(months_ahead)
        .agg(
            F.expm1(
                F.percentile(
                    log_scaled_error,
                    confidence,
                    F.round(F.sqrt("fit.fleet")).cast("long"),
                )
            )
        )
    )
    empirical_widths = dict(backtests_df.collect())
    widths = [NormalDist().inv_cdf((1 + confidence) / 2)]
    for step in range(1, horizon):
        # The standard error grows at least as fast as sqrt(step), so this floor keeps the interval from narrowing.
        widths.append(
            max(
                empirical_widths.get(step, widths[-1]),
                widths[-1] * math.sqrt((step - 1) / step),
            )
        )
    return widths


def project_fleet(
    additions_df: DataFrame, until: date = calendar.LAST_DAY, confidence: float = 0.9
) -> DataFrame:
    """Forecast each county's fleet size on the first of each month, from the end of the history through ``until``.

    ``additions_df`` is the output of ``compute_net_additions``. ``months_ahead`` is 0 for the known fleet size,
    ``current_vehicles``. ``lower`` and ``upper`` bound the prediction interval around ``forecast`` at the given
    nominal confidence level.
    """
    additions_df = materialize(additions_df, "additions")
    first_month, last_month = (
        month or until
        for month in additions_df.agg(F.min("month"), F.max("month")).first()
    )
    fits_df = materialize(
        _fit_smoothing_models(
            additions_df, first_month, months_between(first_month, last_month) + 1
        ),
        "fits",
    )
    horizon = max(months_between(last_month, until), 0)
    widths = F.lit(
        _calibrate_interval_widths(fits_df, horizon, confidence)[:horizon]
    ).cast("array<double>")
    latest_fit = F.element_at("fits", -1)
    forecast, std_error = _projection(F.col("fit"), F.col("months_ahead"))
    estimates = {
        "forecast": forecast,
        "lower": forecast - F.col("width") * std_error,
        "upper": forecast + F.col("width") * std_error,
    }
    return (
        fits_df.select(
            *COUNTY,
            latest_fit.withField("fleet", F.round(latest_fit["fleet"])).alias("fit"),
        )
        .select("*", F.posexplode(widths).alias("months_ahead", "width"))
        .select(
            *COUNTY,
            F.add_months(F.lit(last_month), F.col("months_ahead") + 1).alias("date"),
            "months_ahead",
            F.col("fit.fleet").cast("long").alias("current_vehicles"),
            *[
                F.greatest(value, F.lit(0.0)).alias(name)
                for name, value in estimates.items()
            ],
        )
    )
