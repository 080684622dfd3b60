"""History tables and point-in-time snapshots built from the full export and the change feed."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmart.operators.latest import latest
from plugmart.operators.sequences import Sequences
from plugmart.operators.skew import HEAVY_ROWS, detect_skewed_keys
from plugmart.plans.changes.feed import (
    CHANGE_ORDER,
    RECORD_ORDER,
    change_events,
    change_month,
    initial_events,
)
from plugmart.schemas import ADDRESS, COUNTY, VEHICLE_ID

ADDRESS_HISTORY = "gold.dim_vehicle_address"
FLEET_SNAPSHOTS = "gold.fact_fleet_snapshot"
LIFECYCLES = "gold.fact_vehicle_lifecycle"

_EVENTS = Sequences(VEHICLE_ID, CHANGE_ORDER)


def compute_transitions(
    export: DataFrame,
    changes: DataFrame,
    fields: Sequence[str],
    heavy_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """Return events that change a vehicle's fields, with ``before`` and ``after`` images (null while it is absent)."""
    skewed_keys = detect_skewed_keys(
        change_events(changes, ()), [VEHICLE_ID], heavy_rows
    )
    feed_events = change_events(changes, fields)
    # Duplicate events are no-ops, so deduplicate only when skew could overload a task. Otherwise both sides of the
    # union are partitioned by vehicle, and the windows need no additional shuffle.
    feed_events = (
        feed_events.repartition(VEHICLE_ID)
        if skewed_keys is None
        else feed_events.distinct()
    )
    events = initial_events(export, fields).unionByName(feed_events)
    states = events.select(
        VEHICLE_ID,
        *CHANGE_ORDER,
        F.when(~F.col("deleted"), F.struct(*fields)).alias("after"),
    )
    transitions = _EVENTS.with_previous(
        _EVENTS.sliced(states, skewed_keys), "before", F.col("after")
    )
    return transitions.filter(~F.col("before").eqNullSafe(F.col("after")))


def address_history(
    export: DataFrame, changes: DataFrame, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 dimension with one numbered version for each period a vehicle spent at an address."""
    is_active = F.col("after").isNotNull()
    intervals = _EVENTS.with_next(
        compute_transitions(export, changes, ADDRESS, heavy_rows),
        "valid_to",
        F.col("changed_at"),
    )
    versions = _EVENTS.with_running_sum(intervals, "version", is_active.cast("int"))
    return versions.filter(is_active).select(
        VEHICLE_ID,
        F.col("version").cast("int"),
        "after.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def build_lifecycles(
    export: DataFrame, changes: DataFrame, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Build the accumulating snapshot fact of each vehicle's entry, moves, returns and retirement.

    ``entered_at`` is null for vehicles in the initial export, and ``retired_at`` is null for active vehicles.
    A move is a change of address, and a return is an entry after a retirement.
    """
    changed_at = F.col("changed_at")
    is_entry = F.col("before").isNull()
    is_exit = F.col("after").isNull()
    is_move = ~is_entry & ~is_exit
    entry_count = F.count_if(is_entry)
    return (
        compute_transitions(export, changes, ADDRESS, heavy_rows)
        .groupBy(VEHICLE_ID)
        .agg(
            F.when(F.every(changed_at.isNotNull()), F.min(changed_at)).alias(
                "entered_at"
            ),
            F.count_if(is_move).alias("moves"),
            F.max(F.when(is_move, changed_at)).alias("last_moved_at"),
            (entry_count - 1).alias("returns"),
            F.when(F.count_if(is_exit) == entry_count, F.max(changed_at)).alias(
                "retired_at"
            ),
        )
    )


def moves_between_counties(
    export: DataFrame, changes: DataFrame, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Count moves, distinct vehicles and net moves (minus the reverse direction) per origin and destination."""
    images = {"from": "before", "to": "after"}
    route_cols = [
        F.col(image)[name].alias(f"{prefix}_{name}")
        for prefix, image in images.items()
        for name in COUNTY
    ]
    moves = (
        compute_transitions(export, changes, COUNTY, heavy_rows)
        .select(VEHICLE_ID, *route_cols)
        .dropna()
    )
    origin, destination = (
        F.array(f"{prefix}_state", f"{prefix}_county") for prefix in ("from", "to")
    )
    county_pair_window = Window.partitionBy(
        F.least(origin, destination), F.greatest(origin, destination)
    )
    return (
        moves.groupBy(*moves.drop(VEHICLE_ID).columns)
        .agg(
            F.count("*").alias("moves"), F.count_distinct(VEHICLE_ID).alias("vehicles")
        )
        .withColumn(
            "net_moves", 2 * F.col("moves") - F.sum("moves").over(county_pair_window)
        )
    )


def fleet_as_of(
    export: DataFrame,
    changes: DataFrame,
    as_of: datetime,
    max_load_date: date,
    fields: Sequence[str],
) -> DataFrame:
    """Return the vehicles active just before ``as_of``, using only loads on or before ``max_load_date``."""
    known_changes = changes.filter(
        (F.col("changed_at") < F.lit(as_of.isoformat()).cast("timestamp_ntz"))
        & (F.col("load_date") <= max_load_date)
    )
    # Deduplicate records and changes in one aggregation; any change supersedes a record, whose changed_at is null.
    required_cols = list(dict.fromkeys([*fields, *RECORD_ORDER]))
    records = export.dropna(subset=VEHICLE_ID).select(
        VEHICLE_ID, *required_cols, F.lit(False).alias("deleted")
    )
    events = change_events(known_changes, required_cols).unionByName(
        records, allowMissingColumns=True
    )
    active_vehicles = latest(
        events, [VEHICLE_ID], [*CHANGE_ORDER, *RECORD_ORDER]
    ).filter(~F.col("deleted"))
    return active_vehicles.select(
        VEHICLE_ID, *fields, F.col("change_id").alias("last_change_id")
    )


def month_end_counts(
    export: DataFrame, changes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``vehicles`` per group at each ``month_end``, from the month of the first change to that of the last.

    Only a vehicle's latest change in each month matters, which bounds its window size by the number of months.
    Identical intervals are pre-aggregated before being exploded into months.
    """
    month = change_month()
    min_month, max_month = (
        F.lit(bound).cast("date")
        for bound in changes.agg(F.min(month), F.max(month)).first()
    )
    monthly = latest(
        change_events(changes, group_cols).withColumn("month", month),
        [VEHICLE_ID, "month"],
        CHANGE_ORDER,
    )
    events = monthly.unionByName(
        initial_events(export, group_cols), allowMissingColumns=True
    )
    next_month = F.lead("month").over(Window.partitionBy(VEHICLE_ID).orderBy("month"))
    return (
        events.withColumn("since", F.coalesce("month", min_month))
        .withColumn("until", F.coalesce(F.add_months(next_month, -1), max_month))
        .filter(~F.col("deleted") & (F.col("since") <= F.col("until")))
        .groupBy(*group_cols, "since", "until")
        .count()
        .withColumn(
            "month", F.explode(F.sequence("since", "until", F.expr("interval 1 month")))
        )
        .groupBy(F.last_day("month").alias("month_end"), *group_cols)
        .agg(F.sum("count").alias("vehicles"))
    )


def build_county_snapshots(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the periodic snapshot fact: vehicle and distinct make counts per county at each month end."""
    return (
        month_end_counts(export, changes, [*COUNTY, "make"])
        .groupBy("month_end", *COUNTY)
        .agg(F.sum("vehicles").alias("vehicles"), F.count("make").alias("makes"))
    )
