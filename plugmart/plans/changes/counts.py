"""Fleet counts maintained incrementally from the net changes in each load or micro-batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.parallel import run_concurrently
from plugmart.plans.changes.feed import (
    CHANGE_ORDER,
    START,
    change_events,
    load_label,
    find_new_loads,
    initial_events,
)
from plugmart.schemas import VEHICLE_ID
from plugmart.storage.keyed import PART, KeyedTable
from plugmart.storage.parts import PartitionedTable
from plugmart.storage.scratch import materialize
from plugmart.storage.warehouse import Warehouse


class FleetCounts:
    """Persisted vehicle counts by group, with one version per batch of changes.

    A state table holds each vehicle's latest change. Each batch is merged into it, and only the replaced and
    newly written rows are counted. The full fleet is counted once, during the initial load.
    """

    def __init__(self, warehouse: Warehouse, name: str, group_cols: Sequence[str]):
        self.groups = list(group_cols)
        self.state = KeyedTable(
            warehouse, f"silver.{name}_state", [VEHICLE_ID], CHANGE_ORDER
        )
        self.versions = PartitionedTable(warehouse, f"gold.{name}")

    def start(self, export: DataFrame) -> None:
        """Initialize the state and counts from the full export, unless already initialized."""
        if START not in self.versions.ledger:
            self.state.start(initial_events(export, self.groups))
            counts = (
                self.state.read()
                .groupBy(*self.groups)
                .agg(F.count("*").alias("vehicles"))
            )
            self.versions.add(
                START, counts.selectExpr("*", "0L as gained", "0L as lost")
            )

    def apply(
        self, labels: Sequence[str], changes: DataFrame, batch_label: Column
    ) -> None:
        """Write one version per batch label, in order, with each group's ``gained`` and ``lost`` counts.

        The state table is read once, regardless of how many batches are pending.
        """
        self.state.merge_each(
            labels,
            change_events(changes.withColumn(PART, batch_label), [*self.groups, PART]),
        )
        pending = [
            label for label in self.state.merges if label not in self.versions.ledger
        ]
        if not pending:
            return
        deltas = self._effects(pending)
        if len(pending) > 1:
            deltas = materialize(deltas, "effects")
        counts = deltas.unionByName(self.current(), allowMissingColumns=True)
        self.versions.add_each(
            {
                label: self._version(counts, label, later=pending[index + 1 :])
                for index, label in enumerate(pending)
            }
        )

    def current(self) -> DataFrame:
        """Return the latest counts for groups with at least one vehicle."""
        return (
            self.versions.read_last()
            .filter(F.col("vehicles") > 0)
            .select(*self.groups, "vehicles")
        )

    def _effects(self, labels: list[str]) -> DataFrame:
        """Compute vehicles gained, vehicles lost and the net change per merged batch (``part``) and group."""
        before, after = (
            F.when(
                ~row["deleted"],
                F.struct(*[row[name].alias(name) for name in self.groups]),
            )
            for row in (F.col("before"), F.col("after"))
        )
        return (
            self.state.effects(labels)
            .withColumns({"before": before, "after": after})
            .filter("not before <=> after")
            .selectExpr(
                "part", "stack(2, after, 1, 0, before, 0, 1) as (side, gained, lost)"
            )
            .filter("side is not null")
            .select("part", "side.*", "gained", "lost")
            .groupBy("part", *self.groups)
            .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
            .withColumn("vehicles", F.col("gained") - F.col("lost"))
        )

    def _version(self, counts: DataFrame, label: str, later: list[str]) -> DataFrame:
        """Sum stored counts and deltas, excluding ``later`` batches and groups empty both before and after this one."""
        part = F.col("part")
        batch_sums = [
            F.sum(F.when(part == label, F.col(name)).otherwise(0)).alias(name)
            for name in ("gained", "lost")
        ]
        return (
            counts.filter(part.isNull() | ~part.isin(later))
            .groupBy(*self.groups)
            .agg(F.sum("vehicles").alias("vehicles"), *batch_sums)
            .filter("vehicles > 0 or lost > 0")
        )


def refresh_make_summary(
    warehouse: Warehouse, export: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply new loads to the vehicle counts per make, and return the counts as of each load."""
    summary = FleetCounts(warehouse, "fleet_by_make", ["make"])
    loads, _ = run_concurrently(
        warehouse.spark,
        lambda: find_new_loads(changes, summary.versions.ledger),
        lambda: summary.start(export),
    )
    summary.apply([load.label for load in loads], changes, load_label())
    load_counts = summary.versions.read().filter(F.col("part") != START)
    return load_counts.select(
        F.col("part").try_cast("date").alias("load_date"),
        "make",
        "vehicles",
        "gained",
        "lost",
    )
