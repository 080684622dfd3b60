"""Partitioned tables with exactly-once appends, one partition per load or micro-batch.

Each partition is written to its own directory and becomes visible only once it is in the commit log.
An interrupted write therefore leaves the table unchanged, and retries are idempotent. A table supports
only one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugmart.parallel import started
from plugmart.sources.literals import create_small_dataframe
from plugmart.storage import folders
from plugmart.storage.warehouse import Warehouse

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9-]+")
_STARTED = "begun"
_READY = "ready"
_APPLIED = "applied"
_MAX_CONCURRENT_WRITES = 4

_log = logging.getLogger(__name__)


class CommitLog:
    """Tracks the labels of a table's committed partitions, in commit order."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._table_path = table_path
        self._folder = f"{table_path}/_finished"
        self.labels = [
            name.partition("_")[2] for name in folders.list_names(spark, self._folder)
        ]

    def __contains__(self, label: str) -> bool:
        return label in self.labels

    def record(self, label: str) -> None:
        """Mark the partition as committed."""
        folders.create_marker(
            self._spark, f"{self._folder}/{len(self.labels):010d}_{label}"
        )
        self.labels.append(label)
        _log.info("Finished %s of %s", label, self._table_path)

    def note_size(self, label: str, size: int) -> None:
        """Record a partition's input size before it is written."""
        folders.create_marker(
            self._spark, f"{self._table_path}/_sizes/{size:019d}_{label}"
        )

    def sizes(self) -> dict[str, int]:
        """Return the largest recorded input size for each committed label."""
        markers = (
            name.partition("_")
            for name in folders.list_names(self._spark, f"{self._table_path}/_sizes")
        )
        return {label: int(size) for size, _, label in markers if label in self}

    def write_each(self, writes: Mapping[str, Callable[[], None]]) -> None:
        """Run the writes for uncommitted labels with bounded concurrency, committing them in the given order."""
        new_labels = [validate_label(label) for label in writes if label not in self]
        with started(
            self._spark, [writes[label] for label in new_labels], _MAX_CONCURRENT_WRITES
        ) as futures:
            for label, future in zip(new_labels, futures):
                future.result()
                self.record(label)


def validate_label(label: str) -> str:
    """Return the label if it is safe as a directory name and partition value; otherwise raise ValueError."""
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"A part's label holds only letters, digits and hyphens, not {label!r}."
        )
    return label


def add_partitions(
    spark: SparkSession, table: str, column: str, labels: list[str]
) -> None:
    """Register partitions in the catalog so that queries on the table can see them."""
    if labels:
        partitions = " ".join(
            f"PARTITION ({column} = '{validate_label(label)}')" for label in labels
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")


class PartitionedTable:
    """A warehouse table partitioned by ``column``, which holds each partition's label as ``column_type``."""

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        column: str = "part",
        column_type: str = "string",
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.table = table
        self.column = column
        self.column_type = column_type
        self.path = warehouse.path(table)
        self.ledger = CommitLog(self.spark, self.path)
        self._revision = f"{self.path}.revision/rows"
        self._revision_steps = CommitLog(self.spark, f"{self.path}.revision")
        self._schema: str | None = None
        if self.ledger.labels:
            self._apply_revision()
            self._register(self.spark.read.parquet(self.folder(self.ledger.labels[-1])))

    def folder(self, label: str) -> str:
        """Return the partition's directory."""
        return f"{self.path}/{self.column}={validate_label(label)}"

    def add(self, label: str, df: DataFrame) -> None:
        """Write a new partition, overwriting any partial output, unless the label is already committed."""
        if label not in self.ledger:
            self._write(label, df)
            self.ledger.record(label)
            self._show([label], df)

    def add_each(self, partitions: Mapping[str, DataFrame]) -> None:
        """Like ``add`` for each labelled partition, writing concurrently and committing in order."""
        if partitions:
            self.ledger.write_each(
                {
                    label: partial(self._write, label, df)
                    for label, df in partitions.items()
                }
            )
            self._show(list(partitions), next(iter(partitions.values())))

    def add_many(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Like ``add`` for each label in the partition column of ``df``, but in a single write.

        ``transform`` is applied only to the new partitions, and must leave at least one row in each.
        """
        new_labels = [
            label for label in self._labels_in(df) if label not in self.ledger
        ]
        if new_labels:
            partition_values = [
                F.lit(label).cast(self.column_type) for label in new_labels
            ]
            self._write_many(
                transform(df.filter(F.col(self.column).isin(partition_values)))
            )
            for label in new_labels:
                self.ledger.record(validate_label(label))
            self._show(new_labels, df)

    def rewrite(
        self, labels: list[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given committed partitions with the result of ``transform``; others are not touched.

        The output is fully staged before any partition is replaced. An interrupted overwrite resumes when the table is
        next opened, so no rows are lost. The staged data is then cleared. Avoid reading these partitions meanwhile.
        """
        transform(self.read(labels)).write.parquet(self._revision, mode="overwrite")
        for step in [_STARTED, *labels, _READY]:
            self._revision_steps.record(step)
        self._apply_revision()
        self.spark.catalog.refreshTable(self.table)

    @property
    def rewritten(self) -> list[str]:
        """The partition labels of the last committed ``rewrite``."""
        labels, ready_labels = [], []
        for step in self._revision_steps.labels:
            ready_labels = labels if step == _READY else ready_labels
            labels = [] if step == _STARTED else [*labels, step]
        return ready_labels

    def read(self, labels: list[str] | None = None) -> DataFrame:
        """Read the given partitions, or all committed partitions by default."""
        labels = self.ledger.labels if labels is None else labels
        if not labels:
            raise LookupError(f"There is no finished part to read in {self.table}.")
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*[self.folder(label) for label in labels])

    def read_as(self, schema: StructType) -> DataFrame:
        """Read the schema's columns from all committed partitions, or return an empty DataFrame if there are none."""
        return (
            self.read().select(*schema.names)
            if self.ledger.labels
            else self.spark.createDataFrame([], schema)
        )

    def read_last(self) -> DataFrame:
        """Read the last committed partition, for tables in which each partition is a full snapshot."""
        return self.read(self.ledger.labels[-1:])

    def _labels_in(self, df: DataFrame) -> list[str]:
        return sorted(
            label
            for (label,) in df.select(F.col(self.column).cast("string"))
            .distinct()
            .collect()
        )

    def _write(self, label: str, df: DataFrame) -> None:
        df.drop(self.column).write.parquet(self.folder(label), mode="overwrite")

    def _write_many(self, df: DataFrame) -> None:
        writer = df.write.partitionBy(self.column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")

    def _show(self, labels: list[str], df: DataFrame) -> None:
        if self._schema:
            add_partitions(self.spark, self.table, self.column, labels)
        else:
            self._register(df.drop(self.column))

    def _apply_revision(self) -> None:
        if self._revision_steps.labels[-1:] != [_READY]:
            return
        staged_df = self.spark.read.parquet(self._revision)
        empty_df = create_small_dataframe(self.spark, [], staged_df.schema.toDDL())
        self._write_many(staged_df)
        for empty_label in set(self.rewritten).difference(self._labels_in(staged_df)):
            self._write(empty_label, empty_df)
        self._revision_steps.record(_APPLIED)
        empty_df.write.parquet(self._revision, mode="overwrite")

    def _register(self, partition_df: DataFrame) -> None:
        self._schema = f"{partition_df.schema.toNullable().toDDL()}, {self.column} {self.column_type}"
        self.warehouse.register(
            self.table, self.read_last().schema, f"PARTITIONED BY ({self.column})"
        )
        add_partitions(self.spark, self.table, self.column, self.ledger.labels)
