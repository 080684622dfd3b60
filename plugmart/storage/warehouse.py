"""The medallion warehouse: table ``layer.name`` is an external Parquet table at ``<root>/layer/name``."""

import logging
import os
import re
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plugmart.storage import folders
from plugmart.storage.scratch import new_checkpoint_path

LAYERS = ("bronze", "silver", "gold")
ROOT_SETTING = "spark.plugmart.warehouse"

_TABLE_NAME_PATTERN = re.compile(rf"({'|'.join(LAYERS)})\.(\w+)", re.ASCII)
_LOAD_STARTED_MARKER = "_load_begun"

_log = logging.getLogger(__name__)


def parse_table_name(table: str) -> tuple[str, str]:
    """Split a table name into layer and name, validating that both are safe in paths and SQL statements."""
    match = _TABLE_NAME_PATTERN.fullmatch(table)
    if not match:
        raise ValueError(
            f"A table is named layer.name, with a layer from {LAYERS}, not {table!r}."
        )
    return match[1], match[2]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Reads and writes the tables under one root. Files are the source of truth; the catalog only points to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        # The catalog and the file readers would resolve a relative path against different directories.
        self.root = root.rstrip("/") if urlparse(root).scheme else os.path.abspath(root)
        self._schemas: dict[str, StructType] = {}
        self._claimed: set[str] = set()

    @classmethod
    def new(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, new_checkpoint_path(spark, "warehouse"))

    @classmethod
    def of(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse configured by ``spark.plugmart.warehouse``, or a new one if it is unset."""
        root = spark.conf.get(ROOT_SETTING, None)
        return cls(spark, root) if root else cls.new(spark)

    def path(self, table: str) -> str:
        """Return the table's directory."""
        return "/".join((self.root, *parse_table_name(table)))

    def begin_load(self) -> None:
        """Mark the start of a multi-table load, so that resuming it does not reuse tables from an earlier load."""
        folders.create_marker(self.spark, f"{self.root}/{_LOAD_STARTED_MARKER}")

    def finished_at(self, table: str) -> int | None:
        """Return when the table's last write completed, or None if it is missing or partially written."""
        return folders.modified_at(self.spark, f"{self.path(table)}/_SUCCESS")

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's schema and rows, and return the stored rows."""
        self._claim(table)
        df.write.saveAsTable(
            table,
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            path=self.path(table),
        )
        self._schemas[table] = df.schema
        _log.info("Stored %s at %s", table, self.path(table))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append to an unpartitioned table, and return all its rows."""
        df.write.parquet(self.path(table), mode="append")
        return self.adopt(table, df.schema)

    def adopt(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Register the existing files in the table's directory, and return their rows."""
        self.register(
            table,
            schema,
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "",
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)
        self._schemas[table] = schema
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """Read the table by path, which also works in a session with an empty catalog."""
        schema = self._schemas.get(table)
        df = self.spark.read.load(self.path(table), format="parquet", schema=schema)
        # Spark puts partition columns last, so restore the original column order.
        return df.select(*schema.names) if schema and schema.names != df.columns else df

    def read_or_create(self, table: str, df: DataFrame) -> DataFrame:
        """Read the table, first writing it from ``df`` if it is missing or partially written."""
        return (
            self.adopt(table, df.schema)
            if self.finished_at(table)
            else self.overwrite(table, df)
        )

    def preview(self, table: str, num_rows: int = 10) -> DataFrame:
        """Return up to ``num_rows`` rows of the table for inspection."""
        return self.read(table).limit(num_rows)

    def register(
        self, table: str, schema: StructType, layout: str = "", name: str | None = None
    ) -> None:
        """Register an external table as ``name`` (default: ``table``), with partition and bucket clauses ``layout``."""
        name = name or table
        self._claim(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = schema.toNullable().toDDL()
        location = _sql_string_literal(self.path(table))
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION {location}"
        )

    def _claim(self, table: str) -> None:
        """Create the layer's schema and reject non-external tables, as replacing a managed table deletes its files."""
        if table in self._claimed:
            return
        layer, _ = parse_table_name(table)
        catalog = self.spark.catalog
        if not catalog.tableExists(table):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {_sql_string_literal(f'{self.root}/{layer}')}"
            )
        elif catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"The catalog already has a {table} that is not an external table; it is left alone."
            )
        self._claimed.add(table)


class ResumedWarehouse(Warehouse):
    """A warehouse that resumes an interrupted load, skipping the tables it already completed.

    A table is reused if its write completed after the load started and after every table in the upstream layers.
    Any other table is partially written, missing or stale, and is rebuilt. ``actions`` records the outcome per table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.actions: dict[str, str] = {}
        self._begun = (
            folders.modified_at(spark, f"{self.root}/{_LOAD_STARTED_MARKER}") or 0
        )

    def begin_load(self) -> None:
        """Do nothing: the interrupted run already marked the start of the load."""

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        is_current = self._is_current(table)
        stored_df = (
            self.adopt(table, df.schema, partition_by)
            if is_current
            else super().overwrite(table, df, partition_by)
        )
        self.actions[table] = "kept" if is_current else "built"
        return stored_df

    def _is_current(self, table: str) -> bool:
        finished_at = self.finished_at(table)
        upstream_layers = LAYERS[: LAYERS.index(parse_table_name(table)[0])]
        upstream_tables = [
            other
            for other in list(self.actions)
            if parse_table_name(other)[0] in upstream_layers
        ]
        return finished_at is not None and finished_at > max(
            [self._begun, *map(self.finished_at, upstream_tables)]
        )
