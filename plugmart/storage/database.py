"""JDBC access to a relational database."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from plugmart.storage.scratch import is_local_mode, new_checkpoint_path

JDBC_SETTINGS = "spark.plugmart.jdbc."

_WRITE_OPTIONS = {"numPartitions": "32", "batchsize": "10000"}

# Derby's default log settings are sized for small transactions and would stall bulk loads on disk I/O.
_DERBY_LOG_BYTES = {
    "derby.storage.logBufferSize": 1 << 20,
    "derby.storage.logSwitchInterval": 16 << 20,
    "derby.storage.checkpointInterval": 128 << 20,
}


@dataclass(frozen=True)
class Database:
    """Connection settings: the JDBC URL and Spark JDBC options such as ``user`` and ``password``.

    ``numPartitions`` limits the number of concurrent write connections.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "Database":
        """The database that ``spark.plugmart.jdbc.url`` names; settings beside it become its options.

        A local session without that setting gets a new embedded database, which only its own process sees.
        """
        options = {
            name.removeprefix(JDBC_SETTINGS): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_SETTINGS)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {JDBC_SETTINGS}url to a database that all executors can reach."
            )
        return cls.embedded(
            spark, urlparse(new_checkpoint_path(spark, "database")).path
        )

    @classmethod
    def embedded(cls, spark: SparkSession, database_dir: str) -> "Database":
        """Return an embedded Derby database in a new local directory. It runs in the driver JVM and opens no port."""
        java_system = spark._jvm.java.lang.System
        for name, value in {
            "derby.stream.error.file": f"{database_dir}.log",
            **_DERBY_LOG_BYTES,
        }.items():
            if java_system.getProperty(name) is None:
                java_system.setProperty(name, str(value))
        return cls(f"jdbc:derby:{database_dir};create=true")

    @property
    def connections(self) -> int:
        """The maximum number of concurrent write connections."""
        return int({**_WRITE_OPTIONS, **self.options}["numPartitions"])

    def shared_by(self, num_writers: int) -> "Database":
        """Return a copy with the connection limit divided evenly among ``num_writers`` concurrent writers."""
        return replace(
            self,
            options={
                **self.options,
                "numPartitions": str(max(self.connections // num_writers, 1)),
            },
        )

    def create_schemas(self, spark: SparkSession, schemas: Iterable[str]) -> None:
        """Create each schema if it does not exist."""
        with self._transaction(spark) as (statement, metadata):
            for schema in schemas:
                if not _has_rows(metadata.getSchemas(None, schema)):
                    statement.execute(f"CREATE SCHEMA {_quote_identifier(schema)}")

    def replace(self, schema: str, table: str, rows: DataFrame) -> None:
        """Overwrite a table. Each task inserts its rows in one transaction."""
        options = {
            **_WRITE_OPTIONS,
            **self.options,
            "url": self.url,
            "dbtable": _quote_identifier(schema, table),
        }
        rows.write.save(format="jdbc", mode="overwrite", **options)

    def swap_in(
        self,
        spark: SparkSession,
        tables: Iterable[tuple[str, str]],
        staging_suffix: str,
    ) -> None:
        """Replace each (schema, table) with its staging table, ``table + staging_suffix``, all in one transaction."""
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction(spark) as (statement, metadata):
            for schema, table in tables:
                if _has_rows(metadata.getTables(None, schema, table, None)):
                    statement.execute(f"DROP TABLE {_quote_identifier(schema, table)}")
                statement.execute(
                    rename_sql.format(
                        _quote_identifier(schema, table + staging_suffix),
                        _quote_identifier(table),
                    )
                )

    def row_count(self, spark: SparkSession, schema: str, table: str) -> int:
        """Return the table's row count, pushing the count down to the database."""
        return int(
            self._load(
                spark,
                query=f"SELECT COUNT(*) AS n FROM {_quote_identifier(schema, table)}",
            ).first()[0]
        )

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self._load(spark, dbtable=_quote_identifier(schema, table))

    def _load(self, spark: SparkSession, **read_options: str) -> DataFrame:
        return spark.read.load(
            format="jdbc", url=self.url, **self.options, **read_options
        )

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[tuple]:
        """Yield a JDBC statement and the database metadata. Commit on success and roll back on error."""
        jvm = spark._jvm
        if "driver" in self.options:
            # Register the driver so that JDBC can find a class from ``--jars``, as Spark's own reads and writes do.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.options["driver"]
            )
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement(), connection.getMetaData()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _has_rows(result_set) -> bool:
    with closing(result_set):
        return result_set.next()


def _quote_identifier(*parts: str) -> str:
    """Quote and join the parts of a SQL identifier. Needed because the schema name ``int`` is a reserved word."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)
