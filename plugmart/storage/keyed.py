"""Upserts on plain Parquet: a bucketed table that holds the latest row for each key."""

import math
import zlib
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugmart.operators.latest import latest
from plugmart.parallel import cores, estimate_size_bytes, get_shuffle_partitions
from plugmart.storage import folders
from plugmart.storage.parts import CommitLog, add_partitions, validate_label
from plugmart.storage.warehouse import Warehouse

PART = "part"
BUCKET_BYTES = 64 << 20

_SNAPSHOT_PREFIX = "snapshot-"

# Lookups of up to this many keys are pushed down to the scan, which reads only matching pages of _PAGE_ROWS rows.
# Every bucket has a page whose min/max range covers a key, so the bucket ID is stored as a column to prune the rest.
_MAX_PUSHDOWN_KEYS = 256
_PAGE_ROWS = 1_000
_BUCKET = "_bucket"


class KeyedTable:
    """A merge-on-read table: a snapshot, followed by one partition per merge with that merge's latest row per key.

    For each key, the row with the greatest ``order`` takes precedence, and a row with a null order (an initial
    row) ranks last. A merge's cost therefore depends only on its own rows, and late data cannot overwrite newer
    data. A snapshot and its merge partitions share the same bucketing and are sorted by key, so reads deduplicate
    without a shuffle and small lookups avoid a full scan. Once there are ``max_parts`` active partitions, or the
    buckets reach twice ``bucket_bytes``, they are compacted into a new snapshot with enough buckets for its size.
    In SQL, the table is a view of the latest rows, filtered by the ``shown`` predicate.

    ``bucket_keys`` is the subset of keys to bucket by (default: all). An existing table keeps its stored bucket keys.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        keys: Sequence[str],
        order: Sequence[str],
        shown: str = "true",
        max_parts: int = 32,
        bucket_bytes: int = BUCKET_BYTES,
        bucket_keys: Sequence[str] = (),
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.table = table
        self.keys = list(keys)
        self.order = list(order)
        self.shown = shown
        self.max_parts = max_parts
        self.bucket_bytes = bucket_bytes
        self.path = warehouse.path(table)
        self.ledger = CommitLog(self.spark, self.path)
        self._registered: set[str] = set()
        key_names = (
            folders.list_names(self.spark, f"{self.path}/_layout/bucket_keys")
            if self.ledger.labels
            else bucket_keys
        )
        self.bucket_keys = [key for key in self.keys if key in key_names] or self.keys
        if self.ledger.labels:
            self._schema = self.spark.read.parquet(
                f"{self.path}/_layout/columns"
            ).schema
            self._show()

    @property
    def merges(self) -> list[str]:
        """The labels of the committed merges, in commit order."""
        return [
            label
            for label in self.ledger.labels
            if not label.startswith(_SNAPSHOT_PREFIX)
        ]

    @property
    def buckets(self) -> int:
        """The current number of buckets."""
        return _parse_bucket_count(_get_active_labels(self.ledger.labels)[0])

    def start(
        self, df: DataFrame, grouped: bool = False, buckets: int | None = None
    ) -> None:
        """Write the initial snapshot from ``df`` (one row per key), unless the table is already initialized.

        Set ``grouped`` if ``df`` was just shuffled by the keys; the bucket count is aligned to avoid another shuffle.
        Input already hash-partitioned by the bucket keys is not reshuffled if ``buckets`` matches its partition count.
        """
        self._start(df, sized_like=df, grouped=grouped, buckets=buckets)

    def merge(
        self,
        label: str,
        df: DataFrame,
        non_skewed: Column | None = None,
        num_tasks: int = 1,
    ) -> None:
        """Upsert the latest row for each key, unless the table holds one at least as recent."""
        self.merge_each(
            [label], df.withColumn(PART, F.lit(label)), non_skewed, num_tasks
        )

    def merge_each(
        self,
        labels: Sequence[str],
        df: DataFrame,
        non_skewed: Column | None = None,
        num_tasks: int = 1,
    ) -> None:
        """Upsert the rows of each uncommitted label in the ``part`` column in one write, committing label by label.

        One shuffle deduplicates each key, however skewed, and a second moves it to its bucket. ``non_skewed`` is a
        non-null predicate matching rows whose keys are known to have few rows. Those skip the first shuffle.
        Each bucket is written by one task, or by as many as needed to reach ``num_tasks`` in total.
        """
        new_labels = [
            validate_label(label) for label in labels if label not in self.ledger
        ]
        if not new_labels:
            return
        self._start(df.drop(PART).filter(F.lit(False)), sized_like=df)
        if (
            len(_get_active_labels(self.ledger.labels)) >= self.max_parts
            or self._buckets_needed() >= 2 * self.buckets
        ):
            self.compact()
        df = df.filter(F.col(PART).isin(new_labels))
        deduplicate = partial(latest, keys=[*self.keys, PART], order=self.order)
        num_tasks = self.buckets * math.ceil(num_tasks / self.buckets)
        if non_skewed is not None:
            df = (
                df.filter(non_skewed)
                .union(deduplicate(df.filter(~non_skewed)))
                .repartition(num_tasks, *self.bucket_keys)
            )
        self._add(new_labels, deduplicate(df), self.buckets, num_tasks)

    def read(self) -> DataFrame:
        """Return the latest row for each key as of now. Later merges do not affect the returned DataFrame."""
        return self._newest(self._parts(_get_active_labels(self.ledger.labels)))

    def merged_in(self, label: str) -> DataFrame:
        """Return the rows written by one committed merge, including superseded ones."""
        return self._parts([label]).drop(PART)

    def stored(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Return all rows of the given committed merges (default: all active partitions), with the ``part`` column."""
        return self._parts(
            _get_active_labels(self.ledger.labels) if labels is None else labels
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up the latest row for each non-null key in ``keys_df``."""
        return self._newest(
            self._of_keys(_get_active_labels(self.ledger.labels), keys_df)
        )

    def effects(self, labels: Sequence[str]) -> DataFrame:
        """Return the ``before`` and ``after`` images of committed merges, per ``part`` and changed non-null key.

        ``before`` is null for a new key. The table is read once for all the merges, and a key's window holds
        at most one row per table partition.
        """
        committed = self.ledger.labels
        first = min(map(committed.index, labels))
        last = max(map(committed.index, labels))
        scan_labels = (
            _get_active_labels(committed[:first]) + committed[first : last + 1]
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(F.array_position(F.lit(scan_labels), F.col(PART)))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        row = F.struct(*self._schema.names)
        order_key = F.struct(*self.order)
        is_newer = F.coalesce(
            order_key > F.max(order_key).over(preceding_window), F.lit(True)
        )
        return (
            self._of_keys(scan_labels, self._parts(labels))
            .withColumns(
                {
                    "before": F.max_by(row, order_key).over(preceding_window),
                    "after": row,
                    "wins": is_newer,
                }
            )
            .filter(F.col("wins") & F.col(PART).isin(list(labels)))
            .select(PART, "before", "after")
        )

    def compact(self) -> None:
        """Compact into one snapshot, adding buckets if the table has grown. Old partitions stay for active readers."""
        self._add_snapshot(self.read(), max(self.buckets, self._buckets_needed()))

    def _start(
        self,
        df: DataFrame,
        sized_like: DataFrame,
        grouped: bool = False,
        buckets: int | None = None,
    ) -> None:
        """Initialize the table. Bucket estimates can be far too high, so cap them at the shuffle partition count."""
        if not self.ledger.labels:
            self._schema = df.schema.toNullable()
            df.filter(F.lit(False)).write.parquet(
                f"{self.path}/_layout/columns", mode="overwrite"
            )
            for key in self.bucket_keys:
                folders.create_marker(
                    self.spark, f"{self.path}/_layout/bucket_keys/{key}"
                )
            num_tasks = get_shuffle_partitions(self.spark)
            estimated_buckets = min(
                num_tasks, self._buckets_for(estimate_size_bytes(sized_like))
            )
            buckets = (
                min(buckets, self._most_buckets())
                if buckets
                else max(cores(self.spark), estimated_buckets)
            )
            # A task that both aggregates and writes sorts its rows twice, so it must get at most half as many rows.
            if grouped and num_tasks >= 2 * buckets:
                self._add_snapshot(
                    df, _smallest_divisor(num_tasks, at_least=2 * buckets), num_tasks
                )
            else:
                self._add_snapshot(df, buckets)

    def _most_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

    def _buckets_for(self, size_bytes: int) -> int:
        return min(size_bytes // self.bucket_bytes, self._most_buckets())

    def _buckets_needed(self) -> int:
        active_labels = _get_active_labels(self.ledger.labels)
        return self._buckets_for(
            sum(
                folders.size(self.spark, f"{self.path}/{PART}={label}")
                for label in active_labels
            )
        )

    def _newest(self, active_df: DataFrame) -> DataFrame:
        df = active_df.drop(PART)
        return (
            df
            if len(_get_active_labels(self.ledger.labels)) == 1
            else latest(df, self.keys, self.order)
        )

    def _of_keys(self, labels: Sequence[str], keys_df: DataFrame) -> DataFrame:
        keys_df = keys_df.select(*self.keys).dropna()
        pushdown_keys = keys_df.select(F.hash(*self.bucket_keys), self.keys[0]).take(
            _MAX_PUSHDOWN_KEYS + 1
        )
        df = self._parts(
            labels, pushdown_keys if len(pushdown_keys) <= _MAX_PUSHDOWN_KEYS else None
        )
        return df.join(keys_df.distinct(), self.keys, "left_semi")

    def _parts(
        self, labels: Sequence[str], pushdown_keys: list | None = None
    ) -> DataFrame:
        """Scan committed partitions, optionally filtered by (bucket hash, first key value) pairs."""
        labels_by_bucket_count, buckets, labels, scans = (
            defaultdict(list),
            None,
            set(labels),
            [],
        )
        for label in self.ledger.labels:
            buckets = (
                _parse_bucket_count(label)
                if label.startswith(_SNAPSHOT_PREFIX)
                else buckets
            )
            if label in labels:
                labels_by_bucket_count[buckets].append(label)
        for buckets, scan_labels in labels_by_bucket_count.items():
            scan = self.spark.table(self._catalog_name(buckets, scan_labels)).filter(
                F.col(PART).isin(scan_labels)
            )
            if pushdown_keys is not None:
                bucket_id, first_key = F.col(_BUCKET), F.col(self.keys[0])
                scan = scan.filter(
                    _any_of(
                        [
                            (bucket_id == key_hash % buckets) & (first_key == key)
                            for key_hash, key in pushdown_keys
                        ]
                    )
                )
            scans.append(scan.drop(_BUCKET))
        return reduce(DataFrame.union, scans)

    def _catalog_name(self, buckets: int, labels: Sequence[str] = ()) -> str:
        """Return the catalog table name for this bucket count, registering the table and partitions if needed."""
        # Spark resolves partitions from the catalog only at execution time, so two paths must never share this name.
        name = f"{self.table}_parts_{zlib.crc32(self.path.encode()):08x}_{buckets}"
        if name not in self._registered:
            keys = ", ".join(self.keys)
            bucket_keys = ", ".join(self.bucket_keys)
            layout = (
                f"OPTIONS (partitionOverwriteMode 'dynamic', 'parquet.page.row.count.limit' '{_PAGE_ROWS}')"
                f" PARTITIONED BY ({PART}) CLUSTERED BY ({bucket_keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS"
            )
            schema = (
                self._schema.toNullable().add(_BUCKET, "integer").add(PART, "string")
            )
            self.warehouse.register(self.table, schema, layout, name)
        add_partitions(
            self.spark,
            name,
            PART,
            [label for label in labels if label not in self._registered],
        )
        self._registered.update([name, *labels])
        return name

    def _add_snapshot(
        self, df: DataFrame, buckets: int, num_tasks: int | None = None
    ) -> None:
        label = f"{_SNAPSHOT_PREFIX}{len(self.ledger.labels)}-{buckets}"
        self._add([label], df.withColumn(PART, F.lit(label)), buckets, num_tasks)

    def _add(
        self,
        labels: list[str],
        df: DataFrame,
        buckets: int,
        num_tasks: int | None = None,
    ) -> None:
        """Write and commit partitions.

        ``num_tasks`` may be a multiple of ``buckets``. Input already hashed to that many partitions is not reshuffled.
        """
        bucket_id = F.pmod(F.hash(*self.bucket_keys), F.lit(buckets))
        bucketed_df = df.select(*self._schema.names, bucket_id, PART).repartition(
            num_tasks or buckets, *self.bucket_keys
        )
        bucketed_df.write.insertInto(self._catalog_name(buckets), overwrite=True)
        try:
            for label in labels:
                self.ledger.record(label)
        finally:
            if self.ledger.labels:
                self._show()

    def _show(self) -> None:
        """Refresh the table's SQL view to match the current result of ``read``, filtered by ``shown``."""
        active_labels = _get_active_labels(self.ledger.labels)
        order_by = ", ".join(f"{name} DESC" for name in self.order)
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_by})"
        source_sql = f"{self._catalog_name(self.buckets, active_labels)} WHERE {PART} IN ({', '.join(map(repr, active_labels))})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table} AS SELECT * EXCEPT ({_BUCKET}, {PART}, _rank)"
            f" FROM (SELECT *, {rank_sql} AS _rank FROM {source_sql}) WHERE _rank = 1 AND ({self.shown})"
        )


def _get_active_labels(labels: list[str]) -> list[str]:
    """Return the labels of the latest snapshot and the partitions committed after it."""
    for index in reversed(range(len(labels))):
        if labels[index].startswith(_SNAPSHOT_PREFIX):
            return labels[index:]
    raise LookupError("The table has not been started.")


def _parse_bucket_count(snapshot_label: str) -> int:
    return int(snapshot_label.rpartition("-")[2])


def _smallest_divisor(number: int, at_least: int) -> int:
    return next(
        divisor for divisor in range(at_least, number + 1) if number % divisor == 0
    )


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree. With ``isin``, Parquet would read every page from the minimum value on."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
