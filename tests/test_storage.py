"""Test that stored tables are complete, readable after a restart and free of duplicate partitions."""

import random
from pathlib import Path

import pytest

from plugmart.parallel import cores, run_concurrently
from plugmart.storage import folders, scratch
from plugmart.storage.csv_files import export_csv
from plugmart.storage.keyed import KeyedTable
from plugmart.storage.parts import CommitLog, PartitionedTable
from plugmart.storage.warehouse import ROOT_SETTING, Warehouse
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    executed_plan,
    create_dataframe,
    collect_rows,
    rows_scanned,
    settings,
    stopping_at,
)


def test_overwrite_replaces_rows_and_schema_at_table_path(spark, warehouse):
    warehouse.overwrite("gold.sample", spark.range(30))
    assert warehouse.preview("gold.sample").count() == 10
    warehouse.overwrite("gold.sample", create_dataframe(spark, "name string", [("a",)]))
    assert spark.catalog.getTable("gold.sample").tableType == "EXTERNAL"
    assert_rows(spark.table("gold.sample"), [("a",)])
    spark.sql("DROP TABLE gold.sample")
    assert_rows(Warehouse(spark, warehouse.root).read("gold.sample"), [("a",)])


def test_overwrite_rejects_existing_managed_table(spark, warehouse):
    warehouse.overwrite("gold.sample", spark.range(1))
    spark.range(3).write.saveAsTable("gold.managed_elsewhere")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.overwrite("gold.managed_elsewhere", spark.range(1))
    assert spark.table("gold.managed_elsewhere").count() == 3


@pytest.mark.parametrize("table", ["sample", "lead.sample", "gold.../up", "gold.a b"])
def test_path_rejects_invalid_table_names(warehouse, table):
    with pytest.raises(ValueError, match="layer.name"):
        warehouse.path(table)


def test_warehouse_root_supports_spaces_and_quotes(spark, tmp_path):
    table = PartitionedTable(
        Warehouse(spark, str(tmp_path / "it's here")), "gold.sample"
    )
    table.add("one", spark.range(1))
    assert_rows(spark.table("gold.sample"), [(0, "one")])


def test_warehouse_root_respects_session_config(spark, tmp_path):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        Warehouse.of(spark).root.startswith(checkpoint_dir)
        and Warehouse.of(spark).root != Warehouse.of(spark).root
    )
    with settings(spark, {ROOT_SETTING: str(tmp_path)}):
        assert Warehouse.of(spark).root == str(tmp_path)


def test_cleanup_removes_only_scratch_directories_created_in_context(spark):
    outer_df = scratch.materialize(spark.range(1), "earlier")
    with scratch.tidied(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(2), "within")
        )
        table_df = Warehouse.new(spark).overwrite("gold.sample", inner_df)
        files = inner_df.inputFiles()
    assert files and not any(folders.exists(spark, file) for file in files)
    assert (outer_df.count(), table_df.count()) == (1, 2)


def test_uncommitted_partition_is_invisible_and_replaced_on_retry(spark, warehouse):
    table = PartitionedTable(warehouse, "bronze.sample")
    table.add("one", spark.range(1))
    with stopping_at(CommitLog, "record"):
        table.add("two", spark.range(5, 9))

    table = PartitionedTable(warehouse, "bronze.sample")
    assert_rows(table.read(), [(0, "one")])
    assert_rows(spark.table("bronze.sample"), [(0, "one")])
    table.add("one", spark.range(100))
    table.add("two", spark.range(5, 6))
    assert_rows(spark.table("bronze.sample"), [(0, "one"), (5, "two")])


def test_concurrent_partition_writes_commit_in_order_until_failure(spark, warehouse):
    failing_df = spark.range(1).selectExpr(
        "cast(raise_error('no space left') as long) as id"
    )
    with pytest.raises(Exception, match="no space left"):
        PartitionedTable(warehouse, "bronze.sample").add_each(
            {"a": spark.range(1), "b": failing_df, "c": spark.range(2)}
        )
    assert_rows(PartitionedTable(warehouse, "bronze.sample").read(), [(0, "a")])


def test_interrupted_rewrite_completes_on_reopen(spark, warehouse):
    table = PartitionedTable(warehouse, "bronze.sample")
    table.add_many(
        create_dataframe(
            spark, "id int, part string", [(1, "a"), (2, "a"), (3, "b"), (4, "c")]
        )
    )
    original_mtimes = get_data_file_mtimes(table.folder("c"))
    with stopping_at(PartitionedTable, "_write"):
        table.rewrite(["a", "b"], lambda df: df.filter("id = 2"))
    assert_rows(
        PartitionedTable(warehouse, "bronze.sample").read(), [(2, "a"), (4, "c")]
    )
    assert get_data_file_mtimes(table.folder("c")) == original_mtimes
    assert spark.read.parquet(f"{table.path}.revision/rows").isEmpty()


def _make_versioned_df(spark, *rows):
    return create_dataframe(spark, "key string, version int, value string", rows)


def _make_keyed_table(warehouse, **options):
    return KeyedTable(warehouse, "silver.sample", ["key"], ["version"], **options)


def test_merges_keep_latest_row_and_report_before_and_after_images(spark, warehouse):
    table = _make_keyed_table(warehouse)
    table.start(_make_versioned_df(spark, ("a", None, "start"), ("b", None, "start")))
    table.merge(
        "one",
        _make_versioned_df(spark, ("a", 5, "five"), ("a", 4, "four"), ("c", 1, None)),
    )
    table.merge(
        "two",
        _make_versioned_df(
            spark, ("a", 3, "late"), ("a", 5, "five"), ("c", 2, "two"), ("d", 1, "new")
        ),
    )
    table.merge(
        "two", _make_versioned_df(spark, ("b", 9, "offered under a finished label"))
    )
    assert_rows(
        table.read(),
        [("a", 5, "five"), ("b", None, "start"), ("c", 2, "two"), ("d", 1, "new")],
    )
    assert_rows(spark.table("silver.sample"), collect_rows(table.read()))
    first_changes = [
        ("one", "a", None, "start", "a", 5, "five"),
        ("one", None, None, None, "c", 1, None),
    ]
    second_changes = [
        ("two", "c", 1, None, "c", 2, "two"),
        ("two", None, None, None, "d", 1, "new"),
    ]
    for labels, expected in (
        (["two"], second_changes),
        (["one"], first_changes),
        (["one", "two"], first_changes + second_changes),
    ):
        assert_rows(
            table.effects(labels).select("part", "before.*", "after.*"), expected
        )


def test_late_arriving_row_does_not_overwrite_newer_compacted_row(spark, warehouse):
    table = _make_keyed_table(warehouse)
    table.merge(
        "one",
        _make_versioned_df(spark, ("a", 5, "five"), ("b", 1, "one"), (None, 2, "two")),
    )
    table.compact()
    table.merge(
        "two",
        _make_versioned_df(spark, ("a", 3, "late"), ("b", 2, "two"), (None, 1, "late")),
    )
    assert_rows(table.read(), [("a", 5, "five"), ("b", 2, "two"), (None, 2, "two")])
    assert_rows(
        table.effects(table.merges).select("part", "before.value", "after.value"),
        [("one", None, "five"), ("one", None, "one"), ("two", "one", "two")],
    )


def test_merges_commit_in_order_until_failure(spark, warehouse):
    batches_df = _make_versioned_df(
        spark, ("a", 1, "one"), ("a", 2, "two"), ("a", 3, "three")
    ).selectExpr("*", "value as part")
    _make_keyed_table(warehouse).start(_make_versioned_df(spark))
    with stopping_at(CommitLog, "record", call=2):
        _make_keyed_table(warehouse).merge_each(["one", "two", "three"], batches_df)
    failing_df = batches_df.selectExpr(
        "key",
        "version",
        "if(version = 2, raise_error('no space'), value) as value",
        "part",
    )
    with pytest.raises(Exception, match="no space"):
        _make_keyed_table(warehouse).merge_each(["one", "two", "three"], failing_df)
    assert_rows(spark.table("silver.sample"), [("a", 1, "one")])
    assert_rows(_make_keyed_table(warehouse).read(), [("a", 1, "one")])


def _generate_versioned_df(spark, num_rows: int, version: int):
    return spark.range(num_rows).selectExpr(
        "string(id) as key", f"{version} as version", "md5(string(id)) as value"
    )


def test_bucket_count_grows_with_initially_empty_table(spark, warehouse):
    table = _make_keyed_table(warehouse, bucket_bytes=1_000_000 // cores(spark))
    table.start(_make_versioned_df(spark))
    table.merge("one", _generate_versioned_df(spark, 80_000, 1))
    assert table.buckets == cores(spark)
    table.merge("two", _make_versioned_df(spark, ("7", 2, "new")))
    reopened = _make_keyed_table(warehouse)
    assert reopened.buckets > 2 * cores(spark) and reopened.read().count() == 80_000
    changes_df = reopened.effects(["one", "two"]).filter("after.key = '7'")
    assert_rows(
        changes_df.select("part", "before.version", "after.version"),
        [("one", None, 1), ("two", 1, 2)],
    )


def test_key_lookup_scan_stays_bounded_as_table_grows(spark):
    for num_rows in 50_000, 500_000:
        table = _make_keyed_table(Warehouse.new(spark))
        table.start(_generate_versioned_df(spark, num_rows, 1))
        batch_df = _make_versioned_df(
            spark, *[(str(key), 2, "new") for key in range(7, 50_000, 5_000)]
        )
        table.merge("batch", batch_df)
        for result in table.rows_for(batch_df), table.effects(["batch"]):
            assert rows_scanned(result) < 12_000 and result.count() == 10


def test_merges_survive_crashes_compaction_and_cluster_resizing(spark, warehouse):
    rng = random.Random(1)
    latest_by_key = {}
    for step in range(5):
        rows = [
            (key, version, f"{key}{version}")
            for key, version in zip(
                rng.choices("abcdefgh", k=6), rng.sample(range(50), 6)
            )
        ]
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("plugmart.storage.keyed.cores", lambda _: step + 2)
            _make_keyed_table(warehouse).start(_make_versioned_df(spark))
            with stopping_at(CommitLog, "record"):
                _make_keyed_table(warehouse, max_parts=3).merge(
                    str(step), _make_versioned_df(spark, *rows)
                )
            table = _make_keyed_table(warehouse, max_parts=3)
            assert_rows(table.read(), latest_by_key.values())
            table.merge(str(step), _make_versioned_df(spark, *rows))
        latest_by_key = {
            row[0]: row for row in sorted([*latest_by_key.values(), *rows])
        }
    table.compact()
    assert_rows(table.read(), latest_by_key.values())


def test_initial_load_of_unknown_size_caps_buckets_at_session_parallelism(
    spark, warehouse
):
    table = _make_keyed_table(warehouse)
    table.start(
        spark.createDataFrame(
            [("a", None, "start")], "key string, version int, value string"
        )
    )
    assert table.buckets == max(cores(spark), 8)


def test_read_snapshot_is_isolated_from_later_merges_in_any_warehouse(spark, warehouse):
    table = _make_keyed_table(warehouse)
    table.merge("one", _make_versioned_df(spark, ("a", 1, "here")))
    snapshot_df = table.read()
    table.merge("two", _make_versioned_df(spark, ("a", 2, "later")))
    _make_keyed_table(Warehouse.new(spark)).merge(
        "one", _make_versioned_df(spark, ("a", 1, "elsewhere"))
    )
    assert_rows(snapshot_df, [("a", 1, "here")])


def test_keyed_table_reads_do_not_shuffle(spark, warehouse):
    table = _make_keyed_table(warehouse)
    table.start(_make_versioned_df(spark, ("a", None, "start")))
    table.merge("one", _make_versioned_df(spark, ("a", 1, "one")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in executed_plan(table.read()) + executed_plan(
            table.effects(["one"])
        )


@pytest.mark.parametrize("first, later", [([], ["key"]), (["key"], [])])
def test_reopened_table_keeps_original_bucket_keys(
    spark, warehouse, monkeypatch, first, later
):
    def open_table(bucket_keys):
        return KeyedTable(
            warehouse,
            "silver.sample",
            ["key", "value"],
            ["version"],
            bucket_keys=bucket_keys,
        )

    def make_rows(version):
        return [
            (key, version, value)
            for key in ("a", "b", "c", None)
            for value in ("x", "y", "z", None)
        ]

    create_marker = folders.create_marker
    if not first:
        # Simulate a table that has no bucket key metadata.
        monkeypatch.setattr(
            folders,
            "create_marker",
            lambda _, path: "/_layout/" in path or create_marker(spark, path),
        )
    open_table(first).start(_make_versioned_df(spark, *make_rows(1)))
    open_table(later).merge("two", _make_versioned_df(spark, *make_rows(2)))
    assert_rows(open_table(later).read(), make_rows(2))
    assert_rows(
        open_table(later)
        .rows_for(_make_versioned_df(spark, ("b", 0, "y")))
        .select("version"),
        [(2,)],
    )


def test_csv_export_round_trips_exactly(spark, warehouse):
    rng = random.Random(1)
    names = [
        None,
        "",
        '""',
        "null",
        *[
            "".join(rng.choices("a ,\"\\\n\r\t#é\x00'", k=rng.randint(1, 4)))
            for _ in range(1500)
        ],
    ]
    rows = [
        (name, rng.choice(names[:20]), 2020 + i % 2, i) for i, name in enumerate(names)
    ]
    df = create_dataframe(spark, "make string, model string, year int, n long", rows)
    assert_rows(export_csv(warehouse, "gold.sheets", df, ["year"]), rows)
    assert (
        next(Path(warehouse.path("gold.sheets"), "year=2020").glob("*.csv"))
        .read_text()
        .startswith("make,model,n\n")
    )
