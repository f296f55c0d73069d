"""Tests for output tables, keyed stores and lookups: atomic writes, reruns, replays and failures."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from footfall.lookups import READ_ERRORS, RefreshingLookup
from footfall.sinks.folder_store import FolderStore
from footfall.sinks.outputs import BatchOutputTables, Outputs
from footfall.sinks.stores import open_store
from footfall.sources.database import DatabaseTable, read_table
from footfall.storage import Folder, materialise, create_scratch_path, scratch_scope
from tests.support import create_df, create_database_table, collect_sorted_rows

SCHEMA = "name string, age int, last_seq bigint"
COLUMNS_DDL = "name VARCHAR(20) PRIMARY KEY, age INT CHECK (age < 200), last_seq BIGINT"


def people(spark, *rows):
    return create_df(spark, SCHEMA, rows)


def create_partially_failing_df(spark):
    age_expr = "if(id < 7, 1, raise_error('lost the source')) AS age"
    return spark.range(8).selectExpr("string(id) AS name", age_expr, "id AS last_seq")


def test_scratch_tables_are_stored_under_checkpoint_dir(spark):
    table = materialise(spark.range(5), "numbers", total=F.sum("id"))
    assert (table.row_count, table.measures, table.rows.count()) == (
        5,
        {"total": 10},
        5,
    )
    assert Path(table.folder.path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    table.discard()
    assert not Path(table.folder.path).exists()


def test_scratch_scope_deletes_its_tables_on_exit(spark):
    unscoped_table = materialise(spark.range(1), "numbers")
    with scratch_scope():
        scoped_table = materialise(unscoped_table.rows, "numbers")
    assert [
        Path(table.folder.path).exists() for table in (unscoped_table, scoped_table)
    ] == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_rerun_overwrites_output_and_backs_up_previous_version(spark, tmp_path):
    for age in (1, 2):
        Outputs(spark, str(tmp_path)).write("people", people(spark, ("a", age, 0)))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "people"))) == [
        ("a", 2, 0)
    ]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(backup_dir))) == [("a", 1, 0)]


def test_failed_write_leaves_output_unchanged(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("people", people(spark, ("a", 1, 0)))
    with pytest.raises(READ_ERRORS):
        outputs.write("people", create_partially_failing_df(spark))
    assert collect_sorted_rows(outputs.read("people", SCHEMA)) == [("a", 1, 0)]


def test_route_writes_every_output_and_raises_on_unmapped_rows(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    df = people(spark, ("a", 1, 0), ("b", 1, 0), ("c", 2, 0))
    outputs.route(df, F.col("age"), {1: "one", 2: "two", 3: "three"})
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("one", "two", "three")
    ] == [2, 1, 0]
    with pytest.raises(READ_ERRORS, match="no output is named for 2"):
        outputs.route(df, F.col("age"), {1: "one"})


def test_replayed_and_empty_batches_add_no_files(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    BatchOutputTables(outputs, 0).write("people", people(spark, ("a", 1, 0)))
    files = sorted((tmp_path / "people").rglob("*.parquet"))
    BatchOutputTables(outputs, 0).write("people", people(spark, ("a", 1, 0)))
    assert (
        collect_sorted_rows(
            BatchOutputTables(outputs, 1).write("people", people(spark))
        )
        == []
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files


@pytest.fixture(params=["folder", "database"])
def location(request, spark, tmp_path) -> str:
    return (
        str(tmp_path / "store")
        if request.param == "folder"
        else create_database_table(spark, COLUMNS_DDL)
    )


def test_upsert_updates_existing_keys_and_inserts_new_keys(spark, location):
    store = open_store(spark, location, SCHEMA, ["name"])
    assert collect_sorted_rows(store.read()) == []
    store.upsert(people(spark, ("a", 1, 5), ("b", 2, 5)))
    for _ in range(2):
        store.upsert(people(spark, ("b", None, 1), ("B", 3, 1)))
        assert collect_sorted_rows(store.read()) == [
            ("B", 3, 1),
            ("a", 1, 5),
            ("b", None, 1),
        ]


def test_upsert_ignores_stale_rows(spark, location):
    store = open_store(spark, location, SCHEMA, ["name"], newest_by="last_seq")
    store.upsert(people(spark, ("a", 1, 5), ("b", 1, 5)))
    store.upsert(people(spark, ("a", 2, 4), ("b", 2, 6)))
    assert collect_sorted_rows(store.read()) == [("a", 1, 5), ("b", 2, 6)]


def test_failed_upsert_leaves_store_unchanged(spark, location):
    store = open_store(spark, location, SCHEMA, ["name"])
    store.upsert(people(spark, ("1", 50, 0)))
    with pytest.raises(READ_ERRORS):
        store.upsert(create_partially_failing_df(spark))
    assert collect_sorted_rows(store.read()) == [("1", 50, 0)]


def test_constraint_violation_on_insert_rolls_back_updates(spark):
    store = open_store(
        spark, create_database_table(spark, COLUMNS_DDL), SCHEMA, ["name"]
    )
    store.upsert(people(spark, ("a", 1, 0)))
    with pytest.raises(Py4JJavaError, match="check constraint"):
        store.upsert(people(spark, ("a", 2, 0), ("b", 999, 0)))
    assert collect_sorted_rows(store.read()) == [("a", 1, 0)]


def test_database_upsert_matches_keys_exactly_regardless_of_collation(spark):
    def create_name_variants_df(*ages):
        return people(
            spark, *[(name, age, 0) for name, age in zip(["Bo", "bo", "bo "], ages)]
        )

    store = open_store(
        spark,
        create_database_table(spark, COLUMNS_DDL.replace(" PRIMARY KEY", "")),
        SCHEMA,
        ["name"],
    )
    for ages in ((1, 1, 1), (2, 3, 4), (5, 6)):
        store.upsert(create_name_variants_df(*ages))
        assert collect_sorted_rows(store.read(), "name") == [("Bo",), ("bo",), ("bo ",)]
    assert collect_sorted_rows(store.read(), "name", "age") == [
        ("Bo", 5),
        ("bo", 6),
        ("bo ", 4),
    ]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        open_store(
            spark, create_database_table(spark, COLUMNS_DDL), SCHEMA, ["name"]
        ).upsert(create_name_variants_df(1, 1, 1))


def test_database_read_is_range_partitioned(spark):
    location = (
        create_database_table(spark, COLUMNS_DDL)
        + "&partitionColumn=last_seq&numPartitions=4"
    )
    assert read_table(spark, location, SCHEMA).count() == 0
    rows = [(f"n{seq:03}", 1, seq) for seq in range(100)] + [("unnumbered", 1, None)]
    DatabaseTable.at(spark, location).append(people(spark, *rows))
    result_df = read_table(spark, location, SCHEMA)
    assert collect_sorted_rows(result_df) == rows
    assert result_df.select(F.spark_partition_id()).distinct().count() == 4


def test_folder_store_compacts_small_versions_without_rewriting_large_version(
    spark, tmp_path
):
    store = FolderStore(Folder(spark, str(tmp_path)), SCHEMA, ["name"], max_versions=4)
    base_rows = [(f"n{seq:05}", 1, seq) for seq in range(20_000)]
    store.upsert(people(spark, *base_rows))
    for age in range(2, 9):
        store.upsert(people(spark, ("a", age, 0), (f"b{age}", 0, 0)))
    inserted_rows = [(f"b{age}", 0, 0) for age in range(2, 9)]
    assert collect_sorted_rows(store.read()) == [
        ("a", 8, 0),
        *inserted_rows,
        *base_rows,
    ]
    assert collect_sorted_rows(store.read(before=8)) == [
        ("a", 7, 0),
        *inserted_rows[:-1],
        *base_rows,
    ]
    assert {Path(file).parent.name for file in store.read().inputFiles()} == {
        "version=1",
        "version=8",
    }


def test_folder_store_deletes_only_its_own_obsolete_versions(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    FolderStore(folder, SCHEMA).replace(people(spark, ("earlier run", 1, 0)))
    store = FolderStore(folder, SCHEMA)
    for age in range(2, 6):
        store.replace(people(spark, ("a", age, 0)))
    store.replace(people(spark, ("replayed", 0, 0)), version=5)
    assert collect_sorted_rows(store.read()) == [("a", 5, 0)]
    assert folder.numbered("version") == [1, 4, 5]


def test_lookup_refreshes_when_stale_and_falls_back_to_cache_on_failure(
    spark, tmp_path
):
    store = FolderStore(Folder(spark, str(tmp_path)), SCHEMA)

    def get_lookup_names(source_df, max_age):
        return collect_sorted_rows(
            RefreshingLookup(store, lambda: source_df, max_age).current(), "name"
        )

    with pytest.raises(READ_ERRORS):
        get_lookup_names(create_partially_failing_df(spark), timedelta(0))
    assert get_lookup_names(people(spark, ("a", 1, 0)), timedelta(hours=1)) == [("a",)]
    assert get_lookup_names(people(spark, ("b", 1, 0)), timedelta(hours=1)) == [("a",)]
    assert get_lookup_names(create_partially_failing_df(spark), timedelta(0)) == [
        ("a",)
    ]
    assert get_lookup_names(people(spark, ("b", 1, 0)), timedelta(0)) == [("b",)]
