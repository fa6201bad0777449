"""Tests for table storage: atomic and idempotent loads, schema evolution and upserts."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fleetroll.sources.database import DatabaseTable, get_jdbc_url
from fleetroll.sources.quarantine import write_quarantine
from fleetroll.sources.tables import UpsertTable, ParquetTable, compact, open_table
from tests.support.compare import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "id bigint, name string")


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"))


@pytest.fixture(params=["folder", "database"])
def any_table(request, spark, table):
    return (
        table
        if request.param == "folder"
        else DatabaseTable(spark, get_jdbc_url(spark), "pairs")
    )


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            pairs((2, "b")).withColumn("name", raise_error("stopped").cast("string"))
        )
    assert_same_rows(table.read(), [(1, "a")])
    table.append(pairs((3, "c")))
    assert_same_rows(table.read(), [(1, "a"), (3, "c")])


def test_ignores_files_without_commit_marker(table, pairs):
    pairs((1, "half-written")).write.parquet(f"{table.path}/00000001-full-first")
    assert not table.exists() and not table.has_load("first")
    table.append(pairs((2, "b")), "first")
    assert_same_rows(table.read(), [(2, "b")])


def test_named_load_is_idempotent(table, pairs):
    for name in ("monday", "monday", "", ""):
        table.append(pairs((1, name)), name)
    assert_same_rows(table.read(), [(1, "monday"), (1, ""), (1, "")])
    with pytest.raises(ValueError, match="load name"):
        table.append(pairs(), "../elsewhere")


def test_compaction_preserves_rows_and_load_names(spark, table, pairs):
    for name in ("monday", "tuesday"):
        table.append(pairs((1, name)), name)
    compact(spark, table.path)
    assert len(table.current_loads()) == 1 and table.has_load("monday")
    assert_same_rows(table.read(), [(1, "monday"), (1, "tuesday")])


def test_appends_add_columns_and_widen_types(spark, table):
    table.append(spark.createDataFrame([(1, 5)], "fee int, gt int"))
    table.append(spark.createDataFrame([(2, "x")], "fee int, note string"))
    table.append(spark.createDataFrame([("TBC", 1.5)], "fee string, gt double"))
    table.append(spark.createDataFrame([(4, 4)], "fee int, gt int"))
    assert_same_rows(
        table.read(),
        [("1", 5.0, None), ("2", None, "x"), ("TBC", 1.5, None), ("4", 4.0, None)],
    )


def test_type_widening_upsert_does_not_restore_deleted_or_replaced_rows(
    spark, tmp_path
):
    upsert_table = UpsertTable(spark, str(tmp_path), ["id"])
    upsert_table.upsert(spark.createDataFrame([(1, 10), (2, 20)], "id int, fee int"))
    upsert_table.upsert(
        spark.createDataFrame([(1, 11)], "id int, fee int"),
        cleared=spark.createDataFrame([(2,)], "id int"),
    )
    upsert_table.upsert(spark.createDataFrame([(3, 0.5)], "id int, fee double"))
    assert_same_rows(upsert_table.read(), [(1, 11.0), (3, 0.5)])
    upsert_table.upsert(
        spark.createDataFrame([(1, "TBC")], "id int, fee string"),
        cleared=upsert_table.read(),
    )
    assert_same_rows(upsert_table.read(), [(1, "TBC")])


@pytest.mark.parametrize("compact_after", [2, 24])
def test_upsert_replaces_all_rows_for_key(spark, tmp_path, pairs, compact_after):
    upsert_table = UpsertTable(spark, str(tmp_path), ["id"], compact_after)
    upsert_table.upsert(
        pairs((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")), "first"
    )
    upsert_table.upsert(pairs((1, "f"), (None, "g")), cleared=pairs((1, ""), (2, "")))
    upsert_table.upsert(pairs((4, "h"), (4, "h")))
    upsert_table.upsert(pairs((2, "stale")), "first")
    expected = [(1, "f"), (3, "d"), (4, "h"), (4, "h"), (None, "g")]
    assert_same_rows(open_table(spark, str(tmp_path)).read(), expected)


def test_partitioned_jdbc_read_returns_each_row_once(spark, pairs):
    rows = [
        (None, None),
        (-5, ""),
        (10**12, "x" * 40_000),
        *((n, f" {n} ") for n in range(50)),
    ]
    database_table = DatabaseTable(spark, get_jdbc_url(spark), "pairs", connections=4)
    database_table.append(pairs(*rows))
    actual = database_table.read(split_by="id")
    assert actual.rdd.getNumPartitions() == 4
    assert_same_rows(actual, rows)


def test_database_append_adds_no_duplicates_when_task_commits_twice(
    spark, pairs, monkeypatch
):
    original_write = DatabaseTable._write
    attempt_counts = iter([2])

    def write_with_one_retry(table, df, *args):
        for _ in range(1 if df.isEmpty() else next(attempt_counts, 1)):
            original_write(table, df, *args)

    monkeypatch.setattr(DatabaseTable, "_write", write_with_one_retry)
    database_table = DatabaseTable(spark, get_jdbc_url(spark), "pairs")
    database_table.append(pairs((1, "a"), (1, "a"), (2, None)))
    assert_same_rows(database_table.read(), [(1, "a"), (1, "a"), (2, None)])


def test_quarantine_contains_only_latest_run(spark, table, caplog):
    rejected_df = spark.createDataFrame([("broken",), ("broken",)], "reason string")
    write_quarantine(rejected_df, table.path)
    assert table.read().count() == 2 and "'broken': 2" in caplog.text
    write_quarantine(rejected_df.limit(0), table.path)
    assert table.read().isEmpty()
