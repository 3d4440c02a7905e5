"""Tests for stored tables, schema enforcement and the checkpoint folder."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starload.session import run_in_parallel
from starload.sources.folders import (
    glob_paths,
    materialize,
    scratch_space,
    get_checkpoint_folder,
)
from starload.sources.layouts import BIGINT, INVOICE, TEXT, Layout, LayoutError
from starload.sources.stored import StoredTable
from tests.support import (
    SimulatedStop,
    get_parquet_mtimes,
    collect_sorted_rows,
    fail_before_commit,
)

SAMPLE_LAYOUT = Layout("things", {"id": BIGINT, "kind": TEXT}, not_null=("id",))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "things"), SAMPLE_LAYOUT)


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(rows, SAMPLE_LAYOUT.schema)


def test_unwritten_table_is_empty(table):
    assert table.read().schema == SAMPLE_LAYOUT.schema
    assert collect_sorted_rows(table.read()) == []


def test_table_can_be_overwritten_from_its_own_rows(table, things):
    table.replace(things((1, "a"), (2, "b")))
    table.replace(table.read().withColumn("id", F.col("id") * 10))
    assert collect_sorted_rows(table.read()) == [(10, "a"), (20, "b")]


def test_failed_overwrite_preserves_existing_rows(table, things):
    table.replace(things((1, "a")))
    with pytest.raises(Exception, match="things.id must not be null"):
        table.replace(things((2, "b"), (None, "c")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_append_is_idempotent_after_failed_commit(table, things, tmp_path, monkeypatch):
    table.append(things((1, "a")), "first")
    original_mtimes = get_parquet_mtimes(tmp_path)
    fail_before_commit(monkeypatch, "things")
    with pytest.raises(SimulatedStop):
        table.append(things((2, "b")), "second")
    assert collect_sorted_rows(table.read()) == [(1, "a")]

    for _ in range(2):
        table.append(things((2, "b")).select("kind", "id"), "second")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert original_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert len(table.unused_folders()) == 1


def test_partitions_are_overwritten_and_truncated_independently(table, things):
    table.replace_partitions(things((1, "a"), (2, "b"), (3, "c")), "one", F.col("kind"))
    table.replace_partitions(things((4, "a")), "two", F.col("kind"), emptied=["b"])
    assert collect_sorted_rows(table.read()) == [(3, "c"), (4, "a")]
    assert collect_sorted_rows(table.read(lambda partition: partition == "c")) == [
        (3, "c")
    ]


def test_reader_sees_new_commits_from_another_writer(spark, table, things):
    reader = StoredTable(spark, table.location, SAMPLE_LAYOUT)
    for batch_labels in (["a"], ["b", "c"]):
        for label in batch_labels:
            table.append(things((1, label)), label)
        assert collect_sorted_rows(reader.read()) == collect_sorted_rows(table.read())
    assert [commit.label for commit in reader.writes()] == ["a", "b", "c"]


def test_append_rejects_path_traversal_in_label(table, things):
    with pytest.raises(ValueError, match="label"):
        table.append(things((1, "a")), "../elsewhere")


def test_conform_matches_by_name_and_defaults_only_missing_columns(spark):
    df = spark.createDataFrame([(True, 7)], "extra boolean, ID int")
    conformed_df = SAMPLE_LAYOUT.conform(df, {"id": F.lit(0), "kind": F.lit("default")})
    assert conformed_df.dtypes == [("id", "bigint"), ("kind", "string")]
    assert collect_sorted_rows(conformed_df) == [(7, "default")]
    with pytest.raises(LayoutError, match="kind"):
        SAMPLE_LAYOUT.conform(df)


def test_conform_raises_on_decimal_overflow(spark):
    df = spark.createDataFrame([(Decimal("100000000.00"),)], "total decimal(12,2)")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        INVOICE.narrowed("total").conform(df).collect()


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_folder(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_space_deletes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(SimulatedStop), scratch_space(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_in_parallel(spark, [lambda: materialize(outer_df)]),
        ]
        raise SimulatedStop
    assert not any(
        glob_paths(spark, file) for df in scoped_dfs for file in df.inputFiles()
    )
    assert outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
