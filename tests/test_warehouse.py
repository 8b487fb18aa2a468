from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from rollcall.schemas import SchemaError
from rollcall.sources import scratch, uploads
from rollcall.sources.warehouse import MissingTableError, Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


def local(uri):
    return Path(uri.removeprefix("file:"))


def test_transaction_commits_tables_and_metadata_atomically(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("a", spark.range(2))
        txn.replace("b", txn.read("a").where("id > 0"))
        txn.marks["done"] = True
        with pytest.raises(MissingTableError):
            warehouse.read("a")
    version = Warehouse(spark, warehouse.root).latest()
    assert (ids(version.read("a")), ids(version.read("b"))) == ([0, 1], [1])
    assert version.marks == {"done": True}


def test_failed_write_rolls_back_without_orphan_files(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    paths_before = set(local(warehouse.root).rglob("*"))
    with pytest.raises(Exception, match="broken row"):
        warehouse.replace(
            "t", spark.range(9).where("assert_true(id < 8, 'broken row') IS NULL")
        )
    assert ids(warehouse.read("t")) == [0, 1]
    assert set(local(warehouse.root).rglob("*")) == paths_before


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", snapshot_df.where("id = 1").withColumn("extra", lit("x")))
    assert ids(snapshot_df) == [0, 1, 2]
    assert warehouse.read("t").collect() == [(1, "x")]
    assert list(map(local, warehouse.unused_folders())) == [
        local(snapshot_df.inputFiles()[0]).parent
    ]


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_txn:
        stale_txn.replace("t", spark.range(1))
        warehouse.replace("t", spark.range(2))
    assert ids(warehouse.read("t")) == [0, 1]


def test_latest_returns_most_recent_version(warehouse):
    for version_number in range(1, 11):
        with warehouse.transaction() as txn:
            txn.marks["count"] = txn.marks.get("count", 0) + 1
        assert (
            warehouse.latest().number
            == warehouse.latest().marks["count"]
            == version_number
        )


def test_append_resolves_columns_by_name_and_enforces_schema(spark, warehouse):
    df = spark.range(1).withColumn("text", lit("x"))
    warehouse.append("t", df)
    warehouse.append("t", df.select("text", "id"))
    extra_column_df = df.withColumn("more", lit(1))
    wrong_type_df = df.withColumn("id", df.text)
    for invalid_df in (df.drop("text"), extra_column_df, wrong_type_df):
        with pytest.raises(SchemaError):
            warehouse.append("t", invalid_df)
    assert warehouse.read("t").collect() == [(0, "x"), (0, "x")]


def test_upload_preserves_existing_line_numbers(spark, warehouse):
    uploads.table_append(warehouse, "t", spark.range(7, 9), order_by=["id"])
    numbered_df = spark.range(1).withColumn("linenumber", col("id") + 5)
    uploads.table_append(warehouse, "t", numbered_df, order_by=["id"])
    assert sorted(warehouse.read("t").collect()) == [(0, 7), (1, 8), (5, 0)]


def test_partitioned_data_supports_attach_and_append(spark, warehouse, tmp_path):
    df = spark.range(2).withColumn("kind", lit("x"))
    df.write.partitionBy("kind").parquet(str(tmp_path / "source"))
    with warehouse.transaction() as txn:
        txn.attach("t", str(tmp_path / "source"))
        txn.append("t", df)
    assert sorted(warehouse.read("t").collect()) == [
        (0, "x"),
        (0, "x"),
        (1, "x"),
        (1, "x"),
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert local(file).is_relative_to(local(checkpoint_dir))


def test_staged_table_is_dropped_on_failure(spark):
    with pytest.raises(KeyError), scratch.staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        raise KeyError
    assert files and not any(local(file).exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "table")
