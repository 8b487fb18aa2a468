import pytest

from rollcall.jobs.rejects import REPAIRED_TABLE, retry_rejected_contacts
from rollcall.operators.frames import create_small_df
from rollcall.queries.dataset import Dataset
from rollcall.sources.quarantine import (
    TABLE,
    quarantine_append,
    quarantine_drain,
    quarantine_import,
)
from tests.helpers import bag


def items(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "message string")


def test_batch_boundaries_are_preserved_and_ids_are_not_reused(
    spark, warehouse, caplog
):
    with warehouse.transaction() as txn:
        assert quarantine_drain(txn).isEmpty()
        batches = [items(spark, "e2", None), items(spark), items(spark, "e3")]
        assert [quarantine_append(txn, batch) for batch in batches] == [1, None, 2]
    assert [record.levelname for record in caplog.records] == ["WARNING", "WARNING"]

    with warehouse.transaction() as txn:
        drained_df = quarantine_drain(txn)
        assert quarantine_drain(txn).isEmpty()
        quarantine_append(txn, items(spark, "e4"), "other/bucket")
    expected = [
        ("default", 1, 0, None),
        ("default", 1, 1, "e2"),
        ("default", 2, 0, "e3"),
    ]
    assert bag(drained_df) == bag(expected)
    assert warehouse.read(TABLE).collect() == [("other/bucket", 3, 0, "e4")]


def test_drain_is_rolled_back_when_job_fails(spark, warehouse):
    with warehouse.transaction() as txn:
        quarantine_append(txn, items(spark, "e1"))
    with pytest.raises(ConnectionError), warehouse.transaction() as txn:
        quarantine_drain(txn)
        raise ConnectionError
    assert warehouse.read(TABLE).collect() == [("default", 1, 0, "e1")]


def test_every_retried_item_is_loaded_or_requarantined(spark, warehouse, awkward_dir):
    errors_df = Dataset(spark, awkward_dir)["error_store"]
    with warehouse.transaction() as txn:
        quarantine_import(txn, errors_df)
        outcomes_df = retry_rejected_contacts(txn)
    retried_df = errors_df.where("bucket = 'contacts'").join(
        outcomes_df, ["batch_id", "item_pos"]
    )
    quarantine_df = warehouse.read(TABLE)
    repaired_df = warehouse.read(REPAIRED_TABLE)
    requarantined_df = quarantine_df.where("bucket = 'contacts'")

    assert not repaired_df.isEmpty()
    assert bag(repaired_df) == bag(
        retried_df.where("outcome = 'loaded'").select(repaired_df.columns)
    )
    assert bag(requarantined_df.select("item")) == bag(
        retried_df.where("outcome != 'loaded'").select("item")
    )
    assert requarantined_df.select("batch_id").distinct().collect() == [(20,)]
    assert bag(quarantine_df.where("bucket != 'contacts'")) == bag(
        errors_df.where("bucket != 'contacts'")
    )
