"""Test streaming jobs with out-of-order input, restarts and replayed batches."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollcall.jobs.feeds import REJECTS_TABLE
from rollcall.operators.frames import create_small_df
from rollcall.queries import streams_sql
from rollcall.sources.warehouse import WarehouseVersion
from rollcall.streaming import exports, feeds, roster, settings
from rollcall.streaming.runner import FileStreamSource
from rollcall.streaming.sinks import KeyedTable
from tests.helpers import assert_matches_sql, attach, bag, read_rows
from tests.tables import write_tables

NOW = datetime(2024, 4, 1, tzinfo=UTC)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that writes rows to one file and runs a job on all available input."""
    input_dir = tmp_path / "inbox"

    def write_and_run(job, rows, table="list_snapshots"):
        batch_dir = input_dir / str(len(list(input_dir.glob("*"))))
        batch_dir.mkdir(parents=True)
        write_tables(batch_dir, {table: rows})
        job(warehouse, FileStreamSource(str(input_dir))).awaitTermination()

    return write_and_run


def delete_last_checkpoint_commit(warehouse):
    """Delete the checkpoint commit to simulate a crash right after the first batch is published."""
    commits = list(
        Path(warehouse.root.removeprefix("file:")).glob("checkpoints/*/commits/*0*")
    )
    assert commits
    for commit in commits:
        commit.unlink()


def make_snapshot_row(day, name):
    return (
        "strategic",
        "EX",
        date(2024, 3, day),
        NOW,
        f"{name}@x.test",
        name,
        name,
        "Lee",
        "1",
    )


def make_table_reader(table):
    return lambda version: version.read(table)


@pytest.mark.parametrize(
    ("job", "read", "sql"),
    [
        (
            exports.ingest_contacts,
            make_table_reader(exports.DATED_CONTACTS),
            "STREAM_CONTACTS_INGEST",
        ),
        (
            exports.alert_on_newcomers,
            make_table_reader(exports.NEW_CONTACT_ALERTS),
            "STREAM_NEWCOMER_ALERTS",
        ),
        (
            exports.track_departures,
            make_table_reader(exports.DEPARTURES),
            "STREAM_DEPARTURES",
        ),
        (
            exports.track_latest_contacts,
            exports.LATEST_CONTACTS.read,
            "STREAM_LATEST_CONTACT",
        ),
        (exports.monitor_list_sizes, exports.LIST_SIZES.read, "STREAM_LIST_SIZES"),
        (settings.follow_changes, settings.current_settings, "STREAM_APPLY_CHANGES"),
    ],
)
def test_jobs_are_order_independent_and_idempotent(
    warehouse, awkward_dir, deliver, job, read, sql
):
    table = "setting_changes" if job is settings.follow_changes else "list_snapshots"
    rows = [tuple(row.values()) for row in read_rows(awkward_dir, table)]
    random.Random(5).shuffle(rows)
    attach(warehouse, awkward_dir, "roster", "setting_store")
    deliver(job, rows[::2], table)
    assert not read(warehouse.latest()).isEmpty()
    delete_last_checkpoint_commit(warehouse)
    deliver(job, rows[1::2], table)
    assert_matches_sql(read(warehouse.latest()), awkward_dir, getattr(streams_sql, sql))


def test_polling_job_processes_one_file_per_batch(warehouse, tmp_path):
    for name in ("ann", "bo"):
        (tmp_path / "inbox" / name).mkdir(parents=True)
        write_tables(
            tmp_path / "inbox" / name, {"list_snapshots": [make_snapshot_row(1, name)]}
        )
    source = FileStreamSource(
        str(tmp_path / "inbox"), poll_every="100 milliseconds", files_per_batch=1
    )
    query = exports.ingest_contacts(warehouse, source)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        warehouse.latest().number == warehouse.read(exports.DATED_CONTACTS).count() == 2
    )


def test_lost_checkpoint_raises_instead_of_skipping_data(warehouse, deliver):
    with warehouse.transaction() as txn:
        txn.marks[f"{exports.DATED_CONTACTS}.last_batch"] = 5
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        deliver(exports.ingest_contacts, [make_snapshot_row(1, "ann")])


def test_late_arriving_row_retracts_departure(warehouse, deliver):
    deliver(
        exports.track_departures,
        [make_snapshot_row(1, "ann"), make_snapshot_row(8, "bo")],
    )
    assert [row.address for row in warehouse.read(exports.DEPARTURES).collect()] == [
        "ann@x.test"
    ]
    deliver(exports.track_departures, [make_snapshot_row(2, "ann")])
    assert warehouse.read(exports.DEPARTURES).isEmpty()


def test_redelivered_files_do_not_duplicate_records_or_rejects(warehouse, deliver):
    # The second document is intentionally truncated.
    xml_texts = [
        '<staff><person id="1" name="Ann"/><person name="Bo"/></staff>',
        "<staff>",
        None,
    ]
    first_batch = [(n, "hr", NOW, xml_texts[n]) for n in (0, 0, 1, 2)]
    deliver(feeds.load_arriving_feeds, first_batch, "xml_files")
    delete_last_checkpoint_commit(warehouse)
    deliver(
        feeds.load_arriving_feeds,
        [(n + 3, "it", NOW, xml_texts[n]) for n in (0, 1)],
        "xml_files",
    )
    assert [row.name for row in warehouse.read(feeds.RECORDS_BY_CONTENT).collect()] == [
        "Ann"
    ]
    expected_rejects = [(0, 1, "bad_id"), (1, None, "malformed"), (2, None, "missing")]
    assert bag(warehouse.read(REJECTS_TABLE)) == bag(expected_rejects)


def test_upsert_compaction_preserves_table_contents(spark, warehouse):
    table = KeyedTable("t", ("key",), max_layers=3)
    for value, key in enumerate(["a", None, "b", "a", None]):
        with warehouse.transaction() as txn:
            table.upsert(
                txn, create_small_df(spark, [(key, value)], "key string, value int")
            )
    assert len(warehouse.latest().folders("t")) == 1
    assert dict(table.read(warehouse.latest()).collect()) == {"b": 2, "a": 3, None: 4}


def test_single_list_batch_reads_and_writes_one_partition(
    warehouse, deliver, monkeypatch
):
    rows = [
        (f"list {n}", *make_snapshot_row(day, name)[1:])
        for n in range(12)
        for day, name in [(1, "a"), (20, "b")]
    ]
    deliver(exports.track_departures, rows)
    folders_before = warehouse.latest().folders(exports.DEPARTURES)
    original_read = WarehouseVersion.read
    partitions_read = []

    def spy_read(version, name, parts=None):
        partitions_read.append(parts)
        return original_read(version, name, parts)

    monkeypatch.setattr(WarehouseVersion, "read", spy_read)
    deliver(exports.track_departures, [("list 0", *make_snapshot_row(21, "a")[1:])])
    assert {len(partitions) for partitions in partitions_read} == {1}
    assert (
        len(
            folders_before.keys()
            - warehouse.latest().folders(exports.DEPARTURES).keys()
        )
        == 1
    )
    assert warehouse.read(exports.DEPARTURES).count() == 11


def test_small_appends_are_compacted(spark, warehouse):
    for batch_id in range(30):
        warehouse.append("t", spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert len(warehouse.latest().folders("t")) == 3 + 6
    assert bag(warehouse.read("t")) == bag(spark.range(30))
