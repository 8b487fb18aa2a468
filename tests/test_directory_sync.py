from datetime import date

import pytest
from pyspark.sql.functions import col

from rollcall.jobs import directory_sync as job
from rollcall.jobs.directory_sync import SyncSettings, sync_directory
from rollcall.jobs.replay import replay_roster, replay_team
from rollcall.queries import roster_sql, runs_sql, team_sql
from rollcall.schemas import SchemaError
from rollcall.sources import quarantine
from rollcall.sources.warehouse import Transaction
from tests.helpers import assert_matches_sql, attach, bag, read_rows


@pytest.fixture
def export(warehouse, awkward_dir):
    attach(warehouse, awkward_dir, "roster", "team", "employees")
    return f"{awkward_dir}/address_book.parquet"


@pytest.mark.parametrize(
    "stage", [job.STEP_ROSTER_WRITTEN, job.STEP_TEAM_WRITTEN, job.STEP_PUBLISHED]
)
def test_sync_is_applied_exactly_once_after_crash(
    warehouse, awkward_dir, export, stage, monkeypatch
):
    def crash_at_stage(current_stage):
        if current_stage == stage:
            raise SystemExit

    # Disable rollback, since a killed process cannot run its cleanup.
    monkeypatch.setattr(Transaction, "discard", lambda self: None)
    with pytest.raises(SystemExit):
        sync_directory(warehouse, SyncSettings(export), crash_at_stage)
    if stage != job.STEP_PUBLISHED:
        for table in ("roster", "team"):
            assert bag(warehouse.read(table)) == bag(read_rows(awkward_dir, table))

    sync_directory(warehouse, SyncSettings(export))
    report = sync_directory(warehouse, SyncSettings(export))
    assert warehouse.latest().number == 2
    assert_matches_sql(report, awkward_dir, runs_sql.DIRECTORY_SYNC)
    assert_matches_sql(warehouse.read("roster"), awkward_dir, roster_sql.ROSTER_SYNC)
    assert_matches_sql(warehouse.read("team"), awkward_dir, team_sql.TEAM_SYNC)


def test_applies_new_export_with_same_members(spark, warehouse, export, tmp_path):
    json_path = str(tmp_path / "export")
    spark.read.parquet(export).write.json(json_path)
    first_report = dict(sync_directory(warehouse, SyncSettings(export)).collect())
    second_report = dict(
        sync_directory(
            warehouse, SyncSettings(json_path, export_format="json")
        ).collect()
    )
    assert second_report["contacts"] == first_report["contacts"]
    assert first_report["team_insert"] > second_report["team_insert"] == 0


def test_strict_sync_commits_quarantined_rows_atomically_with_tables(
    warehouse, awkward_dir, export
):
    sync_directory(warehouse, SyncSettings(export, strict=True))
    assert_matches_sql(
        warehouse.read("roster"), awkward_dir, roster_sql.ROSTER_SYNC_STRICT
    )
    assert_matches_sql(warehouse.read("team"), awkward_dir, team_sql.TEAM_SYNC_STRICT)
    assert not warehouse.read(quarantine.TABLE).isEmpty()
    assert warehouse.latest().number == 2


def test_strict_sync_skips_table_with_missing_list(warehouse, awkward_dir, export):
    sync_directory(warehouse, SyncSettings(export, lists={"strategic": 0}, strict=True))
    assert bag(warehouse.read("team")) == bag(read_rows(awkward_dir, "team"))


def test_export_without_contacts_leaves_tables_unchanged(
    warehouse, awkward_dir, export
):
    report = sync_directory(warehouse, SyncSettings(export, lists={"no such list": 0}))
    assert {step for step, count in report.collect() if count} == {
        "roster_rows",
        "team_rows",
    }
    for table in ("roster", "team"):
        assert bag(warehouse.read(table)) == bag(read_rows(awkward_dir, table))


def test_sync_is_idempotent_for_reuploaded_export(spark, warehouse, export, tmp_path):
    inbox = str(tmp_path / "inbox")
    pages_df = spark.read.parquet(export)
    for upload_df, expected_version in [
        (pages_df, 2),
        (pages_df.repartition(3), 2),
        (pages_df.where("page_no % 2 = 0"), 3),
    ]:
        upload_df.write.mode("overwrite").parquet(inbox)
        sync_directory(warehouse, SyncSettings(inbox))
        assert warehouse.latest().number == expected_version


def test_dated_exports_are_applied_once_and_in_order(warehouse, export):
    def sync_rewrites_roster(day):
        previous_dirs = warehouse.latest().folders("roster")
        sync_directory(warehouse, SyncSettings(export, export_date=date(2024, 4, day)))
        return warehouse.latest().folders("roster") != previous_dirs

    assert [sync_rewrites_roster(day) for day in (2, 2, 3, 1)] == [
        True,
        False,
        True,
        False,
    ]


def test_replay_does_not_overwrite_newer_sync(spark, warehouse, awkward_dir, export):
    sync_directory(warehouse, SyncSettings(export))
    for replay in (replay_roster, replay_team):
        replay(warehouse, spark.read.parquet(f"{awkward_dir}/list_snapshots.parquet"))
    assert warehouse.latest().number == 2


@pytest.mark.parametrize("strict", [False, True])
def test_sync_cleans_up_scratch_tables(warehouse, export, strict, scratch_folders):
    sync_directory(warehouse, SyncSettings(export, strict=strict))
    assert scratch_folders and not any(
        scratch_dir.exists() for scratch_dir in scratch_folders
    )


def test_schema_error_names_column_with_wrong_type(warehouse, export):
    active_as_boolean = col("active").cast("boolean")
    warehouse.replace(
        "roster", warehouse.read("roster").withColumn("active", active_as_boolean)
    )
    with pytest.raises(SchemaError, match="active of roster is boolean"):
        sync_directory(warehouse, SyncSettings(export))
