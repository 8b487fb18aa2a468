from datetime import UTC, datetime
from pathlib import Path

import pytest

from rollcall import cli
from rollcall.jobs.feeds import RECORDS_TABLE
from rollcall.queries import roster_sql
from tests.helpers import assert_matches_sql, attach
from tests.tables import write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_attaches_syncs_and_exports_tables(warehouse, sample_dir, capsys):
    for table, source in {
        "members": "roster",
        "team": "team",
        "employees": "employees",
    }.items():
        cli.main(["attach", warehouse.root, table, f"{sample_dir}/{source}.parquet"])
    cli.main(
        [
            "sync",
            warehouse.root,
            f"{sample_dir}/address_book.parquet",
            "--roster",
            "members",
        ]
    )
    assert "roster_insert" in capsys.readouterr().out
    assert_matches_sql(warehouse.read("members"), sample_dir, roster_sql.ROSTER_SYNC)

    cli.main(["export-xml", warehouse.root, "team"])
    assert list(
        Path(capsys.readouterr().out.strip().removeprefix("file:")).glob("*.xml")
    )


def test_replay_updates_roster_and_team(warehouse, tmp_path):
    now = datetime(2024, 3, 4, tzinfo=UTC)
    member = ("ann@x.test", "Ann", "Ann Lee", "Lee", "1")
    snapshots = [(name, "EX", now.date(), now, *member) for name in ("all", "core")]
    tables = {"list_snapshots": snapshots, "roster": [], "team": [], "employees": []}
    data_dir = write_tables(tmp_path, tables)
    attach(warehouse, data_dir, "roster", "team", "employees")
    list_args = ["--roster-list", "all", "--team-list", "core"]
    cli.main(
        ["replay", warehouse.root, f"{data_dir}/list_snapshots.parquet", *list_args]
    )
    assert warehouse.read("roster").count() == warehouse.read("team").count() == 1


def test_loads_xml_directory(warehouse, tmp_path):
    (tmp_path / "monday.xml").write_text(
        '<staff><person id="7" name="Ann Lee"/></staff>'
    )
    cli.main(["load-xml", warehouse.root, str(tmp_path)])
    assert warehouse.read(RECORDS_TABLE).select("employee_id", "name").collect() == [
        (7, "Ann Lee")
    ]


def test_unknown_query_exits_with_usage_error(sample_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", sample_dir, "no_such_query"])
    assert "roster_sync" in capsys.readouterr().err
