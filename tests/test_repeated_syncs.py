import json
from itertools import pairwise

import pytest
from rollcall.queries import roster, streams, team
from tests import brute_force
from tests.brute_force import group_by_snapshot_date, build_contacts, flatten_members
from tests.helpers import attach, bag, read_rows
from tests.tables import write_tables


def compute_replayed_roster(data_dir):
    rows = read_rows(data_dir, "roster")
    employees = read_rows(data_dir, "employees")
    for members in group_by_snapshot_date(read_rows(data_dir, "list_snapshots")):
        rows = brute_force.sync_roster(rows, build_contacts(members), employees)
    return rows


def compute_converged_roster(data_dir):
    rows, employees = read_rows(data_dir, "roster"), read_rows(data_dir, "employees")
    contacts = build_contacts(flatten_members(read_rows(data_dir, "address_book")))
    iterations = 0
    while iterations < 10:
        synced_rows = brute_force.sync_roster(rows, contacts, employees)
        if bag(synced_rows) == bag(rows):
            break
        rows, iterations = synced_rows, iterations + 1
    return [row | {"changing_runs": iterations} for row in rows]


@pytest.mark.parametrize("query", [roster.roster_replay, streams.stream_roster_sync])
def test_roster_replay_applies_every_snapshot(spark, data_dir, query):
    assert bag(query(spark, data_dir)) == bag(compute_replayed_roster(data_dir))


def test_team_replay_applies_every_snapshot(spark, data_dir):
    rows = read_rows(data_dir, "team")
    for members in group_by_snapshot_date(read_rows(data_dir, "list_snapshots")):
        rows = brute_force.sync_team_strictly(
            rows, build_contacts(members, keep_nulls=True)
        )
    assert bag(team.team_replay(spark, data_dir)) == bag(rows)


def test_sync_until_stable_matches_brute_force(spark, data_dir):
    assert bag(roster.roster_sync_until_stable(spark, data_dir)) == bag(
        compute_converged_roster(data_dir)
    )


@pytest.mark.parametrize(
    ("surnames", "stored", "changing_runs"),
    [
        ("ABCA", [(None, "A")], 10),
        ("ABCDEFGHIJKLM", [(None, "A")], 10),
        ("ABA", [("B", "A"), ("A", "B")], 0),
    ],
    ids=["circle", "long chain", "rows that trade places"],
)
def test_sync_terminates_on_cyclic_and_chained_surname_changes(
    spark, tmp_path, surnames, stored, changing_runs
):
    members = [
        ("a@x", "Al", f"Al ({old}) {new}", new, "1") for old, new in pairwise(surnames)
    ]
    tables = {
        "address_book": [(1, "EX", "strategic", members, None)],
        "roster": [
            (1, "A@X", "Al", maiden, last, "1", None, None) for maiden, last in stored
        ],
        "employees": [],
    }
    data_dir = write_tables(tmp_path, tables)
    expected = compute_converged_roster(data_dir)
    assert expected[0]["changing_runs"] == changing_runs
    assert bag(roster.roster_sync_until_stable(spark, data_dir)) == bag(expected)
