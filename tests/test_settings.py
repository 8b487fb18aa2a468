import pytest

from rollcall.plans import settings
from rollcall.queries.settings import settings_history
from tests.helpers import bag, read_rows


def replay_changes(store, changes, max_seq):
    state = {
        (row["store_id"], row["setting_key"]): row["setting_value"] for row in store
    }
    for change in sorted(changes, key=lambda change: change["seq"]):
        key = change["store_id"], change["setting_key"]
        if change["seq"] > max_seq:
            break
        if change["op"] == "clear":
            state = {
                other_key: value
                for other_key, value in state.items()
                if other_key[0] != key[0]
            }
        elif change["op"] == "put" and key[1]:
            state[key] = change["setting_value"]
        elif change["op"] == "delete" and key[1]:
            state.pop(key, None)
    return [(*key, value) for key, value in state.items()]


@pytest.fixture(scope="module")
def versions(spark, awkward_dir):
    return settings_history(spark, awkward_dir)


@pytest.mark.parametrize("position", [0, 70, -1])
def test_point_in_time_read_matches_change_log_replay(awkward_dir, versions, position):
    store = read_rows(awkward_dir, "setting_store")
    changes = read_rows(awkward_dir, "setting_changes")
    seq = sorted(change["seq"] for change in changes)[position]
    assert bag(settings.get_settings_as_of(versions, seq)) == bag(
        replay_changes(store, changes, seq)
    )
