from rollcall import session
from rollcall.queries import history, history_sql
from tests.helpers import assert_matches_sql, get_final_plan, read_rows


def test_history_is_repartitioned_by_row_count_before_sorting(
    spark, awkward_dir, monkeypatch
):
    row_count = len(read_rows(awkward_dir, "list_snapshots"))
    monkeypatch.setattr(session, "_SORTED_ROWS_PER_TASK", row_count // 20)
    history_df = history.contact_history(spark, awkward_dir)
    assert "Sort" not in get_final_plan(history_df).rpartition("Exchange")[2]
    assert history_df.rdd.getNumPartitions() >= 20
    assert_matches_sql(history_df, awkward_dir, history_sql.CONTACT_HISTORY)
