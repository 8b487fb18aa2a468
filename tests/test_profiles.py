from bisect import bisect_left, bisect_right

from rollcall.queries import history, history_sql
from tests.helpers import assert_matches_sql, bag, run_sql


def test_approx_reach_is_within_tolerance_of_exact_count(spark, estimated_dir):
    exact_rows = sorted(
        bag(run_sql(estimated_dir, history_sql.EXACT_LIST_REACH).to_pylist())
    )
    estimates = sorted(history.approx_list_reach(spark, estimated_dir).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    for estimate, (*_, exact_reach) in zip(estimates, exact_rows):
        assert abs(estimate.reach - exact_reach) <= max(2, 0.05 * exact_reach)


def test_hot_keys_are_detected_among_thousands_of_rare_keys(spark, larger_dir):
    hot_keys_df = history.approx_hot_match_keys(spark, larger_dir)
    assert_matches_sql(hot_keys_df, larger_dir, history_sql.APPROX_HOT_MATCH_KEYS)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, estimated_dir
):
    delays_by_date = dict(
        zip(*run_sql(estimated_dir, history_sql.SORTED_DELAYS).to_pydict().values())
    )
    rows = history.approx_delivery_delay(spark, estimated_dir).collect()
    assert sorted(row.snapshot_date for row in rows) == sorted(delays_by_date)
    for snapshot_date, count, *estimates, max_delay in rows:
        delays = delays_by_date[snapshot_date]
        assert (count, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in delays
            assert bisect_left(delays, estimate) / count <= quantile + 0.005
            assert bisect_right(delays, estimate) / count >= quantile - 0.005
