import pytest

from rollcall.sources.scratch import Scope, materialize


def test_kept_table_is_retained_until_outer_scope_exits(spark, scratch_folders):
    with Scope():
        with Scope() as inner_scope:
            result_df = inner_scope.keep(materialize(materialize(spark.range(3))))
        assert [folder.exists() for folder in scratch_folders] == [False, True]
        assert result_df.count() == 3
    assert not scratch_folders[1].exists()


def test_scratch_tables_are_cleaned_up_on_failure(spark, scratch_folders):
    with pytest.raises(Exception, match="on purpose"), Scope():
        materialize(
            materialize(spark.range(3)).selectExpr(
                "int(raise_error('on purpose')) AS id"
            )
        )
    assert [folder.exists() for folder in scratch_folders] == [False, False]


def test_table_can_be_dropped_before_scope_exits(spark, scratch_folders):
    with Scope() as scope:
        scope.drop(materialize(spark.range(3)))
        assert not scratch_folders[0].exists()
