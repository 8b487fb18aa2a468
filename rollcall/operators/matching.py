"""Rule-based matching of two DataFrames that have no common join key.

Rows match when *any* of several rules holds. Spark would plan a join on ``a OR b`` as a nested
loop join over all pairs, so each rule runs as an equi-join against distinct keys instead. These
joins never fan out, however many rows match. Nulls never match.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    min_by,
    struct,
    when,
)

from rollcall.functions.columns import ColumnOrName, as_column
from rollcall.functions.text import Comparison, fold
from rollcall.operators.lookup import flag_present, anti_join, lookup


@dataclass(frozen=True)
class MatchRule:
    """A join condition that requires each ``left`` column to equal its ``right`` counterpart.

    ``right_filter`` is a SQL predicate that filters the right rows for this rule only.
    """

    left: tuple[str, ...]
    right: tuple[str, ...]
    right_filter: str | None = None

    def __post_init__(self) -> None:
        if not self.left or len(self.left) != len(self.right):
            raise ValueError(
                "a rule needs equally many columns on both sides, and at least one"
            )

    def __and__(self, other: "MatchRule") -> "MatchRule":
        """Return a rule that matches only where both rules match."""
        filters = [
            f"({rule.right_filter})" for rule in (self, other) if rule.right_filter
        ]
        combined_filter = " AND ".join(filters) or None
        return MatchRule(
            self.left + other.left, self.right + other.right, combined_filter
        )

    def where(self, right_filter: str) -> "MatchRule":
        return replace(self, right_filter=right_filter)

    def flipped(self) -> "MatchRule":
        """Return the rule with its left and right sides swapped."""
        if self.right_filter:
            raise ValueError("a rule with a filter holds in one direction only")
        return MatchRule(self.right, self.left)


def anti_match_any(
    left: DataFrame,
    right: DataFrame,
    rules: Sequence[MatchRule],
    *,
    compare: Comparison = fold,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the left rows that match no right row under any rule, preserving duplicates.

    Rows can match only if their ``within`` columns are exactly equal.
    """
    for key_table, join_keys in _build_key_tables(right, rules, compare, within):
        left = anti_join(left, key_table, join_keys)
    return left


def semi_match_any(
    left: DataFrame,
    right: DataFrame,
    rules: Sequence[MatchRule],
    flag: str | None = None,
    *,
    compare: Comparison = fold,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the left rows that match a right row under any rule.

    This is the complement of ``anti_match_any``. If ``flag`` is set, return all left rows and
    mark the matches in that column instead.
    """
    match_cols = []
    for key_table, join_keys in _build_key_tables(right, rules, compare, within):
        match_cols.append(f"_hit{len(match_cols)}")
        left = flag_present(left, key_table, join_keys, match_cols[-1])
    is_match = expr(" OR ".join(match_cols) or "false")
    return (left.withColumn(flag, is_match) if flag else left.where(is_match)).drop(
        *match_cols
    )


def count_matches(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule,
    output_col: str,
    *,
    compare: Comparison = fold,
) -> DataFrame:
    """Add ``output_col`` with the number of right rows that match each left row."""
    counts = _aggregate_by_key(right, rule, compare, count("*").alias(output_col))
    return lookup(left, counts, _keys(rule.left, compare)).fillna({output_col: 0})


def update_from(
    target: DataFrame,
    source: DataFrame,
    rule: MatchRule,
    assign: Sequence[str],
    *,
    assign_unless_null: Mapping[str, ColumnOrName] | None = None,
    order_by: Sequence[ColumnOrName] = (),
    where: Column | None = None,
    flag: str | None = None,
    compare: Comparison = fold,
) -> DataFrame:
    """Overwrite columns of the target rows that match a source row, like ``UPDATE ... FROM``.

    Columns in ``assign`` take the source value, even if it is null. Columns in
    ``assign_unless_null`` take an expression over the source, but are unchanged if it is null.
    If several source rows match, the first by ``order_by`` is used; without ``order_by``, each
    column takes its minimum non-null value. ``where`` restricts which target rows are updated,
    and ``flag`` names a column that marks the updated rows.
    """
    coalesce_exprs = assign_unless_null or {}
    source_exprs = {name: col(name) for name in assign}
    source_exprs |= {name: as_column(value) for name, value in coalesce_exprs.items()}
    if order_by:
        best_match = min_by(struct(*_alias_columns(source_exprs)), struct(*order_by))
    else:
        best_match = struct(
            *[F.min(value).alias(name) for name, value in source_exprs.items()]
        )
    deduplicated = _aggregate_by_key(
        source, rule, compare, best_match.alias("_winner")
    ).hint("shuffle_hash")

    source_row = col("_winner")
    should_update = (
        source_row.isNotNull()
        if where is None
        else source_row.isNotNull() & where.eqNullSafe(True)
    )
    new_values = {name: source_row[name] for name in assign}
    new_values |= {name: coalesce(source_row[name], name) for name in coalesce_exprs}
    updates = {
        name: when(should_update, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    if flag:
        updates[flag] = should_update
    return (
        lookup(target, deduplicated, _keys(rule.left, compare))
        .withColumns(updates)
        .drop("_winner")
    )


def _keys(columns: Sequence[str], compare: Comparison) -> dict[str, Column]:
    return {f"_key{position}": compare(name) for position, name in enumerate(columns)}


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _aggregate_by_key(
    right: DataFrame, rule: MatchRule, compare: Comparison, agg_expr: Column
) -> DataFrame:
    filtered = right.where(rule.right_filter) if rule.right_filter else right
    return filtered.groupBy(*_alias_columns(_keys(rule.right, compare))).agg(agg_expr)


def _build_key_tables(
    right: DataFrame,
    rules: Sequence[MatchRule],
    compare: Comparison,
    within: Sequence[str],
) -> Iterator[tuple[DataFrame, dict[str, ColumnOrName]]]:
    """Yield a right-side key table and the left-side join keys for each set of left columns.

    Rules that use the same left columns share one key table, and so one shuffle of the left side.

    Key tables grow with the right side, so a shuffle hash join is hinted. This avoids both
    broadcasting the keys and sorting the left rows.
    """
    keys_by_left_columns = defaultdict(list)
    for rule in rules:
        key = struct(*_alias_columns(_keys(rule.right, compare)))
        keys_by_left_columns[rule.left].append(
            when(expr(rule.right_filter or "true"), key)
        )
    for left_columns, right_keys in keys_by_left_columns.items():
        join_keys = _keys(left_columns, compare) | {name: name for name in within}
        yield right.select(*within, inline(array(*right_keys))).hint(
            "shuffle_hash"
        ), join_keys
