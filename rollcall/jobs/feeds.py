"""Load XML personnel files. Invalid files and records are rejected without failing the load."""

from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
)

from rollcall.operators.lookup import lookup
from rollcall.operators.xml_tables import (
    discover_columns,
    parse_xml,
    xml_flatten,
    xml_records,
)
from rollcall.plans import feeds
from rollcall.sources.scratch import Scope, AppendOnlyTable, materialize, staged
from rollcall.sources.warehouse import Transaction, WarehouseVersion

RECORDS_TABLE = "personnel_records"
REJECTS_TABLE = "personnel_rejects"

_RECORD_KEY = ("doc_id", "record_pos")


def load_feeds(
    txn: Transaction,
    files_df: DataFrame,
    table: str = RECORDS_TABLE,
    file_key: str = "doc_id",
) -> None:
    """Append the files' valid records to a table, keyed by ``file_key`` and line number."""
    input_columns = dict.fromkeys([file_key, "doc_id", "xml_text"])
    with staged(
        feeds.validate_records(files_df.select(*input_columns))
    ) as validated_df:
        txn.append(
            table,
            feeds.valid_records(validated_df).select(file_key, *feeds.LOADED_COLUMNS),
        )
        txn.append(REJECTS_TABLE, feeds.get_rejected_records(validated_df))


def upsert_employees(
    txn: Transaction, files_df: DataFrame, table: str = "employees"
) -> DataFrame:
    """Upsert the files' records into the employees table. Return its rows with ``merge_action``."""
    with Scope() as scope:
        validated_df = feeds.validate_records(
            files_df.select("doc_id", "received_at", "xml_text")
        )
        validated_df = materialize(validated_df)
        merged_df = materialize(
            feeds.merge_employees(txn.read(table), feeds.valid_records(validated_df))
        )
        txn.replace(table, merged_df.drop("merge_action"))
        txn.append(REJECTS_TABLE, feeds.get_rejected_records(validated_df))
        return scope.keep(merged_df)


def write_wide_table(
    txn: Transaction,
    files_df: DataFrame,
    table: str,
    path: str = feeds.RECORD_PATH,
    columns_per_group: int = 500,
) -> None:
    """Write a wide table with one column per field name in the files, with no column limit.

    Columns are split into groups that join on ``(doc_id, record_pos)``. The first group, ``table``,
    has every record; ``<table>_1``, ``<table>_2``, ... only have records with a value in that group.
    ``<table>_columns`` maps each column to its source field and ``column_group``.
    """
    group_col = col("column_group")
    with staged(
        parse_xml(files_df.select("doc_id", "xml_text"), "xml_text", path)
    ) as parsed_df:
        discovered_df = discover_columns(parsed_df, "doc_id")
        discovered_df = discovered_df.withColumn(
            "column_group", expr(f"column_pos DIV {columns_per_group}")
        )
        txn.replace(f"{table}_columns", discovered_df)
        columns_df = txn.read(f"{table}_columns")

        def write_group(group_id: int, records_df: DataFrame) -> None:
            group_columns = sorted(
                columns_df.where(group_col == group_id).collect(),
                key=itemgetter("column_pos"),
            )
            labels = {column.field_name: column.label for column in group_columns}
            txn.replace(
                _get_group_table_name(table, group_id), xml_records(records_df, labels)
            )

        write_group(0, parsed_df)
        if remaining_group_ids := _get_column_group_ids(columns_df)[1:]:
            values_df = lookup(
                xml_flatten(parsed_df),
                columns_df.where(group_col > 0),
                ["field_name"],
                "inner",
            )
            field_map = map_from_entries(
                collect_list(struct("field_name", "field_value"))
            )
            grouped_df = values_df.groupBy(group_col, *_RECORD_KEY).agg(
                field_map.alias("fields")
            )
            # Sort by group so that each group's scan can skip the other groups' files.
            grouped_df = materialize(grouped_df.orderBy(group_col, *_RECORD_KEY))
            for group_id in remaining_group_ids:
                write_group(
                    group_id,
                    grouped_df.where(group_col == group_id).drop("column_group"),
                )


def describe_wide_table(version: WarehouseVersion, table: str) -> DataFrame:
    """Profile each field column of a wide table: non-null count, empty count and maximum length."""

    def compute_group_stats(group_id: int) -> DataFrame:
        wide_df = version.read(_get_group_table_name(table, group_id)).drop(
            *_RECORD_KEY
        )
        value_map = map_from_arrays(lit(wide_df.columns), array(*wide_df.columns))
        length = F.length("value")
        return (
            wide_df.select(
                explode(value_map.cast("map<string, string>")).alias("label", "value")
            )
            .groupBy("label")
            .agg(
                count(length).alias("filled_rows"),
                count_if(length == 0).alias("empty_rows"),
                F.max(length).alias("max_length"),
            )
        )

    columns_df = version.read(f"{table}_columns")
    stats_table = AppendOnlyTable(compute_group_stats(0))
    for group_id in _get_column_group_ids(columns_df)[1:]:
        stats_table.add(compute_group_stats(group_id))
    return columns_df.join(stats_table.read(), "label").drop("label", "column_group")


def _get_column_group_ids(columns_df: DataFrame) -> range:
    return range((columns_df.agg(F.max("column_group")).first()[0] or 0) + 1)


def _get_group_table_name(table: str, group_id: int) -> str:
    return f"{table}_{group_id}" if group_id else table
