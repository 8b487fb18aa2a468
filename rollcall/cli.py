"""Keep membership tables in step with a mail directory."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from rollcall import schemas
from rollcall.jobs.database_sync import sync_database
from rollcall.jobs.directory_sync import SyncSettings, sync_directory
from rollcall.jobs.feeds import load_feeds, upsert_employees
from rollcall.jobs.key_rotation import rotate_table_keys
from rollcall.jobs.rejects import retry_rejected_contacts
from rollcall.jobs.replay import replay_roster, replay_team
from rollcall.jobs.sync import TableNames
from rollcall.operators.encryption import KeyRing
from rollcall.plans.contacts import (
    ROSTER_GROUP,
    SYNCED_LISTS,
    TEAM_GROUP,
    extract_contacts,
)
from rollcall.plans.team import TeamPolicy
from rollcall.queries.catalog import all_queries
from rollcall.session import build_session
from rollcall.sources.address_book import read_address_book
from rollcall.sources.database import Database
from rollcall.sources.warehouse import Warehouse
from rollcall.sources.xml_files import publish_export, read_xml_folder, replace_export
from rollcall.streaming import exports, feeds, roster, settings
from rollcall.streaming.runner import FileStreamSource

_STREAMS = {
    "contacts": exports.ingest_contacts,
    "newcomers": exports.alert_on_newcomers,
    "latest-contacts": exports.track_latest_contacts,
    "departures": exports.track_departures,
    "list-sizes": exports.monitor_list_sizes,
    "roster": roster.follow_exports,
    "settings": settings.follow_changes,
    "xml": feeds.load_arriving_feeds,
}
# Maps each upsert-maintained table to the function that reads its current rows.
_READERS = {
    exports.LATEST_CONTACTS.name: exports.LATEST_CONTACTS.read,
    exports.LIST_SIZES.name: exports.LIST_SIZES.read,
    settings.MERGED_SETTINGS: settings.current_settings,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    args.run(build_session(args.master, dict(args.conf)), args)


def _attach_table(spark: SparkSession, args: Namespace) -> None:
    """Adopt existing Parquet data as a table."""
    with Warehouse(spark, args.warehouse).transaction() as txn:
        txn.attach(args.table, args.path)


def _show_table(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table."""
    version = Warehouse(spark, args.warehouse).latest()
    reader = _READERS.get(args.table)
    (reader(version) if reader else version.read(args.table)).show()


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that the latest release does not need."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Apply an export of the address book to the roster and the team table."""
    sync_settings = SyncSettings(
        export_path=args.export,
        tables=_get_table_names(args),
        export_format=args.export_format,
        export_id=args.export_id,
        export_date=args.export_date,
        lists=_get_list_groups(args),
        team_policy=_get_team_policy(args),
        strict=args.strict,
    )
    sync_directory(Warehouse(spark, args.warehouse), sync_settings).show()


def _sync_database(spark: SparkSession, args: Namespace) -> None:
    """Apply an export to tables that are kept in a SQL database."""
    lines = args.properties.read_text().splitlines() if args.properties else []
    database = Database(
        spark, args.url, dict(_parse_setting(line) for line in lines if line)
    )
    pages = read_address_book(
        spark, args.export, args.export_format, schemas.LIST_PAGES
    )
    contacts = extract_contacts(pages, _get_list_groups(args))
    sync_database(
        database,
        contacts,
        _get_table_names(args),
        _get_team_policy(args),
        dict(args.column),
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Catch both tables up with the dated exports that they have not seen."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshots = spark.read.parquet(args.snapshots)
    replay_roster(warehouse, snapshots, _get_table_names(args), _get_list_groups(args))
    replay_team(warehouse, snapshots, _get_table_names(args), _get_list_groups(args))


def _load_xml(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of XML personnel files."""
    files_df = read_xml_folder(spark, args.folder)
    with Warehouse(spark, args.warehouse).transaction() as txn:
        if args.merge_into:
            upsert_employees(txn, files_df, args.merge_into)
        else:
            load_feeds(txn, files_df)


def _export_xml(spark: SparkSession, args: Namespace) -> None:
    """Export a table as XML, and print the folder."""
    warehouse = Warehouse(spark, args.warehouse)
    df = warehouse.read(args.table)
    if args.to:
        replace_export(df, args.to)
    print(args.to or publish_export(warehouse, args.table, df))


def _rotate_keys(spark: SparkSession, args: Namespace) -> None:
    """Re-encrypt a table of sealed fields under the newest key."""
    key_ring = KeyRing(spark.read.parquet(args.key_ring))
    with Warehouse(spark, args.warehouse).transaction() as txn:
        audit_df = rotate_table_keys(txn, args.table, key_ring, also=args.also)
    audit_df.groupBy("outcome").count().show()


def _retry_rejects(spark: SparkSession, args: Namespace) -> None:
    """Load the rejected contacts that cleaning repairs."""
    with Warehouse(spark, args.warehouse).transaction() as txn:
        outcomes_df = retry_rejected_contacts(txn)
    outcomes_df.groupBy("outcome").count().show()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    source = FileStreamSource(args.inbox, args.poll_every, args.files_per_batch)
    _STREAMS[args.job](Warehouse(spark, args.warehouse), source).awaitTermination()


def _finish_stream(spark: SparkSession, args: Namespace) -> None:
    """Apply the newest export that the roster stream is holding back."""
    roster.flush_pending_exports(Warehouse(spark, args.warehouse))


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _get_table_names(args: Namespace) -> TableNames:
    return TableNames(args.roster, args.team, args.employees)


def _get_list_groups(args: Namespace) -> dict[str, int]:
    if args.roster_list == args.team_list:
        raise ValueError("the roster and the team table need different lists")
    return {args.roster_list: ROSTER_GROUP, args.team_list: TEAM_GROUP}


def _get_team_policy(args: Namespace) -> TeamPolicy:
    return TeamPolicy(fan_out=not args.add_once)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rollcall", description=__doc__)
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("attach", _attach_table, "warehouse", "table", "path")
    add_command("show", _show_table, "warehouse", "table")
    add_command("unused", _list_unused_folders, "warehouse")
    sync_parser = add_command("sync", _sync, "warehouse", "export")
    sync_parser.add_argument(
        "--export-id", help="the name under which to record the export as applied"
    )
    sync_parser.add_argument(
        "--export-date", type=date.fromisoformat, help="the day that it shows"
    )
    sync_parser.add_argument(
        "--strict", action="store_true", help="turn the rules' pitfalls off"
    )
    database_parser = add_command("sync-database", _sync_database, "url", "export")
    database_parser.add_argument(
        "--properties", type=Path, help="a file of KEY=VALUE lines for JDBC"
    )
    database_parser.add_argument(
        "--column",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="TABLE.COLUMN=NAME",
    )
    replay_parser = add_command("replay", _replay, "warehouse", "snapshots")
    load_parser = add_command("load-xml", _load_xml, "warehouse", "folder")
    load_parser.add_argument(
        "--merge-into", metavar="TABLE", help="upsert into this table of employees"
    )
    export_parser = add_command("export-xml", _export_xml, "warehouse", "table")
    export_parser.add_argument(
        "--to", metavar="FOLDER", help="replace the export at this fixed path"
    )
    rotate_parser = add_command(
        "rotate-keys", _rotate_keys, "warehouse", "table", "key_ring"
    )
    rotate_parser.add_argument(
        "--also", nargs=2, action="append", default=[], metavar=("SEALED", "KEY_ID")
    )
    add_command("retry-rejects", _retry_rejects, "warehouse")
    stream_parser = add_command("stream", _run_stream, "warehouse", "inbox")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--poll-every", help='such as "5 minutes"; by default, catch up and end'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    add_command("finish-stream", _finish_stream, "warehouse")
    query_parser = add_command("query", _run_query, "data_dir")
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; by default, print some rows"
    )

    default_lists = {group: name for name, group in SYNCED_LISTS.items()}
    for subparser in (sync_parser, database_parser, replay_parser):
        for table in ("roster", "team", "employees"):
            subparser.add_argument(f"--{table}", default=table, metavar="TABLE")
        subparser.add_argument("--roster-list", default=default_lists[ROSTER_GROUP])
        subparser.add_argument("--team-list", default=default_lists[TEAM_GROUP])
    for subparser in (sync_parser, database_parser):
        subparser.add_argument("--export-format", default="parquet")
        subparser.add_argument(
            "--add-once", action="store_true", help="one team row per newcomer"
        )
    return parser
