"""Main sync job: apply one address book export to the roster and team tables."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from rollcall import schemas
from rollcall.functions.text import Comparison, fold
from rollcall.jobs import sync
from rollcall.jobs.sync import DEFAULT_NAMES, TableNames
from rollcall.operators.frames import create_small_df
from rollcall.plans.contacts import SYNCED_LISTS, extract_contacts
from rollcall.plans.team import DEFAULT_POLICY, TeamPolicy
from rollcall.sources.address_book import compute_export_id, read_address_book
from rollcall.sources.scratch import staged
from rollcall.sources.warehouse import WarehouseVersion, Warehouse

# Audit table with one row per applied export and step, committed with the tables it describes.
RUNS_TABLE = "sync_runs"
_RUNS_SCHEMA = (
    "export_id string, roster string, team string, step string, row_count bigint"
)

STEP_INPUTS_CHECKED = "inputs checked"
STEP_CONTACTS_STAGED = "contacts staged"
STEP_ROSTER_WRITTEN = "roster written"
STEP_TEAM_WRITTEN = "team written"
STEP_PUBLISHED = "tables published"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncSettings:
    """Configuration for a directory sync.

    export_date: the export's snapshot date. A table is skipped if a sync, replay or stream has
        already applied that date or a later one. An undated export is treated as today's.
    export_id: the idempotency key under which the export is recorded as applied. Defaults to its
        date, or else a hash of its path and content.
    lists: maps each mailing list to read to the group of its target table.
    strict: sync each table from its own list only, and skip it if that list is empty. Missing
        emails never match, and unidentifiable contacts are quarantined.
    """

    export_path: str
    tables: TableNames = DEFAULT_NAMES
    export_format: str = "parquet"
    export_id: str | None = None
    export_date: date | None = None
    lists: Mapping[str, int] = field(default_factory=SYNCED_LISTS.copy)
    roster_compare: Comparison = fold
    team_policy: TeamPolicy = DEFAULT_POLICY
    strict: bool = False

    def __post_init__(self) -> None:
        if not self.export_path or not self.lists:
            raise ValueError("a sync needs the export's location and at least one list")


def sync_directory(
    warehouse: Warehouse,
    settings: SyncSettings,
    on_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Sync both tables and commit them atomically. Return each ``step`` with its ``row_count``.

    The job is idempotent and safe to retry after a failure at any point: an already applied export
    is a no-op that returns its original report. A table that is already past the export date
    reports no steps. ``on_stage`` is called after each completed stage, for progress reporting or
    heartbeats.
    """
    spark, names = warehouse.spark, settings.tables
    explicit_date = settings.export_date and settings.export_date.isoformat()
    effective_date = explicit_date or datetime.now(UTC).date().isoformat()

    def needs_sync(version: WarehouseVersion, table: str) -> bool:
        return not explicit_date or explicit_date > sync.last_applied(version, table)

    def report_progress(stage: str) -> None:
        log.info("Sync of %s: %s", settings.export_path, stage)
        if on_stage:
            on_stage(stage)

    with warehouse.transaction() as txn:
        _validate_table_schemas(txn, names)
        pages = read_address_book(
            spark, settings.export_path, settings.export_format, schemas.LIST_PAGES
        )
        export_id = (
            settings.export_id
            or explicit_date
            or compute_export_id(pages, settings.export_path)
        )
        run_key = (export_id, names.roster, names.team)
        report_progress(STEP_INPUTS_CHECKED)
        if txn.has(RUNS_TABLE) and not _read_run_report(txn, run_key).isEmpty():
            log.info("Export %s has been applied before; nothing to do", export_id)
            return _read_run_report(txn, run_key)

        observation = Observation()
        contacts = extract_contacts(pages, settings.lists, keep_nulls=settings.strict)
        with staged(
            contacts.observe(observation, F.count("*").alias("contacts"))
        ) as contacts:
            counts = observation.get
            write_roster, write_team = _get_sync_functions(
                settings.strict, counts["contacts"]
            )
            report_progress(STEP_CONTACTS_STAGED)
            if needs_sync(txn, names.roster):
                counts |= write_roster(txn, contacts, names, settings.roster_compare)
                sync.mark_applied(txn, names.roster, effective_date)
            report_progress(STEP_ROSTER_WRITTEN)
            if needs_sync(txn, names.team):
                counts |= write_team(txn, contacts, names, settings.team_policy)
                sync.mark_applied(txn, names.team, effective_date)
            report_progress(STEP_TEAM_WRITTEN)
        report_rows = [(*run_key, step, count) for step, count in counts.items()]
        txn.append(
            RUNS_TABLE, create_small_df(spark, report_rows, _RUNS_SCHEMA).coalesce(1)
        )
    report_progress(STEP_PUBLISHED)
    return _read_run_report(txn, run_key)


def _get_sync_functions(
    strict: bool, contact_count: int
) -> list[Callable[..., dict[str, int]]]:
    """Return the roster and team syncs. Strict syncs filter contacts, so the count doesn't apply."""
    if strict:
        return [sync.sync_roster_strictly, sync.sync_team_strictly]
    default_sync_fns = sync.sync_roster_table, sync.sync_team_table
    return [
        partial(sync_fn, contact_count=contact_count) for sync_fn in default_sync_fns
    ]


def _validate_table_schemas(version: WarehouseVersion, names: TableNames) -> None:
    required_schemas = {
        names.roster: schemas.ROSTER,
        names.team: schemas.TEAM,
        names.employees: schemas.EMPLOYEE_NAMES,
    }
    for table, schema in required_schemas.items():
        schemas.require_columns(version.read(table), schema, table)


def _read_run_report(
    version: WarehouseVersion, run_key: tuple[str, str, str]
) -> DataFrame:
    is_same_run = array("export_id", "roster", "team") == lit(list(run_key))
    return version.read(RUNS_TABLE).where(is_same_run).select("step", "row_count")
