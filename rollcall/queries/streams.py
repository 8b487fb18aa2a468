"""Queries that backfill a streaming job from a stored table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.queries.dataset import Dataset
from rollcall.sources.warehouse import Warehouse
from rollcall.streaming import exports, feeds, roster, settings
from rollcall.streaming.backfill import StreamingJob, backfill


def stream_contacts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming exports into a dated contacts table."""
    return _run_streaming_job(exports.ingest_contacts, Dataset(spark, data_dir)).read(
        exports.DATED_CONTACTS
    )


def stream_newcomer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming contact with no match in the roster."""
    warehouse = _run_streaming_job(
        exports.alert_on_newcomers, Dataset(spark, data_dir), "roster"
    )
    return warehouse.read(exports.NEW_CONTACT_ALERTS)


def stream_latest_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name and phone per address from out-of-order exports."""
    warehouse = _run_streaming_job(
        exports.track_latest_contacts, Dataset(spark, data_dir)
    )
    return exports.LATEST_CONTACTS.read(warehouse.latest())


def stream_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct addresses and late rows of incoming exports per list and day."""
    warehouse = _run_streaming_job(exports.monitor_list_sizes, Dataset(spark, data_dir))
    return exports.LIST_SIZES.read(warehouse.latest())


def stream_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members absent from a list's exports for at least seven days."""
    return _run_streaming_job(exports.track_departures, Dataset(spark, data_dir)).read(
        exports.DEPARTURES
    )


def stream_roster_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the roster with each streamed export once that export is complete."""
    data = Dataset(spark, data_dir)
    warehouse = _run_streaming_job(
        roster.follow_exports, data, "roster", "employees", time="snapshot_date"
    )
    roster.flush_pending_exports(warehouse)
    return warehouse.read("roster")


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a change stream with late and duplicate events to the key-value stores."""
    data = Dataset(spark, data_dir)
    warehouse = _run_streaming_job(
        settings.follow_changes,
        data,
        "setting_store",
        source="setting_changes",
        time="changed_at",
    )
    return settings.current_settings(warehouse.latest())


def stream_xml_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load XML files as they arrive, skipping duplicates."""
    warehouse = _run_streaming_job(
        feeds.load_arriving_feeds, Dataset(spark, data_dir), source="xml_files"
    )
    return warehouse.read(feeds.RECORDS_BY_CONTENT)


def _run_streaming_job(
    job: StreamingJob,
    data: Dataset,
    *seed_tables: str,
    source: str = "list_snapshots",
    time: str = "received_at",
) -> Warehouse:
    warehouse = data.warehouse(*seed_tables)
    backfill(job, warehouse, f"{warehouse.root}/inbox", data[source], time)
    return warehouse
