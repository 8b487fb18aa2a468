"""Queries on the key-value stores and their change log."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import settings
from rollcall.queries.dataset import Dataset


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge puts, deletes and clears into the stores with last-write-wins semantics."""
    data = Dataset(spark, data_dir)
    merged_df = settings.apply_changes(data["setting_store"], data["setting_changes"])
    return data.publish("setting_store", merged_df)


def settings_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the changes with secrets encrypted at rest, and return the decrypted stores."""
    data = Dataset(spark, data_dir)
    key_ring = data.key_ring()
    encrypted_df = settings.apply_and_encrypt_changes(
        data["setting_store"], data["setting_changes"], key_ring
    )
    return settings.decrypt_settings(
        data.publish("setting_store", encrypted_df), key_ring
    )


def settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of each key to support point-in-time reads."""
    data = Dataset(spark, data_dir)
    return settings.build_setting_versions(
        data["setting_store"], data["setting_changes"]
    )
