"""Apply a change log to key-value stores.

A ``put`` sets a key, a ``delete`` removes it, and a ``clear`` removes every key in its store at
that point. Changes are applied in ``seq`` order on top of the stored rows. Keys are compared
exactly. No function replays the log row by row or collects a whole store into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, max_by, struct, when

from rollcall.functions.sealing import encrypt_value
from rollcall.functions.text import is_non_empty
from rollcall.operators.encryption import KeyRing, decrypt_columns
from rollcall.operators.lookup import lookup
from rollcall.operators.ordering import add_following_min
from rollcall.sources.scratch import materialize

PUT, DELETE, CLEAR = "put", "delete", "clear"
KEY_COLUMNS = ("store_id", "setting_key")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Drop unknown ops and keyless puts and deletes. Clears get a null key, which no setting has."""
    op = col("op")
    is_valid = (op == CLEAR) | (op.isin(PUT, DELETE) & is_non_empty("setting_key"))
    return changes.where(is_valid).withColumn(
        "setting_key", when(op != CLEAR, col("setting_key"))
    )


def get_latest_changes(
    changes: DataFrame, value_columns: Sequence[str] = ("setting_value",)
) -> DataFrame:
    """Return the latest change per key and the latest clear per store. Supports streaming input."""
    change = struct(*value_columns, col("seq").alias("last_seq"), "op")
    latest = (
        filter_valid_changes(changes)
        .groupBy(*KEY_COLUMNS)
        .agg(max_by(change, "seq").alias("change"))
    )
    return latest.select(*KEY_COLUMNS, "change.*")


def store_to_changes(store: DataFrame) -> DataFrame:
    """Convert stored rows to the ``get_latest_changes`` schema, as puts that predate the log."""
    return store.withColumns({"last_seq": lit(None).cast("long"), "op": lit(PUT)})


def get_current_settings(latest_changes: DataFrame) -> DataFrame:
    """Return the puts from ``get_latest_changes`` that no later clear has removed."""
    clear_seq = col("last_seq").alias("_cleared")
    clears = latest_changes.where(col("op") == CLEAR).select("store_id", clear_seq)
    is_current = col("_cleared").isNull() | (col("last_seq") > col("_cleared"))
    puts = latest_changes.where(col("op") == PUT)
    return lookup(puts, clears, ["store_id"]).where(is_current).drop("op", "_cleared")


def apply_changes(
    store: DataFrame,
    changes: DataFrame,
    value_columns: Sequence[str] = ("setting_value",),
) -> DataFrame:
    """Apply all changes. ``last_seq`` identifies each row's put, or is null if it predates the log."""
    latest = materialize(get_latest_changes(changes, value_columns))
    unchanged = store_to_changes(store.join(latest, list(KEY_COLUMNS), "left_anti"))
    return get_current_settings(unchanged.unionByName(latest, allowMissingColumns=True))


def apply_and_encrypt_changes(
    store: DataFrame, changes: DataFrame, key_ring: KeyRing
) -> DataFrame:
    """Apply the changes, encrypting secrets into ``sealed`` with the key identified by ``key_id``.

    A put with an empty value deletes the key, and values are secret unless marked otherwise.
    Secrets are encrypted on read, so their plaintext never reaches a shuffle or scratch file.
    """
    value = col("setting_value")
    is_secret = coalesce("is_secret", lit(True))
    is_empty_put = (col("op") == PUT) & ~is_non_empty(value)
    value_exprs = {
        "setting_value": when(~is_secret, value),
        "key_id": when(is_secret, lit(key_ring.newest_id).cast("long")),
        "sealed": when(is_secret, encrypt_value(value, key_ring.newest_key())),
    }
    op = when(is_empty_put, DELETE).otherwise(col("op"))
    encrypted_changes = changes.withColumns({"op": op} | value_exprs)
    return apply_changes(store, encrypted_changes, list(value_exprs)).drop("last_seq")


def decrypt_settings(encrypted_store: DataFrame, key_ring: KeyRing) -> DataFrame:
    """Decrypt a store from ``apply_and_encrypt_changes`` and flag the values encrypted at rest."""
    return decrypt_columns(encrypted_store, {"sealed": "_secret"}, key_ring).select(
        *KEY_COLUMNS,
        coalesce("_secret", "setting_value").alias("setting_value"),
        col("sealed").isNotNull().alias("encrypted"),
    )


def build_setting_versions(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each key, with values valid from ``from_seq`` to ``to_seq``."""
    valid_changes = filter_valid_changes(changes).select(
        *KEY_COLUMNS, "setting_value", "seq", "op"
    )
    change_log = materialize(valid_changes.distinct())
    change = struct("seq", "op")
    clear = when(col("op") == CLEAR, change)

    puts = add_following_min(
        change_log, change, "next_change", order="seq", by=KEY_COLUMNS
    )
    puts = add_following_min(puts, clear, "next_clear", order="seq", by=["store_id"])
    puts = puts.where(col("op") == PUT).drop("op")

    first_changes = change_log.groupBy(*KEY_COLUMNS).agg(
        F.min(change).alias("next_change")
    )
    first_clears = change_log.groupBy("store_id").agg(F.min(clear).alias("next_clear"))
    initial_versions = lookup(
        store.select(*KEY_COLUMNS, "setting_value"), first_changes, KEY_COLUMNS
    )
    initial_versions = lookup(initial_versions, first_clears, ["store_id"])

    closing_change = least("next_change", "next_clear")
    return puts.unionByName(initial_versions, allowMissingColumns=True).select(
        *KEY_COLUMNS,
        "setting_value",
        col("seq").alias("from_seq"),
        closing_change["seq"].alias("to_seq"),
        closing_change["op"].alias("ended_by"),
    )


def get_settings_as_of(versions: DataFrame, seq: int) -> DataFrame:
    """Return the settings just after change ``seq``, given ``build_setting_versions`` output."""
    has_started = col("from_seq").isNull() | (col("from_seq") <= seq)
    not_ended = col("to_seq").isNull() | (col("to_seq") > seq)
    return versions.where(has_started & not_ended).select(*KEY_COLUMNS, "setting_value")
