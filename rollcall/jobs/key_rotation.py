"""Re-encrypt a stored table with the latest key so that old keys can be retired."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when

from rollcall.operators.encryption import KeyRing, decrypt_columns, rotate_keys
from rollcall.sources.warehouse import Transaction


def rotate_table_keys(
    txn: Transaction,
    table: str,
    key_ring: KeyRing,
    id_column: str = "value_id",
    also: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Re-encrypt a table's ``sealed`` column with the latest key.

    ``also`` lists additional (ciphertext, key id) column pairs to rotate, such as previous values
    that would otherwise keep an old key in use. All other columns are unchanged.

    Return an audit report read from the rewritten table. Each row has an ``outcome`` of rotated,
    current or skipped, and a hash for verifying the plaintext without exposing it.
    """
    original_df = txn.read(table)
    rotated_df = rotate_keys(original_df, key_ring)
    for ciphertext_column, key_id_column in also:
        rotated_df = rotate_keys(rotated_df, key_ring, ciphertext_column, key_id_column)
    txn.replace(table, rotated_df)
    rewritten_df = decrypt_columns(
        txn.read(table), {"sealed": "_text"}, key_ring
    ).select(id_column, "key_id", "sealed", sha2("_text", 256).alias("text_sha256"))
    outcome = (
        when(col("text_sha256").isNull(), "skipped")
        .when(col("key_id") == col("old_key_id"), "current")
        .otherwise("rotated")
    )
    old_key_ids_df = original_df.select(id_column, col("key_id").alias("old_key_id"))
    return rewritten_df.join(old_key_ids_df, id_column).select(
        id_column, "key_id", "sealed", outcome.alias("outcome"), "text_sha256"
    )
