"""Queries on encrypted columns."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs.key_rotation import rotate_table_keys
from rollcall.operators import encryption
from rollcall.queries.dataset import Dataset

_CURRENT_CIPHERTEXT_COLUMNS = ("sealed", "key_id")
_PREVIOUS_CIPHERTEXT_COLUMNS = ("prior_sealed", "prior_key_id")


def encrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt and decrypt the team's emails, phones and IDs to show a lossless round trip."""
    data = Dataset(spark, data_dir)
    key_ring = data.key_ring()
    encrypt_mapping = {
        "email": "sealed_email",
        "phone": "sealed_phone",
        "member_id": "sealed_id",
    }
    decrypt_mapping = {
        "sealed_email": "email_back",
        "sealed_phone": "phone_back",
        "sealed_id": "id_back",
    }
    encrypted_df = encryption.encrypt_columns(data["team"], encrypt_mapping, key_ring)
    decrypted_df = encryption.decrypt_columns(encrypted_df, decrypt_mapping, key_ring)
    return decrypted_df.select(
        "member_id", "key_id", *decrypt_mapping, *decrypt_mapping.values()
    )


def decrypt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt each field with its own key and report the reason for any failure."""
    data = Dataset(spark, data_dir)
    decrypted_df = encryption.decrypt_with_outcome(
        data["sealed_fields"], data.key_ring()
    )
    return decrypted_df.select(
        "value_id", "employee_id", "field_name", "outcome", "plain_text"
    )


def encrypted_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each encrypted field has the same plaintext as its previous version."""
    data = Dataset(spark, data_dir)
    compared_df = encryption.compare_encrypted(
        data["sealed_fields"],
        data.key_ring(),
        _CURRENT_CIPHERTEXT_COLUMNS,
        _PREVIOUS_CIPHERTEXT_COLUMNS,
        "same_text",
    )
    return compared_df.select("value_id", "field_name", "same_text")


def key_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt the encrypted fields with the latest key."""
    data = Dataset(spark, data_dir)
    with data.warehouse("sealed_fields").transaction() as txn:
        return rotate_table_keys(txn, "sealed_fields", data.key_ring())


def key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current and previous values per encryption key to find keys that can be retired."""
    data = Dataset(spark, data_dir)
    return encryption.key_usage(
        data["sealed_fields"],
        data.key_ring(),
        [_CURRENT_CIPHERTEXT_COLUMNS, _PREVIOUS_CIPHERTEXT_COLUMNS],
    )
