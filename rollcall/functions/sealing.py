"""Field-level authenticated encryption.

Values are UTF-8 text encrypted with AES-GCM: a random 12-byte nonce, the ciphertext and a
16-byte tag. Pass keys as data columns, because a literal key would appear in the query plan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import aes_encrypt, lit, octet_length, try_aes_decrypt, when

from rollcall.functions.columns import ColumnOrName, as_column

NONCE_AND_TAG_BYTES = 28


def encrypt_value(value: ColumnOrName, key: ColumnOrName) -> Column:
    """Encrypt a string, or an integer as a decimal string, with a fresh nonce. Null stays null."""
    return aes_encrypt(as_column(value).cast("string"), key, lit("GCM"))


def decrypt_value(ciphertext: ColumnOrName, key: ColumnOrName) -> Column:
    """Decrypt a value. Return null if it is truncated, tampered with or uses a different key."""
    plaintext = try_aes_decrypt(ciphertext, key, lit("GCM")).cast("string")
    return when(octet_length(ciphertext) >= NONCE_AND_TAG_BYTES, plaintext)


def encrypted_equals(
    left: ColumnOrName,
    left_key: ColumnOrName,
    right: ColumnOrName,
    right_key: ColumnOrName,
) -> Column:
    """Compare two encrypted values by plaintext. Return null if either cannot be decrypted."""
    return decrypt_value(left, left_key) == decrypt_value(right, right_key)
