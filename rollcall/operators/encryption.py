"""Column encryption, decryption and key rotation using a key ring.

Keys stay inside Spark as data. They are never collected or passed as literals, so they do not
appear in query plans, logs or results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    map_from_entries,
    raise_error,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from rollcall.functions.sealing import encrypted_equals, encrypt_value, decrypt_value

# Columns to transform in place, or a mapping from source column to output column.
TargetColumns = Sequence[str] | Mapping[str, str]


class KeyRing:
    """A table of ``key_bytes`` by unique ``key_id``. The highest id is the newest key."""

    def __init__(self, keys: DataFrame):
        self._keys = keys.select("key_id", "key_bytes")
        self.newest_id = keys.agg(F.max("key_id")).first()[0]

    def ids(self) -> DataFrame:
        return self._keys.select("key_id")

    def newest_key(self) -> Column:
        """Return the key for new values. With an empty ring, encrypting the first value fails."""
        if self.newest_id is None:
            return raise_error("the key ring is empty").cast("binary")
        return (
            self._keys.where(col("key_id") == self.newest_id)
            .select("key_bytes")
            .scalar()
        )

    def with_key(self, df: DataFrame, key_id_col: str, output_col: str) -> DataFrame:
        """Add each row's key as ``output_col``, or null if unknown. Drop the column after use.

        The key ring does not grow with the data, so it is sent to tasks as a single map. A join
        would write keys to shuffle files.
        """
        key_map_df = self._keys.coalesce(1).agg(
            map_from_entries(collect_list(struct("*")))
        )
        return df.withColumn(
            output_col, try_element_at(key_map_df.scalar(), key_id_col)
        )


def encrypt_columns(
    df: DataFrame, columns: TargetColumns, key_ring: KeyRing, key_id_col: str = "key_id"
) -> DataFrame:
    """Encrypt string and integer columns with the newest key and store its id in ``key_id_col``."""
    column_mapping = _to_column_mapping(columns)
    for field in df.select(*column_mapping).schema:
        if not isinstance(field.dataType, StringType | IntegralType):
            type_name = field.dataType.simpleString()
            raise TypeError(
                f"cannot encrypt {field.name}: {type_name} is neither text nor integer"
            )
    key = key_ring.newest_key()
    encrypted_cols = {
        target: encrypt_value(source, key) for source, target in column_mapping.items()
    }
    return df.withColumns(
        {key_id_col: lit(key_ring.newest_id).cast("long")} | encrypted_cols
    )


def decrypt_columns(
    df: DataFrame, columns: TargetColumns, key_ring: KeyRing, key_id_col: str = "key_id"
) -> DataFrame:
    """Decrypt columns with each row's key. Values that cannot be decrypted become null."""
    decrypted_cols = {
        target: decrypt_value(source, "_key")
        for source, target in _to_column_mapping(columns).items()
    }
    return (
        key_ring.with_key(df, key_id_col, "_key")
        .withColumns(decrypted_cols)
        .drop("_key")
    )


def decrypt_with_outcome(
    df: DataFrame,
    key_ring: KeyRing,
    ciphertext_col: str = "sealed",
    key_id_col: str = "key_id",
) -> DataFrame:
    """Add the decrypted ``plain_text`` and an ``outcome`` of ok, missing, no_key or corrupt."""
    outcome = (
        when(col(ciphertext_col).isNull(), "missing")
        .when(col("_key").isNull(), "no_key")
        .when(col("plain_text").isNull(), "corrupt")
        .otherwise("ok")
    )
    decrypted_df = key_ring.with_key(df, key_id_col, "_key").withColumn(
        "plain_text", decrypt_value(ciphertext_col, "_key")
    )
    return decrypted_df.withColumn("outcome", outcome).drop("_key")


def compare_encrypted(
    df: DataFrame,
    key_ring: KeyRing,
    left: tuple[str, str],
    right: tuple[str, str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: whether two (ciphertext, key id) column pairs have equal plaintext."""
    (left_ciphertext, left_key_id), (right_ciphertext, right_key_id) = left, right
    with_keys_df = key_ring.with_key(
        key_ring.with_key(df, left_key_id, "_left_key"), right_key_id, "_right_key"
    )
    is_equal = encrypted_equals(
        left_ciphertext, "_left_key", right_ciphertext, "_right_key"
    )
    return with_keys_df.withColumn(output_col, is_equal).drop("_left_key", "_right_key")


def rotate_keys(
    df: DataFrame,
    key_ring: KeyRing,
    ciphertext_col: str = "sealed",
    key_id_col: str = "key_id",
) -> DataFrame:
    """Re-encrypt with the newest key any value an older key decrypts. Leave the rest unchanged."""
    rotated_cols = {
        ciphertext_col: encrypt_value("_text", key_ring.newest_key()),
        key_id_col: lit(key_ring.newest_id),
    }
    needs_rotation = (col(key_id_col) != key_ring.newest_id) & col("_text").isNotNull()
    return (
        decrypt_columns(df, {ciphertext_col: "_text"}, key_ring, key_id_col)
        .withColumns(
            {
                name: when(needs_rotation, new_value).otherwise(col(name))
                for name, new_value in rotated_cols.items()
            }
        )
        .drop("_text")
    )


def key_usage(
    df: DataFrame, key_ring: KeyRing, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count each key's readable and corrupt values across the (ciphertext, key id) column pairs.

    A key is ``retirable`` once a newer one exists and no readable value depends on it.
    """
    pair_structs = [
        struct(col(ciphertext_col).alias("sealed"), col(key_id_col).alias("key_id"))
        for ciphertext_col, key_id_col in column_pairs
    ]
    counts_df = (
        decrypt_with_outcome(df.select(inline(array(*pair_structs))), key_ring)
        .groupBy("key_id")
        .agg(
            count_if(col("outcome") == "ok").alias("readable"),
            count_if(col("outcome") == "corrupt").alias("corrupt"),
        )
    )
    usage_df = key_ring.ids().join(counts_df, "key_id", "left").fillna(0)
    is_retirable = (col("readable") == 0) & (col("key_id") != key_ring.newest_id)
    return usage_df.withColumn("retirable", is_retirable)


def _to_column_mapping(columns: TargetColumns) -> Mapping[str, str]:
    return columns if isinstance(columns, Mapping) else {name: name for name in columns}
