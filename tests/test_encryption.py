"""All keys and secrets in this module are dummy test values."""

import hashlib
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, lit, md5, sha2, unhex

from rollcall.functions.sealing import encrypt_value, decrypt_value
from rollcall.jobs.key_rotation import rotate_table_keys
from rollcall.operators.encryption import (
    KeyRing,
    compare_encrypted,
    decrypt_with_outcome,
    encrypt_columns,
    key_usage,
    rotate_keys,
)
from rollcall.plans import settings
from rollcall.queries import audits, encryption, settings_sql
from rollcall.queries.dataset import Dataset
from tests.helpers import assert_matches_sql, attach, bag, get_final_plan, read_rows
from tests.tables import write_tables

KEYS = {1: b"old key for tests".ljust(32), 2: b"new key for tests".ljust(32)}


@pytest.fixture(scope="module")
def sealed_dir(spark, tmp_path_factory):
    def encrypt(plaintext, key_id):
        return (
            spark.range(1)
            .select(encrypt_value(lit(plaintext), lit(KEYS[key_id])))
            .first()[0]
        )

    ciphertext = encrypt("Ann@x.test ", 1)
    tables = {
        "key_ring": [(key_id, key, date(2024, 1, 1)) for key_id, key in KEYS.items()],
        "sealed_fields": [
            (0, 7, "email", 1, ciphertext, 2, encrypt("Ann@x.test ", 2)),
            (1, None, "email", 2, encrypt("ann@x.test", 2), 1, ciphertext),
            (2, 7, "email", 1, encrypt("", 1), 1, encrypt("", 1)),
            (3, 7, "Email", 2, encrypt("é@x.test", 2), 2, ciphertext),
            (4, 8, "email", 2, encrypt("bo@x.test", 2), None, None),
            (5, 7, "email", None, None, 1, ciphertext),
            (6, 7, "email", None, ciphertext, 1, ciphertext),
            (7, 7, "email", 9, ciphertext, 1, ciphertext),
            (8, 7, "email", 2, ciphertext, 1, ciphertext),
            (9, 7, "email", 1, ciphertext[:12], 1, ciphertext),
            (
                10,
                7,
                "email",
                1,
                ciphertext[:-1] + bytes([ciphertext[-1] ^ 1]),
                1,
                ciphertext,
            ),
        ],
        "roster": [
            (1, "ANN@X.TEST", *[None] * 4, employee_id, None)
            for employee_id in (7, 7, 8, None)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("sealed"), tables)


def test_ciphertext_format_is_standard_aes_gcm(spark):
    # Test case 14 of the GCM specification: key, nonce and plaintext are all zero bytes.
    ciphertext = "cea7403d4d606b6e074ec5d3baf39d18"
    tag = "d0d1c8a799996bf0265b98b5d48ab919"
    payload = bytes(12) + bytes.fromhex(ciphertext + tag)
    assert (
        spark.range(1).select(decrypt_value(lit(payload), lit(bytes(32)))).first()[0]
        == "\0" * 16
    )


def test_encrypted_columns_round_trip_with_unique_nonces(spark, data_dir):
    members_by_id = {row["member_id"]: row for row in read_rows(data_dir, "team")}
    latest_key_id = max(key["key_id"] for key in read_rows(data_dir, "key_ring"))
    rows = encryption.encrypt_columns(spark, data_dir).collect()
    nonces = []
    assert sorted(row.member_id for row in rows) == sorted(members_by_id)
    for member_id, key_id, *values in rows:
        plaintexts = [
            members_by_id[member_id]["email"],
            members_by_id[member_id]["phone"],
            str(member_id),
        ]
        assert (key_id, values[3:]) == (latest_key_id, plaintexts)
        for ciphertext, plaintext in zip(values, plaintexts):
            assert (
                ciphertext is None
                if plaintext is None
                else len(ciphertext) == len(plaintext.encode()) + 28
            )
        nonces += [ciphertext[:12] for ciphertext in values[:3] if ciphertext]
    assert len(set(nonces)) == len(nonces)


def test_encryption_rejects_unsupported_types_and_empty_key_ring(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    with pytest.raises(TypeError, match="hired_on"):
        encrypt_columns(dataset["employees"], ["name", "hired_on"], dataset.key_ring())
    with pytest.raises(SparkRuntimeException, match="ring is empty"):
        encrypt_columns(
            dataset["employees"], ["name"], KeyRing(dataset["key_ring"].limit(0))
        ).collect()


def test_decryption_failures_are_reported(spark, sealed_dir):
    rows = sorted(encryption.decrypt_columns(spark, sealed_dir).collect())
    plaintexts = ["Ann@x.test ", "ann@x.test", "", "é@x.test", "bo@x.test"]
    assert [row.plain_text for row in rows] == plaintexts + [None] * 6
    failures = ["missing"] + ["no_key"] * 2 + ["corrupt"] * 3
    assert [row.outcome for row in rows] == ["ok"] * 5 + failures


def test_large_key_ring_decrypts_same_values(spark, sealed_dir):
    dataset = Dataset(spark, sealed_dir)
    unused_keys_df = spark.range(100, 300).select(
        "id", unhex(md5(F.bin("id"))), current_date()
    )
    large_key_ring = KeyRing(dataset["key_ring"].union(unused_keys_df))
    expected_df = decrypt_with_outcome(dataset["sealed_fields"], dataset.key_ring())
    assert bag(decrypt_with_outcome(dataset["sealed_fields"], large_key_ring)) == bag(
        expected_df
    )


def test_comparison_decrypts_each_side_with_its_own_key(spark, sealed_dir):
    rows = sorted(encryption.encrypted_equals(spark, sealed_dir).collect())
    assert [row.same_text for row in rows] == [True, False, True] + [None] * 8


def test_roster_links_are_validated_against_encrypted_emails(spark, sealed_dir):
    expected = [(0, 7, 4, 2, 1), (1, None, 4, 0, 0), (4, 8, 0, 0, 0)]
    assert bag(audits.sealed_roster_match(spark, sealed_dir)) == bag(expected)


@pytest.mark.parametrize("folder", ["sealed_dir", "sample_dir"])
def test_key_rotation_preserves_plaintext_and_is_idempotent(
    spark, warehouse, request, folder
):
    data_dir = request.getfixturevalue(folder)
    key_ring = Dataset(spark, data_dir).key_ring()
    decrypted_df = encryption.decrypt_columns(spark, data_dir)
    plaintexts = dict(decrypted_df.select("value_id", "plain_text").collect())
    attach(warehouse, data_dir, "sealed_fields")
    with warehouse.transaction() as txn:
        rotated_df = rotate_table_keys(txn, "sealed_fields", key_ring)
    results_by_id = {row.value_id: row for row in rotated_df.collect()}

    expected = []
    for original in read_rows(data_dir, "sealed_fields"):
        result = results_by_id[original["value_id"]]
        plaintext = plaintexts[original["value_id"]]
        digest = (
            None
            if plaintext is None
            else hashlib.sha256(plaintext.encode()).hexdigest()
        )
        assert result.text_sha256 == digest
        if plaintext is None or original["key_id"] == key_ring.newest_id:
            assert result.outcome == ("skipped" if plaintext is None else "current")
            expected.append(original)
        else:
            assert result.outcome == "rotated"
            expected.append(
                original | {"key_id": key_ring.newest_id, "sealed": result.sealed}
            )
    assert bag(warehouse.read("sealed_fields")) == bag(expected)
    with warehouse.transaction() as txn:
        assert (
            rotate_table_keys(txn, "sealed_fields", key_ring)
            .where("outcome = 'rotated'")
            .isEmpty()
        )
    assert bag(warehouse.read("sealed_fields")) == bag(expected)


def test_key_is_retirable_once_no_decryptable_value_uses_it(spark, sealed_dir):
    usage_df = encryption.key_usage(spark, sealed_dir)
    assert bag(usage_df) == bag([(1, 10, 2, False), (2, 4, 2, False)])
    dataset = Dataset(spark, sealed_dir)
    rotated_df = rotate_keys(dataset["sealed_fields"], dataset.key_ring())
    usage_df = key_usage(rotated_df, dataset.key_ring(), [("sealed", "key_id")])
    assert bag(usage_df) == bag([(1, 0, 2, True), (2, 5, 1, False)])


def test_keys_do_not_leak_into_query_plans(spark, sealed_dir):
    dataset = Dataset(spark, sealed_dir)
    plans = [
        get_final_plan(
            encrypt_columns(dataset["roster"], ["email"], dataset.key_ring())
        ),
        get_final_plan(encryption.decrypt_columns(spark, sealed_dir)),
    ]
    for key in KEYS.values():
        assert not any(
            key.hex() in plan.lower() or key.decode() in plan for plan in plans
        )


def test_settings_save_incrementally_with_secrets_encrypted_at_rest(
    spark, warehouse, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    key_ring = dataset.key_ring()
    attach(warehouse, awkward_dir, "setting_store")
    for batch_filter in ("seq < 800000", "seq >= 800000"):
        changes_df = dataset["setting_changes"].where(batch_filter)
        saved_df = settings.apply_and_encrypt_changes(
            warehouse.read("setting_store"), changes_df, key_ring
        )
        warehouse.replace("setting_store", saved_df)

    saved_df = warehouse.read("setting_store")
    assert_matches_sql(
        settings.decrypt_settings(saved_df, key_ring),
        awkward_dir,
        settings_sql.SETTINGS_SAVE,
    )
    stored_table = pq.read_table(
        [Path(uri.removeprefix("file:")) for uri in saved_df.inputFiles()]
    )
    secrets = [row for row in stored_table.to_pylist() if row["sealed"]]
    assert {(row["setting_value"], row["key_id"]) for row in secrets} == {
        (None, key_ring.newest_id)
    }


def test_large_key_ring_is_not_shuffled_or_broadcast(spark):
    key = unhex(sha2(col("key_id").cast("string"), 256))
    key_ids_df = spark.range(200).toDF("key_id")
    df = key_ids_df.withColumns(
        {"a": encrypt_value(lit("same"), key), "b": encrypt_value(lit("same"), key)}
    )
    key_ring = KeyRing(key_ids_df.withColumn("key_bytes", key))
    compared_df = compare_encrypted(
        df, key_ring, ("a", "key_id"), ("b", "key_id"), "equal"
    )
    assert "Exchange" not in get_final_plan(compared_df)
    assert compared_df.where("equal").count() == 200


def test_rotating_prior_values_makes_old_key_retirable(spark, sealed_dir, warehouse):
    key_ring = Dataset(spark, sealed_dir).key_ring()
    prior_columns = ("prior_sealed", "prior_key_id")
    attach(warehouse, sealed_dir, "sealed_fields")
    with warehouse.transaction() as txn:
        rotate_table_keys(txn, "sealed_fields", key_ring, also=[prior_columns])
    usage_df = key_usage(
        warehouse.read("sealed_fields"), key_ring, [("sealed", "key_id"), prior_columns]
    )
    assert dict(usage_df.select("key_id", "retirable").collect()) == {1: True, 2: False}
