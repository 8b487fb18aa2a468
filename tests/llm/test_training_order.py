import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm.hashing import permute
from rollcall.llm.training_order import (
    read_layout,
    read_sequences,
    write_training_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose, records

ROWS = [(n, prose(n, 20 + n)) for n in range(60)] + make_edge_case_rows()
SIZES = {"sequence_length": 64, "sequences_per_shard": 200}


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("order") / "a folder"
    docs = documents(spark, ROWS, clashing=True)
    index = records(write_training_shards(docs, tokenizer, str(output_dir), **SIZES))
    return output_dir, index


def read_shard_files(output_dir):
    return {path.name: path.read_bytes() for path in output_dir.glob("*.bin")}


@given(st.integers(1, 3000), st.text(max_size=5))
def test_permutation_is_bijective_for_any_size(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(10_000)
    first, second = (permute(indices, len(indices), key) for key in "ab")
    assert abs(np.corrcoef(indices, first)[0, 1]) < 0.05
    assert abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.05
    assert (first == second).sum() < 10
    assert len(set(permute(indices, 10**15, "a"))) == len(indices)


def test_sequences_in_stream_order_decode_to_original_documents(written, tokenizer):
    output_dir, index = written
    files, token_stream, starts_document, doc_ids = (
        read_shard_files(output_dir),
        [],
        True,
        [],
    )
    for entry in sorted(index, key=lambda entry: entry["sequence"]):
        record = files[entry["file"]][entry["byte_offset"] :][:128]
        assert zlib.crc32(record) == entry["crc32"]
        token_stream += np.frombuffer(record, "<u2")[: entry["n_tokens"]].tolist()
        doc_ids += entry["doc_ids"][0 if starts_document else 1 :]
        starts_document = token_stream[-1] == tokenizer.end_id
    end_offsets = np.flatnonzero(np.array(token_stream) == tokenizer.end_id) + 1
    texts = [
        tokenizer.encoding.decode(tokens[:-1].tolist())
        for tokens in np.split(token_stream, end_offsets[:-1])
    ]
    assert Counter(zip(doc_ids, texts, strict=True)) == Counter(
        (r[0], r[1] or "") for r in ROWS
    )


def test_slots_match_permutation_and_shards_have_fixed_stride(spark, written):
    output_dir, index = written
    slots = permute(
        np.arange(len(index)), len(index), read_layout(spark, str(output_dir)).key
    )
    assert {entry["sequence"]: entry["slot"] for entry in index} == dict(
        enumerate(slots)
    )
    file_sizes = [
        len(content) for _, content in sorted(read_shard_files(output_dir).items())
    ]
    assert (
        len(file_sizes) > 3
        and set(file_sizes[:-1]) == {200 * 128}
        and sum(file_sizes) == len(index) * 128
    )


def test_read_resumes_from_any_slot(spark, written):
    output_dir, index = written
    all_bytes = b"".join(
        content for _, content in sorted(read_shard_files(output_dir).items())
    )
    remaining_rows = sorted(
        read_sequences(spark, str(output_dir), first_slot=450).collect()
    )
    assert [slot for slot, _ in remaining_rows] == list(range(450, len(index)))
    assert b"".join(ids for _, ids in remaining_rows) == all_bytes[450 * 128 :]
    assert read_sequences(spark, str(output_dir), first_slot=len(index)).count() == 0


def test_shard_files_are_independent_of_partitioning_and_pass_count(
    spark, tokenizer, written, tmp_path
):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    write_training_shards(docs, tokenizer, str(tmp_path), passes=1, **SIZES)
    assert read_shard_files(tmp_path) == read_shard_files(written[0])


def test_rejects_directory_with_existing_output(no_documents, tokenizer, written):
    with pytest.raises(FileExistsError):
        write_training_shards(no_documents, tokenizer, str(written[0]))


def test_empty_input_writes_no_shards(spark, no_documents, tokenizer, tmp_path):
    assert write_training_shards(no_documents, tokenizer, str(tmp_path)).count() == 0
    assert (
        read_shard_files(tmp_path) == {}
        and read_sequences(spark, str(tmp_path)).count() == 0
    )
