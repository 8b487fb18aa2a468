"""Write and read token shards in training order.

Documents are tokenized and concatenated into one stream, which is split into fixed-length
sequences. A keyed permutation assigns each sequence a *slot*, its position in the training order.
Shard files store consecutive slots at a fixed stride, so a trainer reads them sequentially and can
resume from a slot number alone.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    spark_partition_id,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.byte_pairs import BytePairTokenizer
from rollcall.llm.hashing import permute
from rollcall.llm.tables import frugally, add_start_offsets
from rollcall.sources.files import FileSystem
from rollcall.sources.scratch import Scope

_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored alongside them as ``layout.json``."""

    vocabulary: str
    id_bytes: int
    end_id: int
    sequence_length: int
    sequences_per_shard: int
    sequences: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, index_in_shard = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", index_in_shard * self.stride


def write_training_shards(
    docs_df: DataFrame,
    tokenizer: BytePairTokenizer,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    passes: int = 2,
) -> DataFrame:
    """Write the shards to ``folder``, which must be new or empty, and return their index.

    The index has one row per sequence: ``slot``, ``sequence`` (its position in the stream),
    ``file``, ``byte_offset``, ``n_tokens`` (before padding), the ``crc32`` of its bytes and its
    ``doc_ids``. The files depend only on the input rows and ``key``. ``layout.json`` is written
    last and serves as the success marker. Shards are written in several ``passes`` to reduce peak
    shuffle storage. The folder must be accessible to PyArrow on the executors. ``docs_df`` is
    tokenized once but scanned several times, so pass a materialized table.

    Each document is followed by an end-of-document token, which also pads the last sequence. Null
    and empty texts produce only that token. Long texts span multiple sequences, duplicate rows are
    all written, and null ids are listed as null. Empty input produces no shards.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and passes must be positive"
        )
    spark = docs_df.sparkSession
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenized_df = docs_df.select(
        col("doc_id").cast("long"),
        tokenizer.packed(col("text")).alias("ids"),
        xxhash64(lit(key), "doc_id", "text").alias("draw"),
    ).withColumns(
        {
            "n_tokens": (length("ids") / tokenizer.id_bytes).cast("long"),
            "origin": xxhash64(spark_partition_id()),
        }
    )
    with Scope(), frugally(spark):
        offsets_df = add_start_offsets(
            tokenized_df, "n_tokens", ["draw", "doc_id", "origin"], repeats=True
        )
        total_tokens = offsets_df.agg(F.sum("n_tokens")).first()[0] or 0
        layout = ShardLayout(
            vocabulary=tokenizer.name,
            id_bytes=tokenizer.id_bytes,
            end_id=tokenizer.end_id,
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard,
            sequences=-(-total_tokens // sequence_length),
            key=key,
        )
        chunks_df = _split_into_sequences(offsets_df, layout)
        shard_ids = range(max(layout.shards, 1))
        shards_per_pass = -(-len(shard_ids) // passes)
        for first_shard in shard_ids[::shards_per_pass]:
            _write_shards(
                chunks_df,
                shard_ids[first_shard : first_shard + shards_per_pass],
                layout,
                fs.uri(folder),
                folder,
            )
    fs.write_text(f"{folder}/layout.json", json.dumps(asdict(layout), indent=2))
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    return ShardLayout(
        **json.loads(FileSystem(spark, folder).read_text(f"{folder}/layout.json"))
    )


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Return ``(slot, ids)`` with packed ids from ``first_slot`` on, reading no earlier bytes."""
    layout = read_layout(spark, folder)
    uri = FileSystem(spark, folder).uri(folder)
    slots_per_shard = layout.sequences_per_shard

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slots = range(layout.sequences)[
                max(shard * slots_per_shard, first_slot) : (shard + 1) * slots_per_shard
            ]
            if slots:
                file_name, byte_offset = layout.locate(slots[0])
                with fs.open_input_file(f"{root}/{file_name}") as source:
                    source.seek(byte_offset)
                    packed_ids = [source.read(layout.stride) for _ in slots]
                yield pa.record_batch({"slot": slots, "ids": packed_ids})

    shards_df = spark.range(first_slot // slots_per_shard, layout.shards)
    return shards_df.mapInArrow(read_partition, "slot long, ids binary")


def _split_into_sequences(offsets_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and return one row per chunk."""

    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), layout.sequences, layout.key))

    seq_len = layout.sequence_length
    id_bytes = layout.id_bytes
    spanned_sequences = expr(
        f"sequence(start DIV {seq_len}, (start + n_tokens - 1) DIV {seq_len})"
    )
    seq_start_in_doc = col("sequence") * seq_len - col("start")
    chunk_start = greatest(seq_start_in_doc, lit(0))
    chunk = substr(
        "ids",
        chunk_start * id_bytes + 1,
        (seq_start_in_doc + seq_len - chunk_start) * id_bytes,
    )
    chunks_df = offsets_df.withColumn("sequence", explode(spanned_sequences))
    chunks_df = chunks_df.select("sequence", "start", "doc_id", chunk.alias("ids"))
    # Mark the UDF nondeterministic so that a filter on the slot does not evaluate it twice.
    return chunks_df.withColumn("slot", assign_slots.asNondeterministic()("sequence"))


def _write_shards(
    chunks_df: DataFrame, shard_ids: range, layout: ShardLayout, uri: str, folder: str
) -> None:
    """Write one shard per task. The slot ranges are known, so partitioning needs no sampling."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_name, file_rows in groupby(
            rows, lambda row: layout.locate(row["slot"])[0]
        ):
            yield pa.RecordBatch.from_pylist(
                _write_file(file_rows, file_name, layout, uri), _INDEX_SCHEMA
            )

    partition_id = (
        expr(f"slot DIV {layout.sequences_per_shard}") - shard_ids.start
    ).cast("int")
    (
        chunks_df.where(partition_id.between(0, len(shard_ids) - 1))
        .repartitionById(len(shard_ids), partition_id)
        .sortWithinPartitions("slot", "start")
        .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        .write.mode("append")
        .parquet(f"{folder}/index")
    )


def _write_file(
    chunks: Iterable[dict], file_name: str, layout: ShardLayout, uri: str
) -> list[dict]:
    """Write one shard file and return its index rows.

    The data goes to a temporary file that is renamed once complete. Task retries are idempotent
    because they write identical bytes.
    """
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    temp_path = f"{root}/.{file_name}.{uuid4().hex}"
    padding = layout.end_id.to_bytes(layout.id_bytes, "little") * layout.sequence_length
    index_rows = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        for (slot, sequence), sequence_chunks in groupby(
            chunks, itemgetter("slot", "sequence")
        ):
            doc_ids, packed_ids = zip(
                *map(itemgetter("doc_id", "ids"), sequence_chunks)
            )
            record = b"".join([*packed_ids, padding])[: layout.stride]
            sink.write(record)
            n_tokens = sum(map(len, packed_ids)) // layout.id_bytes
            entry = (
                slot,
                sequence,
                *layout.locate(slot),
                n_tokens,
                zlib.crc32(record),
                doc_ids,
            )
            index_rows.append(dict(zip(_INDEX_SCHEMA.names, entry)))
    fs.move(temp_path, f"{root}/{file_name}")
    return index_rows
