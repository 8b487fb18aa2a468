"""SentencePiece encoding and decoding of whole corpora.

Each distinct word is segmented once. Frequent words would be hot join keys, so a fixed number of
them is broadcast. Rare words are joined to the documents that contain them, so tasks only look up
words and concatenate their token ids. Document text is never shuffled: each document enters the
join as the frequency ranks of its words, most of which take one byte.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    length,
    log2,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rollcall.llm import varints
from rollcall.llm.batches import (
    to_list_array,
    iter_chunk_slices,
    get_bytes_and_offsets,
    slice_by_size,
)
from rollcall.llm.piece_lattice import SHORT_WORD_BYTES, segment_words, word_key
from rollcall.llm.piece_model import ID_TYPE, PieceModel, WordCodec
from rollcall.llm.tables import stage
from rollcall.operators.lookup import lookup
from rollcall.sources.scratch import Scope

# Arrow rehashes the frequent words for every chunk; larger chunks amortise that cost.
_CHUNK_BYTES = 4 << 20
_IDS_PER_CHUNK = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 19

# 128-bit join key for a document. It includes the id so that duplicate texts do not skew the join.
_DOCUMENT_KEY = ("row_hash", "text_hash")
_SPARK_HASH_SEED = 42

# Sentinel rank for words that are not broadcast. Frequent words are ranked from 1.
_RARE_WORD_RANK = 0


def encode_documents(
    docs_df: DataFrame, model: PieceModel, max_frequent_words: int = 500_000
) -> DataFrame:
    """Tokenise each document, returning ``doc_id``, ``ids`` and ``lossless`` for each input row.

    ``lossless`` is true if the token ids decode to a text with the same 64-bit hash. As in
    SentencePiece, the only lossy character is U+2581, which decodes to a space.

    At most ``max_frequent_words`` words of up to 31 bytes are broadcast; this limit never affects
    the result.

    A null text gives null ``ids`` and an empty text gives an empty array; both are lossless. Long
    texts and long words are not truncated. ``doc_id`` may be null or duplicated. Empty input
    returns no rows.
    """
    codec = model.spelling
    hash_columns = {
        "row_hash": xxhash64("doc_id", "text"),
        "text_hash": xxhash64("text"),
    }
    docs_df = docs_df.select("doc_id", col("text").cast("string")).withColumns(
        hash_columns
    )
    with Scope() as scope:
        lexicon_df = stage(segment_words(stage(_count_words(docs_df, codec)), model))
        frequent_words_bc = docs_df.sparkSession.sparkContext.broadcast(
            _collect_frequent_words(lexicon_df, max_frequent_words)
        )
        rare_words_df = _extract_rare_words(docs_df, codec, frequent_words_bc)
        rare_words_df = lookup(
            rare_words_df, lexicon_df, {"key": word_key(col("word"))}
        )
        ordered_ids = sort_array(collect_set(struct("place", "ids")))["ids"]
        rare_ids_df = scope.keep(
            stage(
                rare_words_df.groupBy(*_DOCUMENT_KEY).agg(ordered_ids.alias("rare_ids"))
            )
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["bytes"].fill_null(0).to_numpy(), _CHUNK_BYTES
            ):
                chunk = batch[row_slice]
                token_ids = _merge_token_ids(
                    varints.unpack(chunk["ranks"]),
                    frequent_words_bc.value,
                    chunk["rare_ids"],
                )
                is_null_text = chunk["bytes"].is_null()
                token_ids = pa.ListArray.from_arrays(
                    token_ids.offsets, token_ids.values, mask=is_null_text
                )
                is_lossless = _matches_hash(codec.decode(token_ids), chunk["text_hash"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "ids": token_ids,
                        "lossless": is_lossless,
                    }
                )

    doc_id_type = docs_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id_type}, ids array<int>, lossless boolean"
    return lookup(
        _encode_word_ranks(docs_df, codec, frequent_words_bc),
        rare_ids_df,
        _DOCUMENT_KEY,
    ).mapInArrow(encode_batches, schema)


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control ids produce no output, and null or out-of-vocabulary ids decode to the model's unknown
    marker. Invalid UTF-8 bytes become U+FFFD.
    """
    codec = model.spelling

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, _IDS_PER_CHUNK):
                yield codec.decode(id_lists[row_slice])

    return decode_batches(token_ids)


def _count_words(docs_df: DataFrame, codec: WordCodec) -> DataFrame:
    def merge_counts(buffered_counts: list[pa.Array]) -> list[pa.RecordBatch]:
        counts = pa.Table.from_struct_array(pa.chunked_array(buffered_counts))
        sums = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"word": sums["values"], "count": sums["counts_sum"]}
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for chunk in _iter_chunks(batches):
            buffered_counts.append(codec.words(chunk["text"]).values.value_counts())
            if sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffered_counts)
                buffered_counts = []
        if buffered_counts:
            yield from merge_counts(buffered_counts)

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_frequent_words(lexicon_df: DataFrame, limit: int) -> pa.Table:
    """Collect ``(word, ids)`` for the top frequency tiers that fit within ``limit`` words.

    There are at most 253 tiers. The result is sorted by tier, most frequent first.
    """
    short_words_df = lexicon_df.where(length("key") <= SHORT_WORD_BYTES)
    short_words_df = short_words_df.withColumn("tier", floor(4 * log2("count")))
    tier_sizes = sorted(short_words_df.groupBy("tier").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in tier_sizes)
    selected_tiers = [
        tier for (tier, _), total in zip(tier_sizes, cumulative_sizes) if total <= limit
    ]
    frequent_words_df = short_words_df.where(
        col("tier").isin(selected_tiers)
    ).selectExpr("key AS word", "ids", "tier")
    return frequent_words_df.toArrow().sort_by([("tier", "descending")]).drop("tier")


def _extract_rare_words(
    docs_df: DataFrame, codec: WordCodec, frequent_words_bc: Broadcast
) -> DataFrame:
    """Return each non-broadcast ``word`` occurrence with its document key and index (``place``)."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            words = codec.words(chunk["text"])
            is_rare = pc.invert(pc.is_in(words.values, frequent_words_bc.value["word"]))
            rare_indices = pc.indices_nonzero(is_rare).cast(pa.int32())
            row_indices = pc.list_parent_indices(words).take(rare_indices)
            yield (
                chunk.select(_DOCUMENT_KEY)
                .take(row_indices)
                .append_column(
                    "place", pc.subtract(rare_indices, words.offsets.take(row_indices))
                )
                .append_column("word", words.values.take(rare_indices))
            )

    schema = "row_hash long, text_hash long, place int, word binary"
    return docs_df.drop("doc_id").mapInArrow(extract_from_batches, schema)


def _encode_word_ranks(
    docs_df: DataFrame, codec: WordCodec, frequent_words_bc: Broadcast
) -> DataFrame:
    """Replace each text with its length in ``bytes`` and the varint ``ranks`` of its words."""

    def rank_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            words = codec.words(chunk["text"])
            word_indices = pc.index_in(
                words.values, frequent_words_bc.value["word"]
            ).fill_null(_RARE_WORD_RANK - 1)
            ranks = varints.pack(
                to_list_array(word_indices.to_numpy() + 1, words.offsets.to_numpy())
            )
            chunk_with_lengths = chunk.drop_columns("text").append_column(
                "bytes", pc.binary_length(chunk["text"])
            )
            yield chunk_with_lengths.append_column("ranks", ranks)

    return docs_df.mapInArrow(
        rank_words, f"{docs_df.drop('text').schema.toDDL()}, bytes int, ranks binary"
    )


def _matches_hash(texts: pa.Array, hashes: pa.Array) -> pa.Array:
    """Return whether each text is null or matches the hash computed by Spark's ``xxhash64``."""
    pairs = zip(
        texts.cast(pa.binary()).to_pylist(), hashes.view(pa.uint64()).to_pylist()
    )
    matches = [
        text is None or xxh64_intdigest(text, _SPARK_HASH_SEED) == expected
        for text, expected in pairs
    ]
    return pa.array(matches, pa.bool_())


def _merge_token_ids(
    ranks: pa.ListArray, frequent_words: pa.Table, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Look up the token ids of frequent words by rank and fill gaps from ``rare_ids`` in order."""
    flat_ranks = ranks.values.to_numpy()
    flat_rare_ids = rare_ids.flatten()
    frequent_ids = (
        frequent_words["ids"]
        .combine_chunks()
        .take(pa.array(flat_ranks - 1, mask=flat_ranks == _RARE_WORD_RANK))
    )
    if frequent_ids.null_count != len(flat_rare_ids) or flat_rare_ids.null_count:
        raise RuntimeError("the documents changed while they were being encoded")
    packed_ids, offsets = get_bytes_and_offsets(
        pc.replace_with_mask(frequent_ids, frequent_ids.is_null(), flat_rare_ids)
    )
    return to_list_array(
        packed_ids.view(ID_TYPE), offsets[ranks.offsets.to_numpy()] // ID_TYPE.itemsize
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    )
