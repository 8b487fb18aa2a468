"""Word segmentation over a join-based lattice, running entirely in the JVM.

Each word's substrings are joined to the piece table to produce its lattice edges. A single Viterbi
pass then visits the edges by end position and length, keeping one survivor path per position.
Unigram models keep the path with the higher total score. BPE scores are merge ranks and cannot be
summed, so BPE models keep the path the merges would produce. In both cases the token ids match
SentencePiece's output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from rollcall.llm.arrays import let
from rollcall.llm.piece_model import NO_MERGE, RANK_BYTES, PieceModel
from rollcall.session import get_shuffle_partitions

# Longer words are keyed by their SHA-256, which at 32 bytes cannot collide with a short word.
SHORT_WORD_BYTES = 31

# Flush a path's recent ids at this size, so that extending the path rarely copies all of its ids.
_LOOKBACK_BYTES = 2048

# Each input byte expands to about 500 bytes of edges, which a task should sort without spilling.
_BYTES_PER_TASK = 200_000


def word_key(word: Column) -> Column:
    return when(length(word) <= SHORT_WORD_BYTES, word).otherwise(
        unhex(sha2(word, 256))
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(key, count, ids)`` with the packed token ids of each distinct ``(word, count)``.

    The piece table is bounded by the model size and is broadcast, so edges are built and grouped
    within each word's partition and never shuffled. ``words`` is read twice, so stage it first.
    """
    spark = words.sparkSession
    max_piece_length = model.longest_piece
    fields = ("rank", "born", "expiries", "lifetimes") if model.is_bpe else ("score",)
    total_bytes = words.agg(F.sum(length("word"))).first()[0] or 0
    num_partitions = max(total_bytes // _BYTES_PER_TASK, get_shuffle_partitions(spark))

    def build_windows(word: Column) -> Column:
        starts = sequence(lit(1), length(word))
        return transform(
            starts, lambda start: word.substr(start, lit(max_piece_length))
        )

    pieces = spark.createDataFrame(model.pieces.select(["piece", "id", *fields]))
    edge = struct((col("start") + col("length")).alias("end"), "length", "id", *fields)
    lattices = (
        words.withColumn("key", word_key(col("word")))
        .repartition(num_partitions, "key")
        .sortWithinPartitions("key")
        .select(
            "key",
            "count",
            posexplode(let(col("word"), build_windows)).alias("start", "window"),
        )
        .withColumn("length", explode(sequence(lit(1), length("window"))))
        .withColumn("piece", substr("window", lit(1), "length"))
        .join(broadcast(pieces), "piece")
        .groupBy("key", "count")
        .agg(sort_array(collect_list(edge)).alias("edges"))
    )
    return lattices.select("key", "count", _viterbi(col("edges"), model).alias("ids"))


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Return the packed token ids of the best path through the sorted ``edges``.

    The accumulator holds the survivor paths for the last few end positions, most recent first.
    Every position has a one-byte edge, which sorts first and initialises its survivor. Spark copies
    the accumulator at each step, so survivors are flat structs holding only their ids and the
    fields needed for the next comparison.
    """
    should_replace = _is_valid_bpe_merge if model.is_bpe else _improves_score
    max_piece_length = model.longest_piece

    def build_path(
        flushed_ids: Column, recent_ids: Column, last_edge: Column, score: Column
    ) -> Column:
        bpe_fields = [
            last_edge[name].alias(name)
            for name in ("length", "born", "expiries", "lifetimes")
        ]
        comparison_fields = bpe_fields if model.is_bpe else [score.alias("score")]
        return struct(
            flushed_ids.alias("settled"), recent_ids.alias("recent"), *comparison_fields
        )

    def get_all_ids(survivor: Column) -> Column:
        return concat(survivor.settled, survivor.recent)

    def extend_path(path: Column, edge: Column) -> Column:
        score = path.score + edge.score
        appended = build_path(path.settled, concat(path.recent, edge.id), edge, score)
        flushed = build_path(get_all_ids(path), edge.id, edge, score)
        return when(length(path.recent) < _LOOKBACK_BYTES, appended).otherwise(flushed)

    def relax_edge(survivors: Column, edge: Column) -> Column:
        window = when(
            size(survivors) > max_piece_length, F.slice(survivors, 1, max_piece_length)
        )
        advanced = array_prepend(
            window.otherwise(survivors), extend_path(survivors[0], edge)
        )
        candidate = extend_path(survivors[edge.length], edge)
        replaced = array_prepend(F.slice(survivors, 2, max_piece_length), candidate)
        updated = when(edge.length == 1, advanced).when(
            should_replace(survivors, edge), replaced
        )
        return updated.otherwise(survivors)

    empty_path = build_path(lit(b""), lit(b""), edges[0], lit(0).cast("float"))
    return aggregate(
        edges,
        array(empty_path),
        relax_edge,
        lambda survivors: get_all_ids(survivors[0]),
    )


def _improves_score(survivors: Column, edge: Column) -> Column:
    return survivors[edge.length].score + edge.score >= survivors[0].score


def _is_valid_bpe_merge(survivors: Column, edge: Column) -> Column:
    """Check whether BPE merges the path's last symbol with the preceding bytes to form ``edge``.

    Until that merge, the text before the last symbol merges independently, so its survivor records
    which suffixes are symbols and up to which rank. The required suffix must still exist at the
    merge's rank, and must not be consumed before the last symbol is formed. Rank ties go to the
    leftmost merge. A whole character needs no merge and always takes priority over byte fallback.
    """
    current_path = survivors[0]
    prefix_path = survivors[current_path.length]
    suffix_slice = (edge.length - current_path.length - 1) * RANK_BYTES + 1, lit(
        RANK_BYTES
    )
    exists_at_merge = prefix_path.expiries.substr(*suffix_slice) > edge.rank
    lifetimes_overlap = prefix_path.lifetimes.substr(*suffix_slice) > current_path.born
    return exists_at_merge & lifetimes_overlap | (edge.rank == lit(NO_MERGE))
