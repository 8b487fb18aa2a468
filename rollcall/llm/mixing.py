"""Mix sources to target weights, interleaved so that any contiguous range also has those weights.

Each source's documents are randomly ordered, concatenated and split into blocks with a fixed word
count. A van der Corput sequence assigns each slot of the mix to a source, and a source's n-th slot
gets its n-th block. Only document sizes are shuffled, and sources stay in a DataFrame regardless of
how many there are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.llm.tables import (
    add_start_offsets,
    stage,
    stage_with_row_ids,
    row_as_struct,
)
from rollcall.operators.lookup import lookup
from rollcall.operators.ordering import add_row_number
from rollcall.sources.scratch import Scope

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SORT_COLUMNS = ("draw", "doc_id", "row")

# Points are matched to sources by an equi-join on bins of 2 ** _CELL_BITS consecutive points.
_CELL_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count.

    Each source is read at most ``max_epochs`` times.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs < 0 or self.block_words < 1:
            raise ValueError(f"sizes must not be negative, nor blocks empty: {self}")


@dataclass(frozen=True)
class MixPlan:
    """Per-document usage and block layout of a mix.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` (words sampled, including repeats), ``source`` and ``uses``.

    ``pieces`` defines the mix. Each row places ``words`` words of ``doc_id``, starting at
    ``first_word``, at word ``offset`` of the block in ``slot``. ``epoch`` is the pass over
    ``source`` in which they are read.
    """

    documents: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, null last."""
    sources_df = docs_df.select("source").distinct()
    ranked_df = add_row_number(sources_df, [asc_nulls_last("source")], "place")
    weight = get(lit(list(weight_cycle)), col("place") % len(weight_cycle))
    return ranked_df.select("source", weight.cast("double").alias("weight"))


def mix_sources(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs_df``, which must have a ``source`` column, by ``(source, weight)``.

    A source that cannot fill its share is capped at its maximum, and the shortfall is redistributed
    to the others by weight. Targets are met to the exact word, so one document per source may be
    only partly included.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    and empty texts have size 0 and are never sampled; long texts span several blocks. Rows with
    null or duplicate ids are treated as separate documents. Empty input returns an empty mix. The
    result is deterministic.
    """
    rows_df, sources_df, pieces_df = _build_mix_plan(
        docs_df, col("doc_id"), weights_df, config
    )
    usage_df = pieces_df.groupBy("row").agg(
        F.sum("words").alias("taken"), count_if(col("first_word") == 0).alias("uses")
    )
    doc_stats_df = lookup(
        lookup(rows_df, usage_df, ["row"]), sources_df, ["source"], nulls_match=True
    )
    columns = "doc_id", "size", "source_size", "target", "taken", "source", "uses"
    return MixPlan(
        doc_stats_df.select(*columns).fillna(0, ["taken", "uses"]),
        pieces_df.drop("draw", "row"),
    )


def resample(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``docs_df`` once for every time ``mix_sources`` uses it.

    Texts are not truncated, so a source can exceed its target by less than one document. Texts are
    joined against only one row per source, because the last document in a source's blocks
    determines the repeat count of all its other documents.
    """
    rows_df, _, pieces_df = _build_mix_plan(
        docs_df, row_as_struct(docs_df), weights_df, config
    )
    cutoffs_df = pieces_df.groupBy("source").agg(
        F.max(struct("epoch", *_SORT_COLUMNS)).alias("last")
    )
    eligible_df = lookup(
        rows_df.where("size > 0"),
        stage(cutoffs_df),
        ["source"],
        "inner",
        nulls_match=True,
    )
    eligible_df = _reshuffle_by_epoch(
        eligible_df.withColumn("epoch", col("last.epoch"))
    )
    repeat_count = col("epoch") + (struct("epoch", *_SORT_COLUMNS) <= col("last")).cast(
        "int"
    )
    return eligible_df.select(inline(array_repeat("payload", repeat_count.cast("int"))))


def compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to ``(source_size, weight)`` by water-filling.

    Each iteration either caps more sources or terminates the loop.
    """
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (config.volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap)
            )
        words_per_weight = next_words_per_weight


def schedule_blocks(sources_df: DataFrame) -> DataFrame:
    """Return a ``(slot, source, block)`` schedule with exactly ``blocks`` slots for each source.

    The points 0 to n - 1 are split into one interval per source and mapped to slots in van der
    Corput order. Any prefix of t slots deviates from a source's share by at most O(log t) blocks.
    """
    sources_df = sources_df.where("blocks > 0").select(
        "source", "blocks", xxhash64("source").alias("draw")
    )
    intervals_df = stage(add_start_offsets(sources_df, "blocks", ["draw", "source"]))
    num_slots = intervals_df.agg(F.sum("blocks")).first()[0] or 0
    point = col("id")
    start = col("start")
    end = col("start") + col("blocks")
    bins = sequence(shiftright(start, _CELL_BITS), shiftright(end - 1, _CELL_BITS))
    assigned_points_df = (
        sources_df.sparkSession.range(num_slots)
        .withColumn("cell", shiftright(point, _CELL_BITS))
        .join(
            intervals_df.withColumn("cell", explode(bins)).hint("shuffle_hash"), "cell"
        )
        .where((point >= start) & (point < end))
    )
    num_bits = num_slots.bit_length()
    block_index = _bit_reversed_rank(point, end, num_bits) - _bit_reversed_rank(
        point, start, num_bits
    )
    slot = _bit_reversed_rank(point, lit(num_slots), num_bits)
    return assigned_points_df.select(
        slot.alias("slot"), "source", block_index.alias("block")
    )


def _bit_reversed_rank(point: Column, upper_bound: Column, num_bits: int) -> Column:
    """Count the points below ``upper_bound`` that precede ``point`` in bit-reversed order.

    The points that first differ from ``point`` at a given set bit form an arithmetic progression,
    so the rank needs no sort or window, regardless of source size.
    """

    def add_progression(acc: Column, bit: Column) -> Column:
        num_terms = call_function(
            "div", upper_bound - point % bit + 2 * bit - 1, 2 * bit
        )
        return acc + when(point.bitwiseAND(bit) != 0, num_terms).otherwise(0)

    bit_masks = lit([1 << n for n in range(num_bits)]).cast("array<long>")
    return aggregate(bit_masks, lit(0).cast("long"), add_progression)


def _build_mix_plan(
    docs_df: DataFrame, payload: Column, weights_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows with their ``payload``, the sources with their targets, and the pieces."""
    rows_df = stage_with_row_ids(
        docs_df.select(
            "doc_id",
            "source",
            zeroifnull(regexp_count("text", lit(_WORD_PATTERN)))
            .cast("long")
            .alias("size"),
            xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
            payload.alias("payload"),
        )
    ).withColumn("row", xxhash64("row"))
    with Scope() as scope:
        source_sizes_df = rows_df.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weights_df = (
            weights_df.where("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").alias("weight"))
        )
        sources_df = lookup(source_sizes_df, weights_df, ["source"], nulls_match=True)
        sources_df = stage(
            sources_df.withColumn("weight", zeroifnull("weight").cast("double"))
        )
        sources_df = compute_source_targets(scope.keep(sources_df), config)
        return (
            rows_df,
            sources_df,
            scope.keep(
                stage(_split_into_pieces(rows_df.drop("payload"), sources_df, config))
            ),
        )


def _reshuffle_by_epoch(doc_epochs_df: DataFrame) -> DataFrame:
    return doc_epochs_df.withColumn("draw", xxhash64("epoch", "draw"))


def _split_into_pieces(
    rows_df: DataFrame, sources_df: DataFrame, config: MixConfig
) -> DataFrame:
    block_words = config.block_words
    quota = least(
        F.round("target").cast("long"), floor(col("source_size") * config.max_epochs)
    )
    quotas_df = sources_df.select("source", "source_size", quota.alias("quota")).where(
        "quota > 0"
    )
    schedule_df = schedule_blocks(
        quotas_df.withColumn("blocks", expr(f"(quota - 1) DIV {block_words} + 1"))
    )

    epochs = expr("sequence(0, (quota - 1) DIV source_size)")
    eligible_df = lookup(
        rows_df.where("size > 0"), quotas_df, ["source"], "inner", nulls_match=True
    )
    doc_epochs_df = _reshuffle_by_epoch(
        eligible_df.withColumn("epoch", explode(epochs))
    )
    spanned_blocks = expr(
        f"sequence(start DIV {block_words}, (stop - 1) DIV {block_words})"
    )
    doc_blocks_df = (
        add_start_offsets(
            doc_epochs_df, "size", _SORT_COLUMNS, by=["source", "epoch"], repeats=True
        )
        .withColumn("start", expr("epoch * source_size + start"))
        .withColumn("stop", expr("least(start + size, quota)"))
        .where("start < stop")
        .withColumn("block", explode(spanned_blocks))
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    return lookup(
        doc_blocks_df, schedule_df, ["source", "block"], "inner", nulls_match=True
    ).select(
        "slot",
        (piece_start - block_start).alias("offset"),
        (least("stop", block_start + block_words) - piece_start).alias("words"),
        "doc_id",
        (piece_start - col("start")).alias("first_word"),
        "epoch",
        "source",
        "draw",
        "row",
    )
