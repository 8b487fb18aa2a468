"""Exact similarity join of strings within an edit distance of two."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from rollcall.operators.similarity.signatures import (
    select_distinct_texts,
    join_signatures,
)

# Strings are split into this many segments; each signature covers all but two of them.
_NUM_SEGMENTS = 8


def join_within_two_edits(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(left, right, distance)`` for all string pairs within Levenshtein distance 2.

    Both inputs must have a single column. Pass the smaller one as ``left``, since that side
    generates more signatures.

    Two edits affect at most two segments of the right string. The remaining prefix, middle and
    suffix must also appear in the left string, with each edited segment changing in length by at
    most one character. (Two edits in one segment count as one there and one in an adjacent one.)
    """
    left_texts = select_distinct_texts(left)
    for delta_col in ("growth1", "growth2"):
        left_texts = left_texts.withColumn(delta_col, explode(lit([-1, 0, 1])))
    right_texts = select_distinct_texts(right).withColumns(
        {"growth1": lit(0), "growth2": lit(0)}
    )
    candidates = join_signatures(
        _build_segment_signatures(left_texts), _build_segment_signatures(right_texts)
    )
    scored = candidates.withColumn("distance", levenshtein("left", "right", 2))
    return scored.where(col("distance") >= 0).distinct()


def _build_segment_signatures(texts: DataFrame) -> DataFrame:
    """Generate one signature for each pair of omitted segments.

    Segment boundaries use the string's length before the length changes ``growth1`` and
    ``growth2``.
    """
    original_length = length("text") - col("growth1") - col("growth2")

    def segment_start(segment: Column) -> Column:
        return (segment * original_length.cast("long") / _NUM_SEGMENTS).cast("int")

    first, second = col("first"), col("second")
    prefix = F.left("text", segment_start(first))
    middle = col("text").substr(
        segment_start(first + 1) + col("growth1") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right("text", original_length - segment_start(second + 1))
    return (
        texts.withColumn("first", explode(sequence(lit(0), lit(_NUM_SEGMENTS - 2))))
        .withColumn("second", explode(sequence(first + 1, lit(_NUM_SEGMENTS - 1))))
        .select(
            "text", xxhash64(original_length, first, second, prefix, middle, suffix)
        )
    )
